"""Main text of web pages by a probabilistic model of the page tree.

Each block element is a node that is either content or boilerplate.  Its own
marks (tag, class names, links, length and punctuation of its text) speak for
one or the other, and potentials between parent and child let neighbours agree.
The tree makes inference exact: messages pass from the leaves to the root and
back, and each node gets its probability of being content.  All pages of a
batch form one forest, so a message step is a few numpy calls for each depth.

The weights are trained by maximum likelihood on labelled pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|[^<]+|<", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
SCRIPT_MARKS = re.compile(r"<!--(-?>)?|-->|<(/?)script(?=[\s/>])", re.IGNORECASE)
# What these hold is plain text up to their own closing tag, whatever it looks like.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}

HIDDEN = {"script", "style", "template", "noscript", "iframe", "svg", "math", "object", "textarea", "select", "title"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
MAIN_TAGS = {"article", "main"}
FRAME_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "td", "dd"}
# Words in class names, ids and roles that mark page furniture, or the article.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "author", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "form", "header", "login", "masthead", "menu", "nav",
    "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
MAIN_WORDS = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
FEATURES = 14
CLUES = slice(1, 7)


@dataclass
class Page:
    """Nodes of one page in document order and its pieces of text (node, raw text)."""

    parent: list[int]
    depth: list[int]
    kind: list[int]
    clues: list[tuple[int, ...]]
    pieces: list[tuple[int, str]]
    linked: list[int]


def raw_end(source: str, tag: str, at: int) -> int:
    """Where the closing tag of a RAW element begins whose text starts at ``at``; the end of the page without one.

    A script that opens a comment and then a script inside it goes on after that one's end.
    """
    if tag != "script":
        end = RAW[tag].search(source, at)
        return end.start() if end else len(source)
    comment = inner = False
    for m in SCRIPT_MARKS.finditer(source, at):
        if m[2] is None:
            comment = m[0] == "<!--"
            inner = inner and comment
        elif not m[2]:
            inner = comment
        elif inner:
            inner = False
        else:
            return m.start()
    return len(source)


def parse(source: str) -> Page:
    """Lenient reading of HTML: unclosed, crossed and missing tags never lose text."""
    page = Page([-1], [0], [0], [(0,) * 6], [], [0])
    stack: list[tuple[str, int]] = [("", 0)]
    text: list[str] = []
    link = in_main = 0
    hidden = ""

    def end_piece() -> None:
        joined = "".join(text)
        if joined.strip():
            page.pieces.append((stack[-1][1], joined))
        text.clear()

    def pop_to(depth: int) -> None:
        nonlocal link, in_main
        end_piece()
        for tag, _ in stack[depth:]:
            in_main -= tag in MAIN_TAGS
        del stack[depth:]
        link = 0

    at = 0
    while m := TOKEN.match(source, at):
        at = m.end()
        closing, tag, attributes = m.groups()
        if tag is None:
            if not hidden and not m[0].startswith(("<!", "<?")):
                text.append(m[0])
                if link:
                    page.linked[stack[-1][1]] += len(m[0])
            continue
        tag = tag.lower()
        if tag in RAW and not closing and not attributes.endswith("/"):
            at = raw_end(source, tag, at)
        if hidden:
            hidden = "" if closing and tag == hidden else hidden
            continue
        if tag in HIDDEN:
            hidden = "" if closing or attributes.endswith("/") else tag
        elif tag in VOID:
            text.append(" " if tag in ("br", "img", "input") else "")
            if tag == "hr":
                end_piece()
        elif tag in INLINE:
            if tag == "a":
                link = not closing
        elif closing:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if opened:
                pop_to(opened)
        else:
            end_piece()
            if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
                pop_to(len(stack) - 1)
            names = set(WORDS.findall(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower())) if attributes else set()
            frame_tag = tag in FRAME_TAGS and not (tag == "header" and in_main)
            clue = (tag in MAIN_TAGS, frame_tag, bool(names & FRAME_WORDS), bool(names & MAIN_WORDS) and not names & FRAME_WORDS,
                    bool(in_main), bool(in_main) and (frame_tag or bool(names & FRAME_WORDS)))
            page.parent.append(stack[-1][1])
            page.depth.append(len(stack))
            page.kind.append(1 if tag in TEXT_TAGS else 2 if tag == "li" else 0)
            page.clues.append(tuple(map(int, clue)))
            page.linked.append(0)
            stack.append((tag, len(page.parent) - 1))
            in_main += tag in MAIN_TAGS
    end_piece()
    return page


class Forest:
    """The nodes of many pages with their features, ready for message passing."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(p.parent) for p in pages], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(self.first[:-1], sizes)
        join = lambda name: np.concatenate([np.array(getattr(p, name), np.int64) for p in pages]) if pages else np.zeros(0, np.int64)
        parent, self.depth, kind = join("parent"), join("depth"), join("kind")
        self.parent = np.where(parent < 0, -1, parent + shift)
        n = len(self.parent)
        length, stops, linked = np.zeros(n), np.zeros(n), join("linked").astype(float)
        for a, p in zip(self.first, pages):
            for node, text in p.pieces:
                length[a + node] += len(text)
                stops[a + node] += text.count(".") + text.count(",")
        own = length.copy()
        self.levels = [np.flatnonzero(self.depth == d) for d in range(1, int(self.depth.max(initial=0)) + 1)]
        for level in reversed(self.levels):
            for values in (length, stops, linked):
                np.add.at(values, self.parent[level], values[level])
        x = np.zeros((n, FEATURES))
        x[:, 0] = 1
        if n:
            x[:, CLUES] = np.concatenate([np.array(p.clues, float) for p in pages])
        x[:, 7], x[:, 8] = kind == 1, kind == 2
        x[:, 9] = linked / np.maximum(length, 1)
        x[:, 10] = np.log1p(length) / 5
        x[:, 11] = np.minimum(stops / np.maximum(length / 50, 1), 3)
        x[:, 12] = own > 0
        x[:, 13] = self.depth == 0
        self.x = x

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Content probability of each node, and joint probabilities (node, parent's state, own state)."""
        n = len(self.parent)
        score = np.zeros((n, 2))
        score[:, 1] = self.x @ weights
        up = np.zeros((n, 2))
        for level in reversed(self.levels):
            up[level] = np.logaddexp.reduce(score[level][:, None, :] + pair, axis=2)
            np.add.at(score, self.parent[level], up[level])
        joint = np.zeros((n, 2, 2))
        belief = score.copy()
        for level in self.levels:
            above = belief[self.parent[level]] - up[level]
            both = above[:, :, None] + pair + score[level][:, None, :]
            both -= np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None]
            joint[level] = np.exp(both)
            belief[level] = np.logaddexp.reduce(both, axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


@dataclass
class ContentModel:
    weights: np.ndarray
    pair: np.ndarray

    def texts(self, sources: list[str]) -> list[str]:
        pages = [parse(s) for s in sources]
        forest = Forest(pages)
        content = forest.marginals(self.weights, self.pair)[0] > 0.5
        return [" ".join(" ".join(html.unescape(text).split()) for node, text in p.pieces if content[a + node])
                for a, p in zip(forest.first, pages)]


# Learnt with ``train`` from 125 pages that mark their article.
GENERAL = ContentModel(
    np.array([-1.46, 3.0, -4.16, -4.58, 0.0, 0.94, -8.12, 3.91, 2.23, -2.08, 1.55, -0.32, 0.28, 0.2]),
    np.array([[1.8, -4.77], [1.66, 0.98]]))


def train(pages: list[Page], labels: list[list[int]], steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> ContentModel:
    """Maximum likelihood by gradient ascent.

    Every page counts three times: as it is; without the clues of its markup,
    to learn what the texts alone tell; and with furniture and a list inside its
    article, to learn what such marks mean there.
    """
    marked = [with_furniture(p, label, seed) for seed, (p, label) in enumerate(zip(pages, labels))]
    forest = Forest(pages + [p for p, _ in marked] + pages)
    forest.x[len(forest.x) - sum(len(p.parent) for p in pages):, CLUES] = 0
    y = np.array([v for label in (*labels, *(m for _, m in marked), *labels) for v in label], np.int64)
    weights, pair = np.zeros(FEATURES), np.zeros((2, 2))
    child = forest.parent >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[forest.parent[child]], y[child]), 1)
    speed_w, speed_p = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        share, joint = forest.marginals(weights, pair)
        grad_w = forest.x.T @ (y - share) / max(len(y), 1) - decay * weights
        grad_p = (seen - joint.sum(axis=0)) / max(len(y), 1) - decay * pair
        speed_w += grad_w**2
        speed_p += grad_p**2
        weights += rate * grad_w / np.sqrt(speed_w)
        pair += rate * grad_p / np.sqrt(speed_p)
    return ContentModel(weights, pair)


def with_furniture(page: Page, labels: list[int], seed: int) -> tuple[Page, list[int]]:
    """A copy of the page with two runs of article blocks put into containers of their own.

    One container is marked as furniture (by tag or by name) and takes its
    blocks out of the article; the other turns them into the items of a list.
    """
    draw = np.random.default_rng(seed)
    page = replace(page, **{k: list(getattr(page, k)) for k in ("parent", "depth", "kind", "clues", "linked")})
    labels = list(labels)
    inner = [i for i, parent in enumerate(page.parent) if parent > 0 and labels[i] and labels[parent] and page.clues[i][4]]
    for furniture in (True, False):
        if not inner:
            break
        at = int(draw.integers(len(inner)))
        run = [i for i in inner[at:at + int(draw.integers(1, 4))] if page.parent[i] == page.parent[inner[at]]]
        inner = [i for i in inner if i not in run]
        parent, new = page.parent[run[0]], len(page.parent)
        by_tag = int(draw.random() < 0.5)
        page.parent.append(parent)
        page.depth.append(page.depth[parent] + 1)
        page.kind.append(0)
        page.clues.append((0, by_tag, 1 - by_tag, 0, 1, 1) if furniture else (0, 0, 0, 0, 1, 0))
        page.linked.append(0)
        labels.append(int(not furniture))
        moved = set(run)
        for i in range(run[0], new):
            if i in moved or page.parent[i] in moved:
                moved.add(i)
                page.depth[i] += 1
                labels[i] = int(labels[i] and not furniture)
        for i in run:
            page.parent[i] = new
            page.kind[i] = page.kind[i] if furniture else 2
    return page, labels


def semantic_labels(page: Page) -> list[int]:
    """Label a page that uses HTML's article or main element: what it holds, without furniture inside it.

    Blocks without text of their own take the label of most text below them.
    """
    labels = [0]
    for parent, (is_main, frame_tag, frame_name, _, in_main, _) in zip(page.parent[1:], page.clues[1:]):
        labels.append(int((is_main or (in_main and labels[parent])) and not frame_tag and not frame_name))
    size = np.zeros((len(labels), 2))
    for node, text in page.pieces:
        size[node, labels[node]] += len(text)
    own = size.sum(axis=1) > 0
    for node in range(len(labels) - 1, 0, -1):
        size[page.parent[node]] += size[node]
    return [label if has else int(content > other) for label, has, (other, content) in zip(labels, own, size)]


def labelled_pages(pages: DataFrame, sample: int = 400) -> list[str]:
    """At most ``sample`` pages that mark their article, chosen by hash of the address."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("url", "html").alias("h"))
    chosen = [r.h for r in marked.select("h").distinct().orderBy("h").limit(sample).collect()]
    return [r.html for r in marked.where(F.col("h") <= chosen[-1]).dropDuplicates(["h"]).orderBy("h").collect()] if chosen else []


def learn_content_model(pages: DataFrame) -> ContentModel:
    """A model of the table's own marked pages, for sites that GENERAL reads badly; GENERAL itself if none is marked."""
    parsed = [parse(s) for s in labelled_pages(pages)]
    return train(parsed, [semantic_labels(p) for p in parsed]) if parsed else GENERAL


def main_text(source: Column, model: ContentModel) -> Column:
    """Text of the content blocks in page order; empty for a null or empty page."""
    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts: list[str] = []
        for i in range(0, len(sources), 200):
            texts += model.texts([s or "" for s in sources.slice(i, 200).to_pylist()])
        return pa.array(texts, pa.string())

    return extract(source)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page.  One model reads all tables, so a page's text never depends on other pages."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", main_text(pages["html"], GENERAL).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
