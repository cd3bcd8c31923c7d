"""Find credentials in texts, by fixed patterns and by the likelihood of their format.

Fixed patterns find assignments to names like ``token``, cloud access keys and
long hexadecimal strings.  Formats that no pattern names are found by grammar:
one probabilistic automaton is learnt from labelled credentials of each kind
and one from ordinary names, paths and numbers, and every other long run of
credential characters is scored by all of them.  Both sets of examples ship
with the module, so what is found in a text never depends on other texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.automata import Automaton
from agora.llm.word_arrays import Texts, chunks
from agora.tables import read_table

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
MIN_HEX, MIN_ACCESS, MIN_ASSIGN, MIN_CANDIDATE = 16, 18, 12, 16
# A credential often follows a name or a path: after "=", or between slashes.
JOINT = re.compile(r"[=/]+")
PLAIN = "plain"
SAMPLE = 400

ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Published shapes of service credentials: prefix, letters after it, and their number.
PUBLISHED = {
    "source-host": ("ghp_", ALPHANUMERIC, 36),
    "maps": ("AIza", ALPHANUMERIC + "-_", 35),
    "payments": ("sk_live_", ALPHANUMERIC, 24),
    "chat": ("xoxb-", "0123456789-" + ALPHANUMERIC, 50),
}

# Everyday words that names, paths and addresses are made of.
ORDINARY = (
    "about account action address after answer archive article author available backup before between blog book build business "
    "category center change chapter city class client code collection comment community company config content control country "
    "current daily data default design detail development document download edition education email energy error event example "
    "family feature file final first folder function future gallery game general get global group guide health history home house "
    "image index info international item january journal language last library life light line linux list local magazine main "
    "manager market media member message mobile model module music name national network news number object office online open "
    "order page paper people photo place plan point policy post power press price print process product profile project public "
    "question read region release report request research result review right road school science search section series server "
    "service session shop simple site small social source south sport state station story street student style summer support "
    "system table team test theme time title topic travel type update user value version video view water week west windows winter "
    "woman word work world year young").split()


def _runs(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of at least ``least`` of these bytes within one row."""
    inside = letters[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    if len(at) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    long = inside[at[:-1]] & (np.diff(at) >= least)
    return at[:-1][long], at[1:][long]


def _apart(candidates: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The candidates that overlap no taken span.  Candidates are in order and apart from each other."""
    free, order, i, reach = [], sorted(taken), 0, 0
    for c in candidates:
        while i < len(order) and order[i][0] < c[1]:
            reach = max(reach, order[i][1])
            i += 1
        if reach <= c[0]:
            free.append(c)
    return free


def _spans(t: Texts) -> Iterator[tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str]]]]:
    """Row, fixed-pattern spans and other candidates (start, end in characters, value or kind) of rows that have any."""
    letters = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80, dtype=np.int64)])
    base: dict[int, list[tuple[int, int, str]]] = {}
    others: dict[int, list[tuple[int, int, str]]] = {}
    for table, least, out in ((HEX, MIN_HEX, base), (LETTERS, MIN_CANDIDATE, others)):
        starts, ends = _runs(t.data, t.offsets, table, least)
        rows = t.row_of(starts)
        zero = letters[t.offsets[rows]]
        for r, a, b, x, y in zip(rows.tolist(), (letters[starts] - zero).tolist(), (letters[ends] - zero).tolist(), starts, ends):
            out.setdefault(r, []).append((a, b, "hex" if out is base else t.data[x:y].tobytes().decode()))
    raw = t.data.tobytes()
    for row, (a, b) in enumerate(zip(t.offsets[:-1].tolist(), t.offsets[1:].tolist())):
        own = raw[a:b]
        low = own.lower()
        if b"AKIA" in own or any(name.encode() in low for name in NAMES):
            text = own.decode()
            found = base.setdefault(row, [])
            found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
            found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    for row in sorted(base.keys() | others.keys()):
        fixed = base.get(row, [])
        yield row, fixed, _apart(others.get(row, []), fixed)


def published_examples(sample: int = SAMPLE) -> list[tuple[str, str]]:
    """Labelled credentials drawn at random in the PUBLISHED shapes; none of them is real."""
    draw = random.Random(0)
    return [(kind, prefix + "".join(draw.choices(letters, k=n)))
            for kind, (prefix, letters, n) in PUBLISHED.items() for _ in range(sample)]


def ordinary_examples(sample: int = SAMPLE) -> list[tuple[str, str]]:
    """Names, paths, dates and numbers as ordinary texts hold them, made of ORDINARY words."""
    draw = random.Random(1)

    def number() -> str:
        return draw.choice([str(draw.randrange(10)), str(draw.randrange(1990, 2040)), str(draw.randrange(10**6)),
                            f"20{draw.randrange(40):02}-{draw.randrange(1, 13):02}-{draw.randrange(1, 29):02}"])

    def name() -> str:
        joint = draw.choice(["-", "-", "_", "/", ""])
        words = [w.capitalize() if joint == "" else w for w in draw.choices(ORDINARY, k=draw.randrange(2, 6))]
        if draw.random() < 0.7:
            words.insert(draw.randrange(len(words) + 1), number())
        return joint.join(words)

    return [(PLAIN, name() if i % 8 else "".join(draw.choices("0123456789-", k=draw.randrange(16, 40)))) for i in range(4 * sample)]


def learn_formats(examples: list[tuple[str, str]]) -> dict[str, Automaton]:
    """One automaton for each kind in ``examples`` of (kind, value)."""
    return {k: Automaton([v for kind, v in examples if kind == k]) for k in dict.fromkeys(k for k, _ in examples)}


def parts(value: str) -> Iterator[tuple[int, int]]:
    """Start and end of the value itself, of each piece between its joints, and of all that follows an equals sign."""
    yield 0, len(value)
    start = 0
    for m in JOINT.finditer(value):
        if start or m.start():
            yield start, m.start()
        start = m.end()
        if "=" in m[0]:
            yield start, len(value)
    if start:
        yield start, len(value)


def secrets_in(text: Column, formats: dict[str, Automaton], margin: float = 0.4) -> Column:
    """Array of the spans (kind, start, end in characters) found in each text.

    A candidate outside the fixed patterns, or a part of it after a joint,
    counts as kind ``format`` if it holds a digit and its likelihood for each
    character under some credential automaton beats ordinary words by
    ``margin`` (natural logarithm).  Of parts that overlap the likeliest counts.
    """
    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        order = {k: i for i, k in enumerate((*KINDS, "format"))}
        verdicts: dict[str, list[tuple[int, int]]] = {}

        def lead(value: str) -> float:
            return max(f.score(value) for k, f in formats.items() if k != PLAIN) - formats[PLAIN].score(value)

        def secrets(value: str) -> list[tuple[int, int]]:
            if PLAIN not in formats or len(formats) < 2 or not any(c.isdigit() for c in value):
                return []
            if value not in verdicts:
                able = {(a, b) for a, b in parts(value) if b - a >= MIN_CANDIDATE and any(c.isdigit() for c in value[a:b])}
                chosen: list[tuple[int, int]] = []
                for gain, a, b in sorted(((-lead(value[a:b]), a, b) for a, b in able)):
                    if gain < -margin and not any(a < end and start < b for start, end in chosen):
                        chosen.append((a, b))
                verdicts[value] = chosen
            return verdicts[value]

        for offset, t in chunks(texts):
            for row, fixed, free in _spans(t):
                spans = fixed + [(a + x, a + y, "format") for a, _, value in free for x, y in secrets(value)]
                out[offset + row] = [{"kind": k, "start": a, "end": b} for a, b, k in sorted(spans, key=lambda s: (s[0], order[s[2]]))]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan(text)


def find_secrets(docs: DataFrame, examples: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id and secrets (array of kind, start, end) for every row of ``docs``; a null text has none.

    Without labelled ``examples`` (kind and value, ordinary ones as kind
    ``plain``) the formats are learnt from published shapes.
    """
    formats = learn_formats(published_examples() + ordinary_examples() if examples is None else examples)
    return docs.select("doc_id", secrets_in(docs["text"], formats).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"))
