"""Recognise licences from the sentences of their texts and notices.

Every known sentence has an identifier.  A document becomes the sequence of
identifiers of the known sentences in it, and each licence has rules: ordered
sequences of identifiers that prove it.  A reformatted licence (new line
breaks, case, punctuation, numbering) still gives the same sequence.  Notices
are sentences too, made of a lead ("licensed under the terms of") and a name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.tables import read_table

# Sentences of public licence texts and of the usual notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-may-not-use": "you may not use this file except in compliance with the License",
    "apache-obtain": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is-software": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-redistribute": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version",
    "gpl3-version": "either version 3 of the License, or (at your option) any later version",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa4-notice": "Licensed under CC BY-SA 4.0",
    "cc-by4-notice": "Licensed under CC BY 4.0",
    "cc-by4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0-notice": "This work is dedicated to the public domain under the CC0 1.0 licence",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Whole licence texts: the title or first sentence, and the sentences that may be the last.
TEXTS = {
    "GPL-1.0": ("GNU General Public License Version 1, February 1989", "gnu-terms-end", "gnu-all-there-is"),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991", "gnu-terms-end", "gnu-use-lesser", "gnu-use-library"),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007", "gnu-terms-end", "gnu-use-lesser"),
    "LGPL-2.0": ("GNU Library General Public License Version 2, June 1991", "gnu-terms-end", "gnu-all-there-is"),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999", "gnu-terms-end", "gnu-all-there-is"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007", "lgpl3-proxy"),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007", "gnu-terms-end", "agpl-more-information"),
    "GFDL-1.1": ("GNU Free Documentation License Version 1.1, March 2000", "gfdl-examples"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002", "gfdl-examples"),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008", "gfdl-examples"),
    "Artistic-1.0": ("The intent of this document is to state the conditions under which a Package may be copied", "artistic-as-is"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "mpl11-exhibit"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "mpl2-exhibit"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004", "gnu-terms-end", "apache-limitations"),
    "CC0-1.0": ("CC0 1.0 Universal", "cc0-no-duty"),
}
CLOSINGS = {
    "gnu-terms-end": "END OF TERMS AND CONDITIONS",
    "gnu-all-there-is": "That's all there is to it",
    "gnu-use-lesser": "use the GNU Lesser General Public License instead of this License",
    "gnu-use-library": "use the GNU Library General Public License instead of this License",
    "lgpl3-proxy": "that proxy's public statement of acceptance of any version is permanent authorization for you to choose that version for the Library",
    "agpl-more-information": "For more information on this, and how to apply and follow the GNU AGPL",
    "gfdl-examples": "to permit their use in free software",
    "artistic-as-is": "THIS PACKAGE IS PROVIDED \"AS IS\" AND WITHOUT ANY EXPRESS OR IMPLIED WARRANTIES",
    "mpl11-exhibit": "You should use the text of this Exhibit A rather than the text found in the Original Code Source Code for Your Modifications",
    "mpl2-exhibit": "This Source Code Form is \"Incompatible With Secondary Licenses\", as defined by the Mozilla Public License, v. 2.0",
    "apache-limitations": "See the License for the specific language governing permissions and limitations under the License",
    "cc0-no-duty": "Affirmer understands and acknowledges that Creative Commons is not a party to this document and has no duty or obligation with respect to this CC0 or use of the Work",
}

# Names that notices give to a licence, without "the" before them and "license" after them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2", "Apache Software License 2.0"),
    "MIT": ("MIT", "Expat"),
    "BSD": ("BSD",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "ISC": ("ISC",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License 2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Zlib": ("zlib",),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"CC-{code.upper()}-{version}": (f"CC {code} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name} {version} International")
       for version in ("3.0", "4.0") for code, name in (
           ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"), ("by-nd", "Attribution-NoDerivatives"),
           ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))},
}
for _short, _long, _versions in (("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
                                 ("AGPL", "Affero General Public License", ("3",))):
    _names = (_short, f"GNU {_short}", f"GNU {_long}", f"GNU {_long} ({_short})")
    NAMES[_short] = _names
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_short}-{_full}"] = tuple(f"{name}{link}{number}" for name in _names for link in (" ", " v", " v ", "v", " version ")
                                           for number in dict.fromkeys((_v, _full)))
LICENCE_OF = {" ".join(re.findall(r"\w+", name.lower())): licence for licence, names in NAMES.items() for name in names}
# What comes before the name in "This project is licensed under the MIT License" and the like.
LEADS = [f"{verb} under{terms}" for verb in ("licensed", "licenced", "released", "distributed", "available", "published", "provided")
         for terms in ("", " the terms of")] + ["under the terms of", "covered by", "covered by the terms of"]
LATER = re.compile(r"\+|(?:\W+licen[sc]e)?\W+or\W+(?:\(?at\s+your\s+option\)?\s+)?(?:any\s+)?later", re.IGNORECASE)
SPDX_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{SPDX_ID}\)*)*)", re.ASCII | re.IGNORECASE)
SPDX_PART = re.compile(rf"\b(?:WITH[ \t]+{SPDX_ID}|(?:OR|AND)(?=[ \t])|({SPDX_ID}))", re.ASCII | re.IGNORECASE)

# Licence and the identifiers that prove it, in this order.
RULES = [
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice", "apache-may-not-use", "apache-obtain")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-condition", "as-is-software")),
    ("BSD", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "as-is-software")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-redistribute", "gpl3-version")),
    ("LGPL-3.0-or-later", ("lgpl-redistribute", "gpl3-version")),
    ("LGPL-2.1-or-later", ("lgpl-redistribute", "lgpl21-version")),
    ("AGPL-3.0-or-later", ("agpl-redistribute", "gpl3-version")),
    ("GPL-2.0-or-later", ("gpl-redistribute", "gpl2-version")),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4-notice",)),
    ("CC-BY-4.0", ("cc-by4-notice",)),
    ("CC-BY-4.0", ("cc-by4-long",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense",)),
    ("GPL", ("gpl-redistribute",)),
    ("LGPL", ("lgpl-redistribute",)),
    ("AGPL", ("agpl-redistribute",)),
    *((licence, (f"text {licence}",)) for licence in TEXTS),
    *((licence + later, (f"notice {licence}{later}",)) for licence in NAMES for later in ("", "-or-later")),
]

#: Every known sentence and notice holds one of these, so other texts need no parsing.
SIGNS = ("licen", "under", "covered", "permission", "redistribut", "warranty", "unencumbered", "cc0 1.0")
WORD = re.compile(r"[^\W_]+")
BREAK = re.compile(r"[.;:,!?()\"\n|]")


def normal(text: str) -> str:
    return " ".join(WORD.findall(text.lower()))


class Recogniser:
    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, tuple[str, ...]]] = RULES):
        self.notices = {f"{lead} {article}{name}": f"notice {licence}" for name, licence in LICENCE_OF.items()
                        for lead in LEADS for article in ("", "the ", "a ", "an ")}
        self.known = self.notices | {normal(first): f"text {licence}" for licence, (first, *_) in TEXTS.items()}
        self.known |= {normal(s): name for name, s in (CLOSINGS | sentences).items()}
        self.order = sorted(self.known)
        self.firsts = {s.split(" ", 1)[0] for s in self.known}
        self.leads = {s.split(" ", 1)[0] for s in LEADS}
        self.rules = sorted(rules, key=lambda r: -len(r[1]))

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Identifier, start and end of each known sentence, in order and without overlap.

        A sentence may begin after any punctuation or line break, a notice
        anywhere but after "not" or "never".
        """
        words = list(WORD.finditer(text))
        found, i = [], 0
        while i < len(words):
            best, first = None, words[i][0].lower()
            if first in self.firsts:
                begins = (i == 0 or BREAK.search(text, words[i - 1].end(), words[i].start()) is not None
                          or not text[words[i - 1].end():words[i].start()].isspace())
                notice = first in self.leads and (i == 0 or words[i - 1][0].lower() not in ("not", "never"))
                so_far, j = "", i
                while (begins or notice) and j < len(words):
                    so_far += (" " if so_far else "") + words[j][0].lower()
                    at = bisect_left(self.order, so_far)
                    if at == len(self.order) or not self.order[at].startswith(so_far):
                        break
                    j += 1
                    name, end = self.known.get(so_far), words[j - 1].end()
                    if name and name.startswith("notice "):
                        # "GPL 2" is not the name in "GPL 2.1".
                        if notice and not re.match(r"_|\.\d", text[end:end + 2]):
                            best = name, words[i].start(), end, j
                    elif name and begins:
                        best = name, words[i].start(), end, j
            if best:
                name, start, end, i = best
                if name.startswith("notice ") and "GPL-" in name and (later := LATER.match(text, end)):
                    name, end = f"{name}-or-later", later.end()
                found.append((name, start, end))
            else:
                i += 1
        return found

    def texts(self, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
        """Licence, first and last sentence (as places in ``found``) of each whole licence text.

        A text reaches to the last of its closing sentences before the next
        text.  What it says in between, such as how to apply it, is its own.
        """
        opens = [k for k, f in enumerate(found) if f[0].startswith("text ")]
        for first, after in zip(opens, [*opens[1:], len(found)]):
            licence = found[first][0].removeprefix("text ")
            last = next((k for k in range(after - 1, first, -1) if found[k][0] in TEXTS[licence][1:]), None)
            if last is not None:
                yield licence, first, last

    def licences(self, text: str) -> list[tuple[str, list[str], int, int]]:
        """Licence, its sentences, start and end of each whole text and each rule met.

        Longer rules take their sentences first; each sentence proves one licence.
        """
        found = self.sentences(text)
        result, places, inside = [], defaultdict(list), 0
        for licence, first, last in self.texts(found):
            result.append((licence, [found[first][0], found[last][0]], found[first][1], found[last][2]))
            for k in range(inside, first):
                places[found[k][0]].append(k)
            inside = last + 1
        for k in range(inside, len(found)):
            places[found[k][0]].append(k)
        whole = [r[2:] for r in result]
        for licence, rule in self.rules:
            taken = set()
            for picked in _in_order([places.get(name, []) for name in rule]):
                result.append((licence, list(rule), found[picked[0]][1], found[picked[-1]][2]))
                taken.update(picked)
            for name in rule if taken else ():
                places[name] = [k for k in places[name] if k not in taken]
        for line in SPDX.finditer(text):
            at = bisect_left(whole, (line.end(),)) - 1
            if at < 0 or whole[at][1] <= line.start():
                result += [(m[1], ["spdx"], *m.span(1)) for m in SPDX_PART.finditer(text, *line.span(1)) if m[1]]
        return sorted(result, key=lambda r: r[2])


def _in_order(places: list[list[int]]) -> Iterator[list[int]]:
    """Rising picks, one of each list, each pick used once; every list is read once."""
    at = [0] * len(places)
    while True:
        picked = []
        for n, own in enumerate(places):
            while at[n] < len(own) and picked and own[at[n]] < picked[-1]:
                at[n] += 1
            if at[n] == len(own):
                return
            picked.append(own[at[n]])
            at[n] += 1
        yield picked


@cache
def recogniser() -> Recogniser:
    """One recogniser for all batches of a worker."""
    return Recogniser()


FOUND = pa.list_(pa.struct([("licence", pa.string()), ("sentences", pa.list_(pa.string())), ("start", pa.int64()), ("end", pa.int64())]))


def licences_in(text: Column) -> Column:
    """Array of the licences found in each text; empty for a null text."""
    @F.arrow_udf("array<struct<licence: string, sentences: array<string>, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            low = text.lower()
            found = recogniser().licences(text) if any(s in low for s in SIGNS) else []
            out.append([dict(zip(("licence", "sentences", "start", "end"), f)) for f in found])
        return pa.array(out, FOUND)

    return scan(text)


def licence_scan(docs: DataFrame) -> DataFrame:
    """doc_id, licence, sentences, start and end (in characters) for each licence in each row of ``docs``.

    Documents without a known licence, with a null or an empty text give no row.
    """
    return (docs.select("doc_id", F.explode(licences_in(docs["text"])).alias("f")).select("doc_id", "f.*"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return licence_scan(read_table(spark, tables_dir, "documents"))
