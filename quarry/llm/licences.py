"""Licence notices in texts, found by comparing word bigrams with licence templates.

Words are compared in lower case without punctuation.  A passage matches a
template by the Dice coefficient of their bigrams, and two bigram lists can
only be similar enough if their sizes are close: for each template, only
passages within these bounds around its own bigrams are compared.  Close
licences differ in a few words only, so a passage must also hold the same
telling words as the template, such as "Lesser" or the version.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm import words

WARRANTY = (
    "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
    "the warranties of merchantability, fitness for a particular purpose and noninfringement."
)
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
BSD_WARRANTY = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of "
    "use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict "
    "liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised "
    "of the possibility of such damage."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = (
    ". The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, "
    "or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of "
    "contract, negligence or other tortious action, arising out of or in connection with the use or performance of this software."
)
GNU = (("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
CREATIVE_COMMONS = (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC-ND", "-NonCommercial-NoDerivatives"))
#: Notices by which texts state their licence, by SPDX identifier.  List numbers are left out: a number is a version.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software. " + WARRANTY,
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("LicenseRef-BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + BSD_CLAUSES + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_OPENING + BSD_CLAUSES + BSD_NAMES + BSD_WARRANTY),
    ("BSD-4-Clause", BSD_OPENING + BSD_CLAUSES + BSD_ADVERTISING + BSD_NAMES + BSD_WARRANTY),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies" + ISC_WARRANTY),
    ("0BSD", ISC_GRANT + ISC_WARRANTY),
    (
        "MIT-0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so. " + WARRANTY,
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version in GNU),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for name, kind, version in GNU
    ),
    *((f"CC-BY{short}-{v}", f"Licensed under CC BY{short} {v}.") for short, _ in CREATIVE_COMMONS for v in ("4.0", "3.0", "2.5", "2.0")),
    *(
        (f"CC-BY{short}-{v}", f"This work is licensed under a Creative Commons Attribution{long} {v} {where}License.")
        for short, long in CREATIVE_COMMONS
        for v, where in (("4.0", "International "), ("3.0", "Unported "), ("2.5", "Generic "), ("2.0", "Generic "))
    ),
)
#: Words that tell close notices apart.
TELLING = (
    r"\b(?:no ?deriv|(?:lesser|library general|affero|non ?commercial|nc|share ?alike|sa|nd|shall be included|appear in all|endorse or promote|advertising materials)\b)"
)
VERSION = r"|\b[1-9]\b"
#: Full texts in the folder licence_texts, with what tells close ones apart.
FULL_TEXTS = (
    *((name, name, "remote network interaction", "") for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0")),
    # But for the clause on use over a network, this text is that of the GPL.
    ("AGPL-3.0", "GPL-3.0", "remote network interaction", "remote network interaction"),
    *((name, name, "$^", "") for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0", "OFL-1.1")),
    # These share most clauses; each names only its own conditions.
    *((f"CC-BY{short}-4.0", "CC-BY-SA-4.0", "noncommercial|sharealike|noderivatives", long[1:].replace("-", " ")) for short, long in CREATIVE_COMMONS),
)
FOUND = "n_licences long, licence string, score double, passages array<struct<licence:string,start:long,size:long,score:double>>"


def bigrams(text: str) -> np.ndarray:
    cut = words.split(pa.array([text]), words.ALPHANUMERIC_WORDS)
    return words.windows(cut, 2)[0]


def telling_words(pattern: str, text: str) -> frozenset[str]:
    plain = re.sub(r"[\x00-/:-`{-\x7f]+", " ", text.lower())
    return frozenset(x.replace(" ", "") for x in re.findall(pattern, plain))


@dataclass(frozen=True)
class Template:
    """A licence's bigrams, and the words that a passage must share with it out of those that `pattern` finds."""

    licence: str
    bigrams: np.ndarray
    pattern: str
    telling: frozenset[str]

    @staticmethod
    def of_notice(licence: str, text: str) -> Template:
        pattern = TELLING + VERSION if telling_words(VERSION[1:], text) else TELLING
        return Template(licence, bigrams(text), pattern, telling_words(pattern, text))


@lru_cache(maxsize=1)
def full_texts() -> tuple[Template, ...]:
    folder = resources.files("quarry.llm") / "licence_texts"
    cut = {file: bigrams((folder / f"{file}.txt").read_text("utf-8")) for _, file, _, _ in FULL_TEXTS}
    return tuple(Template(name, cut[file], pattern, telling_words(pattern, telling)) for name, file, pattern, telling in FULL_TEXTS)


def used_up(kinds: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each bigram of a text, the one from which on it is one more than the template holds; -1 if there is none."""
    order = np.argsort(kinds, kind="stable")
    ordered = kinds[order]
    before = np.arange(len(kinds)) - most[ordered]
    more = (before >= 0) & (ordered[np.maximum(before, 0)] == ordered)
    found = np.full(len(kinds), -1)
    found[order[more]] = order[before[more]]
    return found


def best_passages(places: np.ndarray, kinds: np.ndarray, most: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """Passages like a template, as (first bigram, bigrams, Dice coefficient).

    `places` are where the template's bigrams stand in a text, `kinds` which
    ones they are, and `most` is how often the template holds each kind; more
    of a kind are not shared.  Passages begin and end with one of them; of
    overlapping ones the most similar is kept.
    """
    size, full = int(most.sum()), used_up(kinds, most)
    longest = int(size * (2 - least) / least)
    shortest = int(np.ceil(size * least / (2 - least)))
    ends = np.searchsorted(places, places + longest)
    found = []
    for i in np.flatnonzero(ends - np.arange(len(places)) >= shortest).tolist():
        spans = places[i : ends[i]] - places[i] + 1
        dice = 2 * np.cumsum(full[i : ends[i]] < i) / (spans + size)
        at = int(dice.argmax())
        if spans[at] >= shortest and dice[at] >= least:
            found.append((float(dice[at]), int(places[i]), int(spans[at])))
    taken_to = -1
    for score, start, length in keep_best(found):
        if start > taken_to:
            yield start, length, score
            taken_to = start + length - 1


def keep_best(found: list[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Of passages in order of start, drop those that overlap a better one just before or after them."""
    kept: list[tuple[float, int, int]] = []
    for one in found:
        if kept and one[1] < kept[-1][1] + kept[-1][2]:
            if one[0] > kept[-1][0]:
                kept[-1] = one
        else:
            kept.append(one)
    return kept


def scan_licences(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """`doc_id, n_licences, licence, score, passages` of every document, whole texts read.

    `passages` are the notices found, in words of the text, each with the
    template most like it; `licence` and `score` are those of the best one,
    the first if several are equal, and null where there is none.  A null text
    has none.  Full texts of licences are found besides the templates; a
    notice within one at least twice as long belongs to it.  Other columns are
    ignored.
    """
    known = [*(Template.of_notice(name, text) for name, text in templates), *full_texts()]
    every = np.unique(np.concatenate([x.bigrams for x in known]))
    held_by = np.array([np.bincount(np.searchsorted(every, x.bigrams), minlength=len(every)) for x in known])
    member = held_by > 0
    fewest = np.array([len(x.bigrams) * least / (2 - least) for x in known])

    def passages(which: np.ndarray, starts: np.ndarray, text: Callable[[int, int], str]) -> list[tuple[str, int, int, float]]:
        """Notices in one text, given its bigrams as places in `every`, where they stand, and its words from and to a bigram."""
        found = []
        held = member[:, which]
        for k in np.flatnonzero(held.sum(axis=1) >= fewest).tolist():
            for start, size, score in best_passages(starts[held[k]], which[held[k]], held_by[k], least):
                if telling_words(known[k].pattern, text(start, size)) == known[k].telling:
                    found.append((score, start, size, known[k].licence))
        found = [x for x in found if not any(y[1] <= x[1] and x[1] + x[2] <= y[1] + y[2] and y[2] >= 2 * x[2] for y in found)]
        found.sort(key=lambda x: (-x[0], -x[2], x[1]))
        apart: list[tuple[str, int, int, float]] = []
        for score, start, size, name in found:
            if all(start + size < s or s + n < start for _, s, n, _ in apart):
                apart.append((name, start, size + 1, score))
        return sorted(apart, key=lambda x: x[1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.slices(batch, "text"):
                cut = words.split(some["text"], words.ALPHANUMERIC_WORDS)
                hashes, starts = words.windows(cut, 2)
                at = np.minimum(np.searchsorted(every, hashes), len(every) - 1)
                near = every[at] == hashes
                which, starts = at[near], starts[near]
                edges = np.searchsorted(starts, cut.first)
                rows = []
                for a, b, first in zip(edges[:-1].tolist(), edges[1:].tolist(), cut.first.tolist(), strict=False):
                    text = lambda start, size, first=first: cut.data[cut.starts[first + start] : cut.ends[first + start + size]].tobytes().decode("utf-8", "replace")
                    found = passages(which[a:b], starts[a:b] - first, text) if b > a else []
                    top = max(found, key=lambda x: x[3], default=(None, 0, 0, None))
                    each = [dict(zip(("licence", "start", "size", "score"), x, strict=True)) for x in found]
                    rows.append((len(found), top[0], top[3], each))
                passage = pa.struct([("licence", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("score", pa.float64())])
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.list_(passage)]
                columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *columns], ["doc_id", "n_licences", "licence", "score", "passages"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, {FOUND}")
