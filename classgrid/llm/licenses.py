"""Find license notices and license texts inside documents by patience alignment.

A license is looked for where enough of its words stand close together. There
the text is aligned with the template: words that occur exactly once in both
are matched, their longest increasing run is kept as anchors, and the gaps
between anchors are aligned in the same way. The share of the template's words
that find a partner is its coverage, so changed names, dates and line breaks
do little harm, except in the words that name the license or its version: those
must all be there. Licenses whose wordings are nearly the same, such as versions
of one license, are variants: where several fit, the closest is reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from classgrid.llm.words import LOWER_UNSIGNED, slices, split_words
from classgrid.sources.tables import table

LEAST_COVERAGE = 0.75
NOTICE_WORDS = 20  # shorter templates are notices, which say little but the license's name
# What notices of any license may say; all their other words name the license.
COMMON_WORDS = "a all generic international is license licensed released the this under unported version work"
REACH = 2  # a license may be spread over this many times its own length
SCAN_SCHEMA = "doc_id long, license string, first_word long, last_word long, coverage double"

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as published "
    "by the Free Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Notices as authors write them, and the texts that their licenses ask to be included.
LICENSES = {
    "All rights reserved notice": "All rights reserved.",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1 notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0 notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0 notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD notice": "Released under the BSD License.",
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, Version 2.0.",
    "CC0-1.0 notice": "Released under CC0 1.0.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "GPL-2.0": _GNU.format("program", "General Public", "2"),
    "GPL-3.0": _GNU.format("program", "General Public", "3"),
    "LGPL-2.0": _GNU.format("library", "Library General Public", "2"),
    "LGPL-2.1": _GNU.format("library", "Lesser General Public", "2.1"),
    "LGPL-3.0": _GNU.format("library", "Lesser General Public", "3"),
    "AGPL-3.0": _GNU.format("program", "Affero General Public", "3"),
    "BSD-2-Clause": _BSD_START,
    "BSD-3-Clause": _BSD_START + _BSD_NAMES,
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    **{f"CC-{x}-{v} notice": f"Licensed under CC {x} {v}." for x in _CC_TERMS for v in _CC_VERSIONS},
    **{f"CC-{x}-{v}": f"Licensed under a Creative Commons {terms} {v} {area} License." for x, terms in _CC_TERMS.items() for v, area in _CC_VERSIONS.items()},
}


def _increasing(values: Sequence[int]) -> list[int]:
    """Places of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    heads: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before[i] = heads[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        heads[pile : pile + 1] = [i]
    run, i = [], heads[-1] if heads else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def patience_align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Matched places (in ``text``, in ``template``), rising in both."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {template[j]: j for j in range(b, b_end) if theirs[template[j]] == 1}
        common = [(i, place[text[i]]) for i in range(a, a_end) if ours[text[i]] == 1 and text[i] in place]
        if not common:
            continue
        anchors = [common[i] for i in _increasing([j for _, j in common])]
        matched += anchors
        # Each gap ends at an anchor, or at the end of the stretch.
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            gaps.append((i + 1, i_end, j + 1, j_end))
    return sorted(matched)


def _most_matches(at: np.ndarray, words: np.ndarray, template: np.ndarray, reach: int) -> np.ndarray:
    """For the stretch of ``reach`` words from each place in ``at``, a bound on how many words can align.

    ``words`` are the template's words found at the rising places ``at``. Each
    counts at most as often as the template has it, so a stretch that repeats
    a few common words is told from a license without aligning it.
    """
    known, counts = np.unique(template, return_counts=True)
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    earlier = np.arange(len(at)) - counts[np.searchsorted(known, ranked)]
    used_up = (earlier >= 0) & (ranked[np.maximum(earlier, 0)] == ranked)
    # A word counts for the stretches that begin after its surplus predecessor, within reach, up to itself.
    first = np.searchsorted(at, at - reach, "right")
    first[order[used_up]] = np.maximum(first[order[used_up]], order[earlier[used_up]] + 1)
    change = np.bincount(first, minlength=len(at) + 1)
    change[1:] -= 1
    return np.cumsum(change)[:-1]


def _variants(templates: dict[str, list[int]]) -> list[list[str]]:
    """Names of templates in groups of similar length and wording."""
    groups: list[list[str]] = []
    for name, one in templates.items():
        near, apart = [name], []
        for group in groups:
            sizes = [(other, *sorted((len(one), len(other)))) for other in (templates[x] for x in group)]
            alike = any(high <= 2 * low and len(patience_align(one, other)) >= LEAST_COVERAGE * low for other, low, high in sizes)
            if alike:
                near = group + near
            else:
                apart.append(group)
        groups = [*apart, near]
    return groups


def _naming(templates: dict[str, list[int]], groups: list[list[str]], common: set[int]) -> dict[str, list[set[int]]]:
    """Sets of words that tell each template from others: a notice's name, and what each variant of a longer text lacks."""
    naming = {}
    for group in groups:
        for name in group:
            own = set(templates[name])
            naming[name] = [own - common] if len(templates[name]) < NOTICE_WORDS else [own - set(templates[x]) for x in group if x != name]
    return naming


def scan_licenses(docs: DataFrame, licenses: dict[str, str] = LICENSES) -> DataFrame:
    """``doc_id, license, first_word, last_word, coverage`` for every license found in ``docs`` (``doc_id, text``).

    Words are runs of letters and digits, A-Z as a-z, counted from 0. A license
    is reported once per place where at least ``LEAST_COVERAGE`` of its words
    align, and of variants only the one with the most aligned words; a notice
    inside a longer license text is reported as well. Texts
    that are null or have no words give no rows; null and repeated ids are
    reported as they are. Other columns are ignored.
    """
    known = split_words(pa.array(list(licenses.values())), LOWER_UNSIGNED)
    templates = {name: known.hashes[a:b] for name, a, b in zip(licenses, known.first[:-1], known.first[1:], strict=True) if a < b}
    groups = _variants({name: x.tolist() for name, x in templates.items()})
    least = {name: int(np.ceil(LEAST_COVERAGE * len(x))) for name, x in templates.items()}
    vocabulary = np.unique(known.hashes)
    common = set(split_words(pa.array([COMMON_WORDS]), LOWER_UNSIGNED).hashes.tolist())
    naming = _naming({name: x.tolist() for name, x in templates.items()}, groups, common)

    def found(hashes: np.ndarray, near: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        present = np.unique(hashes[near])
        for group in groups:
            starts = []
            for name in group:
                template = templates[name]
                if np.isin(template, present).sum() >= least[name]:
                    at = near[np.isin(hashes[near], template)]
                    enough = _most_matches(at, hashes[at], template, REACH * len(template)) >= least[name]
                    starts += [(start, name) for start in at[enough].tolist()]
            past = 0
            for start, name in sorted(starts):
                if start < past:
                    continue
                doc = int(np.searchsorted(first, start, "right")) - 1

                def align(start: int, name: str, stop: int = int(first[doc + 1])) -> tuple[int, float, str, int, int, bool]:
                    """Aligned words, coverage, name, places of the first and last aligned word, and whether the name is there."""
                    size = len(templates[name])
                    matched = patience_align(hashes[start : min(start + REACH * size, stop)].tolist(), templates[name].tolist())
                    aligned = {int(templates[name][j]) for _, j in matched}
                    named = all(len(x & aligned) >= (LEAST_COVERAGE if size >= NOTICE_WORDS else 1) * len(x) for x in naming[name])
                    return len(matched), len(matched) / size, name, *(start + matched[i][0] if matched else start for i in (0, -1)), named

                best = align(start, name)
                if best[0] >= least[name]:
                    # From the first aligned word on, every variant has its whole reach.
                    fitting = [x for x in (best, *(align(best[3], x) for x in group)) if x[0] >= least[x[2]] and x[5]]
                    if not fitting:
                        continue
                    _, coverage, name, begin, end, _ = max(fitting)
                    past = end + 1
                    yield doc, name, begin - int(first[doc]), end - int(first[doc]), coverage

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LOWER_UNSIGNED)
                slot = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                rows = list(found(words.hashes, np.flatnonzero(vocabulary[slot] == words.hashes), words.first)) if len(vocabulary) else []
                if rows:
                    docs_at, names, starts, ends, coverage = zip(*rows, strict=True)
                    ids = part.column("doc_id").take(pa.array(docs_at))
                    columns = [ids, pa.array(names), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(coverage)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "first_word", "last_word", "coverage"])

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice or text in every document, with its place and coverage."""
    return scan_licenses(table(spark, data_dir, "documents"))
