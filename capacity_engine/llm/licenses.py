"""Licence notices in documents.

Lines, paragraphs and whole texts are compared with licence templates by the Dice
coefficient of their word bigrams. The coefficient can only reach the threshold if the
two have about the same number of bigrams, which leaves few templates to compare.
Elsewhere, windows of each template's size find notices within lines and across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, rows_of, runs, slices, utf8

DICE = 0.85
WHOLE = 12  # bigrams up to which a template has to match whole, as one word tells such notices apart
SLICE_BYTES = 4 << 20

# Whole licences, one a file, named by licence.
TEXTS = Path(__file__).parent / "license_texts"

# How short notices start, and what they call the licences.
OPENINGS = ["under", "under the terms of", "released under", "licensed under"]
TITLES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("Unlicense", "the Unlicense"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
]

# What source files say at their top.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f"{short}-{version if '.' in version else version + '.0'}", f"""you can redistribute it and/or modify it under the terms of the
GNU {kind}General Public License as published by the Free Software Foundation; either version {version} of the License, or (at
your option) any later version.""") for short, kind, version in (
        ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))),
]

# Letters and digits of normalised text; bytes of letters beyond ASCII count.
WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
WORD[[b for b in range(128) if not chr(b).isalnum()]] = False
FOUND = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))


def known_licenses(folder: Path = TEXTS) -> list[tuple[str, str]]:
    """Name and text of each template: the licences in the folder's text files, and notices that refer to licences."""
    whole = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(folder.glob("*.txt"))]
    return whole + HEADERS + [(name, f"{opening} {title}") for name, title in TITLES for opening in OPENINGS]


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each two neighbouring words of the lower-case texts, the words' places, the bytes and the rows' bounds."""
    data, bounds = utf8(pc.utf8_lower(pc.fill_null(texts, "")))
    start, end = runs(WORD[data], bounds)
    return SpanHash(SpanHash(data).of(start, end)).every(2), start, end, data, bounds


def units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start and end of each line, paragraph and text."""
    line = np.stack(runs(data != 0x0A, bounds), 1)
    gap = (data == 0x0A) & np.append(data[1:] == 0x0A, False)
    gap |= np.concatenate([[False], gap[:-1]])
    paragraph = np.stack(runs(~gap, bounds), 1)
    return np.unique(np.concatenate([line, paragraph, np.stack([bounds[:-1], bounds[1:]], 1)]), axis=0)


class Templates:
    """Bigrams of all templates, and how often each template has each of them."""

    def __init__(self, texts: list[str], dice: float):
        each = [bigrams(pa.array([text]))[0] for text in texts]
        self.known = np.unique(np.concatenate([*each, np.zeros(1, np.uint64)]))
        self.counts = np.stack([np.bincount(np.searchsorted(self.known, codes), minlength=len(self.known)) for codes in each]).astype(np.int32)
        self.least = [1.0 if len(codes) <= WHOLE else dice for codes in each]

    def find(self, codes: np.ndarray, row: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Notices among the bigrams of some texts, none of which share a word.

        ``row`` has each word's text; ``first`` and ``count`` are the bigrams of lines,
        paragraphs and texts. Returns rows of gain, coefficient, template, first bigram
        and number of bigrams. The gain is the number of shared bigrams, less half of those
        that only one side has. Of places that overlap, the one with the highest gain stays.
        """
        place = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        near = np.flatnonzero(self.known[place] == codes)
        place, found = place[near], [np.zeros((0, 5))]
        openings = np.flatnonzero(np.diff(row, prepend=-1))
        for t, (counts, least) in enumerate(zip(self.counts, self.least)):
            size, own = int(counts.sum()), counts[place] > 0
            at, kind = near[own], place[own]
            if not size or len(at) < size * least / (2 - least):
                continue
            # 2 * shared / (a + b) can't reach the threshold unless the smaller size could.
            fits = np.flatnonzero(2 * np.minimum(size, count) >= least * (size + count))
            a, b = np.searchsorted(at, first[fits]), np.searchsorted(at, first[fits] + count[fits])
            some = 2 * (b - a) >= least * (size + count[fits])
            for unit, a, b in zip(fits[some].tolist(), a[some].tolist(), b[some].tolist()):
                here, times = np.unique(kind[a:b], return_counts=True)
                shared = np.minimum(times, counts[here]).sum()
                total = size + count[unit]
                found.append(np.array([[2 * shared - total / 2, 2 * shared / total, t, first[unit], count[unit]]]))
            k, shared = windows(at, kind, counts, size, least * size, openings)
            whole = k + size < len(row)
            k, shared = k[whole], shared[whole]
            whole = row[k] == row[k + size]
            found.append(np.stack([2 * shared - size, shared / size, np.full(len(k), t), k, np.full(len(k), size)], 1)[whole])
        found = np.concatenate(found)
        found = found[found[:, 1] >= np.array(self.least)[found[:, 2].astype(int)]]
        used, kept = np.zeros(len(row), bool), []
        for n in np.lexsort((found[:, 4], found[:, 3], found[:, 2], -found[:, 1], -found[:, 0])).tolist():
            k, size = int(found[n, 3]), int(found[n, 4])
            if not used[k:k + size + 1].any():
                used[k:k + size + 1] = True
                kept.append(n)
        return found[sorted(kept, key=lambda n: found[n, 3])]


def windows(at: np.ndarray, kind: np.ndarray, counts: np.ndarray, size: int, least: float,
            openings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bigram of each window of ``size`` that shares ``least`` bigrams or more with a template, and how many.

    ``at`` and ``kind`` are the places of the template's bigrams, in order, and which they
    are. One that the template has n times counts at most n times: each occurrence counts
    in the windows that hold it but not the n-th before it.
    """
    order = np.argsort(kind, kind="stable")
    back = np.arange(len(at)) - counts[kind[order]]
    earlier = np.where((back >= 0) & (kind[order][back] == kind[order]), at[order][back], -1)
    enter = np.sort(np.maximum(np.maximum(earlier, at[order] - size), -1) + 1)
    # The number only changes where an occurrence enters or leaves.
    steps = np.unique(np.concatenate([enter, at + 1, openings]))
    shared = np.searchsorted(enter, steps, "right") - np.searchsorted(at, steps)
    length = np.diff(steps, append=steps[-1:] + 1)
    many = shared >= least
    steps, shared, length = steps[many], shared[many], length[many]
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(steps - ends + length, length), np.repeat(shared, length)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, dice: float = DICE) -> DataFrame:
    """The licence notices in each text, in their order.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are compared in lower
    case and without signs. ``templates`` are names and texts, by default those of
    ``known_licenses``. A notice is a line, a paragraph, a whole text, or as many words as a
    template has, wherever they stand, whose Dice coefficient with a template is ``dice`` or
    more; short templates must match whole. No word belongs to two notices: the one with
    more shared bigrams, less half of the others, is listed, of equal ones that with the higher
    coefficient, then the earlier template. A text that is null or has no notice gets an empty
    list. Rows are scanned one by one, whatever their ids. Returns ``doc_id`` and ``licenses``:
    name, coefficient, and start and end in the bytes of the lower-case text.
    """
    templates = known_licenses() if templates is None else templates
    names = np.array([name for name, _ in templates])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates([text for _, text in templates], dice)
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, start, end, data, bounds = bigrams(batch["text"])
            spans = units(data, bounds)
            first = np.searchsorted(start, spans[:, 0])
            count = np.maximum(np.searchsorted(end, spans[:, 1], "right") - first - 1, 0)
            owner = rows_of(start, bounds)
            notices = known.find(codes, owner, first, count)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for _, value, t, k, size in notices.tolist():
                row, k = int(owner[int(k)]), int(k)
                found[row].append({"license": names[int(t)], "dice": value, "start": int(start[k] - bounds[row]),
                                   "end": int(end[k + int(size)] - bounds[row])})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, FOUND)], ["doc_id", "licenses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, licenses array<struct<license: string, dice: double, start: long, end: long>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence notices in it."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"),
                        F.array_max("licenses.dice").alias("best_dice"))
