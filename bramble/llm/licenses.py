"""License scan: MinHash bands over overlapping windows, verified by exact containment.

Case and punctuation are ignored.  A window is a little longer than the notice
it looks for and the windows overlap, so one of them holds any whole notice.
From that follows the least resemblance between the window and the notice, and
from it the number of bands that finds the notice all but once in a million
times.  The shingles of a found window are then compared with the notice.

Notices of two versions share most of their words.  So a match must also hold
one of the notice's version numbers with the words around it.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import read
from bramble.llm.word_hashes import hashed_words, mix, shingles

CONTAINMENT = 0.8
MISS = 1e-6
#: Most words between the opening sentence of a BSD license and the third clause that belongs to it.
CLAUSE_REACH = 120

#: Notices by SPDX identifier, as they stand in files and on pages.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License."],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"],
    "BSD-3-Clause": [  # the third clause, after the holder's name
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
}

_FOUND = "array<struct<license:string,start:int,end:int,containment:double>>"
#: Upper case becomes lower case and ASCII punctuation becomes a space; all offsets stay.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _plain(texts: pa.Array) -> pa.Array:
    column = texts.cast(pa.large_string()).fill_null("")
    _, where, raw = column.buffers()
    data = _PLAIN[np.frombuffer(raw, np.uint8)] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(column), [None, where, pa.py_buffer(data)], offset=column.offset)


def _with_versions(words: list[str], k: int = 5) -> list[int]:
    """The ``k``-word windows that hold a whole version number, such as ``2 0``."""
    digits = [False, *(w.isdigit() for w in words), False]
    starts = [i for i in range(len(words)) if digits[i + 1] and not digits[i]]
    ends = [i + 1 for i in range(len(words)) if digits[i + 1] and not digits[i + 2]]
    return [i for i in range(len(words) - k + 1) if any(i <= a and b <= i + k for a, b in zip(starts, ends))]


class Notice:
    """A notice's shingles, those with its version, and the windows and bands that find it."""

    def __init__(self, name: str, text: str):
        plain = _plain(pa.array([text]))
        _, words, offsets = next(hashed_words(plain))
        hashes = shingles(words, offsets)[0]
        self.name, self.shingles = name, np.unique(hashes)
        self.versions = hashes[_with_versions(plain[0].as_py().split())] if len(words) >= 5 else hashes[:0]
        size = len(self.shingles)
        self.step = max(1, size // 4)
        steps = ceil(size / self.step) + (self.step > 1)
        need = ceil(CONTAINMENT * size - 1e-9)
        # A window that holds the notice whole has at least this resemblance to it.
        alike = need / (steps * self.step + size - need)
        self.steps, self.bands = steps, 1 if alike == 1 else ceil(log(MISS) / log(1 - alike))


def _band(hashes: np.ndarray, band: int) -> np.ndarray:
    return hashes * np.uint64(2 * int(mix(np.array([band + 1], np.uint64))[0] >> np.uint64(1)) + 1)


def candidate_windows(notices: list[Notice], hashes: np.ndarray) -> list[tuple[Notice, int, int]]:
    """``(notice, start, end)`` of the windows that share a band with a notice, merged where they overlap."""
    banded: dict[int, np.ndarray] = {}
    found = []
    for step in sorted({n.step for n in notices}):
        of_step = [n for n in notices if n.step == step]
        blocks = np.arange(0, len(hashes), step)
        hits: dict[int, set] = {i: set() for i in range(len(of_step))}
        for band in range(max(n.bands for n in of_step)):
            if band not in banded:
                banded[band] = _band(hashes, band)
            lowest = np.minimum.reduceat(banded[band], blocks) if step > 1 else banded[band]
            for i, notice in enumerate(of_step):
                if band < notice.bands:
                    # The window's minimum is the notice's exactly if a block has it and no block of the window is lower.
                    value = _band(notice.shingles, band).min()
                    for block in np.flatnonzero(lowest == value):
                        for first in range(max(0, block - notice.steps + 1), block + 1):
                            if lowest[first:first + notice.steps].min() == value:
                                hits[i].add(first)
        for i, notice in enumerate(of_step):
            runs: list[list[int]] = []
            for first in sorted(hits[i]):
                a, b = first * step, (first + notice.steps) * step
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = b
                else:
                    runs.append([a, b])
            found += [(notice, a, b) for a, b in runs]
    return found


def _matches(notice: Notice, hashes: np.ndarray, offset: int) -> list[dict]:
    """Places in a stretch of one text that contain enough of the notice, without overlaps."""
    at = np.flatnonzero(np.isin(hashes, notice.shingles))
    reach, out, i = len(notice.shingles) + notice.step, [], 0
    while i < len(at):
        near = at[i:np.searchsorted(at, at[i] + reach)]
        share = len(np.unique(hashes[near])) / len(notice.shingles)
        if share >= CONTAINMENT - 1e-9 and (not len(notice.versions) or np.isin(notice.versions, hashes[near]).any()):
            out.append({"license": notice.name, "start": int(offset + near[0]), "end": int(offset + near[-1] + 5), "containment": share})
            i += len(near)
        else:
            i += 1
    return out


def _with_clauses(found: list[dict]) -> list[dict]:
    """One BSD-3-Clause match where the third clause follows the opening sentence that BSD-2-Clause also has."""
    out: list[dict] = []
    for match in found:
        opening = next((m for m in reversed(out) if m["license"] == "BSD-2-Clause"), None)
        if match["license"] == "BSD-3-Clause" and opening and 0 <= match["start"] - opening["end"] <= CLAUSE_REACH:
            opening |= match | {"start": opening["start"], "containment": min(opening["containment"], match["containment"])}
        else:
            out.append(match)
    return out


def find_notices(notices: list[Notice], texts: pa.Array) -> list[list[dict]]:
    """The notices in each text, with their first word and the word after the last."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for first, words, offsets in hashed_words(_plain(texts)):
        hashes, _, bounds = shingles(words, offsets)
        for notice, a, b in candidate_windows(notices, hashes) if len(hashes) else []:
            a, b = max(0, a - notice.step), min(len(hashes), b + notice.step)
            for text in range(np.searchsorted(bounds, a, "right") - 1, np.searchsorted(bounds, b)):
                low, high = max(a, bounds[text]), min(b, bounds[text + 1])
                if low < high:
                    out[first + text] += _matches(notice, hashes[low:high], low - bounds[text])
    return [_with_clauses(sorted({(m["license"], m["start"], m["end"]): m for m in row}.values(), key=lambda m: (m["start"], m["end"], m["license"])))
            for row in out]


def license_notices(text: Column, notices: dict[str, list[str]] | None = None) -> Column:
    """License, word span and containment of every notice in a text; none for a null or empty text."""
    wanted = [(name, t) for name, texts in (notices or NOTICES).items() for t in texts]

    def run(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())])
        return pa.array(find_notices([Notice(*w) for w in wanted], texts), pa.list_(kind))

    return F.arrow_udf(run, _FOUND)(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every whole text of the ``documents`` table."""
    found = read(spark, data_dir, "documents").select("doc_id", license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_distinct(F.col("notices.license")).alias("licenses"), "notices")
