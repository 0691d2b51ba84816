"""Fingerprints of texts that add up: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph (a line of the text, empty ones too) is hashed to a wide vector,
and a text's fingerprint is the sum of its paragraphs' vectors.  So the order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or
subtracting its vector, without the rest of the text.

The vector has two parts.  ``WIDE`` numbers modulo 2**64 from a cryptographic
hash tell different multisets apart.  ``LANES`` counts modulo 2**32 hold the
paragraph's five-word windows, each with a sign of its own in one lane; from
them two fingerprints tell how alike their texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.word_hashes import STEP_BYTES, hashed_words, runs_of_texts, shingles

WIDE, LANES = 8, 128
_SPLIT = WIDE * 8


def _packed(wide: np.ndarray, lanes: np.ndarray) -> pa.Array:
    rows = np.concatenate([wide.astype("<u8").view(np.uint8), lanes.astype("<i8").astype("<i4").view(np.uint8)], axis=1)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpacked(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(len(prints), -1)
    return np.ascontiguousarray(rows[:, :_SPLIT]).view("<u8"), np.ascontiguousarray(rows[:, _SPLIT:]).view("<i4").astype(np.int64)


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_fingerprint_run(run) for run in runs_of_texts(texts, STEP_BYTES)])


def _fingerprint_run(texts: pa.Array) -> pa.Array:
    if not len(texts):
        return pa.array([], pa.binary())
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    starts = np.r_[0, np.cumsum(pc.list_value_length(lines).to_numpy())]
    paragraphs = lines.flatten()
    digests = b"".join(hashlib.blake2b(p, digest_size=_SPLIT).digest() for p in paragraphs.cast(pa.large_binary()).to_pylist())
    wide = np.add.reduceat(np.frombuffer(digests, "<u8").reshape(-1, WIDE), starts[:-1], axis=0)

    lanes, text_of = np.zeros(len(texts) * LANES), np.repeat(np.arange(len(texts)), np.diff(starts))
    for first, words, offsets in hashed_words(paragraphs):
        hashes, _, bounds = shingles(words, offsets)
        owner = text_of[first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))]
        low = text_of[first] * LANES
        counts = np.bincount(owner * LANES - low + (hashes % np.uint64(LANES)).astype(np.int64),
                             np.where(hashes >> np.uint64(63), -1.0, 1.0))
        lanes[low:low + len(counts)] += counts
    return _packed(wide, lanes.reshape(-1, LANES))


def _combined(sign: int):
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        (a, x), (b, y) = _unpacked(left), _unpacked(right)
        return _packed(a + b if sign > 0 else a - b, x + sign * y)

    return F.arrow_udf(run, "binary")


def _likeness_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    (a, x), (b, y) = _unpacked(left), _unpacked(right)
    dot, total = (x * y).sum(axis=1), (x * x + y * y).sum(axis=1)
    alike = np.clip(dot / np.where(total, total - dot, 1), 0, 1)
    return pa.array(np.where(total, alike, (a == b).all(axis=1)).astype(float))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, 576 bytes; null counts as empty."""
    # Spark repeats a deterministic function for each use of its result.
    return F.arrow_udf(_fingerprint_batch, "binary").asNondeterministic()(text)


def inserted(fingerprint: Column, more: Column) -> Column:
    """The fingerprint after the paragraphs that ``more`` stands for have joined the text."""
    return _combined(1)(fingerprint, more)


def deleted(fingerprint: Column, less: Column) -> Column:
    """The fingerprint after the paragraphs that ``less`` stands for have left the text."""
    return _combined(-1)(fingerprint, less)


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1, how alike two texts are by their fingerprints.

    Estimates the five-word windows that both have, repeats included, as a
    share of all; the standard error is about 0.05.  Equal fingerprints give 1.
    Texts without a word are alike only if their fingerprints are equal.
    """
    return F.arrow_udf(_likeness_batch, "double")(left, right)


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with a ``fingerprint`` in place of ``text``.

    A column of that name is replaced.  Each row is by itself, so repeated rows
    get equal fingerprints, and an empty table gives an empty one.
    """
    keep = [c for c in documents.columns if c not in ("text", "fingerprint")]
    return documents.select(*keep, fingerprint(F.col("text")).alias("fingerprint"))
