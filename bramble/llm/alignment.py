"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE with byte
fallback.  Both write the same bytes, so the offsets where both end a token cut
a text into groups.  Two tokens are linked where their bytes overlap, and a pair
of ids counts as often as it is linked in the whole corpus.

Most groups are one token of A and the token of B with the same bytes.  An array
from A's ids to B's, made once from the vocabularies, recognises them.  They are
counted in vectors as long as A's vocabulary, of which each task sends one.
Only the other groups send their pairs, counted per text, through a shuffle.

Neither tokenizer joins characters across the start of a word, so each distinct
word of a batch is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from bramble.llm.tables import read
from bramble.llm.word_hashes import runs_of_texts
from bramble.session import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that a task aligns at once.
STEP_BYTES = 1_000_000

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The space between two words; no token spans the place before it.
_WORD_START = re.compile(r"(?<=[\w!-~]) (?= *[^ ])")
#: A space that does not start a word.
_OTHER_SPACE = re.compile(r"(?:^|[^\w!-~]) | \Z")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
RESULTS = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
_FOUND = pa.struct([*((name, pa.int64()) for name in COUNTS), ("groups_sha256", pa.string()), ("exact", pa.list_(pa.int32())),
                    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
_FOUND_DDL = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, exact array<int>, pairs array<long>, times array<long>"


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a SentencePiece piece writes."""
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def split_words(text: str) -> list[str]:
    """The words of a text, each without the one space before it; other white space stays in them."""
    return _WORD_START.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def gather(values: np.ndarray, starts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i + 1]]`` for each ``i`` of ``order``, end to end, and their lengths."""
    sizes = np.diff(starts)[order]
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts[:-1][order] - before, sizes) + np.arange(sizes.sum())], sizes


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the map from A's ids to B's ids of the same bytes."""

    def __init__(self, vocabulary: bytes, model: bytes):
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in entry): i for entry, i in json.loads(vocabulary)["model"]["vocab"].items()
                 if all(c in alphabet for c in entry) and not re.fullmatch(r"<\|\w+\|>", entry)}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        if any(re.search("[^▁]▁", p.piece) for p in pieces):
            raise ValueError("a piece of this model spans the start of a word")
        self.size_a, self.size_b = max(ranks.values()) + 1, len(pieces)
        self.a_bytes = [b""] * self.size_a
        for entry, i in ranks.items():
            self.a_bytes[i] = entry
        self.b_bytes = [piece_bytes(p.piece) for p in pieces]
        same = {}
        for i, p in enumerate(pieces):  # bytes come first, so that a piece of one character replaces its byte
            if p.type in (p.NORMAL, p.BYTE):
                same[self.b_bytes[i]] = i
        self.identity = np.array([same.get(entry, -1) for entry in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_names, self.b_names = ([np.array([f"{i}{mark}" for i in range(n)], object) for mark in marks]
                                      for n, marks in ((self.size_a, ",|"), (self.size_b, ",;")))

    def encode(self, words: list[str]) -> tuple[list, list, np.ndarray]:
        """Ids of ``words`` with a space before each, and which words both tokenizers write as they are."""
        b, fine = self.b.encode(words, num_threads=1), np.ones(len(words), bool)  # this one puts the space itself
        words = [" " + w for w in words]
        a = [self.a.encode_ordinary(w) for w in words]
        whole = "".join(words).encode()
        if any(b"".join(map(table.__getitem__, chain.from_iterable(ids))) != whole for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            for i, word in enumerate(words):
                fine[i] = all(b"".join(map(table.__getitem__, ids[i])) == word.encode() for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
                if not fine[i]:
                    a[i], b[i] = [], []
        return a, b, fine

    def align(self, texts: list[str | None]) -> pa.Array:
        """Groups and links of each text."""
        index: dict[str, int] = {}
        order = [[index.setdefault(w, len(index)) for w in split_words(t)] if t else [] for t in texts]
        a_lists, b_lists, fine = self.encode(list(index))
        order = [np.array(o if fine[o].all() else [], np.int64) for o in order]
        (a, a_starts), (b, b_starts) = (
            (np.fromiter(chain.from_iterable(x), np.int64), np.r_[0, np.cumsum([len(i) for i in x], dtype=np.int64)]) for x in (a_lists, b_lists))

        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        both = np.searchsorted(b_ends, a_ends) < np.searchsorted(b_ends, a_ends, "right")
        shared = a_ends[both]
        ends = np.sort(np.r_[a_ends[~both], b_ends], kind="stable")  # the stretch up to each end of a token is one link
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        group = np.searchsorted(shared, ends)
        exact = (np.bincount(group, minlength=1)[group] == 1) & (self.identity[a[of_a]] == b[of_b])

        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_until, b_until = (np.r_[0, np.cumsum(np.bincount(g, minlength=len(shared)))] for g in (a_group, b_group))
        names = np.empty(len(a) + len(b), object)
        for at, ids, tables, last in ((np.arange(len(a)) + b_until[a_group], a, self.a_names, a_ends == shared[a_group]),
                                      (np.arange(len(b)) + a_until[b_group + 1], b, self.b_names, b_ends == shared[b_group])):
            names[at] = np.where(last, tables[1][ids], tables[0][ids])
        names, name_starts = names.tolist(), (a_starts + b_starts).tolist()
        spelled = ["".join(names[i:j]) for i, j in zip(name_starts, name_starts[1:])]

        word_ends = np.r_[0, a_ends][a_starts]
        starts = {"n_a": a_starts, "n_b": b_starts, "n_groups": np.searchsorted(shared, word_ends, "right"),
                  "n_links": np.searchsorted(ends, word_ends, "right")}
        words = np.concatenate([*order, np.zeros(0, np.int64)])
        bounds = np.r_[0, np.cumsum([len(o) for o in order], dtype=np.int64)]
        totals = [pa.array(np.diff(np.r_[0, np.cumsum(np.diff(s)[words])][bounds])) for s in starts.values()]
        digests = [hashlib.sha256("".join(map(spelled.__getitem__, o.tolist()))[:-1].encode()).hexdigest() if len(o) else "" for o in order]

        def per_text(values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found, sizes = gather(values[chosen], np.r_[0, np.cumsum(chosen)][starts["n_links"]], words)
            return found, np.r_[0, np.cumsum(sizes)][bounds]

        same, same_bounds = per_text(a[of_a], exact)
        pairs, pair_bounds = per_text(a[of_a] * self.size_b + b[of_b], ~exact)
        space = self.size_a * self.size_b
        keys, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(pair_bounds)) * space + pairs, return_counts=True)
        key_bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * space)
        lists = [pa.ListArray.from_arrays(pa.array(where, pa.int32()), pa.array(values, kind)) for where, values, kind in (
            (same_bounds, same, pa.int32()), (key_bounds, keys % space, pa.int64()), (key_bounds, times, pa.int64()))]
        return pa.StructArray.from_arrays([*totals, pa.array(digests, pa.string()), *lists], fields=list(_FOUND))


@lru_cache(1)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


class Tokenizers:
    """The files of both tokenizers, which go to the tasks."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.files = vocabulary, model

    @property
    def aligner(self) -> Aligner:
        return _aligner(*self.files)


def load_tokenizers(folder: str | None = None) -> Tokenizers:
    """The two vocabularies in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Tokenizers(*(open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (BYTE_FILE, PIECE_FILE)))


def aligned(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``kept`` with what was ``found`` in ``text``.

    Found are counts, the digest of the groups, A's ids in exact groups, and the
    other pairs with how often each is linked.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in runs_of_texts(batch.column("text"), STEP_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kept").slice(done, len(part)), tokenizers.aligner.align(part.to_pylist())], ["kept", "found"])
                done += len(part)

    return texts.select("kept", "text").mapInArrow(run, T.StructType([texts.schema["kept"], T.StructField("found", T.StructType.fromDDL(_FOUND_DDL))]))


def exact_pair_counts(exact: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``pair`` and ``n`` of the exact groups, from one vector over A's vocabulary per task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tokenizers.aligner
        vector = np.zeros(aligner.size_a, np.int64)
        for batch in batches:
            vector += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=aligner.size_a)
        ids = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(ids * aligner.size_b + aligner.identity[ids]), pa.array(vector[ids])], ["pair", "n"])

    return exact.mapInArrow(count, "pair long, n long")


def pair_counts(found: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How often each ``pair`` of ids is linked in all texts (``n``), and whether no pair of its B id has more links (``best``)."""
    others = found.select(F.explode(F.arrays_zip("found.pairs", "found.times")).alias("p")).select("p.pairs", "p.times")
    counts = stored(exact_pair_counts(found.select("found.exact"), tokenizers).unionByName(
        others.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))).groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b = F.pmod("pair", F.lit(tokenizers.aligner.size_b)).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.select("pair", "n", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def exact_totals(exact: Column, counts: np.ndarray, best: np.ndarray) -> Column:
    """Per list of A's ids in exact groups: the summed counts of their pairs, and how many are the best of their B id."""

    def run(rows: pa.Array) -> pa.Array:
        ids, ends = rows.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum([len(x) for x in rows], dtype=np.int64)]
        return pa.StructArray.from_arrays([pa.array(np.diff(np.r_[0, np.cumsum(x[ids])][ends])) for x in (counts, best)], ["count_sum", "n_best"])

    return F.arrow_udf(run, "struct<count_sum: bigint, n_best: bigint>")(exact)


def align_texts(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``documents`` without ``text``, with the alignment of each row's text.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its B id), ``count_sum`` (summed
    counts of the linked pairs) and ``groups_sha256``.  A column of
    ``documents`` with one of these names is replaced.  A text that is null,
    empty, or not written back by both tokenizers has no tokens: zeros and an
    empty digest.  Repeated rows each count.
    """
    keep = [c for c in documents.columns if c not in ("text", *RESULTS)]
    found = stored(aligned(documents.select(F.struct(F.lit(0).alias("_"), *keep).alias("kept"), "text"), tokenizers).withColumn(
        "row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(pair_counts(found, tokenizers), "best-pairs")

    aligner = tokenizers.aligner
    ids = np.flatnonzero(aligner.identity >= 0)  # one row per id of A at most
    exact = documents.sparkSession.createDataFrame(
        [(int(i), int(i * aligner.size_b + aligner.identity[i])) for i in ids], "a long, pair long")
    of_id = np.zeros((2, aligner.size_a), np.int64)
    for row in counts.join(F.broadcast(exact), "pair").select("a", "n", "best").collect():
        of_id[:, row["a"]] = row["n"], row["best"]

    others = (found.select("row", F.explode(F.arrays_zip("found.pairs", "found.times")).alias("p"))
              .select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")).join(counts.hint("merge"), "pair")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")))
    totals = found.select("row", "kept", *(f"found.{c}" for c in (*COUNTS, "groups_sha256")),
                          exact_totals(F.col("found.exact"), *of_id).alias("exact")).join(others, "row", "left")
    return totals.select(*(F.col("kept")[c].alias(c) for c in keep), *COUNTS,
                         (F.col("exact.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                         (F.col("exact.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers aligned over every whole text of the ``documents`` table."""
    return align_texts(read(spark, data_dir, "documents").select("doc_id", "text"), load_tokenizers())
