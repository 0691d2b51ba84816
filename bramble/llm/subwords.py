"""SentencePiece encoding and decoding of texts of any length.

The pieces and ids are those of the given model.

A giant text is cut at fixed places into chunks that many tasks share.  A piece
may lie across a cut, so the pieces that can cover it are the states of that
boundary.  A chunk yields a max-plus transfer matrix: the score of its best
segmentation for each state on its left and on its right, or minus infinity
where none fits.  The matrices of a text are combined associatively, which
settles the piece on every boundary; each chunk is then segmented on its own.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from bramble.llm.tables import read, whole_text
from bramble.session import stored

CHUNK_CHARS = 1 << 14
MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"  # stands for a space inside pieces


class Segmenter:
    """Encodes text to piece ids; a text starts with the space that the model puts before it."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        self.scores = np.array([p.score for p in proto.pieces])
        self.bytes = [self.plain.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.pieces))
        if any(re.search(f"[^{_MARK}]{_MARK}", p) for p in self.pieces):
            raise ValueError("a piece of this model spans the start of a word")

    def encode(self, text: str) -> list[int]:
        """Ids of a text or of a part of one.

        The mark that stands for a space is written in bytes where the text
        itself has it, so that decoding gives the text back.
        """
        if _MARK not in text:
            return self.plain.encode(text)
        mark = [self.bytes[b] for b in _MARK.encode()]
        return list(chain.from_iterable(mark if part == _MARK else self.plain.encode(part)
                                        for part in re.split(f"({_MARK})", text)))

    def score(self, ids: list[int]) -> float:
        return float(self.scores[ids].sum())

    def states(self, text: str, cut: int) -> list[tuple[int, int, list[int]]]:
        """``(start, end, ids)`` of every piece that can cover the character at ``cut``."""
        found = [(start, end, [self.pieces[piece]])
                 for start in range(max(0, cut - self.longest + 1), cut + 1)
                 for end in range(cut + 1, min(len(text), start + self.longest) + 1)
                 if (piece := text[start:end].replace(" ", _MARK)) in self.pieces and _MARK not in text[start:end]]
        single = self.encode(text[cut])
        return found if any(ids == single for _, _, ids in found) else [*found, (cut, cut + 1, single)]


@lru_cache(1)
def _segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def _ends(segmenter: Segmenter, text: str, left: int, right: int) -> tuple[list, list]:
    """States on both sides of a chunk; the ends of the text have one empty state."""
    return (segmenter.states(text, left) if left >= 0 else [(0, 0, [])],
            segmenter.states(text, right) if right >= 0 else [(len(text), len(text), [])])


def transfer(segmenter: Segmenter, text: str, left: int, right: int) -> np.ndarray:
    """Scores of the best segmentations between the boundary states of a chunk.

    ``left`` and ``right`` are the places of the cuts in ``text``, or -1 at the
    text's start or end.  The left piece is counted, the right one is not.  A
    piece pair fits if segmenting the text from one to the other keeps both.
    Where words start in between, both sides are independent of each other.
    """
    starts, ends = _ends(segmenter, text, left, right)

    def fits(a: int, b: int, first: list[int], last: list[int]) -> float:
        ids = segmenter.encode(text[a:b])
        if len(ids) < len(first) + len(last) * (first is not last) or ids[:len(first)] != first or ids[len(ids) - len(last):] != last:
            return -np.inf
        return segmenter.score(ids) - segmenter.score(last)

    first_word = re.search(r"(?<=[^ ]) ", text[max(end for _, end, _ in starts):])
    after = max(end for _, end, _ in starts) + first_word.start() if first_word else len(text)
    before = min(start for start, _, _ in ends)
    while before > after and not (text[before] == " " != text[before - 1] if before < len(text) else False):
        before -= 1
    if after < before:
        head = np.array([fits(s, after, ids, []) for s, _, ids in starts])
        tail = np.array([fits(before, e, [], ids) for _, e, ids in ends])
        return head[:, None] + tail
    return np.array([[fits(s, e, a, b) for _, e, b in ends] for s, _, a in starts])


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the best score over the states in between."""
    return (a[:, :, None] + b).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state on every boundary of the best path, by combining the matrices pairwise."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([combine(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    states = list(np.unravel_index(levels[-1][0].argmax(), levels[-1][0].shape))
    for row in reversed(levels[:-1]):
        finer = [states[0]]
        for i in range(0, len(row), 2):
            a, b = states[i // 2], states[i // 2 + 1]
            if i + 1 < len(row):
                finer.append(int((row[i][a] + row[i + 1][:, b]).argmax()))
            finer.append(b)
        states = finer
    return [int(s) for s in states]


class Codec:
    """Column functions for one model, whose bytes go to the tasks."""

    def __init__(self, model: bytes):
        self.model = model

    def encode(self, text: Column) -> Column:
        """Piece ids of each text; a null text counts as empty and has none."""
        model = self.model

        def run(texts: pa.Array) -> pa.Array:
            segmenter = _segmenter(model)
            return pa.array([np.array(segmenter.encode(" " + t) if (t := x.as_py()) else [], np.int32) for x in texts],
                            pa.list_(pa.int32()))

        # Spark repeats a deterministic function for each use of its result, such as decoding it again.
        return F.arrow_udf(run, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids."""
        model = self.model

        def run(rows: pa.Array) -> pa.Array:
            library = _segmenter(model).library
            return pa.array([library.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in rows], pa.string())

        return F.arrow_udf(run, "string")(ids)

    def matrix(self, text: Column, left: Column, right: Column) -> Column:
        model = self.model

        def run(texts: pa.Array, lefts: pa.Array, rights: pa.Array) -> pa.Array:
            segmenter = _segmenter(model)
            return pa.array([transfer(segmenter, t.as_py(), a.as_py(), b.as_py()).tolist()
                             for t, a, b in zip(texts, lefts, rights)], pa.list_(pa.list_(pa.float64())))

        return F.arrow_udf(run, "array<array<double>>")(text, left, right)

    def backtrace(self, text: Column, left: Column, right: Column, enter: Column, leave: Column) -> Column:
        """Ids of a chunk between its settled states: without the left piece, with the right one."""
        model = self.model

        def run(texts: pa.Array, lefts: pa.Array, rights: pa.Array, enters: pa.Array, leaves: pa.Array) -> pa.Array:
            segmenter, out = _segmenter(model), []
            for t, a, b, i, j in zip(*(x.to_pylist() for x in (texts, lefts, rights, enters, leaves))):
                starts, ends = _ends(segmenter, t, a, b)
                ids = segmenter.encode(t[starts[i][0]:ends[j][1]])
                out.append(np.array(ids[len(starts[i][2]):], np.int32))
            return pa.array(out, pa.list_(pa.int32()))

        return F.arrow_udf(run, "array<int>")(text, left, right, enter, leave)


def _settle(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk", ignore_index=True)
    states = best_states([np.array([list(row) for row in m]) for m in chunks["matrix"]])
    return pd.DataFrame({"text_key": chunks["text_key"], "chunk": chunks["chunk"], "enter": states[:-1], "leave": states[1:]})


def encode_giants(texts: DataFrame, codec: Codec, chunk_chars: int = CHUNK_CHARS, margin: int = 64) -> DataFrame:
    """``text_key`` and ``token_ids`` of long texts (``text_key``, ``text``), each chunk in a task of its own choice."""
    whole = texts.select("text_key", F.concat(F.lit(" "), "text").alias("text")).withColumn("_last", F.ceil(F.length("text") / chunk_chars) - 1)
    numbered = whole.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), "_last")))
    start = F.greatest(F.col("chunk") * chunk_chars - margin, F.lit(0))
    last = F.col("chunk") == F.col("_last")
    stop = (F.col("chunk") + 1) * chunk_chars
    chunks = stored(numbered.select(
        "text_key", "chunk",
        F.substring("text", (start + 1).cast("int"), (stop + F.when(last, 0).otherwise(margin) - start).cast("int")).alias("text"),
        F.when(F.col("chunk") == 0, -1).otherwise(F.col("chunk") * chunk_chars - start).cast("int").alias("left"),
        F.when(last, -1).otherwise(stop - start).cast("int").alias("right")).repartition("text_key", "chunk"), "text-chunks")
    matrices = chunks.select("text_key", "chunk", codec.matrix(F.col("text"), F.col("left"), F.col("right")).alias("matrix"))
    states = matrices.groupBy("text_key").applyInPandas(_settle, "text_key binary, chunk long, enter int, leave int")
    settled = chunks.join(states, ["text_key", "chunk"]).select("text_key", "chunk", codec.backtrace(
        *map(F.col, ("text", "left", "right", "enter", "leave"))).alias("ids"))
    return settled.groupBy("text_key").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("token_ids"))


def encode_texts(documents: DataFrame, codec: Codec, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``documents`` with ``text`` replaced by ``token_ids`` and ``text_key``, the MD5 of the text.

    Equal giant texts are encoded once.  Null and empty texts have no ids.
    """
    keep = [F.col(c) for c in documents.columns if c != "text"]
    key = F.unhex(F.md5(F.encode(whole_text(), "UTF-8"))).alias("text_key")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = documents.where(~giant).select(*keep, key, codec.encode(F.col("text")).alias("token_ids"))
    long = documents.where(giant)
    ids = encode_giants(long.select(key, "text").dropDuplicates(["text_key"]), codec, chunk_chars)
    return short.unionByName(long.select(*keep, key).join(ids, "text_key").select(short.columns))


def load_codec(path: str | None = None) -> Codec:
    """The codec of a model file; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return Codec(file.read())


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every whole text of the ``documents`` table, and whether decoding them gives the text back."""
    codec = load_codec()
    encoded = encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), codec)
    decoded = F.unhex(F.md5(F.encode(codec.decode(F.col("token_ids")), "UTF-8")))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", (decoded == F.col("text_key")).alias("round_trip"))
