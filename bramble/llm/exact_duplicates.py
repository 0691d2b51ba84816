"""Exact de-duplication against an index of known texts.

The index holds the digests of texts seen before.  It is cut into shards by
digest, and each shard is a minimal perfect hash: every digest has a slot of
its own in an array without gaps.  A slot stores the full digest and the id of
the row that was kept.  A new digest finds its one possible slot and is then
compared with the stored bytes, so a text that the index does not know is never
mistaken for one that it does.  The index names the winner of every text that it
knows; only the others are grouped, among themselves.

Digests are reduced to one row each before they are looked up, so a text that
makes up a third of the table costs one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import SPACE, read, whole_text
from bramble.session import stored

#: Digests per shard of the index; a shard is built and searched by one task.
SHARD_ROWS = 50_000

_INDEX = "shard int, levels array<binary>, digests binary, keep_ids array<long>"
_FOUND = "digest binary, group_size long, known boolean, keep_id long"


def normalised_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with every run of white space read as one space."""
    return F.unhex(F.sha2(F.encode(F.regexp_replace(text, SPACE, " "), "UTF-8"), 256))


def _positions(digests: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A bit position per digest; each level mixes the digest's words differently."""
    words = digests.view("<u8").reshape(-1, 4)
    with np.errstate(over="ignore"):
        x = words[:, level % 4] + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """The levels of a minimal perfect hash over distinct ``digests`` (n x 32 bytes).

    A digest that has a bit of its own on a level is placed there; those that
    collide go on to the next level.
    """
    levels, left = [], digests
    while len(left):
        at = _positions(left, len(levels), bits := 2 * len(left) + 1)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where no level holds it."""
    slots, open_, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        at = _positions(digests[open_], level, len(taken))
        hit = taken[at]
        slots[open_[hit]] = before + np.cumsum(taken)[at[hit]] - 1
        before += int(taken.sum())
        open_ = open_[~hit]
    return slots


def _matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint8).reshape(-1, 32)


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(shard["digest"])
    levels = build_levels(digests)
    order = np.argsort(find_slots(levels, digests))
    packed = [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in levels]
    return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "levels": [packed], "digests": [digests[order].tobytes()],
                         "keep_ids": [shard["keep_id"].to_numpy()[order]]})


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Whether the index knows each digest, and the winner that its slot names."""
    known, keep = np.zeros(len(new), bool), np.full(len(new), _NO_ID)
    if len(new) and len(index):
        levels = [np.unpackbits(np.frombuffer(x[8:], np.uint8), count=int.from_bytes(x[:8], "little")).astype(bool)
                  for x in map(bytes, index["levels"].iloc[0])]
        slot_digests = np.frombuffer(index["digests"].iloc[0], np.uint8).reshape(-1, 32)
        digests = _matrix(new["digest"])
        slots = find_slots(levels, digests)
        known = (slots >= 0) & (slot_digests[slots] == digests).all(axis=1)
        keep[known] = np.asarray(index["keep_ids"].iloc[0])[slots[known]]
    return pd.DataFrame({"digest": new["digest"], "group_size": new["group_size"], "known": known, "keep_id": keep})


#: Stands for a null id inside the index; larger than any id, so that a real one wins.
_NO_ID = 2**63 - 1


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("keep_id"))


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """Index the distinct digests of ``digests`` (``doc_id``, ``digest``); the smallest id is the winner."""
    return _winners(digests).select(_shard(shards), "*").groupBy("shard").applyInPandas(_build_shard, _INDEX)


def resolve(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digest``, ``group_size`` and ``keep_id`` of each distinct digest of ``digests``.

    The ``index`` names the winner of those that it knows, and the smallest id
    wins among the others.
    """
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size")).select(_shard(shards), "*")
    found = stored(sizes.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_look_up, _FOUND), "digests-found")
    fresh = found.where("not known").select("digest", "group_size")
    return found.where("known").select("digest", "group_size", "keep_id").unionByName(
        fresh.join(_winners(digests.join(fresh, "digest", "left_semi")), "digest"))


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Each row's id and digest with the id that stays for its text, the group's size and whether the row stays.

    The lower half of the ids is indexed as the known texts, and all texts are
    looked up in it, as new deliveries would be.  A null text counts as
    empty.  Rows with a null id stay only if no row of the group has an id.
    Repeated rows with the winning id all stay: they cannot be told apart by id.
    """
    digests = stored(documents.select("doc_id", normalised_digest(whole_text()).alias("digest")), "digests")
    size = digests.agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("doc_id", 0.5, 1000).alias("middle")).first()
    shards = 1 + size["rows"] // SHARD_ROWS
    index = stored(build_index(digests.where(F.col("doc_id") <= F.lit(size["middle"])), shards), "digest-index")
    keep = F.when(F.col("keep_id") != _NO_ID, F.col("keep_id"))
    return digests.join(resolve(digests, index, shards), "digest").select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")


def deduplicate(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text an earlier id already has."""
    dropped = find_duplicates(documents).where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped"), F.col("digest").alias("_digest")).distinct()
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")) & (
        normalised_digest(whole_text()) == F.col("_digest")), "left_anti")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the row that stays for its text, the size of its group, and its digest."""
    found = find_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
