"""Mixing of sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words.  Its documents are all taken the
same expected number of times, ``target / source_size``, between 0 and 2.  The
whole part is certain; the fractional part is an inclusion probability.  The
cube method turns the probabilities into 0 or 1 by moves in the null space of
the constraints, so the words and the documents taken from a source stay equal
to their expectation while probabilities are being settled.

A source is dealt into blocks of bounded size.  A block settles all but two of
its documents; those go on to the next round, where far fewer blocks remain.
When a source fits one block, its last two are settled by the choice nearest
to the target.  One source may hold any share of the documents.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import WORD, read, whole_text
from bramble.operators.ranking import global_row_number
from bramble.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_ROWS = 512
_EDGE = 1e-9
_UNIT = "doc_id long, source string, place long, size long, share double, last boolean"


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``volume`` times all words.  A target stops at ``most`` times its source's
    size, and the others share the excess by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_row_number(totals.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "place", 0)
    weighted = placed.select("source", "place", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"))
    ceiling, level = most * F.col("source_size"), 0.0
    goal = volume * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # the words per unit of weight rise until no more sources reach their ceiling
        full = ceiling <= level * F.col("weight")
        row = weighted.agg(F.sum(F.when(full, ceiling)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        risen = (goal - (row["full"] or 0)) / row["open"] if row["open"] else level
        if risen <= level:
            return weighted.select("source", "place", "source_size",
                                   F.least(ceiling, level * F.col("weight")).alias("target"))
        level = risen


def settle(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the expected size; at most two stay open."""
    shares, held = shares.copy(), []
    for unit, draw in enumerate(draws):
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in held)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - shares[i]) / m if m > 0 else -shares[i] / m for i, m in zip(held, move) if m)
        down = min(shares[i] / m if m > 0 else (shares[i] - 1) / m for i, m in zip(held, move) if m)
        step = up if draw * (up + down) < down else -down
        for i, m in zip(held, move):
            x = shares[i] + step * m
            shares[i] = 0.0 if x < _EDGE else 1.0 if x > 1 - _EDGE else x
        held = [i for i in held if 0 < shares[i] < 1]
    return shares


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["draw", "doc_id", "size"], ignore_index=True)
    draws = np.random.default_rng(int(block["place"].iloc[0])).random(len(block))
    sizes, shares = block["size"].to_numpy(), settle(block["size"].to_numpy(), block["share"].to_numpy(), draws)
    open_ = np.flatnonzero((shares > 0) & (shares < 1))
    if block["last"].iloc[0] and len(open_):
        miss = [(abs(((np.array(x) - shares[open_]) * sizes[open_]).sum()), x)
                for x in itertools.product((0.0, 1.0), repeat=len(open_))]
        shares[open_] = min(miss)[1]
    return block.assign(share=shares)[["doc_id", "source", "place", "size", "share", "last"]]


def dealt_blocks(left: DataFrame, turn: int) -> DataFrame:
    """The open units with the ``block`` that settles them; the blocks of one source go to different tasks."""
    blocks = left.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = left.join(blocks, "place").withColumn("draw", F.xxhash64("doc_id", "size", F.lit(turn)))
    return dealt.withColumn("block", F.pmod("draw", "blocks")).withColumn("last", F.col("blocks") == 1).repartition("place", "block")


def plan_mix(rows: DataFrame) -> DataFrame:
    """How often each document is taken, from rows of ``doc_id``, ``source`` and ``size``.

    Returns ``doc_id, source, source_size, target, copies``.  Rows that repeat
    both id and source are taken together, as one unit.  Null ids and sources
    are values like any other.  The same rows always give the same mix.
    """
    targets = stored(source_targets(rows), "mix-targets")
    units = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "u.source", "place", "size", (rate - F.floor(rate)).alias("share"))
    settled, left, turn = [], planned, 0
    while True:
        left = stored(left, "mix-open")
        moved = stored(dealt_blocks(left, turn).groupBy("place", "block").applyInPandas(_settle_block, _UNIT), "mix-settled")
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(moved.where(~is_open))
        left, turn = moved.where(is_open).drop("last"), turn + 1
        if left.isEmpty():
            break
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    return taken.alias("u").join(targets.alias("t"), "place").select(
        "doc_id", "u.source", "source_size", "target", (F.floor(rate) + F.col("share")).cast("int").alias("copies"))


def _sizes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))


def _same(left: str, right: str):
    return (F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) &
            F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source")))


def mix(documents: DataFrame) -> DataFrame:
    """``documents`` as mixed: each row none, one or two times."""
    plan = plan_mix(stored(_sizes(documents), "mix-sizes")).where(F.col("copies") > 0).alias("p")
    taken = documents.alias("d").join(plan, _same("d", "p")).select("d.*", F.col("p.copies").alias("_copies"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies", "_copy")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: its words, its source's words and target, and the words taken."""
    rows = stored(_sizes(read(spark, data_dir, "documents")), "mix-sizes")
    return rows.alias("d").join(plan_mix(rows).alias("p"), _same("d", "p")).select(
        "d.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
