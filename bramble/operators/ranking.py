"""Dense global numbering and top-k per key.

``global_row_number`` numbers a whole table in a total order without a
single-task window: rows are range-partitioned and sorted, each partition
numbers its rows locally, and the per-partition counts (one row per
partition, so the broadcast is bounded by the partition count) give the
offsets.  The locally numbered rows are written to the shared checkpoint
folder first: partition ids are only stable within one stage, and adaptive
execution may coalesce the two readers of the range exchange differently,
so both the counts and the final numbering read the stored ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.session import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[str], out: str, start: int = 1,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... over ``df`` sorted by ``order``.

    ``order`` names ascending columns and must be a total order.
    """
    cols = [F.col(c) for c in order]
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    local = (ranged.sortWithinPartitions(*cols)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()))
    local = local.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    numbered = local.join(F.broadcast(offsets), local["_pid"] == offsets["_opid"])
    return numbered.select(*[local[c] for c in df.columns],
                           (F.col("_off") + F.col("_pos") + F.lit(start)).alias(out))


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order``, numbered 1..k.

    The ``row_number() <= k`` filter is planned as a partial window group
    limit before the shuffle, so a hot key ships at most k rows per input
    partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
