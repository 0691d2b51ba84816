"""Ordered per-key scans (running sums, previous and next values, per-key
maximum) that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  Here each key's rows are cut into buckets by a column that grows
with the order (for example the day of a timestamp):

1. a grouped aggregate gives per-(key, bucket) totals, last values and
   maxima; it combines map-side, so a hot key costs no single large task;
2. a window over the bucket rows of each key (one row per bucket, bounded
   by the calendar) turns those into offsets carried into each bucket;
3. the rows are joined to their bucket's offsets and scanned with a window
   partitioned by (key, bucket); the join and that window share one hash
   partitioning, so the rows shuffle once.

Most keys have about as many buckets as rows, so for them steps 1 and 2 cost
as much as the scan itself.  :func:`crowded_keys` tells which keys need the
buckets; the others can be scanned with the plain window.

Key columns must not be null.  The ordering must be total within a key for
the result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"
GROUPS_PER_PARTITION = 16


def crowded_keys(rows: DataFrame, key: str) -> Column:
    """A condition on ``key`` that holds for the keys with more rows than an average shuffle partition.

    Rows are counted per group of keys, by hash, so there are few counts
    however many keys there are.  All keys of a group with so many rows count
    as crowded.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS_PER_PARTITION * partitions))
    counts = rows.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).collect()
    average = sum(r.n for r in counts) / partitions
    return group.isin([r.group for r in counts if r.n > average])


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | None,
                 sums: Mapping[str, Column] | None = None,
                 prev: Mapping[str, Column] | None = None,
                 key_max: Mapping[str, Column] | None = None,
                 following: Mapping[str, Column] | None = None) -> DataFrame:
    """Add scan columns to ``df``.

    * ``sums[out]``: running sum of the expression (null as 0) over the key's
      rows in ``order`` up to and including the current row;
    * ``prev[out]``: the last non-null value of the expression on a row
      strictly before the current one, or null;
    * ``key_max[out]``: the maximum of the expression over all the key's rows;
    * ``following[out]``: the first non-null value of the expression on a row
      strictly after the current one, or null.

    ``order`` names ascending columns; ``bucket`` must be non-decreasing in
    that order.  Without a ``bucket`` all rows of a key are scanned in one
    task.
    """
    sums, prev, key_max, following = dict(sums or {}), dict(prev or {}), dict(key_max or {}), dict(following or {})
    d = df if bucket is None else df.withColumn(_B, bucket)
    for out, expr in sums.items():
        d = d.withColumn(f"_sv_{out}", F.coalesce(expr, F.lit(0)))
    for out, expr in prev.items():
        d = d.withColumn(f"_pv_{out}", expr)
    for out, expr in key_max.items():
        d = d.withColumn(f"_kv_{out}", expr)
    for out, expr in following.items():
        d = d.withColumn(f"_nv_{out}", expr)

    inside = Window.partitionBy(*keys, *([] if bucket is None else [_B])).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    running = {o: F.sum(f"_sv_{o}").over(upto) for o in sums}
    last = {o: F.last(f"_pv_{o}", ignorenulls=True).over(strictly_before) for o in prev}
    after = {o: F.expr(f"lead(_nv_{o}) IGNORE NULLS").over(inside) for o in following}
    whole = Window.partitionBy(*keys)
    if bucket is None:
        most = {o: F.max(f"_kv_{o}").over(whole) for o in key_max}
        return d.select(*df.columns, *[c.alias(o) for o, c in (running | last | most | after).items()])

    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.sum(f"_sv_{o}").alias(f"_bs_{o}") for o in sums]
    aggs += [F.max_by(F.col(f"_pv_{o}"), F.when(F.col(f"_pv_{o}").isNotNull(), order_struct))
             .alias(f"_bl_{o}") for o in prev]
    aggs += [F.max(f"_kv_{o}").alias(f"_bk_{o}") for o in key_max]
    aggs += [F.min_by(F.col(f"_nv_{o}"), F.when(F.col(f"_nv_{o}").isNotNull(), order_struct))
             .alias(f"_bn_{o}") for o in following]
    per_bucket = d.groupBy(*keys, _B).agg(*aggs)

    across = Window.partitionBy(*keys).orderBy(_B)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)], F.col(_B).alias("_oB"),
        *[F.coalesce(F.sum(f"_bs_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in sums],
        *[F.last(f"_bl_{o}", ignorenulls=True).over(before).alias(f"_car_{o}") for o in prev],
        *[F.max(f"_bk_{o}").over(whole).alias(f"_km_{o}") for o in key_max],
        *[F.expr(f"lead(_bn_{o}) IGNORE NULLS").over(across).alias(f"_nxt_{o}") for o in following])

    cond = [d[k] == carried[f"_ok{i}"] for i, k in enumerate(keys)] + [d[_B] == carried["_oB"]]
    joined = d.join(carried, cond, "inner")
    return joined.select(
        *[d[c] for c in df.columns],
        *[(F.col(f"_off_{o}") + c).alias(o) for o, c in running.items()],
        *[F.coalesce(c, F.col(f"_car_{o}")).alias(o) for o, c in last.items()],
        *[F.col(f"_km_{o}").alias(o) for o in key_max],
        *[F.coalesce(c, F.col(f"_nxt_{o}")).alias(o) for o, c in after.items()])
