"""How should a market spend its radio budget?  The spread of the same GRP that brings the most extra sales.

The response to GRP is an S-curve: a little advertising on a day does almost
nothing, and beyond the steep part more of it adds little.  Its concave envelope
from zero touches the curve at one level, where a GRP brings the most sales.
So the best plan gives some dates an equal share near that level and leaves the
others without advertising; only the number of advertised dates is open, and it
is one of the two whole numbers around ``total / level``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.functions.media import s_curve
from bramble.plans.media import MODEL_CURVE, media_s_curve_model, radio_plan_latest
from bramble.session import scratch_path


def most_efficient_level(k: float, x0: float) -> float:
    """The GRP at which a date brings the most extra sales per GRP, or 0 where every further GRP brings less.

    There the tangent of the curve passes through its value at zero.  The
    curve's scale makes no difference.
    """
    def value(x: float) -> float:
        return 1 / (1 + math.exp(-k * (x - x0)))

    def tangent_is_above(x: float) -> bool:
        return k * value(x) * (1 - value(x)) * x > value(x) - value(0)

    low = max(x0, 0.0)
    high = low + 1 / k
    if x0 <= 0:
        return 0.0
    while tangent_is_above(high):
        high += high - low
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if tangent_is_above(middle) else (low, middle)
    return high


def best_number_of_dates(total: Column, n_dates: Column, curve: dict) -> Column:
    """On how many of ``n_dates`` equal shares of ``total`` GRP bring the most sales."""
    level = most_efficient_level(curve["k"], curve["x0"])
    if not level:
        return n_dates
    fewer = F.least(n_dates, F.greatest(F.lit(1), F.floor(total / level)))
    more = F.least(n_dates, fewer + 1)

    def gain(n: Column) -> Column:
        return n * (s_curve(total / n, **curve) - s_curve(F.lit(0.0), **curve))

    return F.when(gain(more) > gain(fewer), more).otherwise(fewer)


def improved_plan(plan: DataFrame, curve: dict = MODEL_CURVE) -> DataFrame:
    """``plan`` (``market_id``, ``air_date``, ``grp``) with ``new_grp``: the best spread of each market's GRP over its dates.

    The dates that have the most GRP now keep it, the earlier ones first.  A
    market without any GRP stays as it is.
    """
    market = Window.partitionBy("market_id")
    ranked = plan.withColumn("place", F.row_number().over(market.orderBy(F.desc("grp"), "air_date")))
    known = ranked.withColumn("total", F.sum("grp").over(market)).withColumn("n", F.count(F.lit(1)).over(market))
    used = known.withColumn("used", best_number_of_dates(F.col("total"), F.col("n"), curve))
    share = F.when(F.col("place") <= F.col("used"), F.col("total") / F.col("used")).otherwise(0.0)
    return used.select("market_id", "air_date", "grp", share.alias("new_grp"))


def run_plan_optimum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the improved radio plan, and return per market what the current and the improved plan bring.

    Covers markets where the S-curve model finds that radio raises sales.
    Cancelled dates (null GRP) and negative ones are left out of the plan.
    """
    out = out_dir or scratch_path(spark, "radio-plan-optimum")
    effects = media_s_curve_model(spark, data_dir).where("term = 's_curve' and estimate > 0").select("market_id", F.col("estimate").alias("effect"))
    current = radio_plan_latest(spark, data_dir).where("grp >= 0").select("market_id", "air_date", "grp").join(effects, "market_id", "left_semi")
    improved_plan(current).write.parquet(out)
    plan = spark.read.schema("market_id long, air_date date, grp double, new_grp double").parquet(out).join(effects, "market_id")
    sales = {c: F.sum(F.col("effect") * s_curve(F.col(c), **MODEL_CURVE)) for c in ("grp", "new_grp")}
    totals = plan.groupBy("market_id").agg(F.count(F.lit(1)).alias("n_dates"), F.sum("grp").alias("total_grp"),
                                           sales["grp"].alias("planned_extra_sales"), sales["new_grp"].alias("best"))
    # An already best plan may come out a rounding error higher than its improvement.
    return totals.select("market_id", "n_dates", "total_grp", "planned_extra_sales", F.greatest("planned_extra_sales", "best").alias("best_extra_sales"))
