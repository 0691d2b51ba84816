"""Conversion analysis: how does the chance of converting grow with the
pageviews a visitor accumulates before their first engagement?

Pipeline: sessions and engagements are read with fixed schemas and
de-duplicated; the first engagement per user is a grouped minimum; sessions
are joined to it and kept up to that moment; an ordered per-user scan marks
the converting (latest remaining) session and accumulates pageviews.  The
training table feeds an unpenalised logit, its probability curve and a
bootstrap band.

Users who never engage drop out, so the fitted probability is conditional
on converting eventually.  Per-user scans use :func:`ordered_scan`, which
stays balanced when one user (a crawler) holds a large share of sessions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.time import epoch_to_local
from bramble.operators.dedupe import latest_by_key
from bramble.operators.logistic import bootstrap_logits, compress_binary, fit_logit
from bramble.operators.sequence import crowded_keys, ordered_scan
from bramble.session import scratch_path
from bramble.sources.delimited import read_delimited, write_delimited
from bramble.sources.tables import read_table

TRAINING_SCHEMA = ("datetime_session timestamp_ntz, user_id string, session_number int, "
                   "pageviews bigint, datetime_first_engagement timestamp_ntz, "
                   "is_conversion boolean, pageviews_cumsum bigint")


def session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: (user_id, session_number, session_start_date, pageviews).

    A session that was delivered again with corrections counts as it arrived
    last.  Of versions that arrived together, the earliest start stays, then
    the most pageviews.
    """
    delivered = read_table(spark, data_dir, "web_sessions").select(
        "user_id", "session_number", "session_start_date", "pageviews", "received_at")
    return latest_by_key(delivered, ["user_id", "session_number"],
                         [("received_at", "max"), ("session_start_date", "min")]).drop("received_at")


def engagement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engagement rows with their UTC wall-clock time."""
    return (read_table(spark, data_dir, "engagement_log").distinct()
            .withColumn("engagement_time", epoch_to_local(F.col("engagement_unix_timestamp"))))


def first_engagement_of(engagements: DataFrame) -> DataFrame:
    """Earliest engagement per user with the user's distinct engagement count."""
    first = (engagements.groupBy("user_id")
             .agg(F.min("engagement_unix_timestamp").alias("first_epoch"),
                  F.count(F.lit(1)).alias("n_engagements")))
    return first.select("user_id", epoch_to_local(F.col("first_epoch")).alias("first_engagement"),
                        "first_epoch", "n_engagements")


def first_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest engagement time per user, every engagement type counted."""
    return first_engagement_of(engagement_rows(spark, data_dir))


def build_training_table(sessions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Sessions up to each engaged user's first engagement, labelled.

    ``is_conversion`` marks the latest remaining session (ties to the lower
    session number); ``pageviews_cumsum`` is the running pageview sum in
    (start, session_number) order, nulls adding 0.
    """
    first = (engagements.groupBy("user_id")
             .agg(F.min("engagement_unix_timestamp").alias("_fe"))
             .select("user_id", epoch_to_local(F.col("_fe")).alias("datetime_first_engagement")))
    kept = (sessions.withColumnRenamed("session_start_date", "datetime_session")
            .join(first, "user_id", "inner")
            .where(F.col("datetime_session") <= F.col("datetime_first_engagement")))
    latest = F.struct(F.col("datetime_session"), (-F.col("session_number")).alias("neg_sn"))
    scanned = ordered_scan(kept, ["user_id"], ["datetime_session", "session_number"],
                           bucket=F.to_date("datetime_session"),
                           sums={"pageviews_cumsum": F.col("pageviews")},
                           key_max={"_latest": latest})
    return scanned.select(
        "datetime_session", "user_id", "session_number", "pageviews", "datetime_first_engagement",
        (latest == F.col("_latest")).alias("is_conversion"),
        F.col("pageviews_cumsum").cast("bigint").alias("pageviews_cumsum"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion training table as a lazy plan."""
    return build_training_table(session_rows(spark, data_dir), engagement_rows(spark, data_dir))


def write_training_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the training table as Parquet; return the written table."""
    path = out_path or scratch_path(spark, "conversion-training")
    training_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_training_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training table as delimited text with a header and read it back."""
    path = out_path or scratch_path(spark, "conversion-export")
    write_delimited(training_table(spark, data_dir), path)
    return read_delimited(spark, path, _schema(spark, TRAINING_SCHEMA))


def _schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


def _fit(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame]:
    compressed = compress_binary(training_table(spark, data_dir), "pageviews_cumsum", "is_conversion").cache()
    return fit_logit(compressed), compressed


def conversion_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of conversion on cumulative pageviews."""
    fit, _ = _fit(spark, data_dir)
    rows = [(term, fit["estimate"][i], fit["std_error"][i], fit["z"][i], fit["p_value"][i],
             fit["n_obs"], fit["pseudo_r2"]) for i, term in enumerate(["intercept", "pageviews_cumsum"])]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, "
                                       "p_value double, n_obs bigint, pseudo_r2 double")


def probability_curve(spark: SparkSession, b0: float, b1: float, points: int = 50) -> DataFrame:
    """P(conversion) at X = 0 .. points-1 for coefficients (b0, b1)."""
    x = F.col("id").cast("double")
    return spark.range(points).select(
        x.alias("X"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(b0) + F.lit(b1) * x)))).alias("y_hat"))


def conversion_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted conversion probability at 0 to 49 cumulative pageviews."""
    fit, _ = _fit(spark, data_dir)
    return probability_curve(spark, fit["estimate"][0], fit["estimate"][1])


def conversion_bootstrap_band(spark: SparkSession, data_dir: str, replicates: int = 500,
                              points: int = 50, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Percentile band of the conversion curve over bootstrap refits.

    Each replicate reweights the compressed (x, label) counts with Poisson
    draws (the Poisson bootstrap, which needs no global resampling).  Every
    replicate has a curve, and the band per X is their percentile interval.
    """
    fit, compressed = _fit(spark, data_dir)
    beta = bootstrap_logits(compressed, fit["estimate"], replicates, seed)
    compressed.unpersist()
    xs = np.arange(points, dtype=float)
    curves = 1.0 / (1.0 + np.exp(-(beta[:, :1] + beta[:, 1:] * xs)))
    lower, upper = np.quantile(curves, [(1 - level) / 2, (1 + level) / 2], axis=0)
    band = spark.createDataFrame(pd.DataFrame({"X": xs, "lower": lower, "upper": upper, "n_replicates": replicates}))
    point = probability_curve(spark, fit["estimate"][0], fit["estimate"][1], points)
    return point.join(band, "X").select("X", "y_hat", "lower", "upper", "n_replicates")


def pageviews_since_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, pageviews accumulated since the previous engaged session.

    Sessions and engagements form one per-user stream ordered by time
    (a session sorts before an engagement at the same instant).  Users with
    very many rows are scanned day by day, all others in one piece.
    """
    sessions = session_rows(spark, data_dir)
    engagements = engagement_rows(spark, data_dir)
    stream = (sessions.select("user_id", F.col("session_start_date").alias("_t"), F.lit(0).alias("_kind"),
                              "session_number", "pageviews")
              .unionByName(engagements.select("user_id", F.col("engagement_time").alias("_t"),
                                              F.lit(1).alias("_kind"),
                                              F.lit(None).cast("int").alias("session_number"),
                                              F.lit(None).cast("bigint").alias("pageviews")))
              .where(F.col("user_id").isNotNull()))
    users = [read_table(spark, data_dir, table).select("user_id") for table in ("web_sessions", "engagement_log")]
    crowded = crowded_keys(users[0].unionByName(users[1]), "user_id")
    return (_since_engagement(stream.where(~crowded), None)
            .unionByName(_since_engagement(stream.where(crowded), F.to_date("_t"))))


def _since_engagement(stream: DataFrame, bucket: Column | None) -> DataFrame:
    """The sessions of ``stream`` with their pageviews since the previous engaged session.

    A first scan carries the running pageview total, whether a session came
    before, and whether an engagement comes before the next session; a second
    scan carries the total as of the latest earlier engagement that follows a
    session, so the count restarts after each engaged session.  Sessions
    without a start count as earlier than all others and drop out.
    """
    order = ["_t", "_kind", "session_number"]
    is_engagement = F.col("_kind") == 1
    numbered = F.col("session_number").isNotNull()
    first = ordered_scan(stream, ["user_id"], order, bucket,
                         sums={"_total": F.col("pageviews")},
                         prev={"_after_session": F.when(numbered, True)},
                         following={"_engaged": F.when(is_engagement, True).when(numbered, False)})
    first = first.where(F.col("_t").isNotNull())
    second = ordered_scan(first, ["user_id"], order, bucket,
                          prev={"_at_engagement": F.when(is_engagement & F.col("_after_session"), F.col("_total"))})
    return second.where(~is_engagement).select(
        "user_id", "session_number", F.col("_t").alias("session_start_date"),
        (numbered & F.coalesce(F.col("_engaged"), F.lit(False))).alias("is_engaged"),
        (F.col("_total") - F.coalesce(F.col("_at_engagement"), F.lit(0))).cast("bigint").alias("pageviews_since"))


def session_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive per-user session numbers in time order beside the delivered ones."""
    delivered = latest_by_key(read_table(spark, data_dir, "web_sessions"), ["user_id", "session_number"],
                              [("received_at", "max"), ("session_start_date", "min")])
    scanned = ordered_scan(delivered.select("user_id", "session_number", "session_start_date"),
                           ["user_id"], ["session_start_date", "session_number"],
                           bucket=F.to_date("session_start_date"),
                           sums={"seq": F.lit(1)}, prev={"_prev_sn": F.col("session_number")})
    return scanned.select(
        "user_id", "session_number", "session_start_date", F.col("seq").cast("bigint").alias("seq"),
        (F.col("session_number") != F.coalesce(F.col("_prev_sn"), F.lit(0)) + 1).alias("gap"))


# DuckDB statement of the training table over views named after the input
# tables; it states the same result with plain window functions.
TRAINING_TABLE_SQL = """
WITH s AS (SELECT user_id, session_number, session_start_date, pageviews FROM web_sessions
      QUALIFY row_number() OVER (PARTITION BY user_id, session_number
          ORDER BY received_at DESC, session_start_date, pageviews DESC NULLS LAST) = 1),
f AS (SELECT user_id, make_timestamp(min(engagement_unix_timestamp) * 1000000) AS fe
      FROM engagement_log GROUP BY user_id),
k AS (SELECT s.*, f.fe FROM s JOIN f USING (user_id) WHERE s.session_start_date <= f.fe)
SELECT session_start_date AS datetime_session, user_id, session_number, pageviews,
       fe AS datetime_first_engagement,
       row_number() OVER (PARTITION BY user_id ORDER BY session_start_date DESC, session_number) = 1
           AS is_conversion,
       CAST(sum(coalesce(pageviews, 0)) OVER (PARTITION BY user_id ORDER BY session_start_date, session_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS pageviews_cumsum
FROM k
"""

FIRST_ENGAGEMENT_SQL = """
SELECT user_id, make_timestamp(min(engagement_unix_timestamp) * 1000000) AS first_engagement,
       min(engagement_unix_timestamp) AS first_epoch, count(*) AS n_engagements
FROM (SELECT DISTINCT * FROM engagement_log) GROUP BY user_id
"""

PAGEVIEWS_SINCE_ENGAGEMENT_SQL = """
WITH s AS (SELECT user_id, session_number, session_start_date, pageviews FROM web_sessions
      QUALIFY row_number() OVER (PARTITION BY user_id, session_number
          ORDER BY received_at DESC, session_start_date, pageviews DESC NULLS LAST) = 1),
n AS (SELECT *, lead(session_start_date) OVER (PARTITION BY user_id
             ORDER BY session_start_date, session_number) AS next_start FROM s),
e AS (SELECT DISTINCT user_id, make_timestamp(engagement_unix_timestamp * 1000000) AS et FROM engagement_log),
g AS (SELECT n.*, EXISTS (SELECT 1 FROM e WHERE e.user_id = n.user_id AND e.et >= n.session_start_date
             AND (n.next_start IS NULL OR e.et < n.next_start)) AS is_engaged FROM n),
seg AS (SELECT *, coalesce(sum(CASE WHEN is_engaged THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
             ORDER BY session_start_date, session_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS segment FROM g)
SELECT user_id, session_number, session_start_date, is_engaged,
       CAST(sum(coalesce(pageviews, 0)) OVER (PARTITION BY user_id, segment
            ORDER BY session_start_date, session_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS pageviews_since
FROM seg
"""

SESSION_RENUMBERING_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, session_number
             ORDER BY received_at DESC, session_start_date) AS rn FROM (SELECT DISTINCT * FROM web_sessions))
           WHERE rn = 1)
SELECT user_id, session_number, session_start_date,
       row_number() OVER (PARTITION BY user_id ORDER BY session_start_date, session_number) AS seq,
       session_number <> coalesce(lag(session_number) OVER (PARTITION BY user_id
             ORDER BY session_start_date, session_number), 0) + 1 AS gap
FROM d
"""
