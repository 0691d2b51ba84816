"""Which campaigns bring engaged users?

A user's path is their sessions up to their first engagement.  Each path gives one
credit to the campaign of its first session, one to that of its last, and one
shared equally by all its sessions.  Sessions without a campaign are a group of
their own.  All steps are grouped aggregates that combine before the shuffle, so a
user with a tenth of all sessions costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.time import epoch_to_local
from bramble.operators.dedupe import latest_by_key
from bramble.sources.tables import read_table


def campaign_credit(sessions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per ``campaign_id``: all its sessions, and its first-touch, last-touch and shared credit.

    Of several versions of a session the latest to arrive counts, then the latest
    start, then the greatest campaign.  Sessions that start together go by number.
    """
    versions = sessions.select("user_id", "session_number", "received_at", "session_start_date", "campaign_id")
    visits = latest_by_key(versions, ["user_id", "session_number"],
                           [("received_at", "max"), ("session_start_date", "max"), ("campaign_id", "max")])
    engaged = engagements.groupBy("user_id").agg(epoch_to_local(F.min("engagement_unix_timestamp")).alias("engaged_at"))
    start, number = F.col("session_start_date"), F.col("session_number")
    path = visits.join(engaged, "user_id").where(start <= F.col("engaged_at"))
    users = path.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("length"), F.min(F.struct(start, number, "campaign_id")).alias("first"),
        F.max(F.struct(start, (-number).alias("number"), "campaign_id")).alias("last"))
    shares = path.groupBy("user_id", "campaign_id").agg(F.count(F.lit(1)).alias("n")).join(users.select("user_id", "length"), "user_id")

    names = ["n_sessions", "first_touch", "last_touch", "shared_credit"]

    def credit(rows: DataFrame, campaign: str, name: str, value=F.lit(1)) -> DataFrame:
        return rows.select(F.col(campaign).alias("campaign_id"), *[(value if c == name else F.lit(0)).cast(
            "double" if c == "shared_credit" else "long").alias(c) for c in names])

    credits = (credit(visits, "campaign_id", "n_sessions").unionByName(credit(users, "first.campaign_id", "first_touch"))
               .unionByName(credit(users, "last.campaign_id", "last_touch"))
               .unionByName(credit(shares, "campaign_id", "shared_credit", F.col("n") / F.col("length"))))
    return credits.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in names])


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of every campaign in the session log for the users' first engagements."""
    return campaign_credit(read_table(spark, data_dir, "web_sessions"), read_table(spark, data_dir, "engagement_log"))


CAMPAIGN_ATTRIBUTION_SQL = """
WITH s AS (SELECT user_id, session_number, session_start_date AS t, campaign_id FROM web_sessions
      QUALIFY row_number() OVER (PARTITION BY user_id, session_number
          ORDER BY received_at DESC, session_start_date DESC, campaign_id DESC NULLS LAST) = 1),
e AS (SELECT user_id, make_timestamp(min(engagement_unix_timestamp) * 1000000) AS engaged_at
      FROM engagement_log GROUP BY user_id),
p AS (SELECT s.*, row_number() OVER (PARTITION BY user_id ORDER BY t, session_number) AS from_first,
             row_number() OVER (PARTITION BY user_id ORDER BY t DESC, session_number) AS from_last,
             count(*) OVER (PARTITION BY user_id) AS length
      FROM s JOIN e USING (user_id) WHERE t <= engaged_at),
c AS (SELECT campaign_id, count(*) FILTER (from_first = 1) AS first_touch, count(*) FILTER (from_last = 1) AS last_touch,
             sum(1.0::DOUBLE / length) AS shared_credit FROM p GROUP BY campaign_id),
a AS (SELECT campaign_id, count(*) AS n_sessions FROM s GROUP BY campaign_id)
SELECT a.campaign_id, n_sessions, coalesce(first_touch, 0) AS first_touch, coalesce(last_touch, 0) AS last_touch,
       coalesce(shared_credit, 0) AS shared_credit
FROM a LEFT JOIN c ON a.campaign_id IS NOT DISTINCT FROM c.campaign_id
"""
