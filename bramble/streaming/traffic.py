"""Streaming jobs over the session and engagement logs.

``daily_domain_traffic``
    Sessions and pageviews per day of session start and domain.  A row
    counts when it arrives at most ``allowed_lateness_days`` after its
    session start (an explicit rule on the row, so the result never depends
    on how deliveries are split into batches); the same allowance is the
    event-time watermark, which bounds the de-duplication and aggregation
    state to the open days.  A session's event time is its start, or its
    arrival if that is earlier, so a session dated in the future counts on its
    day but does not close the days of others.  Deliveries come in order of
    arrival.  ``read_daily_traffic`` reads the table behind the update log.

``first_engagement``
    Per user, the earliest engagement and its type, kept current whatever
    the arrival order.  The state is one small row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bramble.functions.time import epoch_to_local, instant_day, wall_clock_instant
from bramble.streaming.sinks import read_update_log, write_update_log

TRAFFIC_KEYS = ["event_day", "day", "domain"]
FIRST_ENGAGEMENT_KEYS = ["user_id"]

_STORE = "spark.sql.streaming.stateStore"
#: State on the executors' disks: the default store holds every key in memory, in two versions.
DISK_STATE = {f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
              f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false"}


def daily_domain_traffic(sessions: DataFrame, allowed_lateness_days: int = 30) -> DataFrame:
    """Streaming (event_day, day, domain, n_sessions, pageviews) over a session stream, in update mode.

    ``event_day`` differs from ``day`` only for sessions dated after their arrival.
    """
    lateness = f"{allowed_lateness_days} days"
    start, arrival = F.col("session_start_date"), F.col("received_at")
    on_time = sessions.where(arrival <= F.timestamp_add("DAY", F.lit(allowed_lateness_days), start))
    distinct_rows = (on_time.withColumn("_event", wall_clock_instant(F.least(start, arrival)))
                     .withWatermark("_event", lateness).dropDuplicates())
    by_day = distinct_rows.groupBy(F.window("_event", "1 day").alias("w"), start.cast("date").alias("day"),
                                   F.lower(F.trim(F.col("domain"))).alias("domain"))
    counted = by_day.agg(F.count(F.lit(1)).alias("n_sessions"),
                         F.coalesce(F.sum("pageviews"), F.lit(0)).cast("long").alias("pageviews"))
    return counted.select(instant_day(F.col("w.start")).alias("event_day"), "day", "domain", "n_sessions", "pageviews")


def read_daily_traffic(spark: SparkSession, path: str) -> DataFrame:
    """The current (day, domain, n_sessions, pageviews) behind the update log at ``path``."""
    log = read_update_log(spark, path, TRAFFIC_KEYS,
                          "event_day date, day date, domain string, n_sessions bigint, pageviews bigint")
    return log.groupBy("day", "domain").agg(F.sum("n_sessions").alias("n_sessions"), F.sum("pageviews").alias("pageviews"))


def first_engagement(engagements: DataFrame) -> DataFrame:
    """Streaming (user_id, first_engagement, engagement_type) over an engagement stream, in update mode.

    Ties on time go to the smaller normalised type text.
    """
    events = engagements.select(
        "user_id",
        F.struct(epoch_to_local(F.col("engagement_unix_timestamp")).alias("t"),
                 F.lower(F.trim(F.col("engagement_type"))).alias("type")).alias("e"))
    first = events.groupBy("user_id").agg(F.min("e").alias("e"))
    return first.select("user_id", F.col("e.t").alias("first_engagement"), F.col("e.type").alias("engagement_type"))


def start_update_log(aggregate: DataFrame, out_path: str, checkpoint: str, name: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an update log at ``out_path``.

    Its state is kept on disk; a checkpoint that began with another store goes on with that one.
    """
    writer = (aggregate.writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_update_log(out_path)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    conf = aggregate.sparkSession.conf
    before = {key: conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            conf.set(key, value)
        return writer.start()  # the query has its own copy of the settings
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
