"""Keyed upsert of session deliveries into a day-partitioned table.

Each micro-batch is merged on (user_id, session_number): the row with the
latest ``received_at`` wins, ties going to the later ``session_start_date``
and then to the full row.  That rule is associative, commutative and
idempotent, so the final table depends neither on batch sizes nor on a batch
being replayed after a restart.

Layout: the table is partitioned by ``part_day``, the day of the session
start when the key was first stored, and a key never changes partition.
A batch therefore rewrites only the days its keys live in (mostly the last
few weeks, since deliveries are at most weeks late), through Spark's dynamic
partition overwrite; untouched days are never read or written.  Steps per
batch:

1. reduce the batch to one row per key (grouped ``max``, map-side combined);
2. locate the batch keys already stored: a join of the batch keys with the
   key columns of the table (a broadcast hash join when the batch is small,
   a shuffle join otherwise, chosen by adaptive execution);
3. merge the batch with the stored rows of the days that it touches and the
   table already holds, and write the result to a staging folder named after
   the batch id;
4. overwrite the touched days of the table: days already held from the
   staging folder, new days from the batch.

Overwriting a day removes its old files first, so a stop during step 4 can
leave a held day missing from the table.  A replay of the batch then finds
it in the staging folder.  New days have no rows but the batch's own, so they
are written once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bramble.operators.dedupe import latest_by_key

SESSION_KEYS = ["user_id", "session_number"]
SESSION_COLUMNS = ["user_id", "session_number", "session_start_date", "pageviews", "domain", "received_at"]
PREFERENCE = [("received_at", "max"), ("session_start_date", "max")]
MAX_TOUCHED_DAYS = 100_000
WRITERS_PER_DAY = 4
NO_DAY = "__HIVE_DEFAULT_PARTITION__"   # what Spark's writer calls the partition of nulls


def _path(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_success(spark: SparkSession, path: str) -> bool:
    """Whether a plain (non-dynamic) write to ``path`` committed."""
    marker, files = _path(spark, path.rstrip("/") + "/_SUCCESS")
    return files.exists(marker)


def _days_in(spark: SparkSession, path: str) -> set[str]:
    """The days that the table at ``path`` holds, by the names of their folders."""
    folder, files = _path(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return {name.removeprefix("part_day=") for name in names if name.startswith("part_day=")}


def _by_day(rows: DataFrame) -> DataFrame:
    """One task per day and salt bucket writes each day's files.

    That gives few files per day, and a day holding a large share of the batch
    is still split four ways.
    """
    return rows.repartition("part_day", F.pmod(F.xxhash64(*SESSION_KEYS), F.lit(WRITERS_PER_DAY)))


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, staging_root: str) -> None:
    """Merge one delivery batch into the table at ``table_dir``."""
    spark = batch.sparkSession
    staging = f"{staging_root.rstrip('/')}/batch_id={batch_id}"
    replayed = _has_success(spark, staging)
    held, staged = _days_in(spark, table_dir), _days_in(spark, staging) if replayed else set()
    day = F.coalesce(F.col("part_day").cast("string"), F.lit(NO_DAY))

    placed = latest_by_key(batch.select(*SESSION_COLUMNS), SESSION_KEYS, PREFERENCE)
    stored = [spark.read.parquet(path) for path, days in ((table_dir, held), (staging, staged)) if days]
    if stored:
        keys = [rows.select(*SESSION_KEYS, "part_day") for rows in stored]
        placed = placed.join(keys[0] if len(keys) == 1 else keys[0].union(keys[1]).distinct(), SESSION_KEYS, "left")
        placed = placed.withColumn("part_day", F.coalesce("part_day", F.to_date("session_start_date"))).persist()
    else:
        placed = placed.withColumn("part_day", F.to_date("session_start_date"))

    if held and not replayed:
        touched = [r.day for r in placed.select(day.alias("day")).distinct().limit(MAX_TOUCHED_DAYS + 1).collect()]
        if len(touched) > MAX_TOUCHED_DAYS:
            raise ValueError("a batch touches more days than the merge bound")
        staged = held.intersection(touched)
        if staged:
            both = stored[0].unionByName(placed).where(day.isin(sorted(staged)))
            merged = latest_by_key(both, SESSION_KEYS + ["part_day"], PREFERENCE)
            _by_day(merged).write.mode("overwrite").partitionBy("part_day").parquet(staging)
    rows = _by_day(placed.where(~day.isin(sorted(staged))))
    if staged:
        rows = rows.unionByName(spark.read.parquet(staging))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part_day").parquet(table_dir)
    placed.unpersist()


def start_session_upsert(sessions: DataFrame, table_dir: str, checkpoint: str, name: str = "session_upsert",
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Merge a session stream into the keyed table at ``table_dir`` batch by batch."""
    staging_root = os.path.join(checkpoint, "staging") if "://" not in checkpoint else f"{checkpoint}/staging"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, staging_root)

    writer = (sessions.writeStream.queryName(name).option("checkpointLocation", f"{checkpoint}/state")
              .foreachBatch(merge))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_session_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table without its layout column."""
    return spark.read.parquet(table_dir).select(*SESSION_COLUMNS)
