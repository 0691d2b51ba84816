"""Idempotent micro-batch sinks.

Streaming aggregations in update mode emit, per micro-batch, the current
value of every key the batch changed.  ``write_update_log`` stores each
batch under ``batch_id=<n>`` with overwrite semantics, so a batch replayed
after a failure replaces its own earlier output instead of adding to it.
``read_update_log`` resolves the log to the current table: per key, the row
of the latest batch.  That is a grouped ``max``, combined map-side, so a key
updated by many batches never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from bramble.operators.dedupe import latest_by_key


def write_update_log(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows to the log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def read_update_log(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table behind an update log: per key, the row of the latest batch."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":  # only a log without any batch is empty
            raise
        return spark.createDataFrame([], schema)
    log = log.withColumn("batch_id", F.col("batch_id").cast("long"))
    current = latest_by_key(log, list(keys), [("batch_id", "max")])
    return current.drop("batch_id")
