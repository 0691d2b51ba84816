"""Fixed schemas of the input tables and a reader that enforces them.

Every job reads its input through :func:`read_table`, so a file whose
columns drift from the agreed types fails at the scan instead of deep inside
a plan.  Only the columns a job selects are read: Parquet column pruning and
predicate pushdown apply to the schema-bound scan as to any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": _struct(
        ("user_id", _S), ("session_number", _I), ("session_start_date", _TS),
        ("unix_timestamp", _L), ("campaign_id", _I), ("domain", _S),
        ("entry", _S), ("referral", _S), ("pageviews", _L),
        ("transactions", _L), ("received_at", _TS)),
    "engagement_log": _struct(
        ("user_id", _S), ("site_id", _I), ("engagement_unix_timestamp", _L),
        ("engagement_type", _S), ("custom_properties", _S), ("received_at", _TS)),
    "media_days": _struct(
        ("market_id", _L), ("datetime_nl", _DT), ("sales_unused", _I),
        ("day_of_the_week", _S), ("sales", _D), ("radio_grp", _D),
        ("seasonality_monday", _I), ("seasonality_tuesday", _I),
        ("seasonality_thursday", _I), ("seasonality_friday", _I),
        ("seasonality_saturday", _I), ("seasonality_sunday", _I)),
    "radio_plan": _struct(
        ("market_id", _L), ("air_date", _DT), ("grp", _D),
        ("plan_version", _I), ("updated_at", _TS)),
    "article_catalogue": _struct(
        ("article_id", _L), ("title", _S), ("link", _S), ("published_at", _TS),
        ("tags", T.ArrayType(_S, True)), ("content_html", _S), ("content_text", _S)),
    "crawled_pages": _struct(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS),
        ("http_status", _I), ("html", _S)),
    "reading_exports": _struct(
        ("client_id", _S), ("link", _S), ("pageviews", _L), ("q_pageviews", _L),
        ("reads", _L), ("export_file", _S), ("export_date", _DT)),
    "signup_points": _struct(
        ("point_id", _L), ("dataset", _S), ("length", _D), ("width", _D),
        ("target", _I), ("name", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
