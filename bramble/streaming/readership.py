"""Running per client and page totals of the reading exports, as a stream.

Export files may arrive in any order and at any time.  A row re-delivered in a
later batch is recognised by the de-duplication state, which keeps every row
seen; ``traffic.start_update_log`` keeps this state on disk.  Rows are
then summed per (client_id, link) with the latest export date seen.  The
aggregation combines partially before its shuffle, so a page that holds a
large share of the rows (one hot article) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTALS_KEYS = ["client_id", "link"]


def interaction_totals(exports: DataFrame) -> DataFrame:
    """Streaming (client_id, link, pageviews, q_pageviews, reads, last_export_date), in update mode."""
    return exports.dropDuplicates().groupBy(*TOTALS_KEYS).agg(
        F.coalesce(F.sum("pageviews"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.sum("q_pageviews"), F.lit(0)).cast("long").alias("q_pageviews"),
        F.coalesce(F.sum("reads"), F.lit(0)).cast("long").alias("reads"),
        F.max("export_date").alias("last_export_date"))
