"""Session and engagement ingest against DuckDB statements."""

from __future__ import annotations

import numpy as np


def test_properties_edge_cases(spark):
    from pyspark.sql import functions as F
    from bramble.functions.properties import parse_properties, properties_valid
    rows = [("{'gender': 'f', 'age': 34, 'country': 'NL'}", True), ("{}", True), (None, True),
            ("{'gender': 'x', 'age'", False), ("{'age': None}", True), ("{'age': 'abc'}", False)]
    df = spark.createDataFrame(rows, "p string, ok boolean")
    got = df.select("ok", properties_valid(F.col("p")).alias("v"), parse_properties(F.col("p")).alias("s")).collect()
    assert all(r.ok == r.v for r in got)
    assert got[0].s.age == 34 and got[4].s.age is None
