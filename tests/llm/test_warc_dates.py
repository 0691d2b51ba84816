"""Record dates of web archives are in UTC whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

from bramble.llm import warc


def test_dates_are_utc(spark, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(1, "http://a.example/", "<p>x</p>")], "page_id long, url string, html string")
        warc.write_archives(pages, f"{tmp_path}/archive")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    lines = [r.value for r in spark.read.text(f"{tmp_path}/archive").collect()]
    date = next(line for line in lines if line.startswith("WARC-Date: ")).strip().removeprefix("WARC-Date: ")
    written = dt.datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=10)
