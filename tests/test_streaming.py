"""Streaming jobs on small hand-built deliveries: merge rules, replayed batches and restarts."""

from __future__ import annotations

import datetime as dt
import os


from bramble.session import scratch_path
from bramble.sources.tables import SCHEMAS
from bramble.streaming import traffic, upsert
from bramble.streaming.sinks import read_update_log

D = dt.datetime


def _sessions(spark, rows):
    full = [(u, n, s, None, None, dom, "/", None, pv, 0, r) for u, n, s, pv, dom, r in rows]
    return spark.createDataFrame(full, SCHEMAS["web_sessions"])


def test_merge_batch_rules_and_replay(spark):
    work = scratch_path(spark, "upsert-test")
    table, staging = os.path.join(work, "table"), os.path.join(work, "staging")
    first = _sessions(spark, [
        ("a", 1, D(2024, 1, 1, 10), 3, "x.example", D(2024, 1, 1, 11)),
        ("b", 1, D(2024, 1, 2, 10), 5, "x.example", D(2024, 1, 2, 11)),
        ("b", 1, D(2024, 1, 2, 10), 5, "x.example", D(2024, 1, 2, 11)),   # exact repeat
        ("c", 7, D(2024, 1, 3, 9), 1, "y.example", D(2024, 1, 4, 0)),
    ])
    second = _sessions(spark, [
        ("a", 1, D(2024, 1, 5, 10), 9, "x.example", D(2024, 1, 6, 0)),    # later delivery moves the start day
        ("c", 7, D(2024, 1, 3, 8), 2, "y.example", D(2024, 1, 4, 0)),     # same arrival, earlier start: loses
        ("c", 7, D(2024, 1, 3, 12), 4, "y.example", D(2024, 1, 4, 0)),    # same arrival, later start: wins
        ("d", 2, D(2024, 1, 1, 23), None, "z.example", D(2024, 1, 25)),   # weeks late, null pageviews
    ])
    upsert.merge_batch(first, 0, table, staging)
    upsert.merge_batch(second, 1, table, staging)
    upsert.merge_batch(second, 1, table, staging)   # a replay after a restart changes nothing
    got = {(r.user_id, r.session_number): (r.session_start_date, r.pageviews)
           for r in upsert.read_session_table(spark, table).collect()}
    assert got == {("a", 1): (D(2024, 1, 5, 10), 9), ("b", 1): (D(2024, 1, 2, 10), 5),
                   ("c", 7): (D(2024, 1, 3, 12), 4), ("d", 2): (D(2024, 1, 1, 23), None)}


def test_new_days_are_written_once_and_held_days_survive_a_stop(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    row = lambda user, day, pageviews, received: (user, 1, day and D(2024, 1, day, 10), pageviews, "x.example",
                                                  D(2024, 1, received))
    upsert.merge_batch(_sessions(spark, [row("a", 1, 1, 2), row("b", 1, 2, 2), row("c", 2, 3, 3), row("n", None, 4, 3)]),
                       0, table, staging)
    second = _sessions(spark, [row("a", 3, 5, 4), row("d", 3, 6, 4), row("e", 4, 7, 4), row("m", None, 8, 4)])
    upsert.merge_batch(second, 1, table, staging)
    expected = {("a", 3, 5), ("b", 1, 2), ("c", 2, 3), ("d", 3, 6), ("e", 4, 7), ("n", None, 4), ("m", None, 8)}
    read = lambda: sorted(((r.user_id, r.session_start_date and r.session_start_date.day, r.pageviews)
                           for r in upsert.read_session_table(spark, table).collect()), key=str)
    assert read() == sorted(expected, key=str)
    days = lambda folder: {name.partition("=")[2] for name in os.listdir(folder) if name.startswith("part_day=")}
    assert not os.path.exists(f"{staging}/batch_id=0")
    assert days(f"{staging}/batch_id=1") == {"2024-01-01", upsert.NO_DAY}   # session a stays where it was stored first
    assert days(table) == {f"2024-01-0{d}" for d in range(1, 5)} | {upsert.NO_DAY}
    # a stop while days are replaced: one held day and one new day are missing
    for day in ("2024-01-01", "2024-01-03"):
        os.rename(f"{table}/part_day={day}", tmp_path / day)
    upsert.merge_batch(second, 1, table, staging)
    assert read() == sorted(expected, key=str)


def test_first_engagement_resumes_after_restart(spark):
    work = scratch_path(spark, "first-engagement-test")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    schema = SCHEMAS["engagement_log"]
    deliveries = [
        [("u1", 1, 1_700_000_100, "Signup ", None, D(2023, 11, 20)), ("u2", 2, 1_700_000_000, "download", "{}",
                                                                       D(2023, 11, 20))],
        [("u1", 1, 1_700_000_000, "newsletter", None, D(2023, 11, 21)),    # earlier, arrives later
         ("u2", 2, 1_700_000_000, "contact form", None, D(2023, 11, 21)),  # same time: smaller type wins
         ("u1", 1, 1_700_000_000, "newsletter", None, D(2023, 11, 21))],   # exact repeat
    ]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, f"d{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        query = traffic.start_update_log(traffic.first_engagement(stream), out, ckpt, f"first_engagement_{i}")
        query.awaitTermination()
    got = {r.user_id: (r.first_engagement, r.engagement_type)
           for r in read_update_log(spark, out, traffic.FIRST_ENGAGEMENT_KEYS).collect()}
    start = D(2023, 11, 14, 22, 13, 20)
    assert got == {"u1": (start, "newsletter"), "u2": (start, "contact form")}


def test_daily_traffic_drops_rows_past_the_allowance(spark):
    work = scratch_path(spark, "traffic-test")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    rows = _sessions(spark, [
        ("a", 1, D(2024, 3, 1, 10), 3, "X.example ", D(2024, 3, 1, 11)),
        ("a", 1, D(2024, 3, 1, 10), 3, "X.example ", D(2024, 3, 1, 11)),   # exact repeat counts once
        ("b", 1, D(2024, 3, 1, 12), None, "x.example", D(2024, 3, 30)),     # 29 days late: counts
        ("c", 1, D(2024, 3, 1, 12), 8, "x.example", D(2024, 4, 5)),         # 35 days late: dropped
    ])
    rows.write.parquet(landing)
    stream = spark.readStream.schema(SCHEMAS["web_sessions"]).parquet(landing)
    traffic.start_update_log(traffic.daily_domain_traffic(stream), out, ckpt, "traffic_test").awaitTermination()
    assert [tuple(r) for r in traffic.read_daily_traffic(spark, out).collect()] == [(dt.date(2024, 3, 1), "x.example", 2, 3)]


def test_a_session_dated_in_the_future_closes_no_day(spark):
    work = scratch_path(spark, "future-test")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    deliveries = [
        [("a", 1, D(2030, 1, 1, 10), 3, "x.example", D(2024, 3, 1, 11))],   # a wrong clock
        [("b", 1, D(2024, 3, 1, 12), 2, "x.example", D(2024, 3, 2)), ("c", 1, D(2030, 1, 1, 9), 1, "x.example", D(2024, 3, 2))],
        [("d", 1, D(2024, 3, 1, 13), 5, "x.example", D(2024, 3, 3))],
    ]
    for i, rows in enumerate(deliveries):
        _sessions(spark, rows).write.parquet(os.path.join(landing, f"d{i}"))
        stream = spark.readStream.schema(SCHEMAS["web_sessions"]).option("recursiveFileLookup", "true").parquet(landing)
        traffic.start_update_log(traffic.daily_domain_traffic(stream), out, ckpt, f"future_{i}").awaitTermination()
    assert sorted(map(tuple, traffic.read_daily_traffic(spark, out).collect())) == [
        (dt.date(2024, 3, 1), "x.example", 2, 7), (dt.date(2030, 1, 1), "x.example", 2, 4)]


def test_interaction_totals_count_a_redelivered_row_once(spark):
    from bramble.streaming import readership
    work = scratch_path(spark, "totals-test")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "checkpoint"))
    schema = SCHEMAS["reading_exports"]
    jan, feb, aug = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 8, 31)
    deliveries = [
        [("1.10", "/blog/a-1/", 3, None, 0, "jan.csv", jan), ("1.1", "/blog/a-1/", 1, 1, 1, "jan.csv", jan)],
        [("1.10", "/blog/a-1/", 3, None, 0, "jan.csv", jan),   # the January row delivered again
         ("1.10", "/blog/a-1/", 2, 2, 1, "feb.csv", feb)],
        [("1.1", "/blog/a-1/", 1, 0, 0, "aug.csv", aug)],
        [("2.2", "/blog/a-1/", 7, 0, 0, "jan2.csv", jan)],   # arrives half a year late and still counts
    ]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, f"d{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        traffic.start_update_log(readership.interaction_totals(stream), out, ckpt, f"totals_{i}").awaitTermination()
    got = sorted(tuple(r) for r in read_update_log(spark, out, readership.TOTALS_KEYS).select(
        "client_id", "link", "pageviews", "q_pageviews", "reads", "last_export_date").collect())
    # "1.10" and "1.1" are equal as numbers but are different clients
    assert got == [("1.1", "/blog/a-1/", 2, 1, 1, aug), ("1.10", "/blog/a-1/", 5, 2, 1, feb),
                   ("2.2", "/blog/a-1/", 7, 0, 0, jan)]


def test_stream_state_is_kept_on_disk(spark):
    work = scratch_path(spark, "disk-state-test")
    schema = SCHEMAS["engagement_log"]
    landing = os.path.join(work, "landing")
    spark.createDataFrame([("u1", 1, 1_700_000_000, "signup", None, D(2023, 11, 20))], schema).write.parquet(landing)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    query = traffic.start_update_log(traffic.first_engagement(spark.readStream.schema(schema).parquet(landing)),
                                     os.path.join(work, "out"), os.path.join(work, "checkpoint"), "disk_state")
    query.awaitTermination()
    metrics = [name for p in query.recentProgress for op in p["stateOperators"] for name in op["customMetrics"]]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(setting) == before
