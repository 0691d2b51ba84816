"""Conversion pipeline against DuckDB statements and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bramble.operators.sequence import ordered_scan
from bramble.plans import conversion as conv
from bramble.sources.tables import SCHEMAS
from tests.oracle import assert_matches
from tests.shuffles import exchanged_rows


def test_training_table_matches_sql(spark, sf001):
    assert_matches(conv.training_table(spark, sf001), conv.TRAINING_TABLE_SQL, sf001)


def test_first_engagement_matches_sql(spark, sf001):
    assert_matches(conv.first_engagement(spark, sf001), conv.FIRST_ENGAGEMENT_SQL, sf001)


def test_pageviews_since_matches_sql(spark, sf001):
    assert_matches(conv.pageviews_since_engagement(spark, sf001), conv.PAGEVIEWS_SINCE_ENGAGEMENT_SQL, sf001)


def test_renumbering_matches_sql(spark, sf001):
    assert_matches(conv.session_renumbering(spark, sf001), conv.SESSION_RENUMBERING_SQL, sf001)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "user_id string, session_number int, session_start_date timestamp_ntz, "
                                       "pageviews bigint")


def _engagements(spark, rows):
    return spark.createDataFrame(rows, "user_id string, engagement_unix_timestamp bigint")


def _epoch(h):
    return int(dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc).timestamp())


def test_training_table_hand_rows(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h)
    sessions = _sessions(spark, [("u", 1, t(9), 3), ("u", 2, t(10), 4), ("u", 3, t(11), 5),
                                 ("never", 1, t(9), 1), ("early", 1, t(9), 1),
                                 ("tie", 1, t(9), 1), ("tie", 2, t(9), 2)])
    engagements = _engagements(spark, [("u", _epoch(10)), ("u", _epoch(12)), ("early", _epoch(8)),
                                       ("tie", _epoch(9))])
    out = {(r.user_id, r.session_number): (r.is_conversion, r.pageviews_cumsum)
           for r in conv.build_training_table(sessions, engagements).collect()}
    assert out == {("u", 1): (False, 3), ("u", 2): (True, 7),
                   ("tie", 1): (True, 1), ("tie", 2): (False, 3)}


def test_logit_recovers_planted_curve(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, 4000)
    p = 1 / (1 + np.exp(-(-2.0 + 0.1 * x)))
    y = rng.random(4000) < p
    df = spark.createDataFrame([(int(a), bool(b)) for a, b in zip(x, y)], "pageviews_cumsum long, is_conversion boolean")
    from bramble.operators.logistic import compress_binary, fit_logit
    fit = fit_logit(compress_binary(df, "pageviews_cumsum", "is_conversion"))
    assert abs(fit["estimate"][0] + 2.0) < 0.25 and abs(fit["estimate"][1] - 0.1) < 0.02
    beta = __import__("bramble.operators.logistic", fromlist=["newton_logit"]).newton_logit(
        x.astype(float), y.astype(float), np.ones(len(x)))
    assert np.allclose(beta, fit["estimate"], atol=1e-6)


def test_logit_refuses_separated_data(spark):
    from bramble.operators.logistic import SeparationError, compress_binary, fit_logit
    df = spark.createDataFrame([(1, False), (2, False), (3, True), (4, True)], "x long, y boolean")
    with pytest.raises(SeparationError):
        fit_logit(compress_binary(df, "x", "y"))


def test_curve_and_band(spark, sf001):
    curve = conv.conversion_probability_curve(spark, sf001).orderBy("X").collect()
    assert len(curve) == 50 and curve[0].X == 0.0 and curve[-1].X == 49.0
    band = conv.conversion_bootstrap_band(spark, sf001, replicates=40).orderBy("X").collect()
    assert len(band) == 50
    assert all(r.lower <= r.upper for r in band)


def test_export_round_trip(spark, sf001):
    back = conv.export_training_table(spark, sf001)
    original = conv.training_table(spark, sf001)
    assert back.schema.simpleString() == original.schema.simpleString()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_corrected_sessions_count_once(spark, odd):
    for table in (conv.training_table(spark, odd), conv.pageviews_since_engagement(spark, odd)):
        assert table.count() == table.select("user_id", "session_number").distinct().count()


def _write_logs(spark, folder, sessions, engagements):
    full = [(u, n, t, None, None, "x.example", "/", None, pv, 0, t) for u, n, t, pv in sessions]
    spark.createDataFrame(full, SCHEMAS["web_sessions"]).write.parquet(f"{folder}/web_sessions.parquet")
    rows = [(u, 1, s, "signup", None, dt.datetime(2024, 3, 1)) for u, s in engagements]
    spark.createDataFrame(rows, SCHEMAS["engagement_log"]).write.parquet(f"{folder}/engagement_log.parquet")


def test_pageviews_since_moves_each_row_twice_at_most(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    sessions = [(f"u{u}", n, start + dt.timedelta(days=n), 1) for u in range(2000) for n in range(1, 6)]
    _write_logs(spark, tmp_path, sessions, [(f"u{u}", _epoch(12) + 86_400) for u in range(0, 2000, 10)])
    table = conv.pageviews_since_engagement(spark, str(tmp_path))
    assert exchanged_rows(table) <= 2 * (len(sessions) + 200)


def test_pageviews_since_for_a_busy_user_and_odd_rows(spark, tmp_path):
    """A user with most of the rows is cut into days and counts like any other."""
    start = dt.datetime(2024, 1, 1)
    hour = lambda h: start + dt.timedelta(hours=h)
    pattern = [(1, 3), (2, 4), (30, None), (31, 5), (60, 6)]
    sessions = [(u, n, hour(h), pv) for u in ("busy", "quiet") for n, (h, pv) in enumerate(pattern, 1)]
    sessions += [("busy", n, hour(100 + n), 1) for n in range(6, 400)]
    sessions += [("odd", None, hour(1), 7), ("odd", 1, hour(3), 1), ("odd", 2, None, 1)]
    sessions += [("late", None, hour(1), 2), ("late", 1, hour(3), 1)]
    sessions += [(f"u{u}", 1, hour(1), 1) for u in range(40)]
    at = lambda h: int(hour(h).replace(tzinfo=dt.timezone.utc).timestamp())
    engagements = [(u, at(h)) for u in ("busy", "quiet") for h in (0, 2, 2, 50)]
    engagements += [("odd", at(2)), ("odd", None), ("late", at(2)), (None, at(2))]
    _write_logs(spark, tmp_path, sessions, engagements)
    rows = conv.pageviews_since_engagement(spark, str(tmp_path)).collect()
    got = {(r.user_id, r.session_number): (r.is_engaged, r.pageviews_since) for r in rows}
    for user in ("busy", "quiet"):
        assert [got[user, n] for n in range(1, 6)] == [(False, 3), (True, 7), (False, 0), (True, 5), (False, 6)]
    assert got["busy", 399] == (False, 6 + 394)
    # a session without a start counts before all others but drops out; an engagement needs a numbered session before it
    assert got["odd", None] == (False, 8) and got["odd", 1] == (False, 1) and ("odd", 2) not in got
    assert got["late", None] == (False, 2) and got["late", 1] == (False, 3)
    assert len(rows) == len(sessions) - 1


@pytest.mark.parametrize("by_day", [False, True])
def test_scan_in_one_piece_and_by_day(spark, by_day):
    day = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = [("a", day(1, 1), 1, None), ("a", day(1, 2), None, 5), ("a", day(2, 1), 2, None), ("a", day(4, 1), 4, 6),
            ("b", day(1, 1), 8, 9)]
    table = spark.createDataFrame(rows, "k string, t timestamp_ntz, v long, m long")
    out = ordered_scan(table, ["k"], ["t"], F.to_date("t") if by_day else None, sums={"total": F.col("v")},
                       prev={"before": F.col("m")}, key_max={"most": F.col("m")}, following={"after": F.col("m")})
    got = [tuple(r)[4:] for r in out.orderBy("k", "t").collect()]
    assert got == [(1, None, 6, 5), (1, None, 6, 6), (3, 5, 6, 6), (7, 5, 6, None), (8, None, 9, None)]


def test_band_does_not_depend_on_partitions(spark, sf0001):
    bands, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        bands.append([(r.X, r.n_replicates, round(r.lower, 9), round(r.upper, 9)) for r in
                      conv.conversion_bootstrap_band(spark, sf0001, replicates=20).orderBy("X").collect()])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert bands[0] == bands[1]


def test_every_resample_has_a_logit(spark):
    import numpy as np
    from bramble.operators.logistic import bootstrap_logits, newton_logit, resample_counts
    # made-up counts: few rows in the overlap, so some resamples separate
    rows = [(1.0, 0.0, 5.0), (2.0, 0.0, 3.0), (4.0, 0.0, 1.0), (3.0, 1.0, 2.0), (6.0, 1.0, 4.0)]
    beta = bootstrap_logits(spark.createDataFrame(rows, "x double, y double, n double"), [-3.0, 1.0], 200, 7)
    assert beta.shape == (200, 2) and np.isfinite(beta).all()
    x, y, _ = np.array(rows).T
    draws, separated = np.array([resample_counts(*r, 200, 7) for r in rows]), 0
    for b, w in zip(beta, draws.T):
        zeros, ones = x[(w > 0) & (y == 0)], x[(w > 0) & (y == 1)]
        if not len(zeros) or not len(ones) or zeros.max() <= ones.min() or ones.max() <= zeros.min():
            separated += 1
        else:
            alone = newton_logit(x, y, w.astype(float))
            assert alone is None or np.allclose(b, alone, atol=1e-5)
    assert 0 < separated < 200


def test_logit_of_many_rows_per_value(spark):
    """Counts of thousands per value fit as well as counts of one."""
    import numpy as np

    from bramble.operators.logistic import bootstrap_logits, fit_logit, newton_logit
    without = [249, 6405, 5921, 5625, 5188, 4891, 4623, 4501, 4112, 3858, 3597, 3446, 3214, 3050, 2821, 2554, 2496, 2266, 2215, 2061]
    converted = [184, 3894, 3445, 3193, 3059, 2769, 2588, 2378, 2201, 2020, 1906, 1772, 1606, 1556, 1436, 1387, 1348, 1216, 1141, 1084]
    x, y = np.repeat(np.arange(20.0), 2), np.tile([0.0, 1.0], 20)
    n = np.column_stack([without, converted]).ravel().astype(float)
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(x, y, n)], "x double, y double, n double")
    fit, expected = fit_logit(table), newton_logit(x, y, n)
    assert np.allclose(fit["estimate"], expected, rtol=1e-6)
    p = 1 / (1 + np.exp(-(expected[0] + expected[1] * x)))
    design = np.column_stack([np.ones_like(x), x])
    covariance = np.linalg.inv((design * (n * p * (1 - p))[:, None]).T @ design)
    assert np.allclose(fit["std_error"], np.sqrt(np.diag(covariance)), rtol=1e-4)
    found = bootstrap_logits(table, fit["estimate"], 20, 1)
    assert np.isfinite(found).all() and np.abs(found[:, 1] - expected[1]).max() < 0.01
