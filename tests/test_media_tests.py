"""Regression summaries and residual tests against known values and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.operators.stats import f_upper_tail, student_t_quantile
from bramble.plans import media, media_tests
from tests.oracle import duck


def test_distribution_functions():
    # values of printed tables
    for dof, t in ((1, 12.7062047), (5, 2.5705818), (30, 2.0422725), (1000, 1.9623391)):
        assert abs(student_t_quantile(0.05, dof) - t) < 1e-6
    for f, d1, d2, p in ((4.9646027, 1, 10, 0.05), (2.7108898, 5, 20, 0.05), (1.0, 3, 3, 0.5)):
        assert abs(f_upper_tail(f, d1, d2) - p) < 1e-7


def test_omnibus_of_a_known_case(spark):
    n = F.lit(100.0)
    value = media_tests.normal_skewness(n, F.lit(0.5)) ** 2 + media_tests.normal_kurtosis(n, F.lit(4.0)) ** 2
    assert abs(spark.range(1).select(value).first()[0] - 7.949419) < 1e-6


@pytest.fixture()
def days(sf0001):
    return duck(sf0001).execute("SELECT * FROM (SELECT DISTINCT * FROM media_days) WHERE sales IS NOT NULL AND radio_grp IS NOT NULL").df()


def test_summary_and_residuals_match_numpy(spark, sf0001, days):
    summary = media_tests.media_regression_summary(spark, sf0001).toPandas()
    normality = media_tests.media_residual_normality(spark, sf0001).toPandas().set_index(["market_id", "model"])
    model_rows = media.media_linear_model(spark, sf0001).toPandas()
    assert len(summary[summary.model == "linear"]) == len(model_rows) > 0
    for (market, model), rows in summary.groupby(["market_id", "model"]):
        if model != "linear":
            continue
        own = days[days.market_id == market]
        x = np.column_stack([np.ones(len(own)), own.radio_grp, *(own[c] for c in media.STORED_DUMMIES)]).astype(float)
        y = own.sales.to_numpy()
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        e = y - x @ beta
        n, p, rss, tss = len(y), 8, e @ e, ((y - y.mean()) ** 2).sum()
        rows = rows.set_index("term").loc[media.LINEAR_TERMS]
        reach = student_t_quantile(0.05, n - p) * np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - p))
        assert np.allclose(rows.ci_low, beta - reach) and np.allclose(rows.ci_high, beta + reach)
        assert np.allclose(rows.f_statistic, ((tss - rss) / (p - 1)) / (rss / (n - p)), rtol=1e-6)
        assert np.allclose(rows.bic, n * np.log(rss / n) + n * (1 + np.log(2 * np.pi)) + p * np.log(n))
        r = normality.loc[(market, model)]
        z = (e - e.mean()) / e.std()
        assert r.n == n and np.allclose([r["skew"], r["kurtosis"]], [(z ** 3).mean(), (z ** 4).mean()])
        assert np.isclose(r.jarque_bera_p, np.exp(-n / 12 * ((z ** 3).mean() ** 2 + ((z ** 4).mean() - 3) ** 2 / 4)))


def test_markets_with_as_many_days_as_coefficients(spark, tmp_path, sf0001):
    days = media.media_days(spark, sf0001)
    market = days.first()["market_id"]
    week = media.usable_days(days).where(F.col("market_id") == market).dropDuplicates(["day_of_the_week"])
    extra = week.where("day_of_the_week = 'Monday'").withColumn("radio_grp", F.lit(7.7)).withColumn("sales", F.lit(99.0))
    week.withColumn("radio_grp", F.lit(1.0)).unionByName(extra).write.parquet(str(tmp_path / "media_days.parquet"))
    rows = media.media_linear_model(spark, str(tmp_path)).collect()
    assert len(rows) == 8 and all(r["std_error"] is None and r["p_value"] is None and r["estimate"] is not None for r in rows)
    summary = media_tests.media_regression_summary(spark, str(tmp_path)).where("model = 'linear'").collect()
    assert len(summary) == 8 and all(r["df_resid"] == 0 and r["ci_low"] is None and r["f_statistic"] is None and r["bic"] is None for r in summary)
    tested, = media_tests.media_residual_normality(spark, str(tmp_path)).where("model = 'linear'").collect()
    assert tested["n"] == 8 and tested["skew"] is None and tested["omnibus_p"] is None
