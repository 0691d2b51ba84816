"""Media-response jobs against DuckDB statements and NumPy least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.plans import media
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("name", ["weekday_features", "grp_interval_dummies", "s_curve_transform",
                                  "weekday_dummy_unpivot", "media_days_ingest", "radio_plan_latest",
                                  "media_calendar_overlay", "plan_vs_actual_grp", "s_curve_calibration"])
def test_media_sql(spark, sf001, name):
    assert_matches(getattr(media, name)(spark, sf001), getattr(media, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", ["media_days_ingest", "radio_plan_latest", "plan_vs_actual_grp"])
def test_media_sql_odd(spark, odd, name):
    assert_matches(getattr(media, name)(spark, odd), getattr(media, f"{name.upper()}_SQL"), odd)


def _design(days, model):
    cols = []
    for t in media.MODELS[model]:
        if t == "const":
            cols.append(np.ones(len(days)))
        elif t == "s_curve":
            cols.append(9.75 / (1 + np.exp(-1.4 * (days["radio_grp"].to_numpy() - 5))))
        elif t.startswith("bin_"):
            lo, hi = next((lo, hi) for n, lo, hi in media.GRP_BINS if n == t)
            cols.append(((days["radio_grp"] >= lo) & (days["radio_grp"] <= hi)).astype(float).to_numpy())
        else:
            cols.append(days[t].astype(float).to_numpy())
    return np.column_stack(cols)


@pytest.mark.parametrize("model", ["linear", "binned", "s_curve"])
def test_models_match_lstsq(spark, sf001, model):
    days = duck(sf001).execute("SELECT * FROM (SELECT DISTINCT * FROM media_days) "
                               "WHERE sales IS NOT NULL AND radio_grp IS NOT NULL").df()
    got = getattr(media, f"media_{model}_model")(spark, sf001).toPandas()
    assert len(got) > 0
    for market, grp in days.groupby("market_id"):
        X, y = _design(grp, model), grp["sales"].to_numpy()
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        rows = got[got.market_id == market].set_index("term").loc[media.MODELS[model]]
        assert np.allclose(rows["estimate"].to_numpy(), beta, rtol=1e-6, atol=1e-6)
        resid = y - X @ beta
        sigma2 = resid @ resid / (len(y) - X.shape[1])
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
        assert np.allclose(rows["std_error"].to_numpy(), se, rtol=1e-6)
        r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
        assert abs(rows["r2"].iloc[0] - r2) < 1e-8


def test_fitted_and_diagnostics(spark, sf001):
    fitted = media.media_fitted_values(spark, sf001).toPandas()
    assert fitted["fitted_linear"].notna().all()
    assert np.allclose(fitted["sales"] - fitted["fitted_linear"], fitted["residual_linear"])
    diag = media.residual_diagnostics(spark, sf001).toPandas()
    assert len(diag) > 0 and (diag["durbin_watson"] > 0).all() and (diag["condition_number"] >= 1).all()
    comp = media.media_model_comparison(spark, sf001).toPandas()
    assert set(comp["best_model"]) <= {"linear", "binned", "s_curve"}


def test_bins_edge_values(spark):
    from pyspark.sql import functions as F
    from bramble.functions.media import interval_indicator, s_curve
    df = spark.createDataFrame([(v,) for v in [0.0, 0.05, 0.1, 2.5, 10.0, 10.1]], "x double")
    n = df.select(sum((interval_indicator(F.col("x"), lo, hi) for _, lo, hi in media.GRP_BINS), F.lit(0)).alias("n"))
    assert [r.n for r in n.collect()] == [0, 0, 1, 2, 1, 0]
    s = spark.createDataFrame([(5.0,), (0.0,), (-1e6,)], "x double").select(
        s_curve(F.col("x")).alias("a"), s_curve(F.col("x"), zero_at_zero=True).alias("b")).collect()
    assert s[0].a == 5.0 and abs(s[1].a - 0.0193) < 1e-3 and s[1].b == 0.0 and s[2].a == 0.0


@pytest.mark.parametrize("latest_first", [True, False])
def test_plan_revisions_merge_in_any_order(spark, odd, tmp_path, latest_first):
    revisions = spark.read.parquet(f"{odd}/radio_plan.parquet")
    newer = F.col("plan_version") > 1
    parts = [revisions.where(newer), revisions.where(~newer)]
    plan = None
    for i, part in enumerate((parts if latest_first else parts[::-1]) + parts[:1]):  # the last one is delivered twice
        folder = str(tmp_path / f"delivery-{i}")
        part.write.parquet(f"{folder}/radio_plan.parquet")
        got = media.run_radio_plan_merge(spark, folder, plan, f"{folder}/plan")
        plan = f"{folder}/plan"
    assert_matches(got, media.RADIO_PLAN_LATEST_SQL, odd)


def test_spend_response_is_the_curve_times_its_coefficient(spark, sf0001):
    scale = {r.market_id: r.estimate for r in media.media_s_curve_model(spark, sf0001).where("term = 's_curve'").collect()}
    got = media.media_spend_response(spark, sf0001).toPandas()
    assert scale and set(got.market_id) == set(scale)
    for market, rows in got.groupby("market_id"):
        grp = np.sort(rows.radio_grp.to_numpy())
        assert np.array_equal(grp, np.arange(110) / 10)
        expected = scale[market] * 9.75 / (1 + np.exp(-1.4 * (grp - 5)))
        assert np.allclose(rows.sort_values("radio_grp").extra_sales, expected)
