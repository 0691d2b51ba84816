"""Margin classifier: exact optimum on a known case, optimality by perturbation, fits from a sample."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.operators.margin import fit_linear_margin, solve_margin_dense
from bramble.plans import classifier as K
from tests.oracle import assert_matches


def _objective(x, y, c, theta):
    w, b = theta[:-1], theta[-1]
    return 0.5 * w @ w + c * np.maximum(0.0, 1 - y * (x @ w + b)).sum()


def test_symmetric_pair_has_known_optimum(spark):
    df = spark.createDataFrame([("g", 1.0, 0.0, 1.0), ("g", -1.0, 0.0, -1.0), ("g", 2.0, 1.0, 1.0),
                                ("g", -2.0, -1.0, -1.0)], "g string, a double, b double, y double")
    fit = fit_linear_margin(df, ["g"], ["a", "b"], "y", [1000.0]).iloc[0]
    assert fit.t0 == pytest.approx(1.0, abs=1e-4)
    assert fit.t1 == pytest.approx(0.0, abs=1e-4)
    assert fit.t2 == pytest.approx(0.0, abs=1e-4)
    assert fit.objective == pytest.approx(0.5, rel=1e-3)


def test_fit_is_a_minimum(spark, sf0001):
    pts = K.labelled_points(spark, sf0001)
    fits = fit_linear_margin(pts, ["dataset"], ["length", "width"], "y", [1000.0, 10.0])
    data = pts.toPandas()
    rng = np.random.default_rng(1)
    for r in fits.itertuples():
        g = data[data.dataset == r.dataset]
        x, y = g[["length", "width"]].to_numpy(), g["y"].to_numpy()
        theta = np.array([r.t0, r.t1, r.t2])
        best = _objective(x, y, r.C, theta)
        assert best == pytest.approx(r.objective, rel=1e-9)
        for scale in (1e-4, 1e-3, 1e-2, 1e-1):
            for _ in range(50):
                assert best <= _objective(x, y, r.C, theta + rng.normal(size=3) * scale) * (1 + 1e-4)


def test_all_points_refine_the_fit_of_a_sample(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(a), float(b), 1.0 if a + b + rng.normal() * 0.5 > 0 else -1.0)
            for g, size in (("s", 400), ("t", 15), (None, 5)) for a, b in rng.normal(size=(size, 2))]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    whole = fit_linear_margin(df, ["g"], ["a", "b"], "y", [0.1]).set_index("g").sort_index()
    refined = fit_linear_margin(df, ["g"], ["a", "b"], "y", [0.1], sample_rows=200).set_index("g").sort_index()
    assert list(refined.index) == ["s", "t"] and list(refined["n_obs"]) == [400, 15]
    assert np.allclose(refined["objective"], whole["objective"], rtol=1e-4)
    assert np.allclose(refined[["t0", "t1", "t2"]], whole[["t0", "t1", "t2"]], atol=1e-2)


def test_a_large_group_needs_few_jobs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 2))
    y = np.where(x @ [1.0, 0.5] + rng.normal(size=3000) * 0.4 > 0, 1.0, -1.0)
    df = spark.createDataFrame([("g", float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "g string, a double, b double, y double")
    least, _ = solve_margin_dense(np.c_[x, np.ones(3000)], y, np.ones(3000), 10.0)
    group = f"fit-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "one classifier")
    try:
        fit = fit_linear_margin(df, ["g"], ["a", "b"], "y", [10.0], sample_rows=100).iloc[0]
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 40
    assert fit.objective == pytest.approx(_objective(x, y, 10.0, np.array([fit.t0, fit.t1, fit.t2])), rel=1e-9)
    assert fit.objective == pytest.approx(_objective(x, y, 10.0, least), rel=3e-5)


def test_labels_match_sql(spark, sf001):
    assert_matches(K.signup_binary_labels(spark, sf001), K.SIGNUP_BINARY_LABELS_SQL, sf001)


def test_geometry_and_scores_agree(spark, sf0001):
    models = K.svm_linear_fit(spark, sf0001).toPandas()
    geo = K.margin_geometry(spark.createDataFrame(models)).toPandas().merge(models, on=["dataset", "C"])
    for r in geo.itertuples():
        assert r.slope == pytest.approx(-r.w_length / r.w_width)
        assert r.margin == pytest.approx(1 / np.hypot(r.w_length, r.w_width))
    scores = K.svm_decision_scores(spark, sf0001).toPandas()
    assert len(scores) == 2 * K.labelled_points(spark, sf0001).count()
    assert set(scores["predicted"]) <= {-1, 0, 1}


def test_sample_points_is_exact_and_stable(spark, sf001, odd):
    a = K.sample_points(spark, sf001, n=40, seed=7).toPandas()
    assert (a.groupby("dataset").size() == 40).all()
    assert a["point_id"].is_unique
    b = K.sample_points(spark, sf001, n=40, seed=7).repartition(3).toPandas()
    assert sorted(a["point_id"]) == sorted(b["point_id"])
    small = K.sample_points(spark, odd, n=10_000).count()
    assert small == spark.read.parquet(f"{odd}/signup_points.parquet").count()


def test_lifted_boundary_lies_on_paraboloid(spark, sf0001):
    pts = K.lifted_boundary(spark, sf0001, resolution=200).toPandas()
    assert len(pts) > 0
    assert np.allclose(pts["z"].round(2), pts["z_plane"].round(2))
    lift = K.svm_quadratic_lift(spark, sf0001).first()
    assert 0.0 <= lift.train_accuracy <= 1.0


def test_formulas_state_the_fitted_coefficients(spark, sf0001):
    rows = K.classifier_formulas(spark, sf0001).collect()
    fitted = {(r.dataset, r.C, False): (r.b, r.w_length, r.w_width) for r in K.svm_linear_fit(spark, sf0001).collect()}
    lifted = K.svm_quadratic_lift(spark, sf0001).first()
    fitted["rings", 1.0, True] = (lifted.b, lifted.w_x, lifted.w_y, lifted.w_z)
    assert len(rows) == len(fitted)
    for r in rows:
        values = fitted[r.dataset, r.C, r.lifted]
        assert (r.b, r.w_x1, r.w_x2, r.w_x3)[:len(values)] == pytest.approx(values)
        assert (r.w_x3 is None) == (not r.lifted)
        first, *terms = r.formula.removeprefix("y = ").split(" + ")
        assert [t.split("*")[1] for t in terms] == ["x1", "x2", "x3"][:len(values) - 1]
        assert [float(first), *(float(t.split("*")[0]) for t in terms)] == pytest.approx(values, abs=0.00501)
