"""Additive model: basis properties and agreement with a dense penalised solve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bramble.operators.spline import bspline_columns, difference_penalty
from bramble.plans import gam
from tests.oracle import duck


def test_bspline_rows_sum_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in np.linspace(0, 9, 37)], "x double")
    cols = bspline_columns(F.col("x"), F.lit(0.0), F.lit(9.0), 10)
    rows = df.select(*[c.alias(f"b{i}") for i, c in enumerate(cols)]).toPandas().to_numpy()
    assert np.allclose(rows.sum(axis=1), 1.0) and (rows >= -1e-12).all()


def test_gam_matches_dense_solve(spark, sf001):
    got = gam.gam_fit_by_market(spark, sf001).toPandas()
    days = duck(sf001).execute("SELECT * FROM (SELECT DISTINCT * FROM media_days) "
                               "WHERE sales IS NOT NULL AND radio_grp IS NOT NULL").df()
    assert len(got) > 0
    for market, grp in days.groupby("market_id"):
        x = grp["radio_grp"].to_numpy()
        lo, hi = x.min(), x.max()
        basis = spark.createDataFrame([(float(v),) for v in x], "x double").select(
            *[c.alias(f"b{i}") for i, c in enumerate(bspline_columns(F.col("x"), F.lit(lo), F.lit(hi), 10))]
        ).toPandas().to_numpy()
        X = np.column_stack([np.ones(len(x)), basis, grp[gam.STORED_DUMMIES].to_numpy(float)])
        y = grp["sales"].to_numpy()
        c = basis.sum(axis=0)
        # constrained solve through Lagrange multipliers on the dense design
        p = X.shape[1]
        S = np.zeros((p, p))
        S[1:11, 1:11] = difference_penalty(10)
        A = np.zeros((p + 1, p + 1))
        A[:p, :p] = X.T @ X + 0.5 * S
        A[:p, p] = A[p, :p] = np.r_[0, c, np.zeros(p - 11)]
        beta = np.linalg.solve(A, np.r_[X.T @ y, 0])[:p]
        est = got[got.market_id == market]["estimate"].to_numpy()
        assert np.allclose(est, beta, rtol=1e-5, atol=1e-5)


def test_response_curve_rows(spark, sf001):
    curve = gam.gam_response_curve(spark, sf001)
    assert curve.count() == duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM media_days) WHERE sales IS NOT NULL AND radio_grp IS NOT NULL"
    ).fetchall()[0][0]
