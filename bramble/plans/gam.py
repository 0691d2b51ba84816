"""Additive media model: the GRP response without assuming its shape.

Per market, sales = intercept + f(radio_grp) + weekday indicators, where f
is a penalised cubic B-spline (ten basis functions, second-order difference
penalty, smoothing 0.5 by default) constrained to sum to zero over the
market's days.  Two aggregation passes run over the days: the GRP range per
market, then the Gram matrix of the basis and indicator columns.  Each
market's penalised system is solved in a pandas task over one row of sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.media import STORED_DUMMIES
from bramble.operators.regression import gram_by_group
from bramble.operators.spline import bspline_columns, fit_penalised
from bramble.plans.media import media_days, usable_days


def _terms(n_basis: int) -> list[str]:
    return ["const", *[f"s_{k + 1}" for k in range(n_basis)], *STORED_DUMMIES]


def _with_range(days: DataFrame) -> DataFrame:
    span = days.groupBy("market_id").agg(F.min("radio_grp").alias("grp_lo"), F.max("radio_grp").alias("grp_hi"))
    return days.join(span, "market_id")


def _fit_table(spark: SparkSession, data_dir: str, n_basis: int, lam: float) -> tuple[DataFrame, DataFrame]:
    days = _with_range(usable_days(media_days(spark, data_dir)))
    basis = bspline_columns(F.col("radio_grp"), F.col("grp_lo"), F.col("grp_hi"), n_basis)
    names = _terms(n_basis)
    terms = {"const": F.lit(1.0), **{f"s_{k + 1}": b for k, b in enumerate(basis)},
             **{d: F.col(d) for d in STORED_DUMMIES}}
    gram = gram_by_group(days, ["market_id", "grp_lo", "grp_hi"], terms, F.col("sales"))
    p = len(names)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                xtx = np.asarray(row.xtx, dtype=float).reshape(p, p)
                xty = np.asarray(row.xty, dtype=float)
                fit = None
                if row.n > p and row.grp_hi > row.grp_lo:
                    fit = fit_penalised(xtx, xty, float(row.yty), int(row.n), n_basis, 1, xtx[0, 1:1 + n_basis], lam)
                if fit is None:
                    continue
                tss = float(row.yty) - float(row.sy) ** 2 / row.n
                out.append({"market_id": row.market_id, "lo": row.grp_lo, "hi": row.grp_hi, "n_obs": int(row.n),
                            "coef": fit["beta"].tolist(), "edf": fit["edf"],
                            "r2": 1 - fit["rss"] / tss if tss > 0 else float("nan")})
            yield pd.DataFrame(out, columns=["market_id", "lo", "hi", "n_obs", "coef", "edf", "r2"])

    fits = gram.mapInPandas(solve, "market_id bigint, lo double, hi double, n_obs bigint, coef array<double>, "
                                   "edf double, r2 double")
    return fits, days


def gam_fit_by_market(spark: SparkSession, data_dir: str, n_basis: int = 10, smoothing: float = 0.5) -> DataFrame:
    """Coefficient table per market: one row per term, with the effective degrees of freedom and R²."""
    fits, _ = _fit_table(spark, data_dir, n_basis, smoothing)
    names = F.array(*[F.lit(t) for t in _terms(n_basis)])
    return fits.select("market_id", F.posexplode(names).alias("_i", "term"), "coef", "n_obs", "edf", "r2").select(
        "market_id", "term", F.col("coef")[F.col("_i")].alias("estimate"), "n_obs", "edf", "r2",
        F.lit(smoothing).alias("smoothing"))


def gam_response_curve(spark: SparkSession, data_dir: str, n_basis: int = 10, smoothing: float = 0.5) -> DataFrame:
    """Per market (the scenario) and day: GRP and the fitted intercept plus smooth effect.

    Weekday effects are left out, so the curve shows what the radio level
    alone adds to the baseline.
    """
    fits, days = _fit_table(spark, data_dir, n_basis, smoothing)
    joined = days.join(fits.select("market_id", "coef"), "market_id")
    basis = bspline_columns(F.col("radio_grp"), F.col("grp_lo"), F.col("grp_hi"), n_basis)
    effect = F.col("coef")[0]
    for k, b in enumerate(basis):
        effect = effect + F.col("coef")[k + 1] * b
    return joined.select("market_id", "datetime_nl", F.col("market_id").cast("string").alias("scenario"),
                         F.col("radio_grp").alias("radio_grps"), effect.alias("additional_sales"))
