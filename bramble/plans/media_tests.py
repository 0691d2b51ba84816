"""How far can the media models be trusted?  Intervals, an F test and BIC per model, and tests of its residuals.

The fits are one row per market and model, so their distribution functions run
in a small pandas step.  Residual moments are one aggregation over the days, and
the residual tests are column expressions on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.regression import linear_predictor
from bramble.operators.stats import f_upper_tail, student_t_quantile
from bramble.plans import media

#: Residuals whose squares sum to less than this share of the squared sales are rounding errors.
ROUNDING = 1e-18

_SUMMARY = ("market_id long, model string, term array<string>, estimate array<double>, df_resid long, ci_low array<double>, "
            "ci_high array<double>, f_statistic double, f_p_value double, bic double")


def _summarise(fits: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in fits:
        rows = []
        for fit in part.itertuples(index=False):
            n, p, dof = fit.n_obs, fit.n_params, fit.n_obs - fit.n_params
            row = {"market_id": fit.market_id, "model": fit.model, "term": media.MODELS[fit.model], "estimate": fit.estimate, "df_resid": dof,
                   "ci_low": [None] * p, "ci_high": [None] * p}
            if dof and fit.varied:
                reach = student_t_quantile(0.05, dof) * np.asarray(fit.std_error, float)
                f = (fit.tss - fit.rss) / (p - 1) / (fit.rss / dof) if fit.rss > 0 else math.inf
                row |= {"ci_low": fit.estimate - reach, "ci_high": fit.estimate + reach, "f_statistic": f, "f_p_value": f_upper_tail(f, p - 1, dof),
                        "bic": n * math.log(fit.rss / n) + n * (1 + math.log(2 * math.pi)) + p * math.log(n) if fit.rss > 0 else -math.inf}
            rows.append(row)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _SUMMARY.split(", ")])


def media_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals per coefficient, and the F test and BIC per model, of the linear, binned and S-curve media models.

    A model without residual degrees of freedom, or of constant sales, has
    neither: all columns after ``df_resid`` are null.
    """
    days = media.usable_days(media.media_days(spark, data_dir))
    varied = days.groupBy("market_id").agg((F.min("sales") < F.max("sales")).alias("varied"))
    fits = reduce(DataFrame.unionByName, (fit.withColumn("model", F.lit(m)) for m, fit in media._fits(days).items()))
    summary = fits.join(varied, "market_id").mapInPandas(_summarise, _SUMMARY)
    return summary.withColumn("c", F.explode(F.arrays_zip("term", "estimate", "ci_low", "ci_high"))).select(
        "market_id", "model", "c.term", "c.estimate", "df_resid", "c.ci_low", "c.ci_high", "f_statistic", "f_p_value", "bic")


def normal_skewness(n: Column, skew: Column) -> Column:
    """Skewness of ``n`` values, transformed to a standard normal under normality (D'Agostino 1970)."""
    spread = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (spread - 1)) - 1
    y = skew * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2))) / F.sqrt(2.0 / (w2 - 1))
    return F.asinh(y) / F.sqrt(F.log(w2) / 2)


def normal_kurtosis(n: Column, kurtosis: Column) -> Column:
    """Kurtosis (3 for a normal) of ``n`` values, transformed likewise (Anscombe and Glynn 1983)."""
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (kurtosis - 3.0 * (n - 1) / (n + 1)) / F.sqrt(variance)
    third = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third * (2 / third + F.sqrt(1 + 4 / (third * third)))
    return (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + x * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))


def media_residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Omnibus and Jarque-Bera tests of each media model's residuals, with their chi-square probabilities.

    Fewer than 8 days, or residuals of zero, leave all columns after ``n`` null.
    """
    days = media.usable_days(media.media_days(spark, data_dir))
    terms = media.design_terms()
    joined = days.join(media._coefficients_wide(media._fits(days)), "market_id")
    residuals = joined.select("market_id", "sales", *(
        (F.col("sales") - linear_predictor(F.col(f"coef_{m}"), [terms[t] for t in names])).alias(m) for m, names in media.MODELS.items()))
    long = residuals.unpivot(["market_id", "sales"], list(media.MODELS), "model", "e").where("e is not null")
    moments = long.groupBy("market_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("e").alias("s"), (F.kurtosis("e") + 3).alias("k"),
        (F.sum(F.col("e") * F.col("e")) > ROUNDING * F.sum(F.col("sales") * F.col("sales"))).alias("varied"))
    usable, n = F.col("varied") & (F.col("n") >= 8), F.col("n").cast("double")
    tested = moments.select("market_id", "model", "n", F.when(usable, F.col("s")).alias("skew"), F.when(usable, F.col("k")).alias("kurtosis"), F.when(
        usable, normal_skewness(n, F.col("s")) ** 2 + normal_kurtosis(n, F.col("k")) ** 2).alias("omnibus"))
    tested = tested.withColumn("jarque_bera", F.col("n") / 6 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4))
    return tested.select("market_id", "model", "n", "skew", "kurtosis", "omnibus", F.exp(-F.col("omnibus") / 2).alias("omnibus_p"),
                         "jarque_bera", F.exp(-F.col("jarque_bera") / 2).alias("jarque_bera_p"))
