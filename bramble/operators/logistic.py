"""Unpenalised logistic regression on one regressor.

The training rows are first compressed to counts per distinct
``(x, label)``; this is a grouped aggregate, so it combines map-side and the
fit then runs over a table whose size is the number of distinct regressor
values rather than the number of rows.  The fit itself is MLlib's
iteratively-reweighted least squares (``GeneralizedLinearRegression``) with
the counts as weights, which gives the same estimates, standard errors and
deviances as a fit on the raw rows.  The weights are scaled to at most 1
for the fit: MLlib starts from fitted values next to each label when weights
are large, and its steps then leave the region where they converge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.operators.stats import normal_two_sided_p
from bramble.session import stored


class SeparationError(ValueError):
    """The maximum-likelihood estimate does not exist."""


def compress_binary(df: DataFrame, x: str, label: str) -> DataFrame:
    """Counts per distinct (x, label): columns x double, y double, n double."""
    return (df.groupBy(F.col(x).cast("double").alias("x"), F.col(label).cast("double").alias("y"))
            .agg(F.count(F.lit(1)).cast("double").alias("n")))


def check_overlap(compressed: DataFrame) -> dict:
    """Raise :class:`SeparationError` when the classes are separated in x."""
    row = compressed.agg(
        F.sum(F.when(F.col("y") == 1, F.col("n"))).alias("n1"),
        F.sum(F.when(F.col("y") == 0, F.col("n"))).alias("n0"),
        F.min(F.when(F.col("y") == 1, F.col("x"))).alias("min1"),
        F.max(F.when(F.col("y") == 1, F.col("x"))).alias("max1"),
        F.min(F.when(F.col("y") == 0, F.col("x"))).alias("min0"),
        F.max(F.when(F.col("y") == 0, F.col("x"))).alias("max0")).first().asDict()
    if not row["n1"] or not row["n0"]:
        raise SeparationError("only one outcome class is present; the logit has no finite estimate")
    if row["max0"] <= row["min1"] or row["max1"] <= row["min0"]:
        raise SeparationError("the outcome is separated by the regressor; the logit has no finite estimate")
    return row


def fit_logit(compressed: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Fit P(y=1) = 1/(1+exp(-(b0 + b1 x))) on a compressed table."""
    counts = check_overlap(compressed)
    most = compressed.agg(F.max("n")).first()[0]
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(compressed.withColumn("n", F.col("n") / most))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y",
                                      weightCol="n", featuresCol="features", regParam=0.0,
                                      maxIter=max_iter, tol=tol, fitIntercept=True)
    model = glr.fit(data)
    summary = model.summary
    se = [e / most ** 0.5 for e in summary.coefficientStandardErrors]
    est = [float(model.intercept), float(model.coefficients[0])]
    std = [float(se[-1]), float(se[0])]
    z = [e / s if s > 0 else float("nan") for e, s in zip(est, std)]
    n_obs = int(round(counts["n1"] + counts["n0"]))
    return {
        "estimate": est, "std_error": std, "z": z,
        "p_value": [normal_two_sided_p(v) for v in z],
        "n_obs": n_obs,
        "pseudo_r2": 1.0 - float(summary.deviance) / float(summary.nullDeviance),
    }


def newton_logit(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 50) -> np.ndarray | None:
    """Weighted two-parameter logit by Newton steps; None if it diverges."""
    beta = np.zeros(2)
    design = np.column_stack([np.ones_like(x), x])
    for _ in range(iters):
        eta = design @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        grad = design.T @ (w * (y - p))
        hess = (design * (w * p * (1 - p))[:, None]).T @ design
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        beta = beta + step
        if not np.all(np.isfinite(beta)):
            return None
        if np.max(np.abs(step)) < 1e-10:
            return beta
    return beta if np.max(np.abs(step)) < 1e-6 else None


#: Spread of the normal prior on standardised coefficients, for resamples whose classes separate.
PRIOR_SPREAD = 2.5
_SUMS = ["loss", "g0", "g1", "h00", "h01", "h11"]


def resample_counts(x: float, y: float, n: float, replicates: int, seed: int) -> np.ndarray:
    """How often each resample draws the ``n`` rows with this ``x`` and ``y``: Poisson numbers fixed by seed, x and y."""
    return np.random.default_rng([seed, int(np.float64(x).view(np.uint64)), int(y)]).poisson(n, replicates)


def bootstrap_logits(compressed: DataFrame, start: list[float], replicates: int, seed: int) -> np.ndarray:
    """Coefficients (replicates x 2) of the logit refitted to Poisson resamples of a compressed table.

    All resamples are refitted together: each Newton step is one pass over the
    table, in which tasks add up six numbers per resample.  A resample whose
    classes separate, or that holds one class only, has no finite estimate of
    its own; a weak normal prior gives it one, so none is left out.
    """
    scale = compressed.agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"), F.stddev_pop("x").alias("spread")).first()
    mean, spread = scale["mean"], scale["spread"] or 1.0

    def draw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(draws=[resample_counts(*r, replicates, seed) for r in zip(rows["x"], rows["y"], rows["n"])])[["x", "y", "draws"]]

    drawn = stored(compressed.select("x", "y", "n").mapInPandas(draw, "x double, y double, draws array<long>"), "resamples")

    def summed(kernel, names: list[str], how) -> pd.DataFrame:
        """Combine what ``kernel(x, y, draws)`` finds in each part of the table, per resample."""
        def parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for at in range(0, len(rows), 2000):
                    part = rows.iloc[at:at + 2000]
                    found = kernel((part["x"].to_numpy()[:, None] - mean) / spread, part["y"].to_numpy()[:, None],
                                   np.stack(part["draws"].to_numpy()).astype(float))
                    yield pd.DataFrame({"replicate": np.arange(replicates), **dict(zip(names, found))})

        rows = drawn.mapInPandas(parts, ", ".join(["replicate int", *[f"{c} double" for c in names]]))
        return rows.groupBy("replicate").agg(*[how(c).alias(c) for c in names]).toPandas().sort_values("replicate")

    def edges(x, y, draws):
        low, high = (lambda c: np.where((draws > 0) & (y == c), x, np.inf).min(0)), (lambda c: np.where((draws > 0) & (y == c), -x, np.inf).min(0))
        return low(0), high(0), low(1), high(1)

    e = summed(edges, ["min0", "neg_max0", "min1", "neg_max1"], F.min)
    separate = (-e["neg_max0"] <= e["min1"]) | (-e["neg_max1"] <= e["min0"])
    penalty = np.where(separate, PRIOR_SPREAD ** -2, 0.0)

    beta = np.tile([start[0] + start[1] * mean, start[1] * spread], (replicates, 1))
    beta[separate] = 0.0
    best, kept = np.full(replicates, np.inf), beta.copy()
    step = np.zeros_like(beta)
    for _ in range(60):
        now = beta.copy()

        def terms(x, y, draws):
            eta = now[:, 0] + now[:, 1] * x
            p = 1 / (1 + np.exp(-np.clip(eta, -500, 500)))
            slope, curve = draws * (p - y), draws * p * (1 - p)
            return ((draws * (np.logaddexp(0, eta) - y * eta)).sum(0), slope.sum(0), (slope * x).sum(0),
                    curve.sum(0), (curve * x).sum(0), (curve * x * x).sum(0))

        loss, g0, g1, h00, h01, h11 = summed(terms, _SUMS, F.sum)[_SUMS].to_numpy().T
        loss = loss + penalty * (now ** 2).sum(1) / 2
        # a loss that is not a number counts as worse
        worse = ~(loss <= best + 1e-9 * np.abs(best, where=np.isfinite(best), out=np.zeros(replicates)))
        g0, g1, h00, h11 = g0 + penalty * now[:, 0], g1 + penalty * now[:, 1], h00 + penalty, h11 + penalty
        det = h00 * h11 - h01 ** 2
        newton = -np.column_stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0]) / det[:, None]
        kept, best = np.where(worse[:, None], kept, now), np.where(worse, best, loss)
        step = np.where(worse[:, None], step / 2, newton)  # a step that went too far is halved
        beta = kept + step
        if np.abs(step).max() < 1e-9:
            break
    else:
        raise ArithmeticError("the resampled logits did not converge")
    slope = beta[:, 1] / spread
    return np.column_stack([beta[:, 0] - slope * mean, slope])
