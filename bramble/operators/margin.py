"""Linear soft-margin classifiers fitted to any number of points by shrinking cells.

For every model (a group of points and a penalty C) the primal problem

    minimise 0.5·|w|² + C·Σᵢ max(0, 1 − yᵢ(w·xᵢ + b))      (b unpenalised)

is solved to a proven gap.  The hinge is convex, so a cell of points with one
label that is replaced by its mean, weighted by its size, never costs more than
its points do.  The least cost over the cells is therefore a lower bound of
the least cost over the points, and the two differ only by cells that reach across
the kink of the hinge.

Each pass over the points measures the current classifier exactly and cuts new
cells, as wide as a fixed share of their distance from its kink: fine where the
boundary will move, coarse where it will not.  Their number grows with the square
root of the number of points, so one task solves a model's cells with NumPy.  Passes
end when cost and bound agree, usually after two or three.  The first classifier
comes from a sample of bounded size; a group that fits in it needs one pass.

A task's solution replaces the hinge by a Huber-smoothed hinge of half-width h, with
h shrunk towards zero by continuation.  Its cost is at most C·n·h/4 above the exact
one, so the last h is chosen to make that gap negligible relative to the objective.
Points never leave the executors.  The driver holds one row per model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ranking import top_k_per_key

LADDER = [2.0 ** -k for k in range(40)]
#: Cells per distance from the kink, and the finest halving of a group's extent.
CELLS, FINEST = 4, 40
#: Passes after which the best classifier so far is returned.
MAX_PASSES = 50


def _dense_terms(x, y, w, c, theta, h):
    m = y * (x @ theta)
    band = (m > 1 - h) & (m < 1 + h)
    loss = np.where(m >= 1 + h, 0.0, np.where(m <= 1 - h, 1 - m, (1 + h - m) ** 2 / (4 * h)))
    slope = np.where(m >= 1 + h, 0.0, np.where(m <= 1 - h, -1.0, -(1 + h - m) / (2 * h)))
    d = x.shape[1]
    g = c * (x.T @ (w * slope * y))
    g[:-1] += theta[:-1]
    hess = c * (x.T * (w * np.where(band, 1 / (2 * h), 0.0))) @ x
    hess[np.arange(d - 1), np.arange(d - 1)] += 1.0
    return 0.5 * theta[:-1] @ theta[:-1] + c * (w @ loss), g, hess


def solve_margin_dense(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, rel_gap: float = 1e-5,
                       max_steps: int = 5000) -> tuple[np.ndarray, float]:
    """Weighted smoothed-Newton solve of a sample; returns (θ = (w..., b), final h).

    ``x`` carries a trailing column of ones for the intercept.
    """
    d = x.shape[1]
    theta, h, mu = np.zeros(d), 1.0, 1.0
    n = float(w.sum())
    for _ in range(max_steps):
        f, g, hess = _dense_terms(x, y, w, c, theta, h)
        scale = max(1.0, np.abs(np.diag(hess)).max())
        newton = -np.linalg.lstsq(hess + 1e-12 * scale * np.eye(d), g, rcond=None)[0]
        if -(g @ newton) <= 1e-10 * max(1.0, abs(f)):
            if c * n * h / 4 <= rel_gap * max(f, 1e-12) or h < 1e-14:
                break
            h, mu = h * 0.05, 1e-6
            continue
        step = -np.linalg.lstsq(hess + mu * scale * np.eye(d), g, rcond=None)[0]
        gd = g @ step
        for i, t in enumerate(LADDER):
            if _dense_terms(x, y, w, c, theta + t * step, h)[0] <= f + 1e-4 * t * gd:
                break
        else:
            mu *= 100.0
            continue
        theta = theta + t * step
        mu = max(mu / 10.0, 1e-12) if i == 0 else mu * 10.0 ** min(i, 3)
    return theta, h


def _hinge_cost(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float, theta: np.ndarray) -> float:
    return float(0.5 * theta[:-1] @ theta[:-1] + c * (w @ np.maximum(0.0, 1 - y * (x @ theta))))


def fit_linear_margin(points: DataFrame, group_cols: Sequence[str], features: Sequence[str], label: str,
                      c_values: Sequence[float], sample_rows: int = 20_000, seed: int = 7,
                      rel_gap: float = 1e-5) -> pd.DataFrame:
    """Fitted models as a small pandas table: group columns, C, t0..t{d}, objective, n_obs.

    ``label`` holds +1 or −1; rows with a null feature must be removed first.
    Rows with a null in a group column belong to no model.
    """
    group_cols, features = list(group_cols), list(features)
    key, thetas = [*group_cols, "C"], [f"t{j}" for j in range(len(features) + 1)]
    compact = (points.dropna(subset=group_cols)
               .groupBy(*group_cols, *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label))
               .agg(F.count(F.lit(1)).alias("_n")).persist())
    try:
        live = _sample_fits(compact, group_cols, features, label, c_values, sample_rows, seed).toPandas()
        best: dict[tuple, dict] = {}
        for _ in range(MAX_PASSES):
            if live.empty:
                break
            following = []
            for r in _pass(compact, live, group_cols, features, label, rel_gap).toPandas().to_dict("records"):
                model = tuple(r[k] for k in key)
                if model not in best or r["objective"] < best[model]["objective"]:
                    best[model] = {k: r[k] for k in [*key, *thetas, "objective", "n_obs"]}
                if r["open"]:
                    following.append({**{k: r[k] for k in live.columns}, **{t: r[f"next_{t}"] for t in thetas}, "bound": r["next_bound"]})
            live = pd.DataFrame(following, columns=live.columns)
        return pd.DataFrame(list(best.values()), columns=[*key, *thetas, "objective", "n_obs"])
    finally:
        compact.unpersist()


def _sample_fits(compact: DataFrame, group_cols: list[str], features: list[str], label: str,
                 c_values: Sequence[float], sample_rows: int, seed: int) -> DataFrame:
    """Group columns, C, t0..t{d}, each feature's extent e0.. and the bound of each group's sample.

    The sample's weights add up to those of the group.  A bound on the cost over all
    points follows only from a sample that holds them all; it is −∞ otherwise.
    """
    sample = top_k_per_key(compact, group_cols, [F.xxhash64(F.lit(seed), *features, label), *map(F.col, features),
                                                 F.col(label)], sample_rows, "_r")
    totals = compact.groupBy(*group_cols).agg(F.sum("_n").alias("_total"))
    found = ["C", *[f"t{j}" for j in range(len(features) + 1)], *[f"e{j}" for j in range(len(features))], "bound"]

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        x = np.c_[group[features].to_numpy(dtype=float), np.ones(len(group))]
        y, w = group[label].to_numpy(dtype=float), group["_n"].to_numpy(dtype=float)
        whole = w.sum() == group["_total"].iloc[0]
        w *= group["_total"].iloc[0] / w.sum()
        extent = np.ptp(x[:, :-1], axis=0)
        extent[~(extent > 0)] = 1.0
        rows = []
        for c in map(float, c_values):
            theta = solve_margin_dense(x, y, w, c)[0]
            rows.append((c, *theta, *extent, _hinge_cost(x, y, w, c, theta) if whole else -np.inf))
        out = pd.DataFrame(rows, columns=found)
        for i, name in enumerate(group_cols):
            out.insert(i, name, group[name].iloc[0])
        return out

    schema = ", ".join([_typed(compact, group_cols)] + [f"{name} double" for name in found])
    return sample.join(totals, group_cols).groupBy(*group_cols).applyInPandas(solve, schema)


def _typed(table: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.select(*columns).schema)


def _pass(compact: DataFrame, models: pd.DataFrame, group_cols: list[str], features: list[str], label: str,
          rel_gap: float) -> DataFrame:
    """Measure every model on all points; where its bound is not met (``open``), solve it again on new cells."""
    d = len(features)
    key, thetas = [*group_cols, "C"], [f"t{j}" for j in range(d + 1)]
    table = compact.sparkSession.createDataFrame(
        models, ", ".join([_typed(compact, group_cols)] + [f"{c} double" for c in models.columns[len(group_cols):]]))
    score: Column = F.col(thetas[-1])
    reach: Column = F.lit(0.0)
    for j, f in enumerate(features):
        score = score + F.col(f"t{j}") * F.col(f)
        reach = reach + F.abs(f"t{j}") * F.col(f"e{j}")
    rows = compact.join(F.broadcast(table), group_cols).select("*", (1 - F.col(label) * score).alias("_short"), reach.alias("_reach"))
    # the power of two at or above the distance from the kink, as a share of the group's extent
    level = F.when(F.col("_reach") > 0, F.greatest(F.lit(-float(FINEST)), F.least(F.lit(0.0), F.ceil(
        F.log2(F.abs("_short") / F.col("_reach"))).cast("double")))).otherwise(F.lit(0.0))
    rows = rows.withColumn("_level", F.coalesce(level, F.lit(-float(FINEST))))
    cells = [F.floor(F.col(f) / F.col(f"e{j}") * CELLS * F.pow(F.lit(2.0), -F.col("_level"))).alias(f"_cell{j}")
             for j, f in enumerate(features)]
    n = F.col("_n")
    means = rows.groupBy(*key, label, "_level", *cells).agg(
        F.sum("_n").cast("double").alias("_w"), F.sum(n * F.greatest(F.lit(0.0), F.col("_short"))).alias("_hinge"),
        *[(F.sum(n * F.col(f)) / F.sum("_n")).alias(f"_x{j}") for j, f in enumerate(features)])
    given = list(models.columns)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        first, w = group.iloc[0], group["_w"].to_numpy()
        theta, c = first[thetas].to_numpy(dtype=float), float(first["C"])
        cost = float(0.5 * theta[:-1] @ theta[:-1] + c * group["_hinge"].sum())
        out = {**{k: first[k] for k in given}, "objective": cost, "n_obs": int(w.sum()),
               "open": bool(cost - first["bound"] > rel_gap * max(cost, 1e-12)), "next_bound": float(first["bound"])}
        if out["open"]:
            x, y = np.c_[group[[f"_x{j}" for j in range(d)]].to_numpy(), np.ones(len(group))], group[label].to_numpy()
            theta = solve_margin_dense(x, y, w, c)[0]
            out["next_bound"] = _hinge_cost(x, y, w, c, theta)
        return pd.DataFrame([{**out, **{f"next_{t}": v for t, v in zip(thetas, theta)}}])

    schema = ", ".join([_typed(table, given),
                        "objective double, n_obs long, open boolean, next_bound double", *[f"next_{t} double" for t in thetas]])
    return means.join(F.broadcast(table), key).groupBy(*key).applyInPandas(solve, schema)
