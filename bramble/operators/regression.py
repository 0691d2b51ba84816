"""Grouped ordinary least squares from aggregated Gram matrices.

Per group, one aggregation pass sums the products of every pair of design
terms (``XᵀX``), each term with the response (``Xᵀy``) and the response
with itself.  The aggregate combines map-side, so the rows never leave
their partitions; only one row of sums per group is shuffled.  Each group's
small system is then solved in a pandas task over the table of sums, which
has one row per group.  Several models that share rows and response reuse
one pass by picking sub-matrices of a wider Gram.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.stats import student_t_two_sided_p


def gram_by_group(df: DataFrame, group_cols: Sequence[str], terms: Mapping[str, Column],
                  response: Column) -> DataFrame:
    """One row per group: n, yty, sy, xty (array), xtx (flattened p×p array)."""
    names = list(terms)
    d = df.select(*group_cols, *[terms[n].cast("double").alias(f"_t{i}") for i, n in enumerate(names)],
                  response.cast("double").alias("_y"))
    p = len(names)
    sums = {}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yty"),
            F.sum("_y").alias("sy")]
    for i in range(p):
        aggs.append(F.sum(F.col(f"_t{i}") * F.col("_y")).alias(f"_xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"_t{i}") * F.col(f"_t{j}")).alias(f"_g{i}_{j}"))
    g = d.groupBy(*group_cols).agg(*aggs)
    for i in range(p):
        for j in range(p):
            sums[(i, j)] = F.col(f"_g{min(i, j)}_{max(i, j)}")
    return g.select(*group_cols, "n", "yty", "sy",
                    F.array(*[F.col(f"_xy{i}") for i in range(p)]).alias("xty"),
                    F.array(*[sums[(i, j)] for i in range(p) for j in range(p)]).alias("xtx"))


FIT_SCHEMA = ("n_obs bigint, n_params int, estimate array<double>, std_error array<double>, "
              "t array<double>, p_value array<double>, r2 double, adj_r2 double, rss double, aic double, "
              "condition_number double, tss double")


def solve_ols(gram: DataFrame, group_cols: Sequence[str], all_terms: Sequence[str],
              model_terms: Sequence[str], rank_tol: float = 1e-10) -> DataFrame:
    """Fit ``model_terms`` (a subset of the Gram's terms) per group.

    Groups whose design is rank-deficient (fewer rows than terms, an all-zero
    or constant column, or collinear columns) are left out.  With as many rows
    as terms the estimates are exact and have no standard errors: those, and
    what rests on them, are null.
    """
    idx = [list(all_terms).index(t) for t in model_terms]
    full_p = len(all_terms)
    keys = list(group_cols)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gram.schema.fields if f.name in keys)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rec = row._asdict()
                fit = _solve_one(np.asarray(rec["xtx"], dtype=float).reshape(full_p, full_p)[np.ix_(idx, idx)],
                                 np.asarray(rec["xty"], dtype=float)[idx], float(rec["yty"]),
                                 float(rec["sy"]), int(rec["n"]), rank_tol)
                if fit is not None:
                    out.append({**{k: rec[k] for k in keys}, **fit})
            yield pd.DataFrame(out, columns=keys + [c.split()[0] for c in FIT_SCHEMA.split(", ")])

    return gram.mapInPandas(solve, f"{key_schema}, {FIT_SCHEMA}")


def _solve_one(xtx, xty, yty, sy, n, rank_tol):
    p = len(xty)
    if n < p:
        return None
    diag = np.diag(xtx)
    if np.any(diag <= 0):
        return None
    scale = 1.0 / np.sqrt(diag)
    scaled = xtx * np.outer(scale, scale)
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= rank_tol * eig.max():
        return None
    beta = np.linalg.solve(xtx, xty)
    rss = max(yty - 2.0 * beta @ xty + beta @ xtx @ beta, 0.0)
    tss = yty - sy * sy / n
    dof = n - p
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    if dof:
        se = np.sqrt(np.maximum(np.diag(rss / dof * np.linalg.inv(xtx)), 0.0))
        t = np.where(se > 0, beta / np.where(se > 0, se, 1.0), np.nan)
        errors = {"std_error": se.tolist(), "t": t.tolist(), "p_value": [student_t_two_sided_p(float(v), dof) for v in t],
                  "adj_r2": 1.0 - (1.0 - r2) * (n - 1) / dof,
                  "aic": n * math.log(rss / n) + n * (1.0 + math.log(2.0 * math.pi)) + 2 * p if rss > 0 else float("-inf")}
    else:
        errors = {"std_error": [None] * p, "t": [None] * p, "p_value": [None] * p, "adj_r2": None, "aic": None}
    raw_eig = np.linalg.eigvalsh(xtx)
    cond = math.sqrt(raw_eig.max() / raw_eig.min()) if raw_eig.min() > 0 else float("inf")
    return {"n_obs": n, "n_params": p, "estimate": beta.tolist(), "r2": r2, "rss": rss, "tss": tss,
            "condition_number": cond, **errors}


def coefficient_rows(fits: DataFrame, group_cols: Sequence[str], model_terms: Sequence[str]) -> DataFrame:
    """Long form: one row per group and term with estimate, std_error, t, p_value, n_obs, r2, adj_r2."""
    names = F.array(*[F.lit(t) for t in model_terms])
    z = fits.select(*group_cols, "n_obs", "r2", "adj_r2",
                    F.posexplode(names).alias("_i", "term"), "estimate", "std_error", "t", "p_value")
    return z.select(*group_cols, "term",
                    F.col("estimate")[F.col("_i")].alias("estimate"),
                    F.col("std_error")[F.col("_i")].alias("std_error"),
                    F.col("t")[F.col("_i")].alias("t"),
                    F.col("p_value")[F.col("_i")].alias("p_value"),
                    "n_obs", "r2", "adj_r2")


def linear_predictor(coef: Column, terms: Sequence[Column]) -> Column:
    """Σ coef[i] · term[i] for an array column of coefficients."""
    total = None
    for i, term in enumerate(terms):
        piece = coef[i] * term.cast("double")
        total = piece if total is None else total + piece
    return total
