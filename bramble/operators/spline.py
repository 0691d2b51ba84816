"""Penalised B-spline (P-spline) regression from aggregated sums.

Following Eilers and Marx (1996): a cubic B-spline basis on equally spaced
knots over the range of x, a second-order difference penalty on the spline
coefficients, and a sum-to-zero constraint on the smooth so that it is
separate from the intercept.  The basis values are plain column
expressions, so the cross-products aggregate in one pass like any Gram
matrix; the penalised system has (1 + basis size - 1 + other terms)
unknowns whatever the row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def bspline_columns(x: Column, lo: Column, hi: Column, n_basis: int = 10) -> list[Column]:
    """Values of the ``n_basis`` cubic B-splines at x (equally spaced knots on [lo, hi])."""
    n_seg = n_basis - 3
    width = (hi - lo) / F.lit(float(n_seg))
    u = F.when(width > 0, (x - lo) / width).otherwise(F.lit(0.0))
    seg = F.least(F.greatest(F.floor(u), F.lit(0)), F.lit(n_seg - 1)).cast("int")
    t = u - seg
    pieces = [
        (1 - t) ** 3 / 6.0,
        (3 * t ** 3 - 6 * t ** 2 + 4) / 6.0,
        (-3 * t ** 3 + 3 * t ** 2 + 3 * t + 1) / 6.0,
        t ** 3 / 6.0,
    ]
    cols = []
    for k in range(n_basis):
        expr = F.lit(0.0)
        for offset in range(4):
            expr = F.when(seg + offset == k, pieces[offset]).otherwise(expr)
        cols.append(expr)
    return cols


def difference_penalty(n_basis: int, order: int = 2) -> np.ndarray:
    d = np.diff(np.eye(n_basis), n=order, axis=0)
    return d.T @ d


def fit_penalised(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, n_basis: int,
                  spline_start: int, basis_sums: np.ndarray, lam: float) -> dict | None:
    """Solve (XᵀX + λS)β = Xᵀy with Σ f(x_i) = 0 on the spline block.

    The constraint is absorbed by a null-space basis Z of the column sums
    of the spline block; the coefficients are returned in the original
    basis.  Returns None when the system is singular.
    """
    p = len(xty)
    c = basis_sums.reshape(1, -1)
    _, _, vt = np.linalg.svd(c)
    z = vt[1:].T
    t = np.zeros((p, p - 1))
    t[:spline_start, :spline_start] = np.eye(spline_start)
    t[spline_start:spline_start + n_basis, spline_start:spline_start + n_basis - 1] = z
    rest = p - spline_start - n_basis
    t[spline_start + n_basis:, spline_start + n_basis - 1:] = np.eye(rest)
    penalty = np.zeros((p, p))
    penalty[spline_start:spline_start + n_basis, spline_start:spline_start + n_basis] = difference_penalty(n_basis)
    a = t.T @ xtx @ t
    s = t.T @ penalty @ t
    b = t.T @ xty
    try:
        theta = np.linalg.solve(a + lam * s, b)
        inv = np.linalg.inv(a + lam * s)
    except np.linalg.LinAlgError:
        return None
    beta = t @ theta
    rss = max(yty - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    edf = float(np.trace(inv @ a))
    return {"beta": beta, "rss": rss, "edf": edf}
