"""Distribution functions for the small per-model result tables.

Only fitted coefficients (one row per model) pass through these, inside
pandas-backed tasks; no row of a fact table does.
"""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or not np.isfinite(z):
        return float("nan") if z is None or np.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or np.isnan(t):
        return float("nan")
    if not np.isfinite(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def student_t_quantile(share: float, dof: float) -> float:
    """The value that Student's t exceeds in absolute terms with probability ``share``."""
    low, high = 0.0, 1.0
    while student_t_two_sided_p(high, dof) > share:
        high *= 2.0
    while high - low > 1e-15 * high:
        middle = (low + high) / 2.0
        if middle in (low, high):
            break
        low, high = (middle, high) if student_t_two_sided_p(middle, dof) > share else (low, middle)
    return high


def f_upper_tail(f: float, dof1: float, dof2: float) -> float:
    """P(F >= f) for the F distribution with ``dof1`` and ``dof2`` degrees of freedom."""
    if not np.isfinite(f):
        return 0.0
    return regularized_beta(dof2 / 2.0, dof1 / 2.0, dof2 / (dof2 + dof1 * max(f, 0.0)))
