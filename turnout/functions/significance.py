"""Confidence intervals and tail probabilities that Spark does not provide natively."""

from __future__ import annotations

from decimal import Context, Decimal, localcontext
from itertools import count
from math import lgamma, sqrt, tau

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Two-sided critical z-value for a 95% confidence interval.
Z_95 = 1.96


def wilson_interval(proportion: str, trials: str) -> tuple[Column, Column]:
    """Return the 95% Wilson score bounds, reliable for small samples and proportions near 0 or 1."""
    z2_over_n = f"({Z_95**2}D / {trials})"
    margin = f"sqrt({z2_over_n} * {proportion} * (1 - {proportion}) + {z2_over_n} * {z2_over_n} / 4)"
    low, high = (
        expr(f"({proportion} + {z2_over_n} / 2 {sign} {margin}) / (1 + {z2_over_n})")
        for sign in "-+"
    )
    return low, high


def f_test_p_value(statistic: float, dof_between: int, dof_within: int) -> float:
    """Return the upper-tail p-value of an F statistic with the given degrees of freedom."""
    # Use high precision because doubles suffer catastrophic cancellation with billions of rows.
    with localcontext(Context(prec=50)):
        x = dof_within / (dof_within + dof_between * Decimal(statistic))
        return float(_beta_cdf(x, Decimal(dof_within) / 2, Decimal(dof_between) / 2))


def t_critical_95(dof: int) -> float:
    """Return the two-sided 95% critical value of Student's t with `dof` degrees of freedom."""
    low, high = 1.0, 200.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (mid, high) if f_test_p_value(mid, 1, dof) > 0.05 else (low, mid)
    return sqrt(high)


def _beta_cdf(x: Decimal, a: Decimal, b: Decimal) -> Decimal:
    """Evaluate the regularized incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if x <= 0:
        return Decimal(0)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_cdf(1 - x, b, a)
    fraction, lentz_c, lentz_d = 1, 1, 0
    for step in count(1):
        m = step // 2
        term = (-(a + m) * (a + b + m) if step % 2 else m * (b - m)) * x
        term /= (a + step - 1) * (a + step)
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= lentz_c * lentz_d
        if step % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    return (a * x.ln() + b * (1 - x).ln() - log_beta).exp() / (a * fraction)


def _log_gamma(z: Decimal) -> Decimal:
    """Compute log-gamma to about 13 decimal places, using Stirling's series for large `z`."""
    if z < 100:
        return Decimal(lgamma(z))
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return z * z.ln() - z + (Decimal(tau) / z).ln() / 2 + series
