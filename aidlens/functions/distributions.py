"""Tail probabilities of the F and Student t distributions, intended for the few statistics of a fitted model."""

import math

# Beyond this many degrees of freedom, tail probabilities are stable to seven decimal places, while
# differences of log-gamma values start to lose precision.
_MAX_DEGREES_OF_FREEDOM = 10**7
_TINY = 1e-300


def f_upper_tail(statistic: float, numerator_df: int, denominator_df: int) -> float:
    """Return the probability that an F-distributed value exceeds ``statistic``."""
    if math.isnan(statistic):
        return math.nan
    denominator_df = min(denominator_df, _MAX_DEGREES_OF_FREEDOM)
    x = denominator_df / (denominator_df + numerator_df * max(statistic, 0.0))
    return _regularized_beta(x, denominator_df / 2, numerator_df / 2)


def t_two_sided_p_value(statistic: float, df: int) -> float:
    """Return the two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    return f_upper_tail(statistic * statistic, 1, df)


def t_critical(alpha: float, df: int) -> float:
    """Find the critical value whose :func:`t_two_sided_p_value` is ``alpha``, using bisection."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > alpha:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_two_sided_p_value(middle, df) > alpha else (low, middle)
        )
    return high


def _regularized_beta(x: float, a: float, b: float) -> float:
    """Compute I_x(a, b) from its continued fraction (Abramowitz and Stegun 26.5.8) using Lentz's method."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_continued_fraction(1 - x, b, a)
    return _beta_continued_fraction(x, a, b)


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    fraction, c, d = 1.0, 1.0, 0.0
    for step in range(1, 100_000):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        c = (1 + term / c) or _TINY
        d = 1 / ((1 + term * d) or _TINY)
        fraction *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
