"""Band statistics as Spark Columns: rounding, quantiles, IQR fences and verdicts.

Quantiles are exact (no sketch) and linearly interpolated at rank ``p * (n - 1)``
over the sorted values.  Every job computes them with the one expression below, from a
bounded array (a window frame of at most ``n`` rows, or the few history days of
one time-of-day slot), so bands agree to the last bit wherever they are drawn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions.timefns import col_of


def r2(c) -> Column:
    """Round half to even to two places (``rint(x * 100) / 100``)."""
    return F.rint(col_of(c) * 100) / 100




def sorted_values(arr) -> Column:
    """Non-null elements of a numeric array, ascending."""
    return F.array_sort(F.filter(col_of(arr), lambda x: x.isNotNull()))


def _two_sum(x: Column, y: Column) -> tuple[Column, Column]:
    """Error-free sum: ``x + y == s + err`` exactly (Knuth's TwoSum)."""
    s = x + y
    bb = s - x
    err = (x - (s - bb)) + (y - bb)
    return s, err


def quantile_of_sorted(sorted_arr, p: float) -> Column:
    """Linearly interpolated ``p``-quantile of an ascending array; NULL when empty.

    Rank ``h = p * (n - 1)``, ``f = h - floor h``; the quantile is
    ``x[floor h] * (1 - f) + x[ceil h] * f`` with the first product and the sum
    rounded once, as a fused multiply-add does (TwoSum keeps the exact error).
    This is the rounding of common columnar engines, so bands split exact
    halves at the cent the same way they do.  Quartile fractions are multiples
    of 1/4, which keeps ``x * (1 - f)`` a sum of two exact halvings.
    """
    a = col_of(sorted_arr)
    n = F.size(a)
    pos = (n - 1).cast("double") * F.lit(float(p))
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    lo_v = F.get(a, lo)
    hi_v = F.get(a, hi)
    f = pos - lo.cast("double")
    c = F.lit(1.0) - f
    # lo_v * c exactly as head + tail: c = 3/4 needs one TwoSum, other fractions are exact.
    head34, tail34 = _two_sum(lo_v * 0.5, lo_v * 0.25)
    head = F.when(c == 0.75, head34).otherwise(lo_v * c)
    tail = F.when(c == 0.75, tail34).otherwise(F.lit(0.0))
    s, t = _two_sum(head, hi_v * f)
    interp = s + (t + tail)
    return F.when(n > 0, F.when(lo == hi, lo_v).otherwise(interp))


# Exact type for sums of metric values (up to 10 decimal places).
EXACT_SUM = "decimal(38,10)"


def array_mean(arr) -> Column:
    """Mean of the non-null elements; NULL when empty.

    The sum is exact (DECIMAL) and rounded to a double once before the division,
    so the mean does not depend on the order of the values.  Values too large for
    that are summed as doubles.
    """
    vals = F.filter(col_of(arr), lambda x: x.isNotNull())
    exact = F.aggregate(vals, F.lit(0).cast(EXACT_SUM),
                        lambda acc, x: F.try_add(acc, x.try_cast(EXACT_SUM)).try_cast(EXACT_SUM))
    total = F.coalesce(exact.cast("double"), F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x))
    return F.when(F.size(vals) > 0, total / F.size(vals))


def array_pop_sd(arr) -> Column:
    """Population standard deviation of the non-null elements; NULL when empty."""
    vals = F.filter(col_of(arr), lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 0, F.sqrt(ss / n))


def iqr_lower(q1, q3, k) -> Column:
    """Lower Tukey fence ``r2(q1 - k * (q3 - q1))``; not clamped at zero."""
    q1, q3 = col_of(q1), col_of(q3)
    k = k if isinstance(k, Column) else F.lit(float(k))
    return r2(q1 - k * (q3 - q1))


def iqr_upper(q1, q3, k) -> Column:
    """Upper Tukey fence ``r2(q3 + k * (q3 - q1))``."""
    q1, q3 = col_of(q1), col_of(q3)
    k = k if isinstance(k, Column) else F.lit(float(k))
    return r2(q3 + k * (q3 - q1))


def outside_band(value, lower, upper) -> Column:
    """Anomaly unless ``lower < value < upper``: touching a bound is an anomaly.

    NULL when the value or either bound is NULL.
    """
    v, lo, hi = col_of(value), col_of(lower), col_of(upper)
    return ~((lo < v) & (v < hi))


def deviation_pct(value, center) -> Column:
    """Whole percent distance from the band centre, ``rint(|v - c| * 100 / c)``.

    NULL when the centre is zero (or either input is NULL).
    """
    v, c = col_of(value), col_of(center)
    return F.rint(F.try_divide(F.abs(v - c) * 100, c)).cast("long")
