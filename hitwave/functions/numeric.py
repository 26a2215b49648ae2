"""Exact decimal rounding of means and durations.

Means of integer scores are reported to one decimal with halves rounded away from
zero.  Floating point division gets some halves wrong, so the rounding is done in
integer arithmetic on the sum and the count: for a sum ``s`` of ``n`` values the
mean in tenths is ``floor((20|s| + n) / 2n)`` with the sign of ``s``.  Sum and count
are ordinary partial aggregates, so the expressions keep map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_ratio(numerator: Column, denominator: Column, scale_up: int) -> Column:
    """round(numerator * scale_up / denominator) with halves away from zero, exactly.

    Returns a long, or NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = _floor_div(F.abs(num) * (2 * scale_up) + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed)


def mean_1dp(value: Column | str) -> Column:
    """Aggregate: mean of non-NULL integers, to one decimal, halves away from zero.

    The result is ``decimal(4,1)``; NULL when the group has no non-NULL value.
    """
    col = F.col(value) if isinstance(value, str) else value
    tenths = round_ratio(F.sum(col.cast("long")), F.count(col), 10)
    return (tenths.cast("decimal(18,0)") / F.lit(10)).cast("decimal(4,1)")


def mean_1dp_from_parts(total: Column, count: Column) -> Column:
    """The rounded mean of :func:`mean_1dp` from an already aggregated sum and count."""
    tenths = round_ratio(total, count, 10)
    return (tenths.cast("decimal(18,0)") / F.lit(10)).cast("decimal(4,1)")


def mean_of_tenths_1dp(value: Column | str) -> Column:
    """Aggregate: mean of one-decimal values (such as momentum scores), to one decimal.

    Sums the values as whole tenths, so no binary fraction ever enters the mean.
    """
    col = F.col(value) if isinstance(value, str) else value
    tenths = (col * 10).cast("long")
    rounded = round_ratio(F.sum(tenths), F.count(tenths), 1)
    return (rounded.cast("decimal(18,0)") / F.lit(10)).cast("decimal(4,1)")


def minutes_2dp(duration_ms: Column | str) -> Column:
    """Milliseconds to minutes with two decimals, halves away from zero, as ``decimal(8,2)``."""
    col = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    hundredths = round_ratio(col, F.lit(60000), 100)
    return F.when(col.isNotNull(), (hundredths.cast("decimal(18,0)") / F.lit(100)).cast("decimal(8,2)"))


def whole_number_text(value: Column | str) -> Column:
    """A one-decimal score as whole-number text, halves to even ('72' for 72.5); '' for NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.bround(col, 0).cast("long").cast("string"), F.lit(""))
