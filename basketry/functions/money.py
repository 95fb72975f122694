"""Derived money columns and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money sums are taken exactly at this decimal type, then returned as double.
EXACT_SUM_TYPE = "decimal(38,10)"
# Values at or beyond this magnitude (and NaN) are summed as plain doubles.
EXACT_SUM_LIMIT = 1e27


def net_amount(total: str = "total_amount", discount_pct: str = "discount_pct") -> Column:
    """total × (1 − discount / 100), with no rounding or range check."""
    return F.col(total) * (F.lit(1.0) - F.col(discount_pct) / F.lit(100.0))


def money_sum(c: Column | str) -> Column:
    """Sum of a double money column that does not depend on the order rows are added in.

    Each value is rounded to ten decimal places and the values are added exactly
    as decimals; the total comes back as a double.  A plain double sum changes in
    its last bits with partitioning and task retries, which splits equal totals and
    moves ranks and top-k cut-offs between runs.  A group holding NaN, an infinity
    or a value too large for the decimal type, or whose exact total overflows,
    gets the plain double sum, as adding doubles would give.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = F.try_sum(c.try_cast(EXACT_SUM_TYPE)).cast("double")
    return F.when(_inexact(c) > 0, F.sum(c)).otherwise(F.coalesce(exact, F.sum(c)))


def _inexact(c: Column) -> Column:
    return F.count_if(F.isnan(c) | (F.abs(c) >= F.lit(EXACT_SUM_LIMIT)))


def money_parts(c: Column | str) -> Column:
    """A group's share of a :func:`money_sum` that is taken in two steps, still exact."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(
        _inexact(c).alias("inexact"), F.try_sum(c.try_cast(EXACT_SUM_TYPE)).alias("exact"), F.sum(c).alias("plain")
    )


def money_total(parts: str) -> Column:
    """The :func:`money_sum` over all rows behind a column of :func:`money_parts`."""
    exact, plain = F.col(f"{parts}.exact"), F.col(f"{parts}.plain")
    inexact = F.sum(f"{parts}.inexact") + F.count_if(exact.isNull() & plain.isNotNull())
    return F.when(inexact > 0, F.sum(plain)).otherwise(F.coalesce(F.try_sum(exact).cast("double"), F.sum(plain)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(part: Column, whole: Column) -> Column:
    """100 × part / whole; NULL when either is NULL or the whole is 0."""
    return F.try_divide(F.lit(100.0) * part, whole)
