"""Exact money and ratio arithmetic that is deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

MONEY_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a two-place decimal so that sums are exact. Magnitudes of 10^26 or more become null."""
    return _to_column(amount).try_cast(MONEY_TYPE)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 if there are no values."""
    summand = _to_column(value) if where is None else when(where, _to_column(value))
    return coalesce(F.sum(summand), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly as decimals, returning 0 if there are no values."""
    return to_money(total(to_money(amount)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide an integer or decimal by a count, rounding half away from zero.

    Rounding uses integer division because a floating-point quotient rounds incorrectly on ties
    such as 1.005. The result is null unless the denominator is positive.
    """
    dividend = to_money(numerator)
    divisor = _to_column(denominator)
    scale = 10**places
    adjusted_dividend = dividend * (2 * scale) + when(dividend < 0, -divisor).otherwise(
        divisor
    )
    return when(
        divisor > 0, call_function("div", adjusted_dividend, divisor * 2) / scale
    )
