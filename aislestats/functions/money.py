"""Helpers for exact monetary sums and for ratios.

Floating-point sums depend on addition order, so a total on a half cent could round up in one run
and down in the next. Amounts are summed as decimals and cast to doubles only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(28, 9)


def to_decimal_amount(value: Column | str) -> Column:
    """Cast a double amount to a decimal, treating null as 0."""
    return coalesce(value, lit(0.0)).cast(AMOUNT_TYPE)


def sum_amount_array(amounts: Column | str) -> Column:
    """Sum an array of double amounts using exact decimal arithmetic."""
    zero = lit(0).cast(AMOUNT_TYPE)
    return aggregate(
        amounts, zero, lambda acc, x: (acc + to_decimal_amount(x)).cast(AMOUNT_TYPE)
    )


def round_to_cents(value: Column | str) -> Column:
    """Round a decimal amount to cents, with ties rounded away from zero."""
    return F.round(value, 2)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_and_round_to_cents(value: Column | str) -> Column:
    """Sum a decimal column and round only the total to cents."""
    return round_to_cents(total(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def relative_change_from_prior(column: str) -> Column:
    """Return the relative change from ``<column>_prior`` to ``column``; null if the prior is 0."""
    prior = col(f"{column}_prior")
    return safe_divide(col(column) - prior, prior)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the final step of a report."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _to_double(name) for name in decimal_cols})


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
