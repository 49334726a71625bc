"""Validation and rounding of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = 0.01

_LARGE_AMOUNT_THRESHOLD = 1e7
_INFINITY = float("inf")


def is_valid_amount(amount: Column) -> Column:
    """Return whether the amount is positive and so counts towards a total. Never returns null.

    Spark orders NaN above every number, so NaN is valid: it propagates to the total instead of
    being silently dropped.
    """
    return amount.isNotNull() & (amount > 0)


def valid_amount(amount: Column) -> Column:
    """Return the amount if it is valid, otherwise null."""
    return F.when(amount > 0, amount)


def is_finite(amount: Column) -> Column:
    """Return whether the amount is neither infinite nor NaN, or null for null input."""
    return F.abs(amount) < _INFINITY


def is_positive_finite(amount: Column) -> Column:
    """Return whether the amount is positive and finite, or null for null input.

    Only these amounts can be used in statistics.
    """
    return (amount > 0) & (amount < _INFINITY)


def round_to_cents(amount: Column) -> Column:
    """Round a double to two decimal places, with ties rounded away from zero.

    Spark's ``round`` converts through a string and is ten times slower than arithmetic, so it is
    only used for very large or non-finite amounts. The argument is evaluated several times; pass a
    column, not a window expression.
    """
    cents = (amount * 100 + F.signum(amount) / 2).try_cast("long")
    return F.when(F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, cents / 100).otherwise(
        F.round(amount, 2)
    )
