"""Arithmetic on decimal(38,18) quantities that preserves all 18 decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage.schemas import NUMBER

_NARROW_DECIMAL_TYPE = "decimal(37,18)"


def add_exactly(left: Column, right: Column) -> Column:
    """Add two amounts, preserving their scale.

    Spark's ``+`` reduces the scale by one to make room for a carry. Casting the operands to
    decimal(37,18) avoids that; only amounts with 20 integer digits fall back to the plain sum.
    """
    exact_sum = left.try_cast(_NARROW_DECIMAL_TYPE) + right.try_cast(
        _NARROW_DECIMAL_TYPE
    )
    return F.coalesce(exact_sum, (left + right).cast(NUMBER))


def subtract_exactly(left: Column, right: Column) -> Column:
    exact_difference = left.try_cast(_NARROW_DECIMAL_TYPE) - right.try_cast(
        _NARROW_DECIMAL_TYPE
    )
    return F.coalesce(exact_difference, (left - right).cast(NUMBER))


def negate_exactly(amount: Column) -> Column:
    """Negate an amount. Spark's ``-`` and ``abs`` keep only 34 digits, so larger amounts are negated as strings."""
    negated_string = F.replace(F.concat(F.lit("-"), amount.cast("string")), F.lit("--"))
    return F.when(amount.between(-(10**16), 10**16), -amount).otherwise(
        negated_string.cast(NUMBER)
    )


def truncate_to_int(amount: Column) -> Column:
    """Truncate toward zero, returning null on 32-bit overflow.

    The intermediate bigint cast is required: a direct cast goes through a double and would turn
    2.999999999999999999 into 3.
    """
    return to_int_or_null(amount.try_cast("bigint"))


def to_int_or_null(number: Column) -> Column:
    """Cast a bigint to int, or null on overflow. Avoids ``try_cast``, which throws and catches per overflowing row."""
    return F.when(number.between(-(2**31), 2**31 - 1), number.cast("int"))


def inflow(change: Column) -> Column:
    """Return the change if it is positive, otherwise 0."""
    return F.when(change > 0, change).otherwise(0)


def outflow(change: Column) -> Column:
    """Return the absolute value of the change if it is negative, otherwise 0."""
    return F.when(change < 0, negate_exactly(change)).otherwise(0)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def divide_and_round(total: Column, count: Column) -> Column:
    """Divide two integers and round half up to two decimal places."""
    return F.round(total.cast("decimal(19,0)") / count.cast("decimal(19,0)"), 2).cast(
        "double"
    )
