"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literals(df: DataFrame, **literals: str) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum for each column, keeping its name and defaulting to 0 when there are no values."""
    return [sum_or_zero(name).alias(name) for name in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def scalar(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over ``df`` as a scalar subquery, for use in any other DataFrame."""
    return df.agg(aggregate).scalar()
