"""Date spines and gap filling.

Tables at this grain have one row per day or month. They do not grow with the number of entries,
so window functions over them need no partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.times import date_range


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``df``, with a 1-based ``day_number``."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    days = bounds.select(
        F.posexplode(date_range("first", "last")).alias("offset", date_col)
    )
    return days.select(date_col, (F.col("offset") + 1).alias("day_number"))


def fill_periods(
    totals: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add missing periods, with null measures, to a table with one row per key and integer period.

    Each key is filled from its first period to its last, or to ``through`` if given.
    """
    start = F.col(period_col)
    gap_end = F.lead(start).over(Window.partitionBy(*keys).orderBy(period_col)) - 1
    spans = totals.withColumn(
        "_end", F.coalesce(gap_end, start if through is None else through)
    )
    filled = spans.withColumn("_period", F.explode(F.sequence(start, "_end")))
    measure_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    measure_exprs = {
        name: F.when(F.col("_period") == start, F.col(name)) for name in measure_cols
    }
    return filled.withColumns({**measure_exprs, period_col: F.col("_period")}).select(
        *totals.columns
    )


def fill_days(
    totals: DataFrame,
    date_col: str,
    keys: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add missing days by applying ``fill_periods`` to a date column."""
    end_day = None if through is None else F.unix_date(through)
    filled = fill_periods(
        totals.withColumn(date_col, F.unix_date(date_col)), date_col, keys, end_day
    )
    return filled.withColumn(date_col, F.date_from_unix_date(date_col))
