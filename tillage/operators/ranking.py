"""Ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.amounts import to_int_or_null
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize, materialize_if_large
from tillage.operators.timelines import with_window_measures, overall, running_sum


def compute_score_distribution(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute the weight ``below`` and ``above`` each distinct non-null score in a group, and the group ``total``.

    ``weight`` defaults to 1 per row. Only distinct scores are sorted, and scores that are counts
    summing to n have fewer than sqrt(2n) + 1 distinct values.
    """
    weights = df.groupBy(*group_cols, score_col).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("weight")
    )
    weights = materialize_if_large(weights)
    score_weight = F.col("weight")
    cumulative = F.col("through")
    return with_window_measures(
        weights,
        group_cols,
        [score_col],
        through=running_sum(score_weight),
        total=overall(F.sum, score_weight),
    ).select(
        *group_cols,
        score_col,
        (cumulative - score_weight).alias("below"),
        (F.col("total") - cumulative).alias("above"),
        "total",
    )


def with_ranks(df: DataFrame, score_col: str, **groupings: Sequence[str]) -> DataFrame:
    """Add one rank column per grouping, by descending score. As in SQL ``RANK``, ties share a rank and leave a gap.

    An empty grouping produces a global rank. Null is treated as a regular group.
    """
    ranked = materialized = materialize(df)
    for name, group_cols in groupings.items():
        rank = to_int_or_null(F.col("above") + 1).alias(name)
        ranks = compute_score_distribution(materialized, score_col, group_cols).select(
            *group_cols, score_col, rank
        )
        ranked = lookup_join(
            ranked, ranks, [*group_cols, score_col], "inner", null_safe=True
        )
    return ranked


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the greatest row per key, comparing ``order_by`` and then the remaining columns in order.

    Nulls sort lowest. Partial aggregation reduces each key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )
