"""As-of join: match each event to the version in effect at the event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.frames import filter_not_null
from tillage.operators.ranking import greatest_per_key
from tillage.operators.scratch import materialize_if_large
from tillage.operators.timelines import (
    with_window_measures,
    forward_fill,
    backward_fill,
)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    else_earliest: bool = False,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Both sides are unioned into one timeline, so the cost is linear regardless of the versions per key.
    Events are never dropped or duplicated. Null keys and timestamps never match.

    Args:
        versions: versioned records. Ties on key and time resolve to the greatest row, compared in column order.
        else_earliest: whether an event that precedes all versions falls back to the earliest one.
    """
    payload_cols = [name for name in versions.columns if name not in keys]
    versions = filter_not_null(versions, *keys, version_time_col)
    if else_earliest:
        versions = materialize_if_large(
            greatest_per_key(versions, [*keys, version_time_col])
        )
    # Versions have a null `_turn`, so they sort before events with the same timestamp. Hashing the
    # events lets a large group with the same timestamp be split into chunks.
    timeline = events.withColumns(
        {"_at": F.col(event_time_col), "_turn": F.xxhash64(*events.columns)}
    ).unionByName(
        versions.select(
            *keys,
            F.col(version_time_col).alias("_at"),
            F.struct(*payload_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    fill_measures = {"_before": forward_fill(F.col("_version"))}
    if else_earliest:
        fill_measures["_after"] = backward_fill(F.col("_version"))
    matched_version = F.when(F.col("_at").isNotNull(), F.coalesce(*fill_measures))
    return (
        with_window_measures(
            timeline, keys, ["_at", "_turn", "_version"], **fill_measures
        )
        .filter(F.col("_version").isNull())
        .select(
            *events.columns,
            *[matched_version[name].alias(name) for name in payload_cols],
        )
    )
