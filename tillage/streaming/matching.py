"""Match the entry stream to the ledger stream.

Spark's stream-stream outer join requires a watermark, which would drop late rows and withhold the
last unmatched entries. Instead, both streams are logged, and an entry without a movement is written
as unmatched immediately, then updated when its movement arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import get_valid_tickets
from tillage.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    add_micros,
    time_bucket,
    utc_date,
    utc_month,
)
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null, union_all
from tillage.operators.joins import lookup_join, many_to_many_join
from tillage.operators.scratch import materialize
from tillage.schemas import FLAG, LONG, NUMBER, TEXT, TIME, columns
from tillage.sources.folder import SourceFolder
from tillage.sources.lake import Lake
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import TableSpec
from tillage.streaming.logs import DailyAppendLog, collect_days, expand_days
from tillage.streaming.sinks import run_foreach_batch, with_batch_id

# Maximum time between a ticket and the booking of its sale, in either direction.
TOLERANCE_MICROS = 10 * MICROS_PER_MINUTE

# Shared schema for both streams; entry_id is null for ledger rows.
ARRIVALS_SCHEMA = columns(
    entry_id=TEXT, inventory_ledger_id=TEXT, at=TIME, quantity_change=NUMBER
)

MATCHES = TableSpec(
    "live",
    "sale_matches",
    columns(
        entry_id=TEXT,
        inventory_ledger_id=TEXT,
        entry_at=TIME,
        booked_at=TIME,
        quantity_change=NUMBER,
        is_matched=FLAG,
        batch_id=LONG,
        year_month=TEXT,
    ),
    partition_by="year_month",
    keys=("year_month", "inventory_ledger_id", "entry_at"),
)

_MOVEMENT_KEY = "inventory_ledger_id"


def match_entries_to_movements(entries: DataFrame, movements: DataFrame) -> DataFrame:
    """Join entries to the movements they reference within the time tolerance, keeping unmatched entries.

    The join key includes a time bucket to limit fan-out when an ID recurs throughout the year.
    """
    bucket_micros = 2 * TOLERANCE_MICROS
    bucketed_entries = entries.select(
        "entry_id",
        _MOVEMENT_KEY,
        *alias_columns(entry_at=F.col("at"), slot=time_bucket("at", bucket_micros)),
    )
    first_bucket = time_bucket(add_micros("at", -TOLERANCE_MICROS), bucket_micros)
    bucketed_movements = movements.select(
        _MOVEMENT_KEY,
        "quantity_change",
        *alias_columns(
            booked_at=F.col("at"),
            slot=F.explode(F.array(first_bucket, first_bucket + 1)),
        ),
    )
    is_within_tolerance = (
        F.abs(micros_between("entry_at", "booked_at")) <= TOLERANCE_MICROS
    )
    return many_to_many_join(
        bucketed_entries,
        bucketed_movements,
        [_MOVEMENT_KEY, "slot"],
        condition=is_within_tolerance,
    ).withColumns(
        {
            "is_matched": F.col("booked_at").isNotNull(),
            "year_month": utc_month("entry_at"),
        }
    )


def revise_matches(
    log: DailyAppendLog, table: RevisionedTable, arrivals: DataFrame, batch_id: int
) -> None:
    """Log a batch and recompute matches for every logged entry it can affect."""
    batch_days = collect_days(arrivals)
    is_entry = F.col("entry_id").isNotNull()
    log.add(arrivals, batch_id)
    if not table.exists():
        table.replace(
            with_batch_id(
                match_entries_to_movements(
                    arrivals.filter(is_entry), arrivals.filter(~is_entry)
                ),
                batch_id,
            )
        )
        return
    # Read two days either side: a movement affects entries within a day, which need movements within another day.
    history = log.read(expand_days(batch_days, before=2, after=2))
    batch_keys = arrivals.select(_MOVEMENT_KEY).distinct()
    candidates = materialize(
        lookup_join(history, batch_keys, [_MOVEMENT_KEY], "left_semi", null_safe=True)
    )
    affected_entries = candidates.filter(
        is_entry & F.col("day").isin(expand_days(batch_days, before=1, after=1))
    )
    updated_matches = materialize(
        match_entries_to_movements(affected_entries, candidates.filter(~is_entry))
    )
    table.revise(with_batch_id(updated_matches, batch_id))


@job
def stream_entry_sale_match(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match streaming entries to the movements they reference, and flag those not booked within ten minutes."""
    source = SourceFolder(spark, source_dir)
    lake = lake or Lake.scratch(spark)
    time_columns = alias_columns(at=F.col("created_at"), day=utc_date("created_at"))
    entries = get_valid_tickets(source.stream("draw_entries")).select(
        F.col("id").alias("entry_id"), _MOVEMENT_KEY, *time_columns
    )
    movements = source.stream("retailer_ledger").select(
        F.col("id").alias(_MOVEMENT_KEY), "quantity_change", *time_columns
    )
    batch_handler = partial(
        revise_matches, DailyAppendLog.of(lake, "sale_match_arrivals", ARRIVALS_SCHEMA)
    )
    return run_foreach_batch(
        lake,
        MATCHES,
        filter_not_null(union_all([entries, movements]), "at"),
        batch_handler,
        every,
    ).drop("year_month")
