"""Ticket audits: abuse indicators, serial number gaps and notification delivery."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    has_farmer,
    get_retailer_phone_numbers,
    read_tickets,
)
from tillage.functions.text import equals_ignoring_case
from tillage.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from tillage.jobs import job
from tillage.operators import timelines
from tillage.operators.frames import alias_columns, filter_not_null, union_all
from tillage.operators.joins import lookup_join
from tillage.operators.ranking import compute_score_distribution
from tillage.operators.scratch import materialize_if_large
from tillage.operators.sizing import HotKeys
from tillage.sources.folder import SourceFolder

NOTIFICATION_STATUSES = ("sent", "failed", "pending")
DELAY_PERCENTILES = {"median_seconds": 50, "p95_seconds": 95}


def detect_entry_bursts(
    tickets: DataFrame, min_entries: int = 8, window_minutes: int = 10
) -> DataFrame:
    """Return the mobile numbers and entry times with at least ``min_entries`` tickets in the last ``window_minutes``.

    Each ticket emits a +1 event when it is created and a -1 event when it leaves the sliding window.
    The cost of the running sum over these events does not depend on how many tickets a window contains.
    """
    created_micros = F.unix_micros("created_at")
    start_event = F.struct(*alias_columns(at=created_micros, step=F.lit(1)))
    expiry_event = F.struct(
        *alias_columns(
            at=created_micros + window_minutes * MICROS_PER_MINUTE + 1, step=F.lit(-1)
        )
    )
    events = (
        filter_not_null(tickets, "created_at")
        .filter(has_farmer())
        .select(MOBILE, F.inline(F.array(start_event, expiry_event)))
    )
    # Expiry events sort first on timestamp ties, so the last start event has the full count.
    running_counts = timelines.with_window_measures(
        events, [MOBILE], ["at", "step"], recent=timelines.running_sum(F.col("step"))
    )
    bursts = running_counts.filter(
        (F.col("step") == 1) & (F.col("recent") >= min_entries)
    )
    return bursts.select(
        MOBILE, F.timestamp_micros("at").alias("created_at")
    ).distinct()


def find_reused_ticket_numbers(tickets: DataFrame) -> DataFrame:
    """Return ticket numbers shared by entries with different ids."""
    grouped = filter_not_null(tickets, "ticket_number").groupBy("ticket_number")
    return (
        grouped.agg((F.min("id") != F.max("id")).alias("differs"))
        .filter("differs")
        .select("ticket_number")
    )


def flag_tickets(tickets: DataFrame, retailers: DataFrame) -> DataFrame:
    """Return tickets flagged with at least one of ``own_number``, ``reused_ticket`` and ``in_burst``."""
    flag_lookups = {
        "own_number": get_retailer_phone_numbers(retailers),
        "reused_ticket": find_reused_ticket_numbers(tickets),
        "in_burst": detect_entry_bursts(tickets),
    }
    flagged = tickets.select("id", "ticket_number", MOBILE, ACCOUNT, "created_at")
    for flag, lookup in flag_lookups.items():
        flagged = lookup_join(
            flagged,
            lookup.withColumn(flag, F.lit(True)),
            lookup.columns,
            hot_keys=HotKeys(tickets),
        )
    return flagged.filter(F.coalesce(*flag_lookups)).fillna(False, list(flag_lookups))


def find_serial_number_gaps(entries: DataFrame) -> DataFrame:
    """Return each range of missing serial numbers, with the timestamps of the tickets before and after it.

    A ticket number's trailing digits are its serial number, and the prefix is its series.
    Entries are included regardless of quantity, since invalid entries still consume a number.

    Entries without a serial number of at most 38 significant digits may account for a gap. Each series with such
    entries gets an extra row containing only their count as ``unreadable``. Null ticket numbers have a null series.
    """
    series = F.rtrim("ticket_number", F.lit(string.digits))
    serial = F.nullif(
        F.substr("ticket_number", F.length(series) + 1), F.lit("")
    ).try_cast("decimal(38,0)")
    grouped = entries.groupBy(*alias_columns(series=series, serial=serial))
    issued = materialize_if_large(
        grouped.agg(*alias_columns(issued_at=F.min("created_at"), entries=F.count("*")))
    )
    next_ticket = timelines.lead_value(F.struct("serial", "issued_at"))
    gap_start = F.col("serial") + 1
    gap_end = F.col("next.serial") - 1
    gaps = (
        timelines.with_window_measures(
            filter_not_null(issued, "serial"), ["series"], ["serial"], next=next_ticket
        )
        .filter(F.col("serial") < gap_end)
        .select(
            "series",
            *alias_columns(
                first_missing=gap_start,
                last_missing=gap_end,
                missing=gap_end - F.col("serial"),
            ),
            *alias_columns(
                after_ticket_at=F.col("issued_at"),
                before_ticket_at=F.col("next.issued_at"),
            ),
        )
    )
    return union_all(
        [
            gaps,
            issued.filter("serial IS NULL").select(
                "series", F.col("entries").alias("unreadable")
            ),
        ]
    )


def summarize_daily_notifications(entries: DataFrame) -> DataFrame:
    """Count notifications by status per day, with exact percentiles of the send delay."""
    has_status = {
        status: equals_ignoring_case("notification_status", status)
        for status in NOTIFICATION_STATUSES
    }
    delay = micros_between("created_at", "notification_sent_at")
    notifications = entries.withColumns(
        {
            "entry_date": utc_date("created_at"),
            "delay": F.when(has_status["sent"] & (delay >= 0), delay),
        }
    )
    status_counts = {
        status: F.count_if(condition) for status, condition in has_status.items()
    }
    daily_counts = notifications.groupBy("entry_date").agg(
        *alias_columns(
            entries=F.count("*"),
            **status_counts,
            other=F.count("*") - sum(status_counts.values()),
            timed=F.count("delay"),
        )
    )

    delay_distribution = compute_score_distribution(
        filter_not_null(notifications, "delay"), "delay", ["entry_date"]
    )
    scaled_cumulative_count = 100 * (F.col("total") - F.col("above"))
    percentiles = [
        (
            F.min(
                F.when(
                    scaled_cumulative_count >= percent * F.col("total"), F.col("delay")
                )
            )
            / MICROS_PER_SECOND
        ).alias(name)
        for name, percent in DELAY_PERCENTILES.items()
    ]
    return daily_counts.join(
        delay_distribution.groupBy("entry_date").agg(*percentiles), "entry_date", "left"
    )


@job
def suspicious_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag entries made with the retailer's own phone number, with a reused ticket number, or in a burst."""
    return flag_tickets(
        read_tickets(spark, source_dir), SourceFolder(spark, source_dir).retailers
    )


@job
def ticket_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in the ticket number sequences, since a missing ticket cannot win the draw."""
    return find_serial_number_gaps(SourceFolder(spark, source_dir).entries)


@job
def notification_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily counts of sent, failed and pending ticket notifications, with send delay percentiles."""
    return summarize_daily_notifications(SourceFolder(spark, source_dir).entries)
