"""Anomaly scores for auditing retailers with unusual tickets or stock movements.

Every *signal* is a rate, such as the share of tickets issued at night. The model estimates each
signal's baseline rate and the between-retailer variance beyond sampling noise, as in a funnel plot
with over-dispersion (Spiegelhalter, 2005). This avoids flagging a small shop for two unusual
tickets out of three, or a chain for a tiny but statistically significant excess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    ACCOUNT,
    MOBILE,
    has_farmer,
    has_valid_quantity,
    is_sale,
    get_retailer_phone_numbers,
)
from tillage.functions.amounts import outflow
from tillage.functions.times import utc_hour
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_columns,
    union_all,
)
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.settings import Settings
from tillage.sources.folder import SourceFolder

# Maps each signal to the count column used as its denominator.
SIGNALS = {
    "invalid_quantity": "entries",
    "large_quantity": "entries",
    "no_farmer": "entries",
    "own_number": "entries",
    "one_mobile": "entries",
    "quiet_hours": "entries",
    "unbooked_sales": "entries",
    "negative_stock": "movements",
    "reversals": "movements",
}

# A quantity is large if it exceeds this quantile of all valid quantities.
LARGE_QUANTITY_RANK = 0.95

# An hour of the day is quiet if it has less than this share of all entries.
QUIET_HOUR_SHARE = 0.01

# Minimum between-retailer standard deviation, on the arcsine scale. For rare signals the
# estimate is zero, which would make any excess of a large account look extreme.
MIN_SPREAD = 0.05

# Score threshold, in standard deviations, for recommending an audit.
AUDIT_SCORE = 4.0


def count_signals(
    entries: DataFrame, ledger: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Return one row of signal counts per account that is listed or has entries or movements."""
    listed_accounts = retailers.select(F.col("buyer_account_id").alias(ACCOUNT))
    partial_counts = filter_not_null(
        union_all(
            [
                _count_entry_signals(entries, retailers),
                _count_ledger_signals(ledger),
                listed_accounts,
            ]
        ),
        ACCOUNT,
    )
    counts = partial_counts.groupBy(ACCOUNT).agg(
        *sum_columns(*partial_counts.drop(ACCOUNT).columns)
    )
    unbooked_share = F.greatest(1 - F.try_divide("sold", "ticketed"), F.lit(0))
    return counts.withColumn("unbooked_sales", F.col("entries") * unbooked_share)


def _count_entry_signals(entries: DataFrame, retailers: DataFrame) -> DataFrame:
    valid_quantity = F.when(
        has_valid_quantity(Settings.of(entries.sparkSession)),
        F.col("quantity").cast("double"),
    )
    entry_features = entries.select(
        ACCOUNT,
        MOBILE,
        *alias_columns(quantity=valid_quantity, hour=utc_hour("created_at")),
    )
    hour_shares_expr = F.array(
        *[F.avg((F.col("hour") == hour).cast("int")) for hour in range(24)]
    )
    quantity_threshold, hour_shares = entry_features.agg(
        F.percentile_approx("quantity", LARGE_QUANTITY_RANK), hour_shares_expr
    ).first()
    quiet_hours = [
        hour
        for hour, share in enumerate(hour_shares)
        if share and share < QUIET_HOUR_SHARE
    ]

    mobile_counts = entry_features.groupBy(ACCOUNT, MOBILE).agg(
        *alias_columns(
            entries=F.count("*"),
            invalid_quantity=F.count_if(F.col("quantity").isNull()),
            large_quantity=F.count_if(F.col("quantity") > F.lit(quantity_threshold)),
            quiet_hours=F.count_if(F.col("hour").isin(quiet_hours)),
            ticketed=F.sum("quantity"),
        )
    )
    mobile_counts = mobile_counts.join(
        get_retailer_phone_numbers(retailers).withColumn("is_own", F.lit(True)),
        [ACCOUNT, MOBILE],
        "left",
    )
    farmer_entries = F.when(has_farmer(), F.col("entries")).otherwise(0)
    return mobile_counts.groupBy(ACCOUNT).agg(
        *sum_columns(
            "entries", "invalid_quantity", "large_quantity", "quiet_hours", "ticketed"
        ),
        *alias_columns(
            no_farmer=F.sum(F.col("entries") - farmer_entries),
            own_number=F.sum(F.when(F.col("is_own"), F.col("entries"))),
            one_mobile=F.max(farmer_entries),
        ),
    )


def _count_ledger_signals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(ACCOUNT).agg(
        *alias_columns(
            movements=F.count("*"),
            negative_stock=F.count_if(F.col("balance_after") < 0),
            reversals=F.count_if(F.lower("ledger_type").isin("return", "correction")),
            sold=F.sum(
                F.when(is_sale(), outflow(F.col("quantity_change")).cast("double"))
            ),
        )
    )


def score_signals(counts: DataFrame) -> DataFrame:
    """Combine each account's positive z-scores and report its strongest signal. Inactive accounts score 0."""
    signal_structs = [
        F.struct(
            *alias_columns(
                signal=F.lit(signal),
                rate=F.try_divide(signal, trials_col),
                trials=F.col(trials_col),
            )
        )
        for signal, trials_col in SIGNALS.items()
    ]
    rates = materialize(counts).select(
        ACCOUNT, "entries", "movements", F.inline(F.array(*signal_structs))
    )
    # On the arcsine scale the sampling variance of a rate is 1 / (4 n), regardless of the rate.
    rates = rates.withColumns(
        {"angle": F.asin(F.sqrt("rate")), "chance": F.try_divide(F.lit(0.25), "trials")}
    )
    between_variance = F.greatest(
        F.var_pop("angle") - F.avg("chance"), F.lit(MIN_SPREAD**2)
    )
    baselines = rates.groupBy("signal").agg(
        *alias_columns(usual_rate=F.avg("rate"), spread=between_variance)
    )

    z_score = (F.col("angle") - F.asin(F.sqrt("usual_rate"))) / F.sqrt(
        F.col("chance") + F.col("spread")
    )
    scored_signals = lookup_join(rates, baselines, ["signal"]).withColumn(
        "excess", F.greatest(z_score, F.lit(0))
    )
    top_signal = F.max(
        F.when(F.col("excess") > 0, F.struct("excess", "signal", "rate", "usual_rate"))
    )
    score = F.sqrt(F.sum(F.col("excess") ** 2))
    return scored_signals.groupBy(ACCOUNT, "entries", "movements").agg(
        *alias_columns(
            anomaly_score=score,
            needs_audit=score >= AUDIT_SCORE,
            main_signal=top_signal["signal"],
            signal_rate=top_signal["rate"],
            usual_rate=top_signal["usual_rate"],
        )
    )


@job
def retailer_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate baseline ticket and stock behaviour and score each retailer for audit."""
    source = SourceFolder(spark, source_dir)
    return score_signals(count_signals(source.entries, source.ledger, source.retailers))
