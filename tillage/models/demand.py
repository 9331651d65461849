"""Daily demand forecasts per product: an exponentially smoothed level times weekly seasonality, plus bulk orders."""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.campaign import read_tickets
from tillage.jobs import job
from tillage.operators.calendars import fill_days
from tillage.operators.frames import alias_columns, filter_not_null, scalar, sum_or_zero
from tillage.operators.scratch import materialize

BASELINE_DAYS = 28

# Candidate half-lives for exponential smoothing, in days.
HALF_LIVES = (10, 14, 21, 28)

# Pseudo-count of entries per weekday, which keeps seasonality flat when there is little history.
WEEKDAY_PRIOR = 20

# Candidate caps, as multiples of a product's median nonzero daily sales. Any excess is bulk; None disables the cap.
BULK_FACTORS = (5, None)


def forecast_demand(
    tickets: DataFrame,
    horizon_days: int = 14,
    bulk_factors: Sequence[float | None] = BULK_FACTORS,
) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier history and return forecasts alongside actuals.

    Weekly seasonality is estimated from the entry counts of all products. Bulk sales can be excluded from the
    seasonality and level so that one outlier day does not bias them for months; bulk is then forecast at its
    four-week trailing mean. The bulk factor and half-life are selected by backtesting on the preceding period.
    """
    daily = _build_daily_series(tickets, horizon_days)
    variants = [_with_non_bulk_sales(daily, factor) for factor in bulk_factors]
    backtests = [(*_backtest(variant, horizon_days), variant) for variant in variants]
    _, half_life, series = min(backtests, key=itemgetter(0))
    forecast = _forecast(origin=0, half_life=half_life)
    predictions = series.withColumns(
        {
            "baseline_quantity": _recent_mean(F.col("quantity"), 0),
            "forecast_quantity": forecast,
        }
    )
    return filter_not_null(
        predictions.filter(F.col("day") > 0), "forecast_quantity"
    ).select(
        "product_id",
        *alias_columns(
            forecast_date=F.col("entry_date"), actual_quantity=F.col("quantity")
        ),
        "baseline_quantity",
        "forecast_quantity",
    )


def _build_daily_series(tickets: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row per product and ``day``, where day 0 is the last training day."""
    daily = materialize(
        filter_not_null(tickets, "product_id", "created_at")
        .groupBy("product_id", "entry_date")
        .agg(*alias_columns(entries=F.count("*"), quantity=F.sum("units")))
    )
    last_date = scalar(daily, F.max("entry_date"))
    series = fill_days(daily, "entry_date", ["product_id"], through=last_date).fillna(
        0, ["entries", "quantity"]
    )
    return materialize(
        series.withColumn("day", F.datediff("entry_date", last_date) + horizon_days)
    )


def _with_non_bulk_sales(series: DataFrame, bulk_factor: float | None) -> DataFrame:
    """Add each day's non-bulk entries and quantity, and the ``season`` factor estimated from those entries."""

    def cap_outliers(measure: str) -> Column:
        positive_training_values = F.when(
            (F.col("day") <= 0) & (F.col(measure) > 0), F.col(measure)
        )
        return F.least(
            measure,
            F.lit(bulk_factor)
            * _over_product_window(F.median(positive_training_values)),
        )

    series = series.withColumns(
        {f"regular_{name}": cap_outliers(name) for name in ("entries", "quantity")}
    )
    return series.withColumn("season", _weekday_seasonality(series))


def _weekday_seasonality(series: DataFrame) -> Column:
    """Return the seasonal index of each row's weekday: its entry volume relative to the daily mean."""
    weekday = F.weekday("entry_date")
    entries = F.col("regular_entries")
    mean = sum_or_zero(entries) / 7 + WEEKDAY_PRIOR
    factors = [
        (sum_or_zero(F.when(weekday == day_index, entries)) + WEEKDAY_PRIOR) / mean
        for day_index in range(7)
    ]
    return F.get(
        F.lit(list(series.filter(F.col("day") <= 0).agg(*factors).first())), weekday
    )


def _forecast(origin: int, half_life: int) -> Column:
    """Forecast each row from its product's history through ``origin``; null if there is no history."""
    regular_quantity = F.col("regular_quantity")
    season = F.col("season")
    weight = F.when(
        F.col("day") <= origin, F.pow(0.5, (origin - F.col("day")) / half_life)
    )
    level = _over_product_window(
        F.sum(weight * regular_quantity)
    ) / _over_product_window(F.sum(weight * season))
    return level * season + _recent_mean(F.col("quantity") - regular_quantity, origin)


def _recent_mean(quantity: Column, origin: int) -> Column:
    is_recent = F.col("day").between(origin + 1 - BASELINE_DAYS, origin)
    return (
        _over_product_window(F.sum(F.when(is_recent, quantity).otherwise(0)))
        / BASELINE_DAYS
    )


def _over_product_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("product_id"))


def _backtest(series: DataFrame, horizon_days: int) -> tuple[float, int]:
    """Return the lowest sum of squared errors on the period before the forecast, and the matching half-life."""
    errors = {
        f"error_{half_life}": (_forecast(-horizon_days, half_life) - F.col("quantity"))
        ** 2
        for half_life in HALF_LIVES
    }
    validation = series.withColumns(errors).filter(
        F.col("day").between(1 - horizon_days, 0)
    )
    return min(zip(validation.agg(*map(sum_or_zero, errors)).first(), HALF_LIVES))


@job
def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each product's daily quantity two weeks ahead, holding out the campaign's last 14 days for testing."""
    return forecast_demand(read_tickets(spark, source_dir))
