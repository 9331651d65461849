"""Logistic regression model of the probability that a farmer enters the draw again."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import MOBILE, has_farmer, read_tickets
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null
from tillage.operators.scratch import materialize

# Half-life of a visit's weight in the recent activity feature.
HALF_LIFE_DAYS = 45

# Return odds scale with elapsed time to this power. Growth is sublinear because the most engaged farmers return first.
ODDS_GROWTH = 0.75

_NUM_FEATURES = 5


def build_feature_snapshot(
    visits: DataFrame, cutoff: int, horizon_days: int
) -> DataFrame:
    """Build each farmer's features as of day ``cutoff``, labelled by whether they ``returned`` within the horizon."""
    age_days = cutoff - F.col("day")
    prior_visit_age = F.when(age_days >= 0, age_days)
    farmers = visits.filter(age_days >= -horizon_days).groupBy(MOBILE)
    farmers = farmers.agg(
        *alias_columns(
            prior_entries=F.sum(F.when(age_days >= 0, F.col("entries"))),
            recency_days=F.min(prior_visit_age),
            returned=F.min(age_days) < 0,
            tenure_days=F.max(prior_visit_age),
            active_days=F.count(prior_visit_age),
            recent_activity=F.sum(F.pow(0.5, prior_visit_age / HALF_LIFE_DAYS)),
        )
    )
    log_features = map(
        F.log1p, ("recency_days", "tenure_days", "active_days", "recent_activity")
    )
    return filter_not_null(farmers, "recency_days").withColumn(
        "inputs", F.array("recency_days", *log_features)
    )


def predict_returns(
    tickets: DataFrame, horizon_days: int = 60, held_out_days: int = 60
) -> DataFrame:
    """Predict each farmer's return probability within the horizon, as of ``held_out_days`` before the last entry.

    The model trains on a snapshot one horizon before the cutoff, so all labels are known by the cutoff.
    With less than two horizons of history, it trains on the longest horizon available
    and extrapolates the odds to the full horizon using ``ODDS_GROWTH``.
    With no days held out it predicts beyond the end of the data, and ``returned`` is always false.
    """
    visits = materialize(
        filter_not_null(tickets, "created_at")
        .filter(has_farmer())
        .groupBy(MOBILE, F.unix_date("entry_date").alias("day"))
        .agg(F.count("*").alias("entries"))
    )
    first_day, last_day = visits.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    cutoff = last_day - held_out_days
    training_horizon = max(1, min(horizon_days, (cutoff - first_day + 1) // 2))
    log_odds = _fit_log_odds(
        materialize(
            build_feature_snapshot(visits, cutoff - training_horizon, training_horizon)
        )
    )
    probability = 1 / (
        1 + F.exp(-log_odds - ODDS_GROWTH * math.log(horizon_days / training_horizon))
    )
    farmers = build_feature_snapshot(visits, cutoff, horizon_days)
    return farmers.select(
        MOBILE,
        "prior_entries",
        "recency_days",
        "returned",
        probability.alias("return_probability"),
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as an expression over ``inputs``, or a constant if all labels match.

    Features are capped at their training maximum to avoid extrapolating beyond the fitted range.
    """
    features = [F.get("inputs", index) for index in range(_NUM_FEATURES)]
    n_farmers, n_returned, *max_values = examples.agg(
        F.count("*"), F.count_if("returned"), *map(F.max, features)
    ).first()
    if n_returned in (0, n_farmers):
        return F.lit(math.log((n_returned + 1) / (n_farmers - n_returned + 1)))
    training = examples.select(
        *alias_columns(
            features=array_to_vector(F.col("inputs")),
            label=F.col("returned").cast("int"),
        )
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * F.least(value, F.lit(limit))
        for weight, value, limit in zip(weights, features, max_values)
    )
    return sum(terms, F.lit(model.intercept))


@job
def farmer_return_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict how likely each farmer is to enter again within 60 days, holding out the last 60 days for testing."""
    return predict_returns(read_tickets(spark, source_dir))
