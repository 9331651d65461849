"""K-means segmentation of retailers by trading behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import ACCOUNT, MOBILE, has_farmer, read_tickets
from tillage.jobs import job
from tillage.operators.frames import alias_columns, filter_not_null
from tillage.operators.parallel import run_concurrently
from tillage.operators.scratch import materialize

FEATURES = ("entries", "farmers", "active_days", "mean_quantity")


def build_account_features(tickets: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` of each account with a valid entry."""
    return (
        filter_not_null(tickets, ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(
            *alias_columns(
                entries=F.count("*"),
                farmers=F.count_distinct(F.when(has_farmer(), F.col(MOBILE))),
                active_days=F.count_distinct("entry_date"),
                mean_quantity=F.avg("units"),
            )
        )
    )


def segment_accounts(
    account_features: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Add each account's ``segment``; segment 0 has the fewest entries.

    Features are log-transformed and standardised so that a chain account does not form its own
    cluster. The best of ``n_init`` runs is kept, because a single run can converge to a poor local optimum.
    """
    accounts = materialize(account_features)
    if not any(accounts.agg(*[F.min(name) < F.max(name) for name in FEATURES]).first()):
        # K-means needs at least two distinct points.
        return accounts.withColumn("segment", F.lit(0))
    log_features = accounts.withColumn(
        "logged", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )
    scaled_features = (
        StandardScaler(inputCol="logged", outputCol="features", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )
    fit_tasks = [
        partial(
            KMeans(k=n_segments, seed=seed, maxIter=100, tol=1e-3).fit, scaled_features
        )
        for seed in range(n_init)
    ]
    model = min(
        run_concurrently(accounts.sparkSession, *fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled_features).select(
        *accounts.columns, F.get(segment_ids, F.col("prediction")).alias("segment")
    )


@job
def retailer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster retailers into four segments with similar trading behaviour."""
    return segment_accounts(build_account_features(read_tickets(spark, source_dir)))
