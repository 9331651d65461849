"""Test the models against holdout outcomes and injected anomalies. All people and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import query_rows, assert_same_rows, values
from tests.rows import at, write_tables
from tillage.campaign import read_tickets
from tillage.models.anomalies import retailer_anomaly_scores
from tillage.models.demand import forecast_demand, product_demand_forecast
from tillage.models.recommendations import farmer_product_recommendations
from tillage.models.returns import farmer_return_model, predict_returns
from tillage.models.segments import FEATURES, retailer_segments


@pytest.fixture(params=["medium_dir", "large_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def roc_auc(scores, outcomes):
    positives = outcomes.sum()
    return (
        (pd.Series(scores).rank()[outcomes].sum() - positives * (positives + 1) / 2)
        / positives
        / (~outcomes).sum()
    )


def test_segment_inertia_is_no_worse_than_entry_count_quartiles(spark, sample_dir):
    accounts = (
        retailer_segments(spark, sample_dir)
        .sort("entries", "retailer_account_id")
        .toPandas()
    )
    log_features = np.log1p(accounts[list(FEATURES)].to_numpy(float))
    labels = accounts["segment"].to_numpy()
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(
        points, np.arange(len(points)) * 4 // len(points)
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segments_include_features_for_every_selling_account(spark, awkward_dir):
    expected = query_rows(
        """SELECT retailer_account_id, count(*), count(DISTINCT farmer), count(DISTINCT entry_date), avg(units)
           FROM tickets WHERE retailer_account_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
        awkward_dir,
    )
    accounts = (
        retailer_segments(spark, awkward_dir)
        .where("segment BETWEEN 0 AND 3")
        .drop("segment")
    )
    assert values(accounts) == [pytest.approx(row) for row in expected]


def test_identical_retailers_form_one_segment(spark, tmp_path):
    entries = [
        {"id": account, "retailer_account_id": account, "quantity": "1.5"}
        for account in "ABC"
    ]
    segments = retailer_segments(spark, write_tables(tmp_path, draw_entries=entries))
    assert values(segments) == [(account, 1, 0, 0, 1.0, 0) for account in "ABC"]


def test_return_probabilities_meet_auc_and_brier_thresholds_on_holdout(
    spark, sample_dir
):
    farmers = farmer_return_model(spark, sample_dir).toPandas()
    returned = farmers["returned"].to_numpy()
    probability = farmers["return_probability"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert (
        roc_auc(probability, returned)
        >= roc_auc(-farmers["recency_days"].to_numpy(), returned) - 0.03
    )
    assert ((probability - returned) ** 2).mean() <= 1.05 * returned.var()


@pytest.mark.parametrize(
    "first_date", ["2025-02-20", "2025-03-23", "2025-04-10", "2025-04-22"]
)
def test_predicts_sixty_day_return_probability_from_short_history(
    spark, large_dir, first_date
):
    farmers = predict_returns(
        read_tickets(spark, large_dir).where(F.col("entry_date") >= first_date)
    ).toPandas()
    returned = farmers["returned"].to_numpy()
    probability = farmers["return_probability"].to_numpy()
    assert (
        roc_auc(probability, returned)
        >= roc_auc(-farmers["recency_days"].to_numpy(), returned) - 0.03
    )
    assert ((probability - returned) ** 2).mean() <= 1.05 * returned.var()


def test_return_model_computes_farmer_features_as_of_cutoff(spark, awkward_dir):
    expected = query_rows(
        """SELECT farmer, count(*) FILTER (age >= 0) AS prior, min(age) FILTER (age >= 0), min(age) < 0
           FROM (SELECT farmer, max(entry_date) OVER () - 60 - entry_date AS age FROM tickets WHERE farmer IS NOT NULL)
           GROUP BY 1 HAVING prior > 0 ORDER BY 1""",
        awkward_dir,
    )
    assert (
        values(
            farmer_return_model(spark, awkward_dir).dropna().drop("return_probability")
        )
        == expected
    )


def test_forecast_rmse_is_within_tolerance_of_baseline_on_holdout(spark, sample_dir):
    daily_forecasts = product_demand_forecast(spark, sample_dir).toPandas()
    actual, baseline, forecast = (
        daily_forecasts[f"{name}_quantity"]
        for name in ("actual", "baseline", "forecast")
    )
    assert (
        np.isfinite(forecast).all()
        and (forecast >= 0).all()
        and not np.allclose(forecast, baseline)
    )
    assert ((forecast - actual) ** 2).mean() ** 0.5 <= 1.1 * (
        (baseline - actual) ** 2
    ).mean() ** 0.5
    assert forecast.sum() >= baseline.sum() / 2


def test_old_outlier_day_does_not_inflate_forecast(spark, tmp_path):
    sale = {"id": "e", "product_id": "seed", "quantity": 10}
    entries = [
        sale | {"created_at": at("2025-01-01") + timedelta(days=day)}
        for day in [*range(100), *[25] * 2_000]
    ]
    forecasts = product_demand_forecast(
        spark, write_tables(tmp_path, draw_entries=entries)
    )
    assert (
        values(forecasts, "forecast_quantity") == [(pytest.approx(10, rel=0.2),)] * 14
    )


def test_backtest_selects_uncapped_forecast_after_level_shift(spark, tmp_path):
    daily_units = [
        (at("2025-01-01") + timedelta(days=day), 1000 if day > 60 else 1)
        for day in range(120)
    ]
    sales = [
        {"id": "e", "product_id": "p", "quantity": units, "created_at": day}
        for day, units in daily_units
    ]
    tickets = read_tickets(
        spark, write_tables(tmp_path, draw_entries=sales + sales[::7] * 30)
    )
    selected, capped, uncapped = (
        forecast_demand(tickets, bulk_factors=factors)
        for factors in ([5, None], [5], [None])
    )
    assert values(selected) == values(uncapped) != values(capped)


def test_forecast_lists_actuals_and_baselines_for_every_known_product(
    spark, awkward_dir
):
    expected = query_rows(
        """WITH sales AS (
               SELECT *, max(entry_date) OVER () - 14 AS origin FROM tickets WHERE product_id IS NOT NULL
           )
           SELECT product_id, origin + ahead::INTEGER AS day, coalesce(sum(units) FILTER (entry_date = day), 0),
                  coalesce(sum(units) FILTER (origin - entry_date BETWEEN 0 AND 27), 0) / 28
           FROM (SELECT *, unnest(range(1, 15)) AS ahead FROM sales)
           GROUP BY 1, 2 HAVING bool_or(entry_date <= origin) ORDER BY 1, 2""",
        awkward_dir,
    )
    assert (
        values(product_demand_forecast(spark, awkward_dir).drop("forecast_quantity"))
        == expected
    )


@pytest.mark.parametrize(
    ("predict", "held_out_days", "outcome"),
    [(predict_returns, 60, "returned"), (forecast_demand, 14, "actual_quantity")],
)
def test_no_data_leakage_from_holdout_period(
    spark, medium_dir, predict, held_out_days, outcome
):
    tickets = read_tickets(spark, medium_dir)
    age_days = F.datediff(
        F.lit(tickets.agg(F.max("entry_date")).first()[0]), "entry_date"
    )
    filtered_tickets = tickets.where((age_days == 0) | (age_days >= held_out_days))
    assert_same_rows(
        predict(filtered_tickets).drop(outcome), predict(tickets).drop(outcome)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "awkward_dir"])
def test_recommendations_are_new_complete_and_no_worse_than_popularity_baseline(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    purchases_sql = """SELECT farmer, product_id, entry_date > max(entry_date) OVER () - 60 FROM tickets
                   WHERE farmer IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL"""
    for farmer, product, is_held_out in query_rows(purchases_sql, source_dir):
        (holdout_products if is_held_out else train_products)[farmer].add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for farmer, *recommendation in values(
        farmer_product_recommendations(spark, source_dir)
    ):
        recommendations[farmer].append(recommendation)
    assert set(recommendations) <= set(train_products)

    hits = baseline_hits = 0
    for farmer, purchased in train_products.items():
        best_sellers = [
            product for product in products_by_popularity if product not in purchased
        ][:3]
        ranks, products, scores = (
            zip(*recommendations[farmer]) if recommendations[farmer] else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(best_sellers) + 1))
        assert len(set(products) - purchased) == len(ranks) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += not holdout_products[farmer].isdisjoint(products)
        baseline_hits += not holdout_products[farmer].isdisjoint(best_sellers)
    assert hits >= baseline_hits or folder == "awkward_dir"


def test_only_injected_anomalies_are_flagged_for_audit(spark, tmp_path):
    rng, entries, ledger = random.Random(0), [], []
    anomalies = {
        "own_number": lambda: (
            {"farmer_mobile": rng.choice(["9000000000", "9000000001"])},
            {},
        ),
        "no_farmer": lambda: ({"farmer_mobile": "0000000000"}, {}),
        "large_quantity": lambda: ({"quantity": 900}, {"quantity_change": -900}),
        "negative_stock": lambda: ({}, {"balance_after": -5}),
        "unbooked_sales": lambda: ({}, {"quantity_change": 0}),
    }
    for account in [*anomalies, *map(str, range(150))]:
        for _ in range(60 if account in anomalies else rng.randrange(2, 80)):
            anomaly = anomalies.get(account) if rng.random() < 0.8 else None
            noise = (
                rng.choice(list(anomalies.values())) if rng.random() < 0.05 else None
            )
            entry_overrides, ledger_overrides = (
                anomaly or noise or (lambda: ({}, {}))
            )()
            sale = {
                "id": str(len(entries)),
                "retailer_account_id": account,
                "created_at": at("2025-01-01 09:00"),
            }
            entries.append(
                sale
                | {"farmer_mobile": str(rng.randrange(10**9, 10**10)), "quantity": 2}
                | entry_overrides
            )
            ledger.append(
                sale
                | {"ledger_type": "SALE", "quantity_change": -2, "balance_after": 9}
                | ledger_overrides
            )
    retailers = [
        {
            "id": "r",
            "buyer_account_id": "own_number",
            "phone_number": f"900000000{digit}",
        }
        for digit in "01"
    ]
    retailers.append({"id": "s", "buyer_account_id": "idle"})

    source_dir = write_tables(
        tmp_path, draw_entries=entries, retailer_ledger=ledger, retailers=retailers
    )
    scores = retailer_anomaly_scores(spark, source_dir)
    assert scores.count() == len(anomalies) + 150 + 1
    assert values(
        scores.where("retailer_account_id = 'idle'"), "anomaly_score", "main_signal"
    ) == [(0.0, None)]
    flagged_retailers = values(
        scores.where("needs_audit"), "retailer_account_id", "main_signal"
    )
    assert flagged_retailers == [(signal, signal) for signal in sorted(anomalies)]
