"""Test approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import query_rows, values
from tillage.reports.estimates import (
    approx_farmer_reach,
    approx_quantity_quantiles,
    approx_rolling_farmers,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    assert all(
        abs(estimate - exact) <= (max(3, 0.15 * exact) if exact else 0)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_farmer_reach_is_within_tolerance_at_every_grain(spark, source_dir):
    mobiles_by_group = defaultdict(list)
    dated_facts_sql = (
        "SELECT zone, year_month, farmer_mobile FROM facts WHERE created_at IS NOT NULL"
    )
    for zone, month, mobile in query_rows(dated_facts_sql, source_dir):
        for group in (
            ("zone_month", zone, month),
            ("zone", zone, None),
            ("month", None, month),
            ("total", None, None),
        ):
            mobiles_by_group[group].append(mobile)
    reach_rows = values(approx_farmer_reach(spark, source_dir))
    assert {row[:3]: row[3] for row in reach_rows} == {
        group: len(mobiles) for group, mobiles in mobiles_by_group.items()
    }
    assert_close_counts(
        [(row[4], len(set(mobiles_by_group[row[:3]]) - {None})) for row in reach_rows]
    )


def test_rolling_farmer_counts_are_within_tolerance_for_every_day(spark, source_dir):
    farmers_by_day = defaultdict(list)
    for day, farmer in query_rows(
        "SELECT entry_date, farmer FROM tickets WHERE created_at IS NOT NULL",
        source_dir,
    ):
        farmers_by_day[day].append(farmer)
    daily_rows = values(approx_rolling_farmers(spark, source_dir))
    calendar = [
        day for (day,) in query_rows("FROM campaign_days ORDER BY 1", source_dir)
    ]
    assert [row[:2] for row in daily_rows] == [
        (day, len(farmers_by_day[day])) for day in calendar
    ]

    pairs = []
    for day_number, (_, _, *estimates) in enumerate(daily_rows, start=1):
        for estimate, window_size in zip(estimates, (1, 7, 30, day_number)):
            window_dates = calendar[:day_number][-window_size:]
            pairs.append(
                (
                    estimate,
                    len(set().union(*map(farmers_by_day.get, window_dates)) - {None}),
                )
            )
    assert_close_counts(pairs)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    quantities_by_product = dict(
        query_rows(
            "SELECT product_id, list(quantity ORDER BY quantity) FROM tickets GROUP BY 1",
            source_dir,
        )
    )
    rows = values(approx_quantity_quantiles(spark, source_dir))
    assert len(rows) == len(quantities_by_product)
    for product_id, entry_count, min_quantity, *estimates, max_quantity in rows:
        quantities = [float(quantity) for quantity in quantities_by_product[product_id]]
        assert (entry_count, min_quantity, max_quantity) == (
            len(quantities),
            quantities[0],
            quantities[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in quantities
            assert (
                bisect_left(quantities, estimate)
                <= (probability + 0.005) * entry_count + 1
            )
            assert (
                bisect_right(quantities, estimate)
                >= (probability - 0.005) * entry_count - 1
            )
