"""Query plan regression tests for the most expensive reports when tables are too large to broadcast."""

from __future__ import annotations

from tillage.campaign import get_valid_tickets
from tillage.plans import gold, silver
from tillage.reports.retailers import top_retailers
from tillage.sources.folder import SourceFolder
from tillage.stock.statements import stock_cover_days


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_leaderboard_aggregates_accounts_before_join(
    spark_at_scale, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(gold, "_ranked", lambda totals, dimension: totals)
    source = SourceFolder(spark_at_scale, small_dir)
    plan = get_query_plan(
        gold.build_leaderboard_from_tickets(
            get_valid_tickets(source.entries), source.retailers
        ),
        capsys,
    )
    assert plan.index("Join") < plan.index("Aggregate")


def test_farmer_profiles_do_not_shuffle_dense_sketches(
    spark_at_scale, small_dir, capsys
):
    source = SourceFolder(spark_at_scale, small_dir)
    enriched_entries = silver.join_retailer_attributes(source.entries, source.retailers)
    assert "MS[0]" not in get_query_plan(
        silver.profile_farmers(enriched_entries), capsys
    )


def test_top_retailers_uses_partial_window_group_limit(
    spark_at_scale, small_dir, capsys
):
    plan = get_query_plan(top_retailers(spark_at_scale, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "10, Partial" in plan


def test_sales_period_filter_is_pushed_down_to_ledger_scan(
    spark_at_scale, small_dir, capsys
):
    assert "GreaterThanOrEqual(created_at" in get_query_plan(
        stock_cover_days(spark_at_scale, small_dir), capsys
    )
