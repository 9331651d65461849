"""Test jobs against hand-calculated results for a synthetic campaign with ties, nulls and duplicates.

In the tables below, a dash means null, timestamps are UTC, and decimals are rounded to four places.
"""

from __future__ import annotations

import shlex
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.compare import values
from tests.rows import at, write_tables
from tillage.jobs import all_jobs


def parse_text_table(text):
    return [
        [None if cell == "-" else cell for cell in shlex.split(line)]
        for line in text.strip().splitlines()
    ]


def rows(names, text):
    def parse_cell(name, cell):
        return at(cell) if cell and name.endswith("_at") else cell

    return [
        {
            name: parse_cell(name, cell)
            for name, cell in zip(names.split(), line, strict=True)
        }
        for line in parse_text_table(text)
    ]


RETAILERS = rows(
    "id buyer_account_id state zone district legal_name status phone_number created_at updated_at",
    """
    r1 A "West Bengal" North Hill Alpha ACTIVE  9000000001 2024-12-01 2024-12-01
    r2 B Bihar         North Vale Beta  ACTIVE  -          2025-01-01 2025-01-01
    r2 B Bihar         North Vale Beta  ACTIVE  -          2025-01-01 2025-01-01
    r3 C -             -     -    Gamma -       -          2025-01-01 -
    r4 D Bihar         -     Vale Delta BLOCKED -          -          2025-01-01
    """,
)
ENTRIES = rows(
    "id ticket_number farmer_name farmer_mobile retailer_account_id product_id quantity inventory_ledger_id "
    "notification_status notification_sent_at created_at",
    """
    e1 T1 Asha 9000000001 A seed 2   l2   SENT    2025-01-30T12:00:10 2025-01-30T12
    e2 T2 Asha 9000000001 A lime 2.5 -    sent    2025-01-30T12:00:30 2025-01-30T12
    e3 T2 Bela 9000000002 A seed 1   l3   FAILED  -                   2025-01-31T09
    e3 T2 Bela 9000000002 A seed 1   l3   FAILED  -                   2025-01-31T09
    e4 T6 asha 9000000001 B seed 3   gone PENDING -                   2025-02-01T09
    e5 T7 Bela 9000000002 C seed 1   -    -       -                   2025-02-01T09
    e6 T8 Bela 9000000002 C lime 1   -    -       -                   2025-02-01T09
    e7 -  -    -          - -    4   -    -       -                   -
    e8 T9 -    9000000002 A seed 0   -    -       -                   2025-02-01T09
    """,
)
LEDGER = rows(
    "id inventory_id retailer_account_id product_id quantity_change balance_after ledger_type reference_id created_at",
    """
    l1 i1 A seed 3  3  PURCHASE   -  2025-01-30T00
    l2 i1 A seed -2 1  SALE       -  2025-01-30T12
    l3 i1 A seed -2 -1 sale       -  2025-01-31T00
    l3 i1 A seed -2 -1 sale       -  2025-01-31T00
    l4 i1 A seed 5  4  RETURN     l3 2025-02-01T00
    l5 i1 A seed -  6  CORRECTION l4 2025-02-01T00
    l6 i2 B seed -8 -  SALE       -  2025-01-31T00
    l7 -  - -    1  -  -          l7 -
    """,
)
INVENTORY = rows(
    "id retailer_account_id product_id stock_balance updated_at",
    """
    i1 A seed 6 2025-02-01
    i1 A seed 1 2025-01-30
    i2 B seed - -
    i3 D seed 5 2025-02-01
    i3 D seed 5 2025-02-01
    """,
)
FEEDS = {
    "retailer_changes": [
        RETAILERS[0]
        | {"change_id": 1, "status": "BLOCKED", "updated_at": at("2025-01-31T09")},
        RETAILERS[0]
        | {"change_id": 2, "status": "PENDING", "updated_at": at("2024-11-01")},
        RETAILERS[4]
        | {"change_id": 3, "status": "ACTIVE", "updated_at": at("2024-01-01")},
    ],
    "entry_changes": [
        ENTRIES[0] | {"change_id": 4, "created_at": at("2025-02-01")},
        ENTRIES[2] | {"change_id": 5},
        {"change_id": 6, "id": "e9"},
    ],
    "ledger_changes": [
        LEDGER[1] | {"change_id": 7, "quantity_change": -9},
        {"change_id": 8, "id": "l8", "inventory_id": "i2", "quantity_change": 4},
        {"change_id": 9, "id": "l8", "inventory_id": "i9", "quantity_change": 2},
    ],
}

# Keyed by job name, optionally followed by a query over ``result`` to narrow down large outputs.
EXPECTED = {
    "inventory_movement": """
        - 1 1 0 1  0 0 -
        A 6 8 6 2  1 2 7
        B 1 0 8 -8 0 1 -
        D 0 0 0 0  0 2 10""",
    "entry_ledger_reconciliation": """
        gone 1 3 0 0 no_movement
        l2   1 2 1 2 matched
        l3   2 2 2 4 mismatch
        l6   0 0 1 8 no_entry""",
    "ledger_balance_breaks": "l5 i1 2025-02-01T00 4 4 6 2",
    "inventory_reconciliation": """
        i1 6 6 2  6 matched
        i2 - 1 -8 - unknown
        i3 5 0 0  - no_ledger""",
    "stock_monthly_rollforward": """
        A seed 2025-01 0  3 6 -3
        A seed 2025-02 -3 5 0 2
        B seed 2025-01 0  0 8 -8
        B seed 2025-02 -8 0 0 -8""",
    "product_daily_stock": """
        seed 2025-01-30 1 0 1
        seed 2025-01-31 1 1 -1
        seed 2025-02-01 1 0 6""",
    "stockout_episodes": "i1 1 2025-01-31T00 2025-02-01T00 24 2 -1",
    "stock_cover_days": """
        A seed 7  6 32.6667 ok
        B seed 0  8 0       out
        D seed 10 0 -       idle""",
    "stock_fifo_ageing": """
        l1 i1 2025-01-30T00 3 0 2025-01-31T00 1
        l4 i1 2025-02-01T00 5 2 -             0""",
    "stock_at_entry: SELECT id, ledger_id, balance_at, balance_after, status FROM {result}": """
        e1 l2 2025-01-30T12 1  covered
        e2 -  -             -  unknown
        e3 l3 2025-01-31T00 -1 oversold
        e3 l3 2025-01-31T00 -1 oversold
        e4 -  -             -  unknown
        e5 -  -             -  unknown
        e6 -  -             -  unknown
        e7 -  -             -  unknown""",
    "stock_turnover": """
        i1 1 1 1 6 6 4
        i2 0 0 - 8 - -""",
    "stock_transfer_plan": "Bihar Vale seed D B 5",
    "silver_quarantine": """
        draw_entries e8 A 0 - not_positive
        retailers    r3 C - - null_state""",
    "source_column_profile: SELECT * FROM {result} WHERE column_name IN ('farmer_name', 'quantity', 'first_name')": """
        draw_entries farmer_name 9 2 0 3 4
        draw_entries quantity    9 0 0 6 4
        retailers    first_name  5 5 0 0 0""",
    "duplicate_key_audit": """
        draw_entries       id               e3 2 1
        draw_entries       ticket_number    T2 3 2
        retailer_inventory id               i1 2 2
        retailer_inventory id               i3 2 1
        retailer_ledger    id               l3 2 1
        retailers          buyer_account_id B  2 1
        retailers          id               r2 2 1""",
    "orphan_reference_audit": """
        draw_entries       inventory_ledger_id 9 5 1 1
        draw_entries       retailer_account_id 9 1 0 0
        retailer_inventory retailer_account_id 5 0 0 0
        retailer_ledger    inventory_id        8 1 0 0
        retailer_ledger    retailer_account_id 8 1 0 0""",
    "zone_mapping_audit": """
        Bihar         -     -     False 1 0 2
        Bihar         North North False 2 2 2
        "West Bengal" North East  True  1 4 1""",
    "layer_reconciliation": """
        -       1 0 1 0 1 1 4   4
        2025-01 4 0 4 0 4 0 6.5 6
        2025-02 4 1 3 1 4 2 5   8""",
    "suspicious_entries": """
        e1 T1 9000000001 A 2025-01-30T12 True  False False
        e2 T2 9000000001 A 2025-01-30T12 True  True  False
        e3 T2 9000000002 A 2025-01-31T09 False True  False
        e3 T2 9000000002 A 2025-01-31T09 False True  False""",
    "notification_delivery": """
        -          1 0 0 0 1 0 -  -
        2025-01-30 2 2 0 0 0 2 10 30
        2025-01-31 2 0 2 0 0 0 -  -
        2025-02-01 4 0 0 1 3 0 -  -""",
    "ticket_number_gaps": """
        - - - - -             -             1
        T 3 5 3 2025-01-30T12 2025-02-01T09 -""",
    "change_feed_preview": """
        draw_entries    -       new     1 1
        draw_entries    2025-01 replay  1 1
        draw_entries    2025-02 moved   1 1
        retailer_ledger -       new     1 2
        retailer_ledger 2025-01 ignored 1 1
        retailers       -       ignored 1 1
        retailers       2024-12 edited  1 2""",
    "farmer_entry_sequence: SELECT id, entry_rank_asc, entry_rank_desc, total_quantity FROM {result}": """
        e1 1 4 10
        e2 2 3 10
        e3 1 4 4
        e3 2 3 4
        e4 3 2 10
        e4 4 1 10
        e5 3 2 4
        e6 4 1 4
        e7 1 1 4""",
    "kpi_summary": "9 18 3 2 2025-01-30 2025-02-01",
    "zone_performance": """
        entries  -     3 1 0.3333
        entries  East  4 1 0.4444
        entries  North 2 1 0.2222
        quantity -     6 1 0.3333
        quantity East  6 1 0.3333
        quantity North 6 1 0.3333""",
    "retailer_profile": """
        A Alpha ACTIVE  4 6 2 2 1.5 2025-01-31
        B Beta  ACTIVE  2 6 1 1 3   2025-02-01
        B Beta  ACTIVE  2 6 1 1 3   2025-02-01
        C Gamma -       2 2 1 1 1   2025-02-01
        D Delta BLOCKED 0 0 0 0 -   -""",
    "month_over_month": """
        entries  2025-01 4 - - -
        entries  2025-02 4 4 0 0
        quantity 2025-01 6 - - -
        quantity 2025-02 8 6 2 33.3333""",
    "daily_tracking": """
        2025-01-30 1 2 4 2 4
        2025-01-31 2 2 2 4 6
        2025-02-01 3 4 8 8 14""",
    "top_retailers: SELECT scope, retailer_id, kpi_value, kpi_rank FROM {result} WHERE kpi = 'entries'": """
        overall - 1 5
        overall A 4 1
        overall B 2 2
        overall B 2 2
        overall C 2 2
        state   - 1 2
        state   A 4 1
        state   B 2 1
        state   B 2 1
        state   C 2 1
        zone    - 1 2
        zone    A 4 1
        zone    B 2 1
        zone    B 2 1
        zone    C 2 1""",
    "campaign_participation": """
        2025-01 2 2 0 2
        2025-02 2 0 2 2""",
    "geo_segmentation": """
        district -     -             -    3 6  1
        district East  "West Bengal" Hill 4 6  1
        district North Bihar         Vale 2 6  1
        state    -     -             -    3 6  1
        state    East  "West Bengal" -    4 6  1
        state    North Bihar         -    2 6  1
        total    -     -             -    9 18 3
        zone     -     -             -    3 6  1
        zone     East  -             -    4 6  1
        zone     North -             -    2 6  1""",
    "farmer_mobile_merge": """
        9000000001 1 3 7 Asha
        9000000002 1 4 4 Bela""",
    "farmer_cohort_retention": """
        2025-01 0 2 2 1
        2025-01 1 2 2 1""",
    "farmer_rfm_scores": """
        9000000001 0 2 7 1 1 3
        9000000002 0 2 4 1 1 1""",
    "farmer_shop_switches": """
        A B 1 1 2
        A C 1 1 1""",
    "entry_hour_heatmap: SELECT * FROM {result} WHERE entries > 0": """
        -     7 9  2 2 1
        East  5 12 2 4 0.5
        East  6 9  2 2 0.5
        North 7 9  2 6 1""",
    "product_state_mix": """
        -             lime 1 1 0.5    2.3333 1
        -             seed 1 1 0.5    0.6364 1
        Bihar         seed 2 6 1      1.2727 1
        "West Bengal" lime 1 2 0.3333 1.5556 2
        "West Bengal" seed 3 4 0.6667 0.8485 1""",
    "product_affinity": """
        lime seed 2 1   1
        seed lime 2 0.5 1""",
    "retailer_rolling_kpis": """
        A 2025-01-30 2 2 2 4 1
        A 2025-01-31 2 4 4 6 2
        B 2025-02-01 1 1 1 3 1
        C 2025-02-01 2 2 2 2 1""",
    "retailer_abc_classes": """
        A 6 0.5455 0      A
        B 3 0.2727 0.5455 A
        C 2 0.1818 0.8182 B""",
    "retailer_activation_funnel": """
        2024-12 1 1 1 60
        2025-01 2 0 0 -""",
    "retailer_state_inference": 'C 2 "West Bengal" 1 1',
    "ledger_correction_chains": """
        l4 l3 l3 1 False
        l5 l4 l3 2 False
        l7 l7 -  - True""",
    "retailer_upsert: SELECT id, status, change_id FROM {result}": """
        r1 BLOCKED 1
        r2 ACTIVE  -
        r3 -       -
        r4 BLOCKED -""",
    "retailer_history: SELECT * EXCEPT (state, district, zone) FROM {result}": """
        A 1 PENDING 2024-11-01T00 2024-12-01T00 False
        A 2 ACTIVE  2024-12-01T00 2025-01-31T09 False
        A 3 BLOCKED 2025-01-31T09 -             True
        B 1 ACTIVE  2025-01-01T00 -             True
        D 1 ACTIVE  2024-01-01T00 2025-01-01T00 False
        D 2 BLOCKED 2025-01-01T00 -             True""",
    "entries_geo_as_of: SELECT id, status, zone FROM {result} WHERE id BETWEEN 'e2' AND 'e5'": """
        e2 ACTIVE  East
        e3 BLOCKED East
        e3 BLOCKED East
        e4 ACTIVE  North
        e5 -       -""",
    "inventory_apply_movements": """
        i1 6 0 6 2025-02-01T00 False
        i2 - 0 - -             False
        i3 5 0 5 2025-02-01T00 False
        i9 - 1 2 -             True""",
    "stream_leaderboard": """
        - 1 4 0 -          -          3
        A 4 6 2 2025-01-30 2025-01-31 1
        B 1 3 1 2025-02-01 2025-02-01 3
        C 2 2 1 2025-02-01 2025-02-01 2""",
    "stream_stock_positions": """
        i1 6 8 6 6 2025-02-01T00 False
        i2 1 0 8 - -             False""",
}


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat().removesuffix(":00:00+00:00")
    if isinstance(value, float | Decimal):
        return f"{value:.4f}".rstrip("0").rstrip(".")
    return None if value is None else str(value)


def format_rows(result):
    return [list(map(as_text, row)) for row in values(result)]


def run(spark, source_dir, case, **parameters):
    name, _, query = case.partition(": ")
    result = all_jobs()[name](spark, source_dir, **parameters)
    return format_rows(spark.sql(query, result=result) if query else result)


@pytest.fixture(scope="module")
def campaign_dir(tmp_path_factory):
    tables = dict(
        retailers=RETAILERS,
        draw_entries=ENTRIES,
        retailer_ledger=LEDGER,
        retailer_inventory=INVENTORY,
    )
    return write_tables(tmp_path_factory.mktemp("worked"), **tables, **FEEDS)


@pytest.fixture(scope="module")
def results(spark, campaign_dir):
    """Run all cases concurrently, since a single small job uses only a few cores."""
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run, spark, campaign_dir, case) for case in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_job_returns_expected_rows(results, case):
    assert results[case].result() == parse_text_table(EXPECTED[case])


def test_prize_draw_uses_lowest_hash_per_farmer(spark, campaign_dir):
    farmer_entries = [("9000000001", ["e1", "e2"]), ("9000000002", ["e3"])]
    lots = sorted(
        min((sha256(f"test:{id_}".encode()).hexdigest(), mobile, id_) for id_ in ids)
        for mobile, ids in farmer_entries
    )
    expected = [
        ["2025-01", str(rank), mobile, id_, lot]
        for rank, (lot, mobile, id_) in enumerate(lots, 1)
    ]
    assert run(spark, campaign_dir, "prize_draw", draw="test")[:2] == expected


def test_ranks_allow_ties_and_compare_to_previous_calendar_month(spark, tmp_path):
    sales = [
        (month, account)
        for month, accounts in ((1, "AAB"), (2, "ABBCC"), (4, "A"))
        for account in accounts
    ]
    entries = [
        dict(
            id="e",
            quantity=1,
            retailer_account_id=account,
            created_at=at(f"2025-0{month}-01"),
        )
        for month, account in sales
    ]
    retailers = rows(
        "id buyer_account_id state zone",
        "r A Assam East \n r B Bihar East \n r C - East",
    )
    source_dir = write_tables(
        tmp_path,
        draw_entries=[*entries, entries[2] | {"created_at": None}],
        retailers=retailers,
    )
    assert run(spark, source_dir, "retailer_monthly_rank_moves") == parse_text_table("""
        2025-01 A 2 1 - -
        2025-01 B 1 2 - -
        2025-02 A 1 3 1 -2
        2025-02 B 2 1 2 1
        2025-02 C 2 1 - -
        2025-04 A 1 1 - -""")
    states = run(
        spark,
        source_dir,
        "state_drilldown: SELECT * FROM {result} WHERE kpi = 'entries'",
        zone="East",
    )
    assert states == parse_text_table(
        "entries East Assam 4 0.5 1 \n entries East Bihar 4 0.5 1"
    )


def test_alerts_on_volume_below_half_or_above_twice_median(spark, tmp_path):
    volumes = [2] * 14 + [1, 4, 0, 5]
    days = [
        at("2025-01-01") + timedelta(day)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    source_dir = write_tables(
        tmp_path, draw_entries=[{"id": "e", "created_at": day} for day in [*days, None]]
    )
    assert [
        row[2:] for row in run(spark, source_dir, "daily_volume_alerts")[13:]
    ] == parse_text_table("2 - none \n 1 2 none \n 4 2 none \n 0 2 low \n 5 2 high")


def test_sales_during_stockout_do_not_inflate_lost_sales_rate(spark, tmp_path):
    ledger = rows(
        "id inventory_id quantity_change balance_after ledger_type created_at",
        "a i 10 10 PURCHASE 2025-01-01 \n b i -10 0 SALE 2025-01-11 \n c i -90 -90 SALE 2025-01-21",
    )
    assert run(
        spark, write_tables(tmp_path, retailer_ledger=ledger), "stock_turnover"
    ) == parse_text_table("i 10 10 5 100 20 10")


@pytest.mark.parametrize("first", [10**19, 10**38 - 5])
def test_finds_gaps_in_large_serials_and_counts_unparseable_serials(
    spark, tmp_path, first
):
    entries = [
        {"id": "e", "ticket_number": f"T{serial}"}
        for serial in (first, first + 4, 10**38, "")
    ]
    gaps = run(
        spark, write_tables(tmp_path, draw_entries=entries), "ticket_number_gaps"
    )
    assert gaps == parse_text_table(
        f"T - - - - - 2 \n T {first + 1} {first + 3} 3 - - -"
    )


@pytest.mark.parametrize(
    "amount",
    ["12345678901234567.123456789012345678", "98765432109876543210.123456789012345678"],
)
def test_outflows_preserve_38_digit_precision(spark, tmp_path, amount):
    sale = {"id": "l", "ledger_type": "SALE", "quantity_change": f"-{amount}"}
    source_dir = write_tables(tmp_path, retailer_ledger=[sale])
    for name, column in (
        ("inventory_movement", "stock_out"),
        ("entry_ledger_reconciliation", "sold_quantity"),
    ):
        assert values(all_jobs()[name](spark, source_dir), column) == [
            (Decimal(amount),)
        ]
