"""Source data builders for tests. All names, phone numbers and IDs are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillage import schemas

Rows = Sequence[dict]

# Boundary values for the cleaning rules. The last two NAMES sort in opposite orders by code
# point and by UTF-16 code unit.
QUANTITIES = [
    None,
    "0",
    "-3",
    "0.5",
    "1",
    "1",
    "2",
    "2.999999999999999999",
    "7",
    "12.25",
    "9999.9",
    "10000",
]
CHANGES = [
    None,
    "0",
    "-0.4",
    "10.6",
    "5.6",
    "-1",
    "-2",
    "-7.5",
    "40",
    "0.000000000000000001",
]
BALANCES = [
    None,
    "0",
    "-2.7",
    "3",
    "10.6",
    "16.2",
    "40",
    "400",
    "2.999999999999999999",
    "3000000000",
]
STATES = [
    None,
    "",
    "  ",
    "\t",
    "West Bengal",
    "west bengal",
    "Karnataka",
    "Karnataka ",
    "Bihar",
    "Bihar",
    "Bihar",
]
MOBILES = [
    None,
    "",
    "0000000000",
    "+91 90000-00001",
    "09000000002",
    "90000",
    *map(str, range(9000000001, 9000000025)),
]
NAMES = [
    None,
    "",
    " Asha Rao ",
    "Asha Rao",
    "asha rao",
    "\tBela",
    'Dev "D", Jr.\n',
    "\uff21",
    "\U0001f33e",
]

# Seconds between events, covering ties and both sides of the 10- and 30-minute thresholds.
GAP_SECONDS = [
    0,
    0,
    0.000001,
    1,
    599.999999,
    600,
    600.000001,
    900,
    1800,
    1800.000001,
    3600,
    5400,
]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_arrow(table_name: str, rows: Rows) -> pa.Table:
    """Convert source rows to an Arrow table. Missing columns are null; decimals may be strings or numbers."""
    schema = schemas.INPUTS[table_name]
    decimal_cols = [field.name for field in schema if field.dataType == schemas.NUMBER]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_source_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), schemas.INPUTS[table_name])


def write_tables(folder: Path, **tables: Rows) -> str:
    """Append one Parquet file to each given table, and create an empty table for any other missing input."""
    for name in schemas.INPUTS:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow(name, tables.get(name, [])),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicate IDs and duplicate rows. A third of the rows use hot keys."""
    rng = random.Random(seed)
    base_times = [
        at("2024-10-27 23:50") + timedelta(days=day)
        for day in (0, 1, 4, 7, 27, 28, 64, 65, 130, 150, 151)
    ]

    def sample_key(prefix: str, cardinality: int) -> str | None:
        return rng.choices(
            [None, f"{prefix}0", f"{prefix}{rng.randrange(cardinality)}"], [1, 5, 9]
        )[0]

    def sample_timestamp() -> datetime | None:
        base_time = rng.choices(
            [None, base_times[-1], rng.choice(base_times)], [1, 5, 9]
        )[0]
        return base_time and base_time + timedelta(seconds=rng.choice(GAP_SECONDS))

    def make_retailer() -> dict:
        return {
            "id": f"r{rng.randrange(30)}",
            "buyer_account_id": rng.choice(
                [None, *["a1"] * 6, *[f"a{n}" for n in range(10)]]
            ),
            "created_at": rng.choice([None, *base_times[:7]]),
            "updated_at": sample_timestamp(),
            "erp_code": rng.choice([None, " ", f"{rng.randrange(300):05}"]),
            "status": rng.choice([None, "ACTIVE", "ACTIVE", "BLOCKED"]),
            "state": rng.choice(STATES),
            "district": rng.choice([None, "Hill", "Hill", "Hill"]),
            "zone": rng.choice([None, "East", "North"]),
            "legal_name": rng.choice(NAMES),
            "first_name": rng.choice(NAMES),
            "last_name": rng.choice(NAMES),
            "phone_number": rng.choice([None, rng.choice(MOBILES)]),
        }

    def make_entry() -> dict:
        return {
            "id": f"e{rng.randrange(500)}",
            "ticket_number": rng.choice([None, f"T{rng.randrange(400)}"]),
            "farmer_name": rng.choice(NAMES),
            "farmer_mobile": rng.choices(["9000000001", rng.choice(MOBILES)], [1, 2])[
                0
            ],
            "retailer_account_id": sample_key("a", 13),
            "product_id": sample_key("p", 6),
            "quantity": rng.choice(QUANTITIES),
            "inventory_ledger_id": sample_key("m", 120),
            "notification_status": rng.choice(
                [None, "SENT", "sent", "SENT ", "FAILED", "Pending"]
            ),
            "notification_sent_at": sample_timestamp(),
            "created_at": sample_timestamp(),
        }

    def make_inventory_position() -> dict:
        return {
            "id": f"i{rng.randrange(5, 30)}",
            "retailer_account_id": sample_key("a", 14),
            "product_id": sample_key("p", 6),
            "stock_balance": rng.choice(BALANCES),
            "created_at": sample_timestamp(),
            "updated_at": sample_timestamp(),
        }

    def make_movement(id_cardinality: int = 300) -> dict:
        return {
            "id": f"m{rng.choices([0, rng.randrange(id_cardinality)], [1, 6])[0]}",
            "inventory_id": sample_key("i", 25),
            "retailer_account_id": sample_key("a", 13),
            "product_id": sample_key("p", 6),
            "quantity_change": rng.choices(
                ["3000000000", rng.choice(CHANGES)], [1, 150]
            )[0],
            "balance_after": rng.choice(BALANCES),
            "ledger_type": rng.choice(
                [None, "SALE", "SALE", "sale", "PURCHASE", "RETURN"]
            ),
            "actor_type": rng.choice([None, "SYSTEM"]),
            "reference_id": rng.choice([None, f"m{rng.randrange(id_cardinality)}"]),
            "created_at": sample_timestamp(),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        valid_rows = [
            row for row in rows if row["created_at"] and row.get("quantity", "1") == "1"
        ]
        rows = (
            rows
            + rng.sample(rows, len(rows) // 10)
            + [rng.choice(valid_rows)] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def make_change_feed(rows: list[dict], existing_rows: list[dict]) -> list[dict]:
        rows = add_duplicates(rows + rng.sample(existing_rows, 8))
        return [row | {"change_id": change_id} for change_id, row in enumerate(rows)]

    tables = {
        "retailers": add_duplicates([make_retailer() for _ in range(30)]),
        "draw_entries": add_duplicates([make_entry() for _ in range(400)]),
        "retailer_inventory": add_duplicates(
            [make_inventory_position() for _ in range(60)]
        ),
        "retailer_ledger": add_duplicates([make_movement() for _ in range(400)]),
    }
    return tables | {
        "retailer_changes": make_change_feed(
            [make_retailer() for _ in range(40)], tables["retailers"]
        ),
        "entry_changes": make_change_feed(
            [make_entry() for _ in range(90)], tables["draw_entries"]
        ),
        "ledger_changes": make_change_feed(
            [make_movement(330) for _ in range(120)], tables["retailer_ledger"]
        ),
    }
