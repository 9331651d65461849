"""Declared schemas of the operational tables, their change feeds and their CSV exports."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DecimalType(38, 18)
TIME = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def columns(*base_schemas: StructType, **added: DataType) -> StructType:
    """Merge schemas and additional columns. A repeated name keeps its position and takes the later type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | added
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def is_uuid_column(column: str) -> bool:
    """Return whether a source column is a UUID in the operational databases. Spark stores UUIDs as strings."""
    return column == "id" or column.endswith("_id")


def is_high_cardinality(field: StructField) -> bool:
    """Return whether a column is a row or event identifier, or an event timestamp."""
    is_event_time = field.dataType == TIME and not field.name.startswith("_")
    return is_event_time or field.name in (
        "id",
        "entry_id",
        "ticket_number",
        "inventory_ledger_id",
        "reference_id",
    )


RETAILERS = columns(
    id=TEXT,
    manufacturer_id=TEXT,
    buyer_account_id=TEXT,
    created_at=TIME,
    updated_at=TIME,
    erp_code=TEXT,
    status=TEXT,
    state=TEXT,
    district=TEXT,
    sub_district=TEXT,
    sales_region=TEXT,
    zone=TEXT,
    mdt_hq=TEXT,
    legal_name=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    phone_number=TEXT,
)

ENTRIES = columns(
    id=TEXT,
    ticket_number=TEXT,
    farmer_name=TEXT,
    farmer_mobile=TEXT,
    retailer_account_id=TEXT,
    product_id=TEXT,
    manufacturer_id=TEXT,
    quantity=NUMBER,
    inventory_ledger_id=TEXT,
    notification_status=TEXT,
    notification_sent_at=TIME,
    created_at=TIME,
)

INVENTORY = columns(
    id=TEXT,
    retailer_account_id=TEXT,
    product_id=TEXT,
    manufacturer_id=TEXT,
    stock_balance=NUMBER,
    created_at=TIME,
    updated_at=TIME,
)

LEDGER = columns(
    id=TEXT,
    inventory_id=TEXT,
    retailer_account_id=TEXT,
    product_id=TEXT,
    manufacturer_id=TEXT,
    quantity_change=NUMBER,
    balance_after=NUMBER,
    ledger_type=TEXT,
    actor_type=TEXT,
    actor_id=TEXT,
    reference_id=TEXT,
    created_at=TIME,
)

# The sources guarantee only that `id` is not null. IDs may be duplicated and foreign keys may be orphaned.
SOURCES = {
    "retailers": RETAILERS,
    "draw_entries": ENTRIES,
    "retailer_inventory": INVENTORY,
    "retailer_ledger": LEDGER,
}

# Each change feed row is a full after-image of a source row; a higher change_id is more recent.
FEEDS = {
    "retailer_changes": columns(columns(change_id=LONG), RETAILERS),
    "entry_changes": columns(columns(change_id=LONG), ENTRIES),
    "ledger_changes": columns(columns(change_id=LONG), LEDGER),
}

CSV_RECORDS = columns(
    record_id=LONG, file_name=TEXT, source_table=TEXT, record_no=INT, record_text=TEXT
)

INPUTS = SOURCES | FEEDS | {"csv_records": CSV_RECORDS}
