"""Reconcile the ledger against tickets and the stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.campaign import (
    is_sale,
    ledger_order_through,
    read_tickets,
    get_latest_positions,
)
from tillage.functions.amounts import negate_exactly
from tillage.jobs import job
from tillage.operators.frames import (
    alias_columns,
    filter_not_null,
    sum_or_zero,
    union_all,
)
from tillage.sources.folder import SourceFolder


def reconcile_sales(tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare ticket and ledger quantities per movement, using a union and one aggregation to avoid join fan-out."""
    ticket_quantities = filter_not_null(
        tickets.select(F.col("inventory_ledger_id").alias("ledger_id"), "quantity"),
        "ledger_id",
    )
    sold_quantity = negate_exactly(F.zeroifnull("quantity_change"))
    ledger_quantities = ledger.select(
        *alias_columns(ledger_id=F.col("id"), sold=sold_quantity, is_sale=is_sale())
    )
    totals = union_all([ticket_quantities, ledger_quantities]).groupBy("ledger_id")
    totals = totals.agg(
        *alias_columns(
            entries=F.count("quantity"),
            entry_quantity=sum_or_zero("quantity"),
            ledger_rows=F.count("sold"),
            sold_quantity=sum_or_zero("sold"),
            is_sale=F.bool_or("is_sale"),
        )
    )
    status = (
        F.when(F.col("ledger_rows") == 0, "no_movement")
        .when(F.col("entries") == 0, "no_entry")
        .when(F.col("entry_quantity") == F.col("sold_quantity"), "matched")
        .otherwise("mismatch")
    )
    return (
        totals.filter((F.col("entries") > 0) | F.col("is_sale"))
        .drop("is_sale")
        .withColumn("status", status)
    )


def reconcile_inventory(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each position's stored balance with its latest ledger balance."""
    balance_record = F.when(
        F.col("balance_after").isNotNull(),
        F.struct(*ledger_order_through("balance_after")),
    )
    ledger_summary = filter_not_null(ledger, "inventory_id").groupBy("inventory_id")
    ledger_summary = ledger_summary.agg(
        *alias_columns(
            movements=F.count("*"),
            ledger_sum=F.sum("quantity_change"),
            ledger_balance=F.max(balance_record)["balance_after"],
        )
    )
    positions = get_latest_positions(inventory).withColumn("is_stored", F.lit(True))
    balances_match = F.col("stock_balance") == F.col("ledger_balance")
    status = (
        F.when(F.col("is_stored").isNull(), "no_inventory")
        .when(F.col("movements").isNull(), "no_ledger")
        .when(balances_match, "matched")
        .when(~balances_match, "mismatch")
        .otherwise("unknown")
    )
    return positions.join(ledger_summary, "inventory_id", "full").select(
        "inventory_id",
        "stock_balance",
        *alias_columns(
            movements=F.zeroifnull("movements"), ledger_sum=F.zeroifnull("ledger_sum")
        ),
        "ledger_balance",
        status.alias("status"),
    )


@job
def entry_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that ticket quantities match the ledger movements they reference, and find sales without tickets."""
    return reconcile_sales(
        read_tickets(spark, source_dir), SourceFolder(spark, source_dir).ledger
    )


@job
def inventory_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each stock position's stored balance against the ledger."""
    source = SourceFolder(spark, source_dir)
    return reconcile_inventory(source.inventory, source.ledger)
