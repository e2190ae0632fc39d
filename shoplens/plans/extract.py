"""Merging re-delivered orders into the loaded orders.

A re-delivered order_id replaces the loaded row; a new one is added.  Among
parsed rows sharing an order_id, the one from the greatest source_file, then
line_no, wins.  The winner per order is picked with ``max_by`` in an
aggregate, so no per-order sort or window is needed, and the loaded side only
takes part in an anti-join on order_id.  Merging the same extract again gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import store
from shoplens.functions.labels import clean_labels
from shoplens.plans.load import read_loaded_tables
from shoplens.schemas import SHOP_ORDERS


def latest_redeliveries(parsed: DataFrame) -> DataFrame:
    cols = SHOP_ORDERS.column_names
    cleaned = clean_labels(parsed, SHOP_ORDERS.label_columns)
    return (
        cleaned.groupBy("order_id")
        .agg(F.max_by(F.struct(*cols), F.struct("source_file", "line_no")).alias("w"))
        .select(*[F.col(f"w.{c}").alias(c) for c in cols])
    )


def merge_redelivered_orders(loaded_orders: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per order_id: the latest re-delivered row where there is one, else the loaded row."""
    cols = list(loaded_orders.columns)
    winners = latest_redeliveries(parsed)
    kept = loaded_orders.join(winners.select("order_id"), "order_id", "left_anti").select(*cols)
    return kept.unionByName(winners.select(*cols))


def merge_into_load(spark: SparkSession, folder: str, parsed: DataFrame) -> DataFrame:
    """Merge ``parsed`` into the loaded orders of ``folder`` and make the result its orders table.

    The merged table takes the old one's place in one step.  Merging the same extract
    again gives the same table, so a rerun after a stop is safe.
    """
    orders = read_loaded_tables(spark, folder, ["shop_orders"])["shop_orders"]
    store.write_tables(spark, folder, {"shop_orders": merge_redelivered_orders(orders, parsed)})
    return read_loaded_tables(spark, folder, ["shop_orders"])["shop_orders"]
