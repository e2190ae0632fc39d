"""Running reports over the arriving click log and order feed.

Each report is split in two: a streaming aggregate that Spark keeps as state
and updates with every micro-batch, and the same finishing step the batch
report uses, applied to the written aggregate (a handful of rows).

Distinct-user counts name a group and a user for each event, which
:func:`shoplens.streaming.runner.run_distinct_users` counts: an exact repeat of
an event row cannot change who reached a stage, so those reports need no
full-row de-duplication.  Row counts and money sums do, and
start from :func:`distinct_rows`.  No report has a watermark: a late row,
however late, updates the group it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date
from shoplens.operators import channels, funnel, overview, revenue
from shoplens.schemas import FUNNEL_STAGES
from shoplens.streaming.source import distinct_rows


# Click log


def event_type_counts(events: DataFrame) -> DataFrame:
    return distinct_rows(events).groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_type_mix(counts: DataFrame) -> DataFrame:
    return overview.share_from_counts(counts, "event_type", "event_count", "pct_of_total")


def stage_users(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """(stage, user_id) of each event of the given types."""
    return events.filter(F.col("event_type").isin(list(stages))).select(F.col("event_type").alias("stage"), "user_id")


def funnel_report(counts: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    return funnel.funnel_from_counts(counts, stages)


CART_TYPES = ("add_to_cart", "purchase")


def cart_abandonment_report(counts: DataFrame) -> DataFrame:
    totals = counts.agg(
        F.coalesce(F.sum(F.when(F.col("stage") == "add_to_cart", F.col("users"))), F.lit(0)).alias("atc_users"),
        F.coalesce(F.sum(F.when(F.col("stage") == "purchase", F.col("users"))), F.lit(0)).alias("purchasers"),
    )
    return funnel.abandonment_from_totals(totals)


DEVICE_TYPES = ("visit", "add_to_cart", "purchase")


def device_users(events: DataFrame) -> DataFrame:
    """(device_type, kind, user_id) of each event, the flagged types being the kinds.

    Rows of other types keep their device present with kind '' and no user,
    so a device seen only through other events still gets its row.
    """
    flagged = F.col("event_type").isin(list(DEVICE_TYPES)) & F.col("user_id").isNotNull()
    return events.select(
        "device_type",
        F.when(flagged, F.col("event_type")).otherwise(F.lit("")).alias("kind"),
        F.when(flagged, F.col("user_id")).alias("user_id"),
    )


def funnel_by_device_report(counts: DataFrame) -> DataFrame:
    def users(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("users"))), F.lit(0))

    per_device = counts.groupBy("device_type").agg(
        users("visit").alias("visitors"), users("purchase").alias("purchasers"), users("add_to_cart").alias("cart_users")
    )
    return funnel.device_funnel_from_counts(per_device)


def daily_visitors(events: DataFrame, activity: str = "visit") -> DataFrame:
    """(day, user_id) of each visit; a late visit lands in its own day."""
    return events.filter(F.col("event_type") == activity).select(calendar_date("event_ts").alias("day"), "user_id")


def daily_active_users_report(counts: DataFrame) -> DataFrame:
    return counts.select("day", F.col("users").alias("dau")).orderBy("day")


# Orders


def order_totals(orders: DataFrame) -> DataFrame:
    return distinct_rows(orders).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("total_amount").alias("lo"),
        F.max("total_amount").alias("hi"),
        F.sum(F.col("coupon_used").cast("bigint")).alias("orders_with_coupon"),
    )


def revenue_summary_report(totals: DataFrame) -> DataFrame:
    # Aggregated once more, so that an empty feed still gives its one row.
    row = totals.agg(
        F.coalesce(F.max("total_orders"), F.lit(0)).alias("total_orders"),
        *(F.max(c).alias(c) for c in ("revenue", "lo", "hi", "orders_with_coupon")),
    )
    return revenue.summary_from_totals(row)


def weekly_order_totals(orders: DataFrame) -> DataFrame:
    return (
        distinct_rows(orders)
        .groupBy(*revenue.week_keys("order_ts"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )


def weekly_revenue_report(totals: DataFrame) -> DataFrame:
    return revenue.weekly_from_totals(totals)


def channel_order_totals(orders: DataFrame) -> DataFrame:
    return channels.channel_orders(distinct_rows(orders))


def channel_revenue_share_report(totals: DataFrame) -> DataFrame:
    return channels.revenue_share_from_totals(totals)


# DuckDB statements of the final results, over ``s_shop_events`` and
# ``s_shop_orders`` (the cleaned, distinct raw rows).
STREAM_EVENTS_INGEST_SQL = """
SELECT event_id, user_id, session_id, event_type, event_ts, channel, device_type FROM s_shop_events
"""

STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM s_shop_events WHERE event_type = 'visit' GROUP BY 1
"""
