"""Sanity reports over the loaded tables: row counts, event mix, date range,
session devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date
from shoplens.functions.exact import pct
from shoplens.functions.windows import whole_result
from shoplens.schemas import TABLE_ORDER

def table_row_counts(loaded: dict[str, DataFrame], tables=TABLE_ORDER) -> DataFrame:
    """Rows per loaded table; an empty table still has its row (a global count)."""
    parts = [loaded[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def share_of_rows(df: DataFrame, column: str, count_name: str, pct_name: str) -> DataFrame:
    """Rows per value of ``column`` with their share of all rows, most frequent first.

    The window sum runs over the aggregated rows only, one per value.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return share_from_counts(counts, column, count_name, pct_name)


def share_from_counts(counts: DataFrame, column: str, count_name: str, pct_name: str) -> DataFrame:
    """Share of all rows from per-value row counts, most frequent first."""
    total = F.sum(count_name).over(whole_result())
    return counts.select(column, count_name, pct(F.col(count_name), total, 1).alias(pct_name)).orderBy(
        F.col(count_name).desc()
    )


def event_type_mix(events: DataFrame) -> DataFrame:
    """Events per event type (compared exactly) with share of all events."""
    return share_of_rows(events, "event_type", "event_count", "pct_of_total")


def event_date_range(events: DataFrame) -> DataFrame:
    """First and last event date and the days between; one row, NULLs when empty."""
    d = calendar_date("event_ts")
    return events.agg(F.min(d).alias("first_event"), F.max(d).alias("last_event")).select(
        "first_event", "last_event", F.datediff("last_event", "first_event").alias("days_covered")
    )


def session_device_share(sessions: DataFrame) -> DataFrame:
    """Sessions per device type (not cleaned, spellings kept) with share of all sessions."""
    return share_of_rows(sessions, "device_type", "sessions", "pct_of_sessions")


TABLE_ROW_COUNTS_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS row_count FROM l_shoppers
UNION ALL SELECT 'web_sessions', count(*) FROM l_web_sessions
UNION ALL SELECT 'shop_events', count(*) FROM l_shop_events
UNION ALL SELECT 'shop_orders', count(*) FROM l_shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM l_order_lines
UNION ALL SELECT 'ad_spend', count(*) FROM l_ad_spend
"""

EVENT_TYPE_MIX_SQL = """
SELECT event_type, event_count,
       CAST((2000 * event_count + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_total
FROM (SELECT event_type, count(*) AS event_count, sum(count(*)) OVER () AS total
      FROM l_shop_events GROUP BY event_type)
ORDER BY event_count DESC
"""

EVENT_DATE_RANGE_SQL = """
SELECT min(CAST(event_ts AS DATE)) AS first_event, max(CAST(event_ts AS DATE)) AS last_event,
       CAST(date_diff('day', min(CAST(event_ts AS DATE)), max(CAST(event_ts AS DATE))) AS INTEGER) AS days_covered
FROM l_shop_events
"""

SESSION_DEVICE_SHARE_SQL = """
SELECT device_type, sessions,
       CAST((2000 * sessions + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_sessions
FROM (SELECT device_type, count(*) AS sessions, sum(count(*)) OVER () AS total
      FROM l_web_sessions GROUP BY device_type)
ORDER BY sessions DESC
"""
