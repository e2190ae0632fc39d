"""Active users: per day, per month, and daily-to-monthly engagement.

Active means an event whose type is exactly ``visit``.  Every report starts
from the distinct (day, user) pairs of visits, reduced on the map side, so a
user with thousands of visits a day costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date, month_name, month_start, year_month
from shoplens.functions.exact import pct, rounded_quotient

VISIT = "visit"


def visit_days(events: DataFrame, activity: str = VISIT) -> DataFrame:
    """Distinct (day, user_id) with an event of type ``activity``."""
    return (
        events.filter(F.col("event_type") == activity)
        .select(calendar_date("event_ts").alias("day"), "user_id")
        .distinct()
    )


def daily_active_users(events: DataFrame, activity: str = VISIT) -> DataFrame:
    """One row per day with a visit: day, its yyyy-MM month and distinct visitors."""
    return (
        visit_days(events, activity)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("dau"))
        .select("day", year_month("day").alias("month"), "dau")
        .orderBy("day")
    )


def monthly_active_users(events: DataFrame, activity: str = VISIT) -> DataFrame:
    """Distinct visitors per calendar month, labelled by month name, chronological."""
    per_month = (
        visit_days(events, activity)
        .groupBy(month_start("day").alias("month_start"))
        .agg(F.count_distinct("user_id").alias("mau"))
    )
    return (
        per_month.select(month_name("month_start").alias("month"), "mau", "month_start")
        .orderBy("month_start")
        .drop("month_start")
    )


def dau_mau(events: DataFrame, activity: str = VISIT) -> DataFrame:
    """Per yyyy-MM month: mean and peak DAU over days with a visit, MAU, mean DAU as % of MAU."""
    days = visit_days(events, activity)
    daily = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    per_month_daily = daily.groupBy(year_month("day").alias("month")).agg(
        F.sum("dau").alias("dau_sum"), F.count(F.lit(1)).alias("days"), F.max("dau").alias("peak_dau")
    )
    mau = days.groupBy(year_month("day").alias("month")).agg(F.count_distinct("user_id").alias("mau"))
    joined = per_month_daily.join(mau, "month")
    return joined.select(
        "month",
        rounded_quotient("dau_sum", "days", 0).cast("bigint").alias("avg_dau"),
        "peak_dau",
        "mau",
        pct(F.col("dau_sum"), F.col("days") * F.col("mau"), 1).alias("dau_mau_ratio_pct"),
    ).orderBy("month")


_VISIT_DAYS_SQL = """
WITH vd AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id FROM l_shop_events WHERE event_type = 'visit')
"""

DAILY_ACTIVE_USERS_SQL = _VISIT_DAYS_SQL + """
SELECT day, strftime(day, '%Y-%m') AS month, count(*) AS dau FROM vd GROUP BY day ORDER BY day
"""

MONTHLY_ACTIVE_USERS_SQL = _VISIT_DAYS_SQL + """
SELECT strftime(m, '%B') AS month, mau
FROM (SELECT date_trunc('month', day) AS m, count(DISTINCT user_id) AS mau FROM vd GROUP BY 1)
ORDER BY m
"""

DAU_MAU_SQL = _VISIT_DAYS_SQL + """
, daily AS (SELECT day, count(*) AS dau FROM vd GROUP BY day),
m AS (SELECT strftime(day, '%Y-%m') AS month, sum(dau) AS s, count(*) AS n, max(dau) AS peak_dau FROM daily GROUP BY 1),
u AS (SELECT strftime(day, '%Y-%m') AS month, count(DISTINCT user_id) AS mau FROM vd GROUP BY 1)
SELECT m.month, CAST((2 * s + n) // (2 * n) AS BIGINT) AS avg_dau, peak_dau, mau,
       CAST((200 * 10 * s + n * mau) // (2 * n * mau) AS DOUBLE) / 10 AS dau_mau_ratio_pct
FROM m JOIN u USING (month)
ORDER BY month
"""
