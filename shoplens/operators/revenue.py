"""Order revenue: overall summary, per month, per Monday-based week, by coupon use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date, month_name, month_start, monday_week_number, week_start
from shoplens.functions.exact import mean, money, pct
from shoplens.schemas import MONEY_SUM


def revenue_summary(orders: DataFrame) -> DataFrame:
    """Order count, revenue, mean, extremes and coupon use; one row, NULLs when empty."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("total_amount").alias("lo"),
        F.max("total_amount").alias("hi"),
        F.sum(F.col("coupon_used").cast("bigint")).alias("orders_with_coupon"),
    )
    return summary_from_totals(agg)


def summary_from_totals(agg: DataFrame) -> DataFrame:
    """The summary from one row of (total_orders, revenue, lo, hi, orders_with_coupon)."""
    return agg.select(
        "total_orders",
        money("revenue").alias("total_revenue"),
        mean("revenue", "total_orders").alias("avg_order_value"),
        money("lo").alias("min_order"),
        money("hi").alias("max_order"),
        "orders_with_coupon",
        pct("orders_with_coupon", "total_orders", 1).alias("coupon_usage_pct"),
    )


def monthly_arpu(orders: DataFrame) -> DataFrame:
    """Per calendar month: paying users, revenue and revenue per paying user.

    Months are grouped by year and month but labelled by name only, so
    January of two years gives two rows called January.
    """
    per_month = orders.groupBy(month_start("order_ts").alias("month_start")).agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        per_month.select(
            month_name("month_start").alias("month"),
            "paying_users",
            money("revenue").alias("total_revenue"),
            mean("revenue", "paying_users").alias("arpu"),
            "month_start",
        )
        .orderBy("month_start")
        .drop("month_start")
    )


def weekly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar year and Monday-based week (0 to 53).

    A week that spans New Year gives two rows, one per year, with the same
    ``week_start``.
    """
    per_week = orders.groupBy(*week_keys("order_ts")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    return weekly_from_totals(per_week)


def week_keys(ts: str) -> list[F.Column]:
    """Calendar year, Monday-based week number (0 to 53) and the week's Monday."""
    return [
        F.year(calendar_date(ts)).alias("year"),
        monday_week_number(ts).alias("week_num"),
        week_start(ts).alias("week_start"),
    ]


def weekly_from_totals(per_week: DataFrame) -> DataFrame:
    """Weekly rows from (year, week_num, week_start, orders, revenue)."""
    return per_week.select(
        "year",
        "week_num",
        "week_start",
        "orders",
        money("revenue").alias("weekly_revenue"),
        mean("revenue", "orders").alias("avg_order_value"),
    ).orderBy("week_start", "year")


def coupon_impact(orders: DataFrame) -> DataFrame:
    """Orders, mean order and revenue per coupon_used value; NULL is its own group."""
    per_flag = orders.groupBy("coupon_used").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    return per_flag.select(
        "coupon_used",
        "orders",
        mean("revenue", "orders").alias("avg_order_value"),
        money("revenue", 0).alias("total_revenue"),
    )


def coupon_code_performance(orders: DataFrame) -> DataFrame:
    """Orders with a coupon per code: buyers, orders that were their buyer's first, revenue and mean order.

    Orders are folded to one row per buyer and code, with the number of orders at the
    earliest time; the buyer's first order is then among a few rows.
    """
    used = F.col("coupon_used") == 1
    moments = orders.groupBy("user_id", F.coalesce(used, F.lit(False)).alias("used"), F.when(used, F.col("coupon_code")).alias("coupon_code"), "order_ts").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("revenue")
    )
    per_code = moments.groupBy("user_id", "used", "coupon_code").agg(
        F.sum("n").alias("orders"), F.sum("revenue").alias("revenue"), F.min("order_ts").alias("earliest"), F.min_by("n", "order_ts").alias("at_earliest")
    )
    first = F.col("earliest") == F.min("earliest").over(Window.partitionBy("user_id"))
    totals = per_code.withColumn("first_orders", F.when(first, F.col("at_earliest")).otherwise(0)).where("used").groupBy("coupon_code").agg(
        F.sum("orders").alias("orders"), F.count("*").alias("buyers"), F.sum("first_orders").alias("first_orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    return totals.withColumn("avg_order_value", mean("revenue", "orders")).orderBy(F.desc("revenue"))


REVENUE_SUMMARY_SQL = """
SELECT total_orders, CAST(revenue AS DOUBLE) AS total_revenue,
       CASE WHEN total_orders > 0 THEN CAST((2 * cents + total_orders) // (2 * total_orders) AS DOUBLE) / 100 END AS avg_order_value,
       CAST(lo AS DOUBLE) AS min_order, CAST(hi AS DOUBLE) AS max_order,
       CAST(coupons AS BIGINT) AS orders_with_coupon,
       CASE WHEN total_orders > 0 THEN CAST((2000 * coupons + total_orders) // (2 * total_orders) AS DOUBLE) / 10 END AS coupon_usage_pct
FROM (SELECT count(*) AS total_orders, sum(total_amount) AS revenue, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents,
             min(total_amount) AS lo, max(total_amount) AS hi, sum(coupon_used) AS coupons
      FROM l_shop_orders)
"""

MONTHLY_ARPU_SQL = """
SELECT strftime(m, '%B') AS month, paying_users, CAST(revenue AS DOUBLE) AS total_revenue,
       CAST((2 * CAST(revenue * 100 AS HUGEINT) + paying_users) // (2 * paying_users) AS DOUBLE) / 100 AS arpu
FROM (SELECT date_trunc('month', order_ts) AS m, count(DISTINCT user_id) AS paying_users, sum(total_amount) AS revenue
      FROM l_shop_orders GROUP BY 1)
ORDER BY m
"""

WEEKLY_REVENUE_SQL = """
WITH d AS (SELECT CAST(order_ts AS DATE) AS d, total_amount FROM l_shop_orders)
SELECT CAST(year(d) AS INTEGER) AS year,
       CAST(floor((dayofyear(d) + (isodow(CAST(date_trunc('year', d) AS DATE)) - 1 + 3) % 7 + 3) / 7) AS INTEGER) AS week_num,
       CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start,
       count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS weekly_revenue,
       CAST((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value
FROM d GROUP BY 1, 2, 3
ORDER BY week_start, year
"""

COUPON_IMPACT_SQL = """
SELECT coupon_used, orders,
       CAST((2 * cents + orders) // (2 * orders) AS DOUBLE) / 100 AS avg_order_value,
       CAST((2 * cents + 100) // 200 AS DOUBLE) AS total_revenue
FROM (SELECT coupon_used, count(*) AS orders, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
      FROM l_shop_orders GROUP BY coupon_used)
"""

COUPON_CODE_PERFORMANCE_SQL = """
SELECT coupon_code, orders, buyers, first_orders, revenue,
       CAST((2 * CAST(revenue * 100 AS HUGEINT) + orders) // (2 * orders) AS DOUBLE) / 100 AS avg_order_value
FROM (
  SELECT coupon_code, count(*) AS orders, count(DISTINCT user_id) AS buyers, count(*) FILTER (order_ts = first_ts) AS first_orders, sum(total_amount) AS revenue
  FROM (SELECT *, min(order_ts) OVER (PARTITION BY user_id) AS first_ts FROM l_shop_orders) WHERE coupon_used = 1 GROUP BY coupon_code
)
ORDER BY revenue DESC
"""
