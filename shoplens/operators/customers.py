"""Buyer reports: per-buyer profile, frequency segments, new versus returning.

Every report first reduces orders to one row per buyer (or per buyer and
month) with partial aggregation, so a buyer with a very large number of orders
never forms a large group after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date, month_name, month_start, year_month
from shoplens.functions.exact import mean, pct
from shoplens.functions.medians import median_of, with_positions
from shoplens.functions.windows import whole_result
from shoplens.schemas import MONEY_SUM

# Frequency segments, highest order counts first: (label, least orders).
SEGMENTS: tuple[tuple[str, int], ...] = (
    ("6+ orders (VIP)", 6),
    ("3-5 orders", 3),
    ("2 orders", 2),
    ("1 order (One-time buyer)", 1),
)


def segment_of(order_count: F.Column, segments=SEGMENTS) -> F.Column:
    expr = None
    for label, least in segments:
        expr = (F.when if expr is None else expr.when)(order_count >= least, F.lit(label))
    return expr


def _segment_rank(col: str, segments=SEGMENTS) -> F.Column:
    return F.array_position(F.array(*[F.lit(label) for label, _ in segments]), F.col(col))


def buyer_profiles(orders: DataFrame, segments=SEGMENTS) -> DataFrame:
    """One row per buyer: orders, exact lifetime spend, first and last order, segment."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("lifetime_spend"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return per_user.withColumn("buyer_segment", segment_of(F.col("order_count"), segments))


def buyer_segments(orders: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Buyers per frequency segment, share of buyers and mean lifetime spend; VIP first."""
    profiles = buyer_profiles(orders, segments)
    per_segment = profiles.groupBy("buyer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_spend").alias("spend_sum")
    )
    total = F.sum("customers").over(whole_result())
    return (
        per_segment.select(
            "buyer_segment",
            "customers",
            pct(F.col("customers"), total, 1).alias("pct_of_buyers"),
            mean("spend_sum", "customers").alias("avg_lifetime_spend"),
            _segment_rank("buyer_segment", segments).alias("_rank"),
        )
        .orderBy("_rank")
        .drop("_rank")
    )


def new_vs_returning_buyers(orders: DataFrame) -> DataFrame:
    """Per calendar month: paying users, first-time buyers and later-order buyers.

    Orders are reduced to (user, month) with the earliest and latest time in
    the month; the user's first order is the minimum over those few rows.  A
    month is 'new' for the user if it holds the first order time, 'returning'
    if it holds any other time, so one month can be both.
    """
    per_user_month = orders.groupBy("user_id", month_start("order_ts").alias("month_start")).agg(
        F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi")
    )
    first = F.min("lo").over(Window.partitionBy("user_id"))
    flagged = per_user_month.withColumn("first_ts", first)
    per_month = flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("paying_users"),
        F.count_if(F.col("lo") == F.col("first_ts")).alias("new_buyers"),
        F.count_if(F.col("hi") > F.col("first_ts")).alias("returning_buyers"),
    )
    return (
        per_month.select(month_name("month_start").alias("month"), "paying_users", "new_buyers", "returning_buyers", "month_start")
        .orderBy("month_start")
        .drop("month_start")
    )


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Days between a buyer's consecutive orders, per month of the buyer's first order.

    Orders are folded to one row per buyer and date.  Of n orders on a date, one follows the
    buyer's previous date and the other n - 1 follow an order of the same day.
    """
    dates = orders.groupBy("user_id", calendar_date("order_ts").alias("day")).agg(F.count("*").alias("n"))
    buyer = Window.partitionBy("user_id")
    steps = dates.select(
        "user_id", "n", year_month(F.min("day").over(buyer)).alias("first_order_month"),
        F.datediff("day", F.lag("day").over(buyer.orderBy("day"))).alias("gap"),
    )
    per_month = steps.groupBy("first_order_month").agg(
        F.count_if(F.col("gap").isNull()).alias("buyers"), (F.sum("n") - F.count_if(F.col("gap").isNull())).alias("intervals")
    )
    repeat = steps.groupBy("user_id", "first_order_month").agg(F.sum("n").alias("n")).groupBy("first_order_month").agg(F.count_if(F.col("n") > 1).alias("repeat_buyers"))
    days = steps.select("first_order_month", F.inline(F.array(
        F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("n")), F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n"))
    ))).where("days is not null and n > 0")
    counts = days.groupBy("first_order_month", "days").agg(F.sum("n").alias("n"))
    middle = with_positions(counts, ["first_order_month"], "days", "n").groupBy("first_order_month").agg(
        mean(F.sum(F.col("days") * F.col("n")), F.sum("n"), 1, total_scale=0).alias("avg_days"), median_of("days", "n").alias("median_days")
    )
    return (
        per_month.join(repeat, "first_order_month").join(middle, "first_order_month", "left")
        .select("first_order_month", "buyers", "repeat_buyers", "intervals", "avg_days", "median_days")
        .orderBy("first_order_month")
    )


_PROFILES_SQL = """
WITH p AS (
  SELECT user_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS lifetime_spend,
         min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
  FROM l_shop_orders GROUP BY user_id
),
ps AS (
  SELECT *, CASE WHEN order_count >= 6 THEN '6+ orders (VIP)' WHEN order_count >= 3 THEN '3-5 orders'
                 WHEN order_count = 2 THEN '2 orders' ELSE '1 order (One-time buyer)' END AS buyer_segment
  FROM p
)
"""

BUYER_PROFILES_SQL = _PROFILES_SQL + """
SELECT user_id, order_count, lifetime_spend, first_order_ts, last_order_ts, buyer_segment FROM ps
"""

BUYER_SEGMENTS_SQL = _PROFILES_SQL + """
SELECT buyer_segment, customers,
       CAST((2000 * customers + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_buyers,
       CAST((2 * cents + customers) // (2 * customers) AS DOUBLE) / 100 AS avg_lifetime_spend
FROM (SELECT buyer_segment, count(*) AS customers, sum(count(*)) OVER () AS total,
             CAST(sum(lifetime_spend) * 100 AS HUGEINT) AS cents, min(order_count) AS least
      FROM ps GROUP BY buyer_segment)
ORDER BY least DESC
"""

NEW_VS_RETURNING_BUYERS_SQL = """
WITH f AS (SELECT user_id, min(order_ts) AS first_ts FROM l_shop_orders GROUP BY user_id)
SELECT strftime(m, '%B') AS month, paying_users, new_buyers, returning_buyers
FROM (SELECT date_trunc('month', o.order_ts) AS m, count(DISTINCT o.user_id) AS paying_users,
             count(DISTINCT CASE WHEN o.order_ts = f.first_ts THEN o.user_id END) AS new_buyers,
             count(DISTINCT CASE WHEN o.order_ts <> f.first_ts THEN o.user_id END) AS returning_buyers
      FROM l_shop_orders o JOIN f USING (user_id) GROUP BY 1)
ORDER BY m
"""

REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (
  SELECT user_id, strftime(min(order_ts) OVER (PARTITION BY user_id), '%Y-%m') AS first_order_month,
         date_diff('day', CAST(lag(order_ts) OVER (PARTITION BY user_id ORDER BY order_ts) AS DATE), CAST(order_ts AS DATE)) AS days
  FROM l_shop_orders
)
SELECT first_order_month, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (days IS NOT NULL) AS repeat_buyers, count(days) AS intervals,
       CAST((20 * sum(days) + count(days)) // (2 * nullif(count(days), 0)) AS DOUBLE) / 10 AS avg_days, quantile_cont(days, 0.5) AS median_days
FROM o GROUP BY first_order_month ORDER BY first_order_month
"""
