"""Channel attribution: conversion from the click log, revenue from orders,
spend from the ad-spend table, joined on the channel label.

Each side is aggregated to one row per channel before the joins, so the joins
run over a handful of rows.  Labels match exactly; spend channels are never
cleaned.  Attribution uses the fact row's own channel, and a user seen on two
channels counts in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import mean, money, pct, rounded_quotient, rounded_quotient_decimal
from shoplens.functions.windows import whole_result
from shoplens.operators.funnel import user_flags

NO_SPEND = "No Spend (Free)"
BREAK_EVEN_ROAS = 4


def channel_funnel(events: DataFrame) -> DataFrame:
    """Per channel of the events: distinct visitors and purchasers."""
    flags = user_flags(events, ["channel"], {"visited": "visit", "bought": "purchase"})
    return flags.groupBy("channel").agg(
        F.count_if("visited").alias("visitors"), F.count_if("bought").alias("purchasers")
    )


def channel_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("channel").agg(
        F.sum("total_amount").alias("order_total"), F.count(F.lit(1)).alias("order_count")
    )


def channel_spend(spend: DataFrame) -> DataFrame:
    return spend.groupBy("channel").agg(F.sum("spend_usd").alias("spend_total"))


def channel_totals(events: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel of the events: visitors, purchasers, exact order and spend totals."""
    return (
        channel_funnel(events)
        .join(channel_orders(orders), "channel", "left")
        .join(channel_spend(spend), "channel", "left")
    )


def _rounded_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "revenue_whole": F.round("order_total", 0),
            "spend_whole": F.coalesce(F.round("spend_total", 0), F.lit(0).cast("decimal(21,0)")),
        }
    )


def channel_performance(events: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel: conversion, revenue, mean order, spend, ROAS and CPA as display text.

    ROAS and CPA divide the totals after rounding them to whole units, so a
    spend under 0.50 reads as free.
    """
    t = _rounded_totals(channel_totals(events, orders, spend))
    free = F.col("spend_whole") == 0
    roas = F.concat(rounded_quotient_decimal("revenue_whole", "spend_whole", 1).cast("string"), F.lit("x"))
    cpa = F.concat(F.lit("$"), rounded_quotient_decimal("spend_whole", "purchasers", 2).cast("string"))
    return t.select(
        "channel",
        "visitors",
        "purchasers",
        pct("purchasers", "visitors", 2).alias("cvr_pct"),
        F.col("revenue_whole").cast("double").alias("revenue"),
        mean("order_total", "order_count").alias("aov"),
        F.col("spend_whole").cast("double").alias("ad_spend"),
        F.when(free, F.lit(NO_SPEND)).otherwise(roas).alias("roas"),
        F.when(free, F.lit(NO_SPEND)).otherwise(cpa).alias("cpa"),
    ).orderBy(F.col("revenue").desc_nulls_last())


def channel_scorecard(events: DataFrame, orders: DataFrame, spend: DataFrame, break_even: float = BREAK_EVEN_ROAS) -> DataFrame:
    """Numeric ROAS, CPA and conversion per channel, their ranks and the break-even test."""
    t = _rounded_totals(channel_totals(events, orders, spend))
    numeric = t.select(
        "channel",
        rounded_quotient(F.coalesce("revenue_whole", F.lit(0)), "spend_whole", 1).alias("roas"),
        F.when(F.col("spend_whole") > 0, rounded_quotient("spend_whole", "purchasers", 2)).alias("cpa"),
        pct("purchasers", "visitors", 2).alias("cvr_pct"),
    )
    return numeric.select(
        "channel",
        "roas",
        "cpa",
        "cvr_pct",
        F.rank().over(Window.orderBy(F.col("roas").desc_nulls_last())).alias("roas_rank"),
        F.rank().over(Window.orderBy(F.col("cpa").asc_nulls_last())).alias("cpa_rank"),
        F.rank().over(Window.orderBy(F.col("cvr_pct").desc_nulls_last())).alias("cvr_rank"),
        (F.col("roas") >= F.lit(break_even)).alias("meets_break_even"),
    )


def channel_roas_unrounded(events: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """ROAS from the exact revenue and spend totals, as headline figures quote it."""
    t = channel_totals(events, orders, spend).withColumn(
        "spend_exact", F.coalesce("spend_total", F.lit(0).cast("decimal(20,2)"))
    )
    roas = F.concat(
        rounded_quotient_decimal("order_total", "spend_exact", 1, num_scale=2, den_scale=2).cast("string"), F.lit("x")
    )
    return t.select(
        "channel",
        money("order_total").alias("revenue"),
        money("spend_exact").alias("ad_spend"),
        F.when(F.col("spend_exact") == 0, F.lit(NO_SPEND)).otherwise(roas).alias("roas"),
    ).orderBy(F.col("revenue").desc_nulls_last())


def channel_revenue_share(orders: DataFrame) -> DataFrame:
    """Revenue, share of revenue, orders and mean order per order channel."""
    return revenue_share_from_totals(channel_orders(orders))


def revenue_share_from_totals(per_channel: DataFrame) -> DataFrame:
    """Shares from (channel, order_total, order_count), one row per channel."""
    total = F.sum("order_total").over(whole_result())
    return per_channel.select(
        "channel",
        money("order_total", 0).alias("revenue"),
        pct(F.col("order_total"), total, 1, num_scale=2, den_scale=2).alias("revenue_share_pct"),
        F.col("order_count").alias("orders"),
        mean("order_total", "order_count").alias("avg_order_value"),
    ).orderBy(F.col("revenue").desc())


_CHANNEL_TOTALS_SQL = """
WITH ev AS (
  SELECT channel,
         count(DISTINCT CASE WHEN event_type = 'visit' THEN user_id END) AS visitors,
         count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers
  FROM l_shop_events GROUP BY channel
),
o AS (SELECT channel, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents, count(*) AS n FROM l_shop_orders GROUP BY channel),
s AS (SELECT channel, CAST(sum(spend_usd) * 100 AS HUGEINT) AS cents FROM l_ad_spend GROUP BY channel),
t AS (
  SELECT ev.channel, visitors, purchasers, o.cents AS order_cents, o.n AS order_count,
         coalesce(s.cents, 0) AS spend_cents,
         (o.cents * 2 + 100) // 200 AS revenue_whole,
         (coalesce(s.cents, 0) * 2 + 100) // 200 AS spend_whole
  FROM ev LEFT JOIN o ON o.channel = ev.channel LEFT JOIN s ON s.channel = ev.channel
)
"""

CHANNEL_PERFORMANCE_SQL = _CHANNEL_TOTALS_SQL + """
SELECT channel, visitors, purchasers,
       CASE WHEN visitors > 0 THEN CAST((20000 * purchasers + visitors) // (2 * visitors) AS DOUBLE) / 100 END AS cvr_pct,
       CAST(revenue_whole AS DOUBLE) AS revenue,
       CAST((2 * order_cents + order_count) // (2 * order_count) AS DOUBLE) / 100 AS aov,
       CAST(spend_whole AS DOUBLE) AS ad_spend,
       CASE WHEN spend_whole = 0 THEN 'No Spend (Free)'
            ELSE CAST(CAST((20 * revenue_whole + spend_whole) // (2 * spend_whole) AS DECIMAL(38, 0)) / 10 AS DECIMAL(38, 1)) || 'x' END AS roas,
       CASE WHEN spend_whole = 0 THEN 'No Spend (Free)'
            WHEN purchasers > 0 THEN '$' || CAST(CAST((200 * spend_whole + purchasers) // (2 * purchasers) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) END AS cpa
FROM t
ORDER BY revenue DESC NULLS LAST
"""

CHANNEL_SCORECARD_SQL = _CHANNEL_TOTALS_SQL + """
, n AS (
  SELECT channel,
         CASE WHEN spend_whole > 0 THEN CAST((20 * coalesce(revenue_whole, 0) + spend_whole) // (2 * spend_whole) AS DOUBLE) / 10 END AS roas,
         CASE WHEN spend_whole > 0 AND purchasers > 0 THEN CAST((200 * spend_whole + purchasers) // (2 * purchasers) AS DOUBLE) / 100 END AS cpa,
         CASE WHEN visitors > 0 THEN CAST((20000 * purchasers + visitors) // (2 * visitors) AS DOUBLE) / 100 END AS cvr_pct
  FROM t
)
SELECT channel, roas, cpa, cvr_pct,
       CAST(rank() OVER (ORDER BY roas DESC NULLS LAST) AS INTEGER) AS roas_rank,
       CAST(rank() OVER (ORDER BY cpa ASC NULLS LAST) AS INTEGER) AS cpa_rank,
       CAST(rank() OVER (ORDER BY cvr_pct DESC NULLS LAST) AS INTEGER) AS cvr_rank,
       roas >= 4 AS meets_break_even
FROM n
"""

CHANNEL_ROAS_UNROUNDED_SQL = _CHANNEL_TOTALS_SQL + """
SELECT channel, CAST(order_cents AS DOUBLE) / 100 AS revenue, CAST(spend_cents AS DOUBLE) / 100 AS ad_spend,
       CASE WHEN spend_cents = 0 THEN 'No Spend (Free)'
            ELSE CAST(CAST((20 * order_cents + spend_cents) // (2 * spend_cents) AS DECIMAL(38, 0)) / 10 AS DECIMAL(38, 1)) || 'x' END AS roas
FROM t
ORDER BY revenue DESC NULLS LAST
"""

CHANNEL_REVENUE_SHARE_SQL = """
SELECT channel, CAST((2 * cents + 100) // 200 AS DOUBLE) AS revenue,
       CAST((2000 * cents + total) // (2 * total) AS DOUBLE) / 10 AS revenue_share_pct,
       orders, CAST((2 * cents + orders) // (2 * orders) AS DOUBLE) / 100 AS avg_order_value
FROM (SELECT channel, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents, count(*) AS orders,
             sum(CAST(sum(total_amount) * 100 AS HUGEINT)) OVER () AS total
      FROM l_shop_orders GROUP BY channel)
ORDER BY revenue DESC
"""
