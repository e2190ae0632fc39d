"""What single users did around their purchases: carts left behind, and visits before an order.

Both reports look from one moment of a user to the next or last one before it.  Events are
first folded to one row per user and second, and then compared within a user's day or a few
days, so that an automated client with any number of events never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date
from shoplens.schemas import MONEY_SUM

REMINDER_HOURS = (1, 24, 72)


def cart_reminders(events: DataFrame, hours: tuple[int, ...] = REMINDER_HOURS) -> DataFrame:
    """Every reminder that fell due while a cart stood without a purchase or another addition.

    A reminder looks ahead at most ``max(hours)``.  Time is cut into stretches of that
    length, and each moment is also seen from the stretch before its own, so the next
    moment within reach is always among the same user's rows of one stretch.
    """
    days = -(-max(hours) // 24)
    moments = (
        events.where(F.col("event_type").isin("add_to_cart", "purchase"))
        .groupBy("user_id", F.col("event_ts").alias("cart_ts"))
        .agg(F.bool_or(F.col("event_type") == "purchase").alias("bought"))
        .withColumn("own", F.floor(F.datediff(calendar_date("cart_ts"), F.lit("1970-01-01")) / days))
        .withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    )
    following = F.lead("cart_ts").over(Window.partitionBy("user_id", "stretch").orderBy("cart_ts"))
    latest = events.agg(F.max("event_ts")).scalar()
    return (
        moments.withColumn("next_ts", following)
        .where((F.col("own") == F.col("stretch")) & ~F.col("bought"))
        .select("user_id", "cart_ts", "next_ts", F.explode(F.array(*map(F.lit, hours))).alias("hours_after"))
        .withColumn("due_ts", F.col("cart_ts") + F.make_dt_interval(hours=F.col("hours_after")))
        .where((F.col("next_ts").isNull() | (F.col("due_ts") < F.col("next_ts"))) & (F.col("due_ts") <= latest))
        .select("user_id", "cart_ts", "hours_after", "due_ts")
    )


def order_touches(events: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, at, orders, revenue, first_touch, last_touch) per user and second with orders.

    The touches are the channels of the user's first and last visit up to that second.  Those
    of the same day come from the day's seconds, earlier ones from one row per day.
    """
    visits = events.where(F.col("event_type") == "visit").groupBy("user_id", F.col("event_ts").alias("at")).agg(
        F.min_by("channel", "event_id").alias("opening"), F.max_by("channel", "event_id").alias("closing")
    )
    bought = orders.groupBy("user_id", F.col("order_ts").alias("at")).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    seconds = visits.unionByName(bought, allowMissingColumns=True).withColumn("day", calendar_date("at"))
    # A range of time takes in the visits of the order's own second.
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    that_day = seconds.select(
        "user_id", "day", "at", "orders", "revenue",
        F.first("opening", ignorenulls=True).over(so_far).alias("opening"), F.last("closing", ignorenulls=True).over(so_far).alias("closing"),
    ).where("orders is not null")
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        seconds.groupBy("user_id", "day")
        .agg(F.min_by("opening", F.when(F.col("opening").isNotNull(), F.col("at"))).alias("opening"),
             F.max_by("closing", F.when(F.col("closing").isNotNull(), F.col("at"))).alias("closing"))
        .select("user_id", "day", F.first("opening", ignorenulls=True).over(earlier).alias("first_before"), F.last("closing", ignorenulls=True).over(earlier).alias("last_before"))
    )
    return that_day.join(before, ["user_id", "day"]).select(
        "user_id", "at", "orders", "revenue",
        F.coalesce("first_before", "opening").alias("first_touch"), F.coalesce("closing", "last_before").alias("last_touch"),
    )


def channel_touch_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per channel, credited to the buyer's first visit, last visit and the order's own channel."""
    touches = order_touches(events, orders)
    own = orders.groupBy("channel").agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")).withColumn("way", F.lit("own_channel"))
    credited = touches.select("orders", "revenue", F.inline(F.array(
        F.struct(F.lit("first_touch").alias("way"), F.col("first_touch").alias("channel")),
        F.struct(F.lit("last_touch").alias("way"), F.col("last_touch").alias("channel")),
    )))
    sums = []
    for way in ("first_touch", "last_touch", "own_channel"):
        for total, dtype in (("orders", "bigint"), ("revenue", MONEY_SUM)):
            sums.append(F.coalesce(F.sum(F.when(F.col("way") == way, F.col(total))), F.lit(0)).cast(dtype).alias(f"{way}_{total}"))
    return credited.unionByName(own).groupBy("channel").agg(*sums)


CART_REMINDERS_SQL = """
WITH s AS (SELECT user_id, event_type, event_ts FROM l_shop_events WHERE event_type IN ('add_to_cart', 'purchase')),
r AS (
  SELECT DISTINCT user_id, event_ts AS cart_ts, hours_after, event_ts + to_hours(hours_after) AS due_ts
  FROM s, (VALUES (1), (24), (72)) h(hours_after) WHERE event_type = 'add_to_cart'
)
SELECT * FROM r
WHERE due_ts <= (SELECT max(event_ts) FROM l_shop_events)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = r.user_id AND s.event_ts <= r.due_ts
                  AND (s.event_ts > r.cart_ts OR s.event_ts = r.cart_ts AND s.event_type = 'purchase'))
"""

CHANNEL_TOUCH_ATTRIBUTION_SQL = """
WITH v AS (SELECT user_id, event_ts, event_id, channel FROM l_shop_events WHERE event_type = 'visit'),
j AS (
  SELECT o.order_id, v.channel, row_number() OVER (PARTITION BY o.order_id ORDER BY v.event_ts, v.event_id) AS from_first,
         row_number() OVER (PARTITION BY o.order_id ORDER BY v.event_ts DESC, v.event_id DESC) AS from_last
  FROM l_shop_orders o LEFT JOIN v ON v.user_id = o.user_id AND v.event_ts <= o.order_ts
),
c AS (
  SELECT 1 AS way, j.channel, total_amount FROM j JOIN l_shop_orders USING (order_id) WHERE from_first = 1
  UNION ALL SELECT 2, j.channel, total_amount FROM j JOIN l_shop_orders USING (order_id) WHERE from_last = 1
  UNION ALL SELECT 3, channel, total_amount FROM l_shop_orders
)
SELECT channel,
       count(*) FILTER (way = 1) AS first_touch_orders, coalesce(sum(total_amount) FILTER (way = 1), 0) AS first_touch_revenue,
       count(*) FILTER (way = 2) AS last_touch_orders, coalesce(sum(total_amount) FILTER (way = 2), 0) AS last_touch_revenue,
       count(*) FILTER (way = 3) AS own_channel_orders, coalesce(sum(total_amount) FILTER (way = 3), 0) AS own_channel_revenue
FROM c GROUP BY channel
"""
