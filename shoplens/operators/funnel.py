"""Purchase funnel, cart abandonment and the per-device funnel.

Each stage counts its distinct users on its own, with no sequence, session or
time limit, so a later stage can exceed an earlier one.  Abandonment is the
difference of two counts (cart users minus purchasers), not a set difference,
and can be negative.

Distinct counts are planned as per-user flags: the click log is first reduced
to one row per (group, user) with partial aggregation on the map side, which
also collapses a hot user (an automated client) to one row per task before
the shuffle; the final counts then run over that small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import pct
from shoplens.functions.windows import whole_result
from shoplens.schemas import FUNNEL_STAGES

def _stage_order(stages) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage"))


def stage_users(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """(stage, users, stage_order) for every stage that has events."""
    stages = list(stages)
    return (
        events.filter(F.col("event_type").isin(stages))
        .select(F.col("event_type").alias("stage"), "user_id")
        .distinct()
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("stage_order", _stage_order(stages))
    )


def funnel(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Users per present stage, % of the previous present stage and % of the first stage."""
    return funnel_from_counts(stage_users(events, stages), stages)


def funnel_from_counts(counts: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """The funnel from (stage, users) rows, one per present stage."""
    stages = list(stages)
    counts = counts.withColumn("stage_order", _stage_order(stages))
    prev = F.lag("users").over(Window.orderBy("stage_order"))
    first = F.max(F.when(F.col("stage") == stages[0], F.col("users"))).over(whole_result())
    return (
        counts.select(
            "stage",
            "users",
            pct(F.col("users"), prev, 1).alias("stage_cvr_pct"),
            pct(F.col("users"), first, 2).alias("overall_cvr_pct"),
            "stage_order",
        )
        .orderBy("stage_order")
        .drop("stage_order")
    )


def funnel_dropoff(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Users lost between adjacent present stages; flags the largest loss."""
    counts = stage_users(events, stages)
    w = Window.orderBy("stage_order")
    steps = counts.select(
        F.col("stage").alias("from_stage"),
        F.lead("stage").over(w).alias("to_stage"),
        (F.col("users") - F.lead("users").over(w)).alias("users_lost"),
        "users",
        "stage_order",
    ).filter(F.col("to_stage").isNotNull())
    biggest = F.max("users_lost").over(whole_result())
    return (
        steps.select(
            "from_stage",
            "to_stage",
            "users_lost",
            pct(F.col("users_lost"), F.col("users"), 1).alias("dropoff_pct"),
            (F.col("users_lost") == biggest).alias("is_biggest_leak"),
            "stage_order",
        )
        .orderBy("stage_order")
        .drop("stage_order")
    )


def user_flags(events: DataFrame, by: list[str], types: dict[str, str]) -> DataFrame:
    """One row per (``by``, user_id) with a boolean per event type in ``types`` (flag name → type)."""
    return events.groupBy(*by, "user_id").agg(
        *[F.max(F.col("event_type") == t).alias(name) for name, t in types.items()]
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Cart users, purchasers, their difference and its rate; always one row."""
    flags = user_flags(
        events.filter(F.col("event_type").isin("add_to_cart", "purchase")),
        [],
        {"cart": "add_to_cart", "bought": "purchase"},
    )
    totals = flags.agg(
        F.count_if(F.col("cart")).alias("atc_users"),
        F.count_if(F.col("bought")).alias("purchasers"),
    )
    return abandonment_from_totals(totals)


def abandonment_from_totals(totals: DataFrame) -> DataFrame:
    """Abandonment from one row of (atc_users, purchasers)."""
    return totals.select(
        "atc_users",
        "purchasers",
        (F.col("atc_users") - F.col("purchasers")).alias("abandoned"),
        pct(F.col("atc_users") - F.col("purchasers"), F.col("atc_users"), 1).alias("abandonment_rate_pct"),
    )


def funnel_by_device(events: DataFrame) -> DataFrame:
    """Per device type present: visitors, purchasers, conversion and cart abandonment."""
    flags = user_flags(
        events, ["device_type"], {"visited": "visit", "cart": "add_to_cart", "bought": "purchase"}
    )
    per_device = flags.groupBy("device_type").agg(
        F.count_if("visited").alias("visitors"),
        F.count_if("bought").alias("purchasers"),
        F.count_if("cart").alias("cart_users"),
    )
    return device_funnel_from_counts(per_device)


def device_funnel_from_counts(per_device: DataFrame) -> DataFrame:
    """Conversion and abandonment from (device_type, visitors, purchasers, cart_users)."""
    return per_device.select(
        "device_type",
        "visitors",
        "purchasers",
        pct(F.col("purchasers"), F.col("visitors"), 2).alias("cvr_pct"),
        pct(F.col("cart_users") - F.col("purchasers"), F.col("cart_users"), 1).alias("cart_abandonment_pct"),
    ).orderBy(F.col("cvr_pct").desc_nulls_last())


def executive_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: revenue and orders from the orders, conversion and abandonment from the click log.

    The two halves are separate one-row aggregates; the order half enters as
    scalar subqueries, so no join is planned.
    """
    flags = user_flags(
        events.filter(F.col("event_type").isin("visit", "add_to_cart", "purchase")),
        [],
        {"visited": "visit", "cart": "add_to_cart", "bought": "purchase"},
    )
    ev = flags.agg(
        F.count_if("visited").alias("visitors"),
        F.count_if("bought").alias("purchasers"),
        F.count_if("cart").alias("cart_users"),
    )
    revenue = orders.agg(F.sum("total_amount")).scalar()
    count = orders.agg(F.count(F.lit(1))).scalar()
    return ev.select(
        revenue.cast("double").alias("total_revenue"),
        count.alias("total_orders"),
        pct(F.col("purchasers"), F.col("visitors"), 2).alias("cvr_pct"),
        pct(F.col("cart_users") - F.col("purchasers"), F.col("cart_users"), 1).alias("cart_abandonment_pct"),
    )


_STAGE_COUNTS_SQL = """
WITH counts AS (
  SELECT event_type AS stage, count(DISTINCT user_id) AS users,
         list_position(['visit', 'product_view', 'add_to_cart', 'checkout_start', 'purchase'], event_type) AS ord
  FROM l_shop_events
  WHERE event_type IN ('visit', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
  GROUP BY event_type
)
"""

FUNNEL_SQL = _STAGE_COUNTS_SQL + """
SELECT stage, users,
       CAST((2000 * users + prev) // (2 * prev) AS DOUBLE) / 10 AS stage_cvr_pct,
       CAST((20000 * users + first_users) // (2 * first_users) AS DOUBLE) / 100 AS overall_cvr_pct
FROM (SELECT *, lag(users) OVER (ORDER BY ord) AS prev,
             max(CASE WHEN stage = 'visit' THEN users END) OVER () AS first_users
      FROM counts)
ORDER BY ord
"""

FUNNEL_DROPOFF_SQL = _STAGE_COUNTS_SQL + """
, steps AS (
  SELECT stage AS from_stage, lead(stage) OVER (ORDER BY ord) AS to_stage,
         users - lead(users) OVER (ORDER BY ord) AS users_lost, users, ord
  FROM counts
)
SELECT from_stage, to_stage, users_lost,
       sign(users_lost) * CAST((2000 * abs(users_lost) + users) // (2 * users) AS DOUBLE) / 10 AS dropoff_pct,
       users_lost = max(users_lost) OVER () AS is_biggest_leak
FROM steps WHERE to_stage IS NOT NULL
ORDER BY ord
"""

CART_ABANDONMENT_SQL = """
SELECT atc_users, purchasers, atc_users - purchasers AS abandoned,
       CASE WHEN atc_users > 0 THEN
         sign(atc_users - purchasers)
         * CAST((2000 * abs(atc_users - purchasers) + atc_users) // (2 * atc_users) AS DOUBLE) / 10
       END AS abandonment_rate_pct
FROM (SELECT count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS atc_users,
             count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers
      FROM l_shop_events)
"""

FUNNEL_BY_DEVICE_SQL = """
SELECT device_type, visitors, purchasers,
       CASE WHEN visitors > 0 THEN CAST((20000 * purchasers + visitors) // (2 * visitors) AS DOUBLE) / 100 END AS cvr_pct,
       CASE WHEN cart_users > 0 THEN
         sign(cart_users - purchasers)
         * CAST((2000 * abs(cart_users - purchasers) + cart_users) // (2 * cart_users) AS DOUBLE) / 10
       END AS cart_abandonment_pct
FROM (SELECT device_type,
             count(DISTINCT CASE WHEN event_type = 'visit' THEN user_id END) AS visitors,
             count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers,
             count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS cart_users
      FROM l_shop_events GROUP BY device_type)
ORDER BY cvr_pct DESC NULLS LAST
"""

EXECUTIVE_KPIS_SQL = """
SELECT (SELECT CAST(sum(total_amount) AS DOUBLE) FROM l_shop_orders) AS total_revenue,
       (SELECT count(*) FROM l_shop_orders) AS total_orders,
       CASE WHEN visitors > 0 THEN CAST((20000 * purchasers + visitors) // (2 * visitors) AS DOUBLE) / 100 END AS cvr_pct,
       CASE WHEN cart_users > 0 THEN
         sign(cart_users - purchasers)
         * CAST((2000 * abs(cart_users - purchasers) + cart_users) // (2 * cart_users) AS DOUBLE) / 10
       END AS cart_abandonment_pct
FROM (SELECT count(DISTINCT CASE WHEN event_type = 'visit' THEN user_id END) AS visitors,
             count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers,
             count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS cart_users
      FROM l_shop_events)
"""
