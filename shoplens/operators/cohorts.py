"""First-visit cohorts and weekly retention.

A user's first visit is their earliest ``visit`` event; the cohort is the
English month name of it, so the same month of different years merges into
one cohort.  A visit falls in week floor(days since the first visit's date / 7),
time of day ignored, and weeks 0 to 11 count.

Plan shape.  Visits are first reduced to distinct (user, day) pairs with the
earliest time of that day, on the map side.  The per-user minimum is then a
window over at most one row per calendar day per user, so an automated client
with millions of visits adds only a few hundred rows to its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date, month_name, month_start, year_month
from shoplens.functions.exact import mean, pct
from shoplens.functions.windows import whole_result
from shoplens.schemas import MONEY_SUM

QUARTER_COHORTS = ("January", "February", "March")
WEEKS = 12


def user_visit_weeks(events: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Distinct (user_id, first_visit, cohort_month, week_number) for weeks 0 to ``weeks`` - 1."""
    per_day = (
        events.filter(F.col("event_type") == "visit")
        .groupBy("user_id", calendar_date("event_ts").alias("day"))
        .agg(F.min("event_ts").alias("first_ts_of_day"))
    )
    by_user = Window.partitionBy("user_id")
    with_first = per_day.withColumn("first_visit", F.min("first_ts_of_day").over(by_user))
    week = F.floor(F.datediff(F.col("day"), calendar_date("first_visit")) / 7).cast("bigint")
    return (
        with_first.select("user_id", "first_visit", week.alias("week_number"))
        .filter(F.col("week_number").between(0, weeks - 1))
        .distinct()
        .withColumn("cohort_month", month_name("first_visit"))
    )


def visitor_cohorts(events: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """One row per visiting user: first visit, cohort month and active weeks among 0 to 11."""
    return user_visit_weeks(events, weeks).groupBy("user_id", "first_visit", "cohort_month").agg(
        F.count(F.lit(1)).alias("weeks_active")
    )


def _cohort_week_counts(events: DataFrame, weeks: int) -> DataFrame:
    counts = user_visit_weeks(events, weeks).groupBy("cohort_month", "week_number").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Week 0 holds every member of the cohort (the first visit itself).
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def _quarter_position(col: str, cohorts=QUARTER_COHORTS) -> F.Column:
    """1, 2, 3 for the listed cohorts, 0 for any other."""
    return F.coalesce(F.array_position(F.array(*[F.lit(c) for c in cohorts]), F.col(col)), F.lit(0))


def cohort_retention_long(events: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """One row per cohort and week with activity; other cohorts first, then January to March."""
    counts = _cohort_week_counts(events, weeks)
    return (
        counts.select(
            "cohort_month",
            "week_number",
            "active_users",
            "cohort_size",
            pct(F.col("active_users"), F.col("cohort_size"), 1).alias("retention_pct"),
        )
        .orderBy(_quarter_position("cohort_month"), "cohort_month", "week_number")
    )


def cohort_retention_wide(events: DataFrame, weeks: int = WEEKS, cohorts=QUARTER_COHORTS) -> DataFrame:
    """Retention heatmap for the first-quarter cohorts: W0 is 100, W1 to W11 are % of the cohort, 0.0 if none."""
    counts = _cohort_week_counts(events, weeks).filter(F.col("cohort_month").isin(list(cohorts)))
    pivoted = counts.groupBy("cohort_month", "cohort_size").pivot("week_number", list(range(1, weeks))).agg(
        F.first("active_users")
    )
    cols = [F.lit(100).alias("W0")] + [
        F.coalesce(pct(F.col(str(n)), F.col("cohort_size"), 1), F.lit(0.0)).alias(f"W{n}") for n in range(1, weeks)
    ]
    return (
        pivoted.select("cohort_month", "cohort_size", *cols, _quarter_position("cohort_month", cohorts).alias("_pos"))
        .orderBy("_pos")
        .drop("_pos")
    )


def cohort_unpivot(wide: DataFrame, weeks: int = WEEKS, cohorts=QUARTER_COHORTS) -> DataFrame:
    """The heatmap as rows: twelve per cohort, weeks without activity kept as 0.0."""
    week_cols = [f"W{n}" for n in range(weeks)]
    long = wide.select(
        "cohort_month", "cohort_size", *[F.col(c).cast("double").alias(c) for c in week_cols]
    ).unpivot(["cohort_month", "cohort_size"], week_cols, "week", "retention_pct")
    return (
        long.select(
            "cohort_month",
            "cohort_size",
            F.substring("week", 2, 3).cast("int").alias("week_number"),
            "retention_pct",
        )
        .orderBy(_quarter_position("cohort_month", cohorts), "week_number")
    )


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Cumulative revenue per buyer, by month of first order and months since.

    Every cohort has a row for each month up to the last one with an order of anybody, so a
    curve never skips a quiet month.
    """
    per_month = orders.groupBy("user_id", month_start("order_ts").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = per_month.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue"))
    months_since = lambda month: F.months_between(month, "cohort").cast("int")
    cohorts = active.withColumn("last_month", F.max("month").over(whole_result())).where("month = cohort").select(
        "cohort", F.col("active_buyers").alias("buyers"), F.explode(F.sequence(F.lit(0), months_since("last_month"))).alias("month_number")
    )
    known = active.select("cohort", months_since("month").alias("month_number"), "active_buyers", "revenue")
    so_far = Window.partitionBy("cohort").orderBy("month_number")
    return (
        cohorts.join(known, ["cohort", "month_number"], "left")
        .na.fill(0, ["active_buyers"])
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM))
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast(MONEY_SUM))
        .select(year_month("cohort").alias("first_order_month"), "month_number", "buyers", "active_buyers", "revenue", "cumulative_revenue",
                mean("cumulative_revenue", "buyers").alias("value_per_buyer"))
        .orderBy("first_order_month", "month_number")
    )


_USER_WEEKS_SQL = """
WITH v AS (SELECT user_id, event_ts FROM l_shop_events WHERE event_type = 'visit'),
f AS (SELECT user_id, min(event_ts) AS first_visit FROM v GROUP BY user_id),
uw AS (
  SELECT DISTINCT v.user_id, f.first_visit, strftime(f.first_visit, '%B') AS cohort_month,
         CAST(floor(date_diff('day', CAST(f.first_visit AS DATE), CAST(v.event_ts AS DATE)) / 7) AS BIGINT) AS week_number
  FROM v JOIN f USING (user_id)
),
kept AS (SELECT * FROM uw WHERE week_number BETWEEN 0 AND 11),
cw AS (
  SELECT cohort_month, week_number, count(*) AS active_users,
         max(count(*) FILTER (WHERE week_number = 0)) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM kept GROUP BY cohort_month, week_number
)
"""

VISITOR_COHORTS_SQL = _USER_WEEKS_SQL + """
SELECT user_id, first_visit, cohort_month, count(*) AS weeks_active FROM kept GROUP BY ALL
"""

COHORT_RETENTION_LONG_SQL = _USER_WEEKS_SQL + """
SELECT cohort_month, week_number, active_users, cohort_size,
       CAST((2000 * active_users + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10 AS retention_pct
FROM cw
ORDER BY coalesce(list_position(['January', 'February', 'March'], cohort_month), 0), cohort_month, week_number
"""

_WIDE_COLUMNS = ",\n".join(
    f"       coalesce(max(CASE WHEN week_number = {n} THEN CAST((2000 * active_users + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10 END), 0.0) AS W{n}"
    for n in range(1, WEEKS)
)

COHORT_RETENTION_WIDE_SQL = _USER_WEEKS_SQL + f"""
SELECT cohort_month, cohort_size, 100 AS W0,
{_WIDE_COLUMNS}
FROM cw WHERE cohort_month IN ('January', 'February', 'March')
GROUP BY cohort_month, cohort_size
ORDER BY list_position(['January', 'February', 'March'], cohort_month)
"""

COHORT_UNPIVOT_SQL = _USER_WEEKS_SQL + """
, cohorts AS (SELECT DISTINCT cohort_month, cohort_size FROM cw WHERE cohort_month IN ('January', 'February', 'March')),
grid AS (SELECT c.cohort_month, c.cohort_size, CAST(w AS INTEGER) AS week_number FROM cohorts c, range(0, 12) t(w))
SELECT g.cohort_month, g.cohort_size, g.week_number,
       CASE WHEN g.week_number = 0 THEN 100.0
            ELSE coalesce(CAST((2000 * cw.active_users + cw.cohort_size) // (2 * cw.cohort_size) AS DOUBLE) / 10, 0.0) END
         AS retention_pct
FROM grid g LEFT JOIN cw ON cw.cohort_month = g.cohort_month AND cw.week_number = g.week_number
ORDER BY list_position(['January', 'February', 'March'], g.cohort_month), g.week_number
"""

COHORT_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT user_id, total_amount, date_trunc('month', order_ts) AS m, date_trunc('month', min(order_ts) OVER (PARTITION BY user_id)) AS c FROM l_shop_orders),
grid AS (
  SELECT c, count(DISTINCT user_id) AS buyers, unnest(range(CAST(date_diff('month', c, (SELECT max(m) FROM o)) + 1 AS BIGINT))) AS n FROM o GROUP BY c
),
r AS (
  SELECT g.c, CAST(g.n AS INTEGER) AS n, any_value(g.buyers) AS buyers, count(DISTINCT user_id) AS active_buyers, coalesce(sum(total_amount), 0) AS revenue
  FROM grid g LEFT JOIN o ON o.c = g.c AND date_diff('month', o.c, o.m) = g.n GROUP BY g.c, g.n
)
SELECT strftime(c, '%Y-%m') AS first_order_month, n AS month_number, buyers, active_buyers, revenue, cumulative AS cumulative_revenue,
       CAST((2 * CAST(cumulative * 100 AS HUGEINT) + buyers) // (2 * buyers) AS DOUBLE) / 100 AS value_per_buyer
FROM (SELECT *, sum(revenue) OVER (PARTITION BY c ORDER BY n) AS cumulative FROM r)
ORDER BY c, n
"""
