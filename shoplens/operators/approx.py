"""Estimated distinct-user reports for fast monitoring of large click logs.

Distinct counts use HyperLogLog sketches: every task folds its rows into one
sketch per group, so the shuffle carries a few kilobytes per group instead of
every distinct user id.  The relative standard deviation is below 1%, which keeps
estimates well inside 5% of the exact counts; up to about a thousand users a
sketch lists them and counts almost exactly.

Sketches can be merged.  The visitors of each day are sketched once
(:func:`daily_visitors`); any longer period is the union of its days, without
another look at the click log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_date, year_month
from shoplens.functions.windows import whole_result
from shoplens.operators.cohorts import WEEKS, _quarter_position, user_visit_weeks
from shoplens.schemas import FUNNEL_STAGES

#: Base-2 logarithm of a sketch's registers.
SIZE = 14


def _estimate(col: F.Column | str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(SIZE))).cast("double")


def _ratio_pct(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(F.lit(100.0) * num, den)


def approx_funnel(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    stages = list(stages)
    order = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage"))
    per_stage = (
        events.filter(F.col("event_type").isin(stages))
        .groupBy(F.col("event_type").alias("stage"))
        .agg(_estimate("user_id").alias("users_estimate"))
    )
    first = F.max(F.when(F.col("stage") == stages[0], F.col("users_estimate"))).over(whole_result())
    return (
        per_stage.select(
            "stage", "users_estimate", _ratio_pct(F.col("users_estimate"), first).alias("overall_cvr_pct_estimate"), order.alias("_o")
        )
        .orderBy("_o")
        .drop("_o")
    )


def daily_visitors(events: DataFrame) -> DataFrame:
    """One sketch of the visiting users per calendar day, to be stored and merged."""
    visits = events.filter(F.col("event_type") == "visit")
    return visits.groupBy(calendar_date("event_ts").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(SIZE)).alias("visitors"))


def approx_dau_mau(daily: DataFrame) -> DataFrame:
    """Mean and peak daily visitors, monthly visitors and their ratio per month, from :func:`daily_visitors`."""
    dau = F.hll_sketch_estimate("visitors").cast("double")
    return (
        daily.groupBy(year_month("day").alias("month"))
        .agg(F.avg(dau).alias("avg_dau"), F.max(dau).alias("peak_dau"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("mau"))
        .withColumn("dau_mau_ratio_pct", _ratio_pct(F.col("avg_dau"), F.col("mau")))
        .orderBy("month")
    )


def approx_monthly_active_users(daily: DataFrame) -> DataFrame:
    """Monthly visitors from :func:`daily_visitors`."""
    return approx_dau_mau(daily).select("month", F.col("mau").alias("mau_estimate")).orderBy("month")


def approx_channel_visitors(events: DataFrame) -> DataFrame:
    per_channel = events.groupBy("channel").agg(
        _estimate(F.when(F.col("event_type") == "visit", F.col("user_id"))).alias("visitors_estimate"),
        _estimate(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("purchasers_estimate"),
    )
    return per_channel.withColumn(
        "cvr_pct_estimate", _ratio_pct(F.col("purchasers_estimate"), F.nullif(F.col("visitors_estimate"), F.lit(0.0)))
    )


def approx_cohort_retention_long(events: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Cohorts and weeks exact (as in the exact report); only the user counts are sketched."""
    uw = user_visit_weeks(events, weeks)
    counts = uw.groupBy("cohort_month", "week_number").agg(_estimate("user_id").alias("active_users_estimate"))
    sizes = (
        uw.filter(F.col("week_number") == 0)
        .groupBy("cohort_month")
        .agg(_estimate("user_id").alias("cohort_size_estimate"))
    )
    return (
        counts.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "week_number",
            "active_users_estimate",
            "cohort_size_estimate",
            _ratio_pct(F.col("active_users_estimate"), F.col("cohort_size_estimate")).alias("retention_pct_estimate"),
        )
        .orderBy(_quarter_position("cohort_month"), "cohort_month", "week_number")
    )
