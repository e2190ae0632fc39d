"""The dashboard refresh: one call from raw tables to every dataset and export.

Steps: compute every report from the loaded tables; write each dataset as a table
named after it; write the CSV exports from those tables; report each dataset's row
count.  A rerun after a stop replaces outputs and leaves no duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import store
from shoplens.operators import channels, cohorts, customers, engagement, funnel, overview, products, revenue
from shoplens.plans.export import EXPORTS, export_results


def report_datasets(loaded: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every analysis and dashboard dataset, keyed by name, over loaded tables."""
    ev, od, ln, sp = loaded["shop_events"], loaded["shop_orders"], loaded["order_lines"], loaded["ad_spend"]
    wide = cohorts.cohort_retention_wide(ev)
    return {
        "table_row_counts": overview.table_row_counts(loaded),
        "event_type_mix": overview.event_type_mix(ev),
        "event_date_range": overview.event_date_range(ev),
        "funnel": funnel.funnel(ev),
        "cart_abandonment": funnel.cart_abandonment(ev),
        "funnel_by_device": funnel.funnel_by_device(ev),
        "revenue_summary": revenue.revenue_summary(od),
        "monthly_active_users": engagement.monthly_active_users(ev),
        "dau_mau": engagement.dau_mau(ev),
        "monthly_arpu": revenue.monthly_arpu(od),
        "cohort_retention_wide": wide,
        "cohort_retention_long": cohorts.cohort_retention_long(ev),
        "channel_performance": channels.channel_performance(ev, od, sp),
        "channel_revenue_share": channels.channel_revenue_share(od),
        "category_performance": products.category_performance(ln),
        "top_products": products.top_products(ln),
        "category_order_value": products.category_order_value(ln, od),
        "buyer_segments": customers.buyer_segments(od),
        "coupon_impact": revenue.coupon_impact(od),
        "new_vs_returning_buyers": customers.new_vs_returning_buyers(od),
        "weekly_revenue": revenue.weekly_revenue(od),
        "executive_kpis": funnel.executive_kpis(ev, od),
        "funnel_dropoff": funnel.funnel_dropoff(ev),
        "channel_scorecard": channels.channel_scorecard(ev, od, sp),
        "cohort_unpivot": cohorts.cohort_unpivot(wide),
        "session_device_share": overview.session_device_share(loaded["web_sessions"]),
    }


def dashboard_refresh(spark: SparkSession, loaded: dict[str, DataFrame], out_dir: str, parallel_jobs: int = 8) -> DataFrame:
    """Compute and write every dataset and export under ``out_dir`` from the loaded tables; row count per dataset.

    The datasets are independent jobs; up to ``parallel_jobs`` of them are submitted at
    once so the scheduler can keep every core busy instead of running one small job after
    another.  A dashboard sees the old datasets until all new ones are written.
    """
    out_dir = out_dir.rstrip("/")
    # Results are small aggregates; one ordered file per dataset.
    datasets = {name: df.coalesce(1) for name, df in report_datasets(loaded).items()}
    store.write_tables(spark, f"{out_dir}/datasets", datasets, parallel_jobs)
    written = store.read_tables(spark, f"{out_dir}/datasets")
    export_results(spark, {r: written[r] for r in EXPORTS}, f"{out_dir}/exports", parallel_jobs)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset_name"), "row_count")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)
