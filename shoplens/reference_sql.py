"""DuckDB statements stating what each exactly defined report returns.

Used by the tests as an independent second computation.  Keys are report
names; every statement reads the raw tables registered under their own names.
"""

from __future__ import annotations

from shoplens.operators import channels, cohorts, customers, engagement, funnel, journeys, overview, products, revenue, sessions
from shoplens.plans import audit
from shoplens.streaming import reports as streams
from shoplens.oracle import over_loaded_tables

_BODIES = {
    "table_row_counts": overview.TABLE_ROW_COUNTS_SQL,
    "event_type_mix": overview.EVENT_TYPE_MIX_SQL,
    "event_date_range": overview.EVENT_DATE_RANGE_SQL,
    "session_device_share": overview.SESSION_DEVICE_SHARE_SQL,
    "funnel": funnel.FUNNEL_SQL,
    "cart_abandonment": funnel.CART_ABANDONMENT_SQL,
    "funnel_by_device": funnel.FUNNEL_BY_DEVICE_SQL,
    "funnel_dropoff": funnel.FUNNEL_DROPOFF_SQL,
    "executive_kpis": funnel.EXECUTIVE_KPIS_SQL,
    "daily_active_users": engagement.DAILY_ACTIVE_USERS_SQL,
    "monthly_active_users": engagement.MONTHLY_ACTIVE_USERS_SQL,
    "dau_mau": engagement.DAU_MAU_SQL,
    "revenue_summary": revenue.REVENUE_SUMMARY_SQL,
    "monthly_arpu": revenue.MONTHLY_ARPU_SQL,
    "weekly_revenue": revenue.WEEKLY_REVENUE_SQL,
    "coupon_impact": revenue.COUPON_IMPACT_SQL,
    "visitor_cohorts": cohorts.VISITOR_COHORTS_SQL,
    "cohort_retention_long": cohorts.COHORT_RETENTION_LONG_SQL,
    "cohort_retention_wide": cohorts.COHORT_RETENTION_WIDE_SQL,
    "cohort_unpivot": cohorts.COHORT_UNPIVOT_SQL,
    "channel_performance": channels.CHANNEL_PERFORMANCE_SQL,
    "channel_scorecard": channels.CHANNEL_SCORECARD_SQL,
    "channel_roas_unrounded": channels.CHANNEL_ROAS_UNROUNDED_SQL,
    "channel_revenue_share": channels.CHANNEL_REVENUE_SHARE_SQL,
    "category_performance": products.CATEGORY_PERFORMANCE_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "category_order_value": products.CATEGORY_ORDER_VALUE_SQL,
    "category_monthly_revenue": products.CATEGORY_MONTHLY_REVENUE_SQL,
    "buyer_profiles": customers.BUYER_PROFILES_SQL,
    "buyer_segments": customers.BUYER_SEGMENTS_SQL,
    "new_vs_returning_buyers": customers.NEW_VS_RETURNING_BUYERS_SQL,
    "cart_reminders": journeys.CART_REMINDERS_SQL,
    "channel_touch_attribution": journeys.CHANNEL_TOUCH_ATTRIBUTION_SQL,
    "session_duration_summary": sessions.SESSION_DURATION_SUMMARY_SQL,
    "repeat_purchase_interval": customers.REPEAT_PURCHASE_INTERVAL_SQL,
    "cohort_lifetime_value": cohorts.COHORT_LIFETIME_VALUE_SQL,
    "coupon_code_performance": revenue.COUPON_CODE_PERFORMANCE_SQL,
    "constraint_audit": audit.constraint_audit_sql(),
    "clean_labels": audit.CLEAN_LABELS_SQL,
}


def _over_stream_input(body: str) -> str:
    """A batch statement moved onto the rows a running report counts."""
    return body.replace("l_shop_events", "s_shop_events").replace("l_shop_orders", "s_shop_orders")


_STREAM_BODIES = {
    "stream_events_ingest": streams.STREAM_EVENTS_INGEST_SQL,
    "stream_event_type_mix": _over_stream_input(overview.EVENT_TYPE_MIX_SQL),
    "stream_funnel": _over_stream_input(funnel.FUNNEL_SQL),
    "stream_cart_abandonment": _over_stream_input(funnel.CART_ABANDONMENT_SQL),
    "stream_funnel_by_device": _over_stream_input(funnel.FUNNEL_BY_DEVICE_SQL),
    "stream_daily_active_users": streams.STREAM_DAILY_ACTIVE_USERS_SQL,
    "stream_revenue_summary": _over_stream_input(revenue.REVENUE_SUMMARY_SQL),
    "stream_weekly_revenue": _over_stream_input(revenue.WEEKLY_REVENUE_SQL),
    "stream_channel_revenue_share": _over_stream_input(channels.CHANNEL_REVENUE_SHARE_SQL),
}


def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements, keyed by report name."""
    bodies = {**_BODIES, **_STREAM_BODIES}
    return {name: over_loaded_tables(body) for name, body in bodies.items()}
