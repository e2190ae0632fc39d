"""Runnable jobs: each takes a session and the folder holding the raw shop
tables and returns the result as a DataFrame.

Analyses run on the tables as the load leaves them (labels cleaned, repeats
counted once, rows breaking declared constraints set aside).  The first job over
a folder loads the tables it needs into the shared folder; later ones read the
columns they need from there, until the folder's files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import store
from shoplens.operators import approx, channels, cohorts, customers, engagement, funnel as funnel_ops, journeys, overview, products, revenue, sessions
from shoplens.plans import audit, delivery, export, extract, refresh
from shoplens.plans.load import kept_load, kept_summary, raw_tables, read_loaded_tables, write_loaded_tables, written_counts, written_quarantine
from shoplens.schemas import TABLE_ORDER
from shoplens.session import STREAM_CONF, new_run_dir, session_beside
from shoplens.sources import csv_lines, order_extract
from shoplens.sources.tables import read_shop_tables, read_table
from shoplens.streaming import reports as streams
from shoplens.streaming.runner import StreamPaths, run_append, run_complete, run_distinct_users
from shoplens.streaming.source import distinct_rows, stream_table


def _loaded(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """The loaded rows of ``tables``, from the load kept for ``folder``."""
    found = read_loaded_tables(spark, kept_load(spark, folder, tables), tables)
    return [found[t] for t in tables]


def _events(spark, folder):
    return _loaded(spark, folder, "shop_events")[0]


def _orders(spark, folder):
    return _loaded(spark, folder, "shop_orders")[0]


def _lines(spark, folder):
    return _loaded(spark, folder, "order_lines")[0]


def _channel_inputs(spark, folder):
    return _loaded(spark, folder, "shop_events", "shop_orders", "ad_spend")


# Overview


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return overview.table_row_counts(dict(zip(TABLE_ORDER, _loaded(spark, folder, *TABLE_ORDER))))


def event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return overview.event_type_mix(_events(spark, folder))


def event_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return overview.event_date_range(_events(spark, folder))


def session_device_share(spark: SparkSession, folder: str) -> DataFrame:
    return overview.session_device_share(*_loaded(spark, folder, "web_sessions"))


def session_duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_duration_summary(*_loaded(spark, folder, "web_sessions"))


# Funnel


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_ops.funnel(_events(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_ops.cart_abandonment(_events(spark, folder))


def cart_reminders(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.cart_reminders(_events(spark, folder))


def funnel_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_ops.funnel_by_device(_events(spark, folder))


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_ops.funnel_dropoff(_events(spark, folder))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_ops.executive_kpis(*_loaded(spark, folder, "shop_events", "shop_orders"))


# Engagement


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_active_users(_events(spark, folder))


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.monthly_active_users(_events(spark, folder))


def dau_mau(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.dau_mau(_events(spark, folder))


# Revenue


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_summary(_orders(spark, folder))


def monthly_arpu(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_arpu(_orders(spark, folder))


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.weekly_revenue(_orders(spark, folder))


def coupon_impact(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.coupon_impact(_orders(spark, folder))


def coupon_code_performance(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.coupon_code_performance(_orders(spark, folder))


# Cohorts


def visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.visitor_cohorts(_events(spark, folder))


def cohort_retention_long(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_long(_events(spark, folder))


def cohort_retention_wide(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_wide(_events(spark, folder))


def cohort_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_unpivot(cohorts.cohort_retention_wide(_events(spark, folder)))


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_lifetime_value(_orders(spark, folder))


# Channels


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_performance(*_channel_inputs(spark, folder))


def channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_scorecard(*_channel_inputs(spark, folder))


def channel_roas_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_roas_unrounded(*_channel_inputs(spark, folder))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_revenue_share(_orders(spark, folder))


def channel_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.channel_touch_attribution(*_loaded(spark, folder, "shop_events", "shop_orders"))


# Products


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_performance(_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products(_lines(spark, folder))


def category_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_order_value(*_loaded(spark, folder, "order_lines", "shop_orders"))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_monthly_revenue(*_loaded(spark, folder, "order_lines", "shop_orders"))


# Buyers


def buyer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return customers.buyer_profiles(_orders(spark, folder))


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.buyer_segments(_orders(spark, folder))


def new_vs_returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_buyers(_orders(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_interval(_orders(spark, folder))


# Estimates


def _daily_visitors(spark, folder):
    return kept_summary(spark, folder, "daily_visitors", "shop_events", approx.daily_visitors)


def approx_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_funnel(_events(spark, folder))


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_active_users(_daily_visitors(spark, folder))


def approx_dau_mau(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_dau_mau(_daily_visitors(spark, folder))


def approx_channel_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_channel_visitors(_events(spark, folder))


def approx_cohort_retention_long(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cohort_retention_long(_events(spark, folder))


# Load, audit, extract, export


def shop_tables_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the loaded tables and quarantine under ``out_dir`` (a new folder by default); counts per table."""
    out_dir = out_dir or new_run_dir(spark, "load")
    write_loaded_tables(spark, raw_tables(spark, folder), out_dir)
    return written_counts(spark, out_dir)


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that the load set aside, with its table, key and reason."""
    return written_quarantine(spark, kept_load(spark, folder))


def clean_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five tables with cleaned label columns; rows changed per column."""
    out_dir = (out_dir or new_run_dir(spark, "clean-labels")).rstrip("/")
    raw = read_shop_tables(spark, folder)
    store.write_tables(spark, out_dir, audit.cleaned_tables(raw))
    return audit.clean_labels_report(raw)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.constraint_audit(read_shop_tables(spark, folder))


def load_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered CSV lines and load them into the tables of ``out_dir``; return the parsed rows.

    The tables as delivered are written as well, each with its own columns, and the lines
    set aside become the table ``rejected_lines`` of ``out_dir``.
    """
    out_dir = (out_dir or new_run_dir(spark, "csv")).rstrip("/")
    delivered = store.new_version(out_dir)
    rows, rejected = csv_lines.write_csv_tables(read_table(spark, folder, "shop_csv_lines"), delivered)
    write_loaded_tables(spark, raw_tables(spark, delivered), out_dir)
    store.publish(spark, out_dir, {"rejected_lines": rejected})
    return rows


def delivery_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered CSV lines into the loaded tables; rows added, changed and set aside per table.

    ``out_dir`` starts with the tables loaded from ``folder`` and ends with the merged ones.
    """
    out_dir = (out_dir or new_run_dir(spark, "delivery")).rstrip("/")
    loaded = store.catalogue(spark, kept_load(spark, folder))
    store.publish(spark, out_dir, {t: loaded[t] for t in TABLE_ORDER})
    rows, _ = csv_lines.write_csv_tables(read_table(spark, folder, "shop_csv_lines"), store.new_version(out_dir))
    return delivery.merge_delivery(spark, out_dir, rows)


def order_extract_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw extract lines; write parsed rows and quarantined lines; return the parsed rows."""
    out_dir = (out_dir or new_run_dir(spark, "order-extract")).rstrip("/")
    lines = read_table(spark, folder, "order_extract_lines")
    store.write_tables(spark, out_dir, {"parsed": order_extract.order_extract_load(lines), "quarantine": order_extract.order_extract_quarantine(lines)})
    return store.read_tables(spark, out_dir)["parsed"]


def order_extract_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load orders and their shoppers, parse the extract and merge it into the loaded orders, in place."""
    out_dir = (out_dir or new_run_dir(spark, "order-upsert")).rstrip("/")
    tables = ("shoppers", "shop_orders")
    write_loaded_tables(spark, raw_tables(spark, folder, tables), out_dir, tables)
    parsed = order_extract.order_extract_load(read_table(spark, folder, "order_extract_lines"))
    return extract.merge_into_load(spark, out_dir, parsed)


def export_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the fifteen exported results as CSV files; data lines per file."""
    out_dir = (out_dir or new_run_dir(spark, "exports")).rstrip("/")
    datasets = refresh.report_datasets(read_loaded_tables(spark, kept_load(spark, folder)))
    return export.export_results(spark, {r: datasets[r] for r in export.EXPORTS}, out_dir)


def dashboard_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the tables, write every dataset and export under ``out_dir``; row count per dataset."""
    loaded = read_loaded_tables(spark, kept_load(spark, folder))
    return refresh.dashboard_refresh(spark, loaded, out_dir or new_run_dir(spark, "dashboard"))


# Streams: each reads its table folder as a stream and runs until caught up
# (or on ``trigger``); ``out_dir`` holds the output table and the checkpoint,
# so calling again with the same ``out_dir`` resumes where the last run ended.


def _stream_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> StreamPaths:
    return StreamPaths(out_dir or new_run_dir(spark, purpose))


def stream_events_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Append cleaned, distinct event rows to an events table; return the table."""
    rows = distinct_rows(stream_table(session_beside(spark, STREAM_CONF), folder, "shop_events"))
    return run_append(spark, rows, _stream_dir(spark, out_dir, "stream-events"), trigger)


def _run_events(spark, folder, out_dir, trigger, purpose, state_of, finish):
    state = state_of(stream_table(session_beside(spark, STREAM_CONF), folder, "shop_events"))
    return finish(run_complete(spark, state, _stream_dir(spark, out_dir, purpose), trigger))


def _run_users(spark, folder, out_dir, trigger, purpose, users_of, finish):
    users = users_of(stream_table(session_beside(spark, STREAM_CONF), folder, "shop_events"))
    return finish(run_distinct_users(spark, users, _stream_dir(spark, out_dir, purpose), trigger))


def _run_orders(spark, folder, out_dir, trigger, purpose, state_of, finish):
    state = state_of(stream_table(session_beside(spark, STREAM_CONF), folder, "shop_orders"))
    return finish(run_complete(spark, state, _stream_dir(spark, out_dir, purpose), trigger))


def stream_event_type_mix(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_events(spark, folder, out_dir, trigger, "stream-event-mix", streams.event_type_counts, streams.event_type_mix)


def stream_funnel(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_users(spark, folder, out_dir, trigger, "stream-funnel", streams.stage_users, streams.funnel_report)


def stream_cart_abandonment(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_users(
        spark, folder, out_dir, trigger, "stream-cart",
        lambda ev: streams.stage_users(ev, streams.CART_TYPES), streams.cart_abandonment_report,
    )


def stream_funnel_by_device(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_users(spark, folder, out_dir, trigger, "stream-device", streams.device_users, streams.funnel_by_device_report)


def stream_daily_active_users(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_users(spark, folder, out_dir, trigger, "stream-dau", streams.daily_visitors, streams.daily_active_users_report)


def stream_revenue_summary(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_orders(spark, folder, out_dir, trigger, "stream-revenue", streams.order_totals, streams.revenue_summary_report)


def stream_weekly_revenue(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_orders(spark, folder, out_dir, trigger, "stream-weekly", streams.weekly_order_totals, streams.weekly_revenue_report)


def stream_channel_revenue_share(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_orders(
        spark, folder, out_dir, trigger, "stream-channel", streams.channel_order_totals, streams.channel_revenue_share_report
    )
