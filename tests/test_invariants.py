"""Relations that must hold between reports over the same loaded tables."""

from __future__ import annotations

import pytest

from helpers import as_bag
from shoplens.operators import channels, cohorts, customers, engagement, funnel, revenue
from shoplens.plans.load import ShopLoad
from shoplens.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    load = ShopLoad(read_shop_tables(spark, f"{data_dir}/sf0.001"))
    return {t: load.loaded(t) for t in ("shop_events", "shop_orders")}


def test_order_counts_agree_across_reports(loaded):
    od = loaded["shop_orders"]
    total = revenue.revenue_summary(od).first().total_orders
    assert sum(r.orders for r in channels.channel_revenue_share(od).collect()) == total
    assert sum(r.orders for r in revenue.coupon_impact(od).collect()) == total
    assert sum(r.orders for r in revenue.weekly_revenue(od).collect()) == total


def test_monthly_active_users_agree(loaded):
    ev = loaded["shop_events"]
    mau = [r.mau for r in engagement.monthly_active_users(ev).collect()]
    assert mau == [r.mau for r in engagement.dau_mau(ev).collect()]


def test_wide_cohorts_are_the_long_table_pivoted(loaded):
    ev = loaded["shop_events"]
    long = {(r.cohort_month, r.week_number): r.retention_pct for r in cohorts.cohort_retention_long(ev).collect()}
    for row in cohorts.cohort_retention_wide(ev).collect():
        for week in range(1, 12):
            assert row[f"W{week}"] == long.get((row.cohort_month, week), 0.0)


def test_new_and_returning_bound_paying_users(loaded):
    for r in customers.new_vs_returning_buyers(loaded["shop_orders"]).collect():
        assert max(r.new_buyers, r.returning_buyers) <= r.paying_users <= r.new_buyers + r.returning_buyers


def test_results_do_not_depend_on_partitioning(loaded):
    ev, od = loaded["shop_events"], loaded["shop_orders"]
    assert as_bag(funnel.funnel(ev.repartition(3)).collect()) == as_bag(funnel.funnel(ev).collect())
    assert as_bag(funnel.funnel_by_device(ev.repartition(5, "user_id")).collect()) == as_bag(funnel.funnel_by_device(ev).collect())
    assert as_bag(revenue.weekly_revenue(od.repartition(7)).collect()) == as_bag(revenue.weekly_revenue(od).collect())
