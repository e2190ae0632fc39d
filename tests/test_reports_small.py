"""Report semantics on small tables built here, including the surprising rules."""

from __future__ import annotations

from decimal import Decimal

from builders import day, events, lines, orders
from helpers import as_list
from shoplens.operators import channels, cohorts, customers, engagement, funnel, overview, products, revenue
from shoplens.schemas import TABLES


def test_funnel_counts_each_stage_on_its_own_and_skips_missing_stages(spark):
    ev = events(spark, [
        ("E1", "u1", "visit", "2024-01-01 10:00:00"),
        ("E2", "u2", "visit", "2024-01-01 10:00:00"),
        ("E3", "u1", "product_view", "2024-01-01 10:01:00"),
        # no add_to_cart at all: the stage has no row
        ("E4", "u3", "checkout_start", "2024-01-02 10:00:00"),
        ("E5", "u4", "checkout_start", "2024-01-02 10:00:00"),
        ("E6", "u3", "purchase", "2024-01-02 10:05:00"),
        ("E7", "u3", "search", "2024-01-02 10:05:00"),
    ])
    got = as_list(funnel.funnel(ev).collect())
    assert got == [
        ("visit", 2, None, 100.0),
        ("product_view", 1, 50.0, 50.0),
        # compared with product_view, the previous present stage; above 100 is allowed
        ("checkout_start", 2, 200.0, 100.0),
        ("purchase", 1, 50.0, 50.0),
    ]


def test_funnel_without_visits_has_no_overall_rate(spark):
    ev = events(spark, [("E1", "u1", "product_view", "2024-01-01 10:00:00"), ("E2", "u1", "purchase", "2024-01-01 11:00:00")])
    got = as_list(funnel.funnel(ev).collect())
    assert got == [("product_view", 1, None, None), ("purchase", 1, 100.0, None)]


def test_cart_abandonment_subtracts_counts_and_can_be_negative(spark):
    ev = events(spark, [
        ("E1", "u1", "add_to_cart", "2024-01-01 10:00:00"),
        ("E2", "u2", "purchase", "2024-01-01 10:00:00"),
        ("E3", "u3", "purchase", "2024-01-01 10:00:00"),
    ])
    assert as_list(funnel.cart_abandonment(ev).collect()) == [(1, 2, -1, -100.0)]


def test_event_type_mix_rounds_exact_quotients_half_up(spark):
    # 23 of 80 is 28.75 %, which rounds to 28.8 (a double division gives 28.7).
    rows = [(f"E{i}", f"u{i}", "visit" if i < 23 else "search", "2024-01-01 10:00:00") for i in range(80)]
    got = dict((t, (n, p)) for t, n, p in overview.event_type_mix(events(spark, rows)).collect())
    assert got == {"visit": (23, 28.8), "search": (57, 71.3)}


def test_event_date_range_counts_days_between(spark):
    ev = events(spark, [("E1", "u1", "visit", "2024-01-01 23:59:59"), ("E2", "u1", "visit", "2024-01-01 00:00:00")])
    (first, last, days), = overview.event_date_range(ev).collect()
    assert (str(first), str(last), days) == ("2024-01-01", "2024-01-01", 0)


def test_weekly_revenue_uses_monday_weeks_inside_the_calendar_year(spark):
    od = orders(spark, [
        ("O1", "u1", "2021-01-01 12:00:00", "10.00"),  # Friday: week 0 of 2021
        ("O2", "u1", "2024-12-30 12:00:00", "20.00"),  # Monday: week 53 of 2024
        ("O3", "u2", "2025-01-01 08:00:00", "30.01"),  # same Monday week, but year 2025, week 1
        ("O4", "u2", "2025-01-02 08:00:00", "0.00"),
    ])
    got = as_list(revenue.weekly_revenue(od).collect())
    assert [(y, w, str(s), n, r, a) for y, w, s, n, r, a in got] == [
        (2021, 0, "2020-12-28", 1, 10.0, 10.0),
        (2024, 53, "2024-12-30", 1, 20.0, 20.0),
        (2025, 1, "2024-12-30", 2, 30.01, 15.01),  # 15.005 rounds half up
    ]


def test_cohort_weeks_count_calendar_days_from_first_visit(spark):
    ev = events(spark, [
        ("E1", "u1", "visit", "2024-01-01 23:59:59"),
        ("E2", "u1", "visit", "2024-01-08 00:00:01"),  # seven calendar days later: week 1
        ("E3", "u2", "visit", "2024-01-03 10:00:00"),
        ("E4", "u3", "visit", "2024-02-10 10:00:00"),
        ("E5", "u3", "purchase", "2024-05-10 10:00:00"),  # not a visit: no activity
        ("E6", "u4", "visit", "2024-04-02 10:00:00"),  # April cohort: long table only
    ])
    long = as_list(cohorts.cohort_retention_long(ev).collect())
    assert long == [
        ("April", 0, 1, 1, 100.0),
        ("January", 0, 2, 2, 100.0),
        ("January", 1, 1, 2, 50.0),
        ("February", 0, 1, 1, 100.0),
    ]
    wide = as_list(cohorts.cohort_retention_wide(ev).collect())
    assert wide == [
        ("January", 2, 100, 50.0) + (0.0,) * 10,
        ("February", 1, 100) + (0.0,) * 11,
    ]
    unpivot = as_list(cohorts.cohort_unpivot(cohorts.cohort_retention_wide(ev)).collect())
    assert len(unpivot) == 24 and unpivot[1] == ("January", 2, 1, 50.0)


def test_dau_mau_averages_only_days_with_visits(spark):
    ev = events(spark, [
        ("E1", "u1", "visit", "2024-01-01 10:00:00"),
        ("E2", "u2", "visit", "2024-01-01 11:00:00"),
        ("E3", "u1", "visit", "2024-01-05 10:00:00"),
        ("E4", "u3", "product_view", "2024-01-06 10:00:00"),
    ])
    # mean of 2 and 1 is 1.5, printed as 2; the ratio uses the unrounded 1.5 / 2
    assert as_list(engagement.dau_mau(ev).collect()) == [("2024-01", 2, 2, 2, 75.0)]


def test_month_labels_repeat_across_years(spark):
    ev = events(spark, [("E1", "u1", "visit", "2024-01-01 10:00:00"), ("E2", "u1", "visit", "2025-01-01 10:00:00")])
    assert as_list(engagement.monthly_active_users(ev).collect()) == [("January", 1), ("January", 1)]


def test_new_and_returning_buyers_overlap(spark):
    od = orders(spark, [
        ("O1", "u1", "2024-01-02 10:00:00", "5.00"),
        ("O2", "u1", "2024-01-20 10:00:00", "5.00"),
        ("O3", "u2", "2024-01-03 10:00:00", "5.00"),
        ("O4", "u2", "2024-01-03 10:00:00", "7.00"),  # tied at the first time: both new
        ("O5", "u2", "2024-02-03 10:00:00", "7.00"),
    ])
    assert as_list(customers.new_vs_returning_buyers(od).collect()) == [("January", 2, 2, 1), ("February", 1, 0, 1)]


def test_buyer_segments_bucket_by_order_count(spark):
    rows = [(f"A{i}", "vip", "2024-01-01 10:00:00", "10.00") for i in range(6)]
    rows += [("B1", "one", "2024-01-01 10:00:00", "3.00"), ("C1", "two", "2024-01-01 10:00:00", "1.00"), ("C2", "two", "2024-01-02 10:00:00", "1.00")]
    got = as_list(customers.buyer_segments(orders(spark, rows)).collect())
    assert got == [
        ("6+ orders (VIP)", 1, 33.3, 60.0),
        ("2 orders", 1, 33.3, 2.0),
        ("1 order (One-time buyer)", 1, 33.3, 3.0),
    ]


def test_top_products_breaks_ties_by_product_and_category(spark):
    rows = [(f"I{i}", f"O{i}", f"P{i % 12:02d}", "Toys", "5.00", 1) for i in range(12)]
    got = [r[0] for r in products.top_products(lines(spark, rows)).collect()]
    assert got == [f"P{i:02d}" for i in range(10)]


def test_category_order_value_counts_an_order_once_per_line(spark):
    od = orders(spark, [("O1", "u1", "2024-01-01 10:00:00", "100.00"), ("O2", "u2", "2024-01-01 10:00:00", "10.00")])
    ln = lines(spark, [("I1", "O1", "P1", "Toys", "1.00", 1), ("I2", "O1", "P2", "Toys", "3.00", 1), ("I3", "O2", "P3", "Toys", "2.00", 1)])
    # (100 + 100 + 10) / 3 lines = 70.00; two distinct orders
    assert as_list(products.category_order_value(ln, od).collect()) == [("Toys", 70.0, 2, 2.0)]


def test_channel_roas_uses_rounded_totals_and_free_channels(spark):
    ev = events(spark, [
        ("E1", "u1", "visit", "2024-01-01 10:00:00", "email"),
        ("E2", "u1", "purchase", "2024-01-01 10:00:00", "email"),
        ("E3", "u2", "visit", "2024-01-01 10:00:00", "display"),
        ("E4", "u3", "visit", "2024-01-01 10:00:00", "organic"),
    ])
    od = orders(spark, [("O1", "u1", "2024-01-01 10:00:00", "100.40", "email"), ("O2", "u3", "2024-01-01 10:00:00", "5.00", "organic")])
    sp = spark.createDataFrame(
        [(1, day("2024-01-01"), "email", Decimal("24.60")),
         (2, day("2024-01-01"), "display", Decimal("9.00")),
         (3, day("2024-01-01"), "organic", Decimal("0.40"))],
        TABLES["ad_spend"].schema,
    )
    perf = {r[0]: r for r in channels.channel_performance(ev, od, sp).collect()}
    # 100 / 25 on rounded totals
    assert (perf["email"].roas, perf["email"].cpa) == ("4.0x", "$25.00")
    # paid channel with no orders: NULL revenue, NULL roas
    assert perf["display"].revenue is None and perf["display"].roas is None
    # spend under 0.50 rounds to 0 and reads as free
    assert perf["organic"].roas == "No Spend (Free)"
    card = {r[0]: r for r in channels.channel_scorecard(ev, od, sp).collect()}
    assert card["email"].meets_break_even is True and card["display"].roas == 0.0


def test_category_monthly_revenue_groups_lines_by_order_month(spark):
    od = orders(spark, [
        ("O1", "u1", "2024-01-31 23:59:59", "0.00"),
        ("O2", "u2", "2024-02-01 00:00:00", "0.00"),
    ])
    ln = lines(spark, [
        ("I1", "O1", "P1", "Toys", "1.00", 3),
        ("I2", "O1", "P2", "Toys", "2.00", 1),  # second line of the same order: one order
        ("I3", "O1", "P3", "Books", "5.00", 1),
        ("I4", "O2", "P1", "Toys", "1.25", 2),
    ])
    got = as_list(products.category_monthly_revenue(ln, od).collect())
    assert got == [
        ("2024-01", "Books", 1, 1, 5.0, 50.0),
        ("2024-01", "Toys", 1, 4, 5.0, 50.0),
        ("2024-02", "Toys", 1, 2, 2.5, 100.0),
    ]
