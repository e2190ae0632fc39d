"""Reports on what users did around their purchases, with ties, odd moments and very busy users."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from builders import events, orders, table, ts
from helpers import as_bag, as_list
from shoplens.operators import cohorts, customers, journeys, revenue, sessions

START = ts("2024-01-01 00:00:00")


def made_up_log(seed: int, users: int, rows: int, days: int):
    """Random events, a third of them from one automated client, many at the same second."""
    rng = random.Random(seed)
    log = []
    for i in range(rows):
        at = START + dt.timedelta(days=rng.randrange(days), seconds=rng.choice([0, 1, 3599, 3600, 86399, rng.randrange(86400)]))
        kind = rng.choice(["visit", "visit", "add_to_cart", "purchase", "search"])
        log.append((f"E{rng.randrange(10**6)}-{i}", "bot" if rng.random() < 0.33 else f"u{rng.randrange(users)}", kind, str(at), rng.choice("abc")))
    return log


def test_cart_reminders_equal_a_direct_search(spark):
    log = made_up_log(1, users=40, rows=1500, days=30)
    moments = [(u, kind, ts(at)) for _, u, kind, at, _ in log]
    latest = max(at for _, _, at in moments)
    want = set()
    for user, kind, cart in moments:
        if kind == "add_to_cart":
            for hours in (1, 24, 72):
                due = cart + dt.timedelta(hours=hours)
                ended = any(u == user and (k == "purchase" and cart <= at <= due or k == "add_to_cart" and cart < at <= due) for u, k, at in moments)
                if not ended and due <= latest:
                    want.add((user, cart, hours, due))
    got = [tuple(r) for r in journeys.cart_reminders(events(spark, log)).collect()]
    assert len(got) > 50 and sorted(got) == sorted(want)


def test_reminders_end_at_the_due_second(spark):
    log = [
        ("E1", "u1", "add_to_cart", "2024-01-01 10:00:00"), ("E2", "u1", "purchase", "2024-01-01 11:00:00"),
        ("E3", "u2", "add_to_cart", "2024-01-01 10:00:00"), ("E4", "u2", "add_to_cart", "2024-01-01 11:00:01"),
        ("E5", "u3", "add_to_cart", "2024-01-01 10:00:00"), ("E6", "u3", "purchase", "2024-01-01 10:00:00"),
        ("E7", "u4", "search", "2024-01-01 12:00:01"),
    ]
    got = [(r.user_id, str(r.cart_ts), r.hours_after) for r in journeys.cart_reminders(events(spark, log)).collect()]
    assert sorted(got) == [("u2", "2024-01-01 10:00:00", 1), ("u2", "2024-01-01 11:00:01", 1)]


def test_touches_equal_a_direct_search(spark):
    log = made_up_log(2, users=30, rows=900, days=12)
    rng = random.Random(3)
    bought = []
    for i in range(300):
        # some orders at the very second of a visit, some before any visit
        _, user, _, at, _ = rng.choice(log)
        at = ts(at) - dt.timedelta(seconds=rng.choice([0, 0, 1, 5000, 86400 * 12]))
        bought.append((f"O{i}", user if i % 9 else f"new{i}", str(at), f"{i}.5", rng.choice("abd")))
    want: dict = {}

    def credit(channel, way, amount):
        row = want.setdefault(channel, [0, Decimal(0)] * 3)
        row[way] += 1
        row[way + 1] += Decimal(amount)

    for _, user, at, amount, own in bought:
        touches = sorted((ts(e[3]), e[0], e[4]) for e in log if e[1] == user and e[2] == "visit" and ts(e[3]) <= ts(at))
        credit(touches[0][2] if touches else None, 0, amount)
        credit(touches[-1][2] if touches else None, 2, amount)
        credit(own, 4, amount)
    got = journeys.channel_touch_attribution(events(spark, log), orders(spark, bought)).collect()
    assert as_bag(got) == as_bag([(c, *row) for c, row in want.items()])
    assert {sum(r[i] for r in got) for i in (1, 3, 5)} == {300} and len({sum(r[i] for r in got) for i in (2, 4, 6)}) == 1


def test_median_durations_of_even_counts_and_groups_without_any(spark):
    lengths = {"email": [0, 10, 20, 20001, None, -1], "direct": [5, 5, 6], "search": [None, -3]}
    rows = [(f"S{c}{i}", "u", START.date(), c, "mobile", n) for c, durations in lengths.items() for i, n in enumerate(durations)]
    got = sessions.session_duration_summary(table(spark, "web_sessions", rows + [("S", "u", START.date(), "email", "mobile", 40)])).orderBy("channel")
    assert as_list(got.collect()) == [
        ("direct", "mobile", 3, 3, 0, 0, 0, 5.3, 5.0),
        ("email", "mobile", 7, 4, 1, 1, 1, 17.5, 15.0),
        ("search", "mobile", 2, 0, 1, 1, 0, None, None),
    ]


ORDERS = [
    ("O1", "u1", "2023-12-31 23:59:59", "10.00", "email", 1), ("O2", "u1", "2024-01-01 00:00:00", "5.00", "email", 1),
    ("O3", "u1", "2024-03-01 00:00:00", "1.00", "email", 0), ("O4", "u1", "2024-03-01 12:00:00", "1.01", "email", None),
    ("O5", "u2", "2024-02-10 00:00:00", "2.00", "email", 0), ("O6", "u3", "2023-12-01 00:00:00", "0.00", "email", 0),
]


def test_intervals_between_orders(spark):
    got = as_list(customers.repeat_purchase_interval(orders(spark, ORDERS)).collect())
    assert got == [("2023-12", 2, 1, 3, 20.3, 1.0), ("2024-02", 1, 0, 0, None, None)]
    assert sum(r[1] + r[3] for r in got) == len(ORDERS)


def test_lifetime_value_has_no_gaps(spark):
    assert as_list(cohorts.cohort_lifetime_value(orders(spark, ORDERS)).collect()) == [
        ("2023-12", 0, 2, 2, 10.0, 10.0, 5.0), ("2023-12", 1, 2, 1, 5.0, 15.0, 7.5), ("2023-12", 2, 2, 0, 0.0, 15.0, 7.5),
        ("2023-12", 3, 2, 1, 2.01, 17.01, 8.51), ("2024-02", 0, 1, 1, 2.0, 2.0, 2.0), ("2024-02", 1, 1, 0, 0.0, 2.0, 2.0),
    ]


def test_first_orders_of_coupon_codes(spark):
    codes = ["A", "a", "A", None, "A", "A"]
    rows = [(f"O{i}", u, ts(f"2024-01-0{d} 10:00:00"), Decimal(10), "email", "mobile", used, code) for i, (u, d, used, code) in enumerate(
        zip(["u1", "u1", "u1", "u2", "u2", "u3"], [1, 1, 2, 2, 1, 1], [1, 1, 1, 1, 0, 1], codes))]
    got = revenue.coupon_code_performance(table(spark, "shop_orders", rows)).collect()
    assert as_bag(got) == as_bag([("A", 3, 2, 2, 30.0, 10.0), ("a", 1, 1, 1, 10.0, 10.0), (None, 1, 1, 0, 10.0, 10.0)])
