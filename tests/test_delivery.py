"""Merging deliveries into the loaded tables."""

from __future__ import annotations

from decimal import Decimal

from builders import day, table, ts
from helpers import as_bag
from shoplens import jobs
from shoplens.plans.delivery import merge_delivery
from shoplens.plans.load import quarantined_tables, read_loaded_tables, write_loaded_tables
from shoplens.sources.csv_lines import COLUMNS

NAMES = ["table_name", "rows_before", "rows_added", "rows_changed", "rows_unchanged", "rows_quarantined", "rows_after"]


def test_latest_rows_replace_and_bad_ones_leave_the_stored_row(spark, out_dir):
    shopper = lambda user, channel="email", country=None: (user, day("2024-01-01"), channel, "mobile", country)
    order = lambda i, user, amount, code=None: (i, user, ts("2024-01-02 10:00:00"), Decimal(amount), "email", "mobile", 0, code)
    tables = ("shoppers", "shop_orders")
    write_loaded_tables(spark, {
        "shoppers": table(spark, "shoppers", [shopper("u1"), shopper("u2"), shopper("u3", country="India")]),
        "shop_orders": table(spark, "shop_orders", [order("o1", "u1", "1"), order("o2", "u2", "2"), order("o3", "u3", "3")]),
    }, out_dir, tables)

    def delivered(rows):
        names = {"shoppers": ["user_id", "signup_date", "channel", "device_type", "country"],
                 "shop_orders": ["order_id", "user_id", "order_ts", "total_amount", "channel", "device_type", "coupon_used", "coupon_code"]}
        full = [(f, n, t, *(dict(zip(names[t], row)).get(c) for c in COLUMNS)) for f, n, t, row in rows]
        schema = "source_file string, line_no long, table_name string, " + ", ".join(f"{c} {t.simpleString()}" for c, t in COLUMNS.items())
        return spark.createDataFrame(full, schema)

    delivery = delivered([
        ("b.csv", 9, "shoppers", shopper("u1", "old")), ("b.csv", 10, "shoppers", shopper("u1", " direct\r")), ("a.csv", 99, "shoppers", shopper("u1", "older")),
        ("a.csv", 2, "shoppers", shopper("u2")), ("a.csv", 3, "shoppers", shopper("u4")), ("a.csv", 4, "shoppers", shopper("u3", None)),
        ("a.csv", 5, "shoppers", shopper(None)), ("a.csv", 6, "shoppers", shopper("u5", "c" * 31)),
        ("o.csv", 2, "shop_orders", order("o1", "nobody", "9")), ("o.csv", 3, "shop_orders", order("o4", "u4", "4")), ("o.csv", 4, "shop_orders", order("o5", "u5", "5")),
        ("o.csv", 5, "shop_orders", order("o2", "u2", "2", "CODE")),
    ])
    counts = merge_delivery(spark, out_dir, delivery, tables)
    assert counts.columns == NAMES
    assert as_bag(counts.collect()) == [("shop_orders", 3, 1, 1, 0, 2, 4), ("shoppers", 3, 1, 1, 1, 3, 4)]
    merged = read_loaded_tables(spark, out_dir, tables)
    assert as_bag(merged["shoppers"].collect()) == as_bag([shopper("u1", "direct"), shopper("u2"), shopper("u3", country="India"), shopper("u4")])
    assert as_bag(merged["shop_orders"].collect()) == as_bag([order("o1", "u1", "1"), order("o2", "u2", "2", "CODE"), order("o3", "u3", "3"), order("o4", "u4", "4")])
    aside = {t: sorted((str(r[0]), r.reason) for r in df.collect()) for t, df in quarantined_tables(spark, out_dir, tables).items()}
    assert aside == {"shoppers": [("None", "null"), ("u3", "null"), ("u5", "too_long")], "shop_orders": [("o1", "orphan"), ("o5", "orphan")]}
    again = as_bag(merge_delivery(spark, out_dir, delivery, tables).collect())
    assert again == [("shop_orders", 4, 0, 0, 2, 2, 4), ("shoppers", 4, 0, 0, 3, 3, 4)]


def test_delivery_of_the_given_tables(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.001"
    counts = jobs.delivery_merge(spark, folder, out_dir).collect()
    before = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, folder).collect()}
    assert {r.table_name: r.rows_before for r in counts} == before
    assert all(r.rows_after == r.rows_before + r.rows_added for r in counts)
    assert {t: df.count() for t, df in read_loaded_tables(spark, out_dir).items()} == {r.table_name: r.rows_after for r in counts}
