"""The load, the audit jobs, the order-extract parser and merge, and conform."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from builders import day, table, ts
from helpers import duck_views
from shoplens import jobs, store
from shoplens.oracle import over_loaded_tables
from shoplens.plans import audit, conform, extract
from shoplens.plans.load import ShopLoad, raw_tables, read_loaded_tables, write_loaded_tables
from shoplens.schemas import TABLE_ORDER
from shoplens.session import LOAD_CONF
from shoplens.sources import order_extract
from shoplens.sources.tables import read_shop_tables, read_table

COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(copies)::BIGINT AS rows_read, (sum(copies) - count(*))::BIGINT AS rows_repeated, "
    f"count(*) FILTER (WHERE reason IS NOT NULL) AS rows_quarantined, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded "
    f"FROM r_{t}"
    for t in TABLE_ORDER
)


def test_load_counts_match_duckdb_and_a_rerun_replaces_outputs(spark, data_dir, out_dir):
    folder = f"{data_dir}/odd"
    first = sorted(jobs.shop_tables_load(spark, folder, out_dir).collect())
    want = sorted(tuple(r) for r in duck_views(folder).execute(over_loaded_tables(COUNTS_SQL)).fetchall())
    assert [tuple(r) for r in first] == want
    for r in first:
        assert r.rows_read == r.rows_repeated + r.rows_quarantined + r.rows_loaded
    # a second run into the same folder gives the same tables, not twice the rows
    again = sorted(jobs.shop_tables_load(spark, folder, out_dir).collect())
    assert again == first
    loaded = read_loaded_tables(spark, out_dir)
    assert {t: loaded[t].count() for t in TABLE_ORDER} == {r.table_name: r.rows_loaded for r in first}
    assert loaded["shop_orders"].schema == read_table(spark, folder, "shop_orders").schema


def test_quarantine_listing_agrees_with_counts(spark, data_dir, out_dir):
    folder = f"{data_dir}/odd"
    listing = jobs.quarantined_rows(spark, folder)
    per_table = dict(listing.groupBy("table_name").count().collect())
    counts = {r.table_name: r.rows_quarantined for r in jobs.shop_tables_load(spark, folder, out_dir).collect()}
    assert {t: per_table.get(t, 0) for t in TABLE_ORDER} == counts


def test_children_are_checked_against_loaded_parents(spark):
    shoppers = table(spark, "shoppers", [
        ("u1", day("2024-01-01"), "email\r", "mobile", None),
        ("u1", day("2024-01-01"), "email", "mobile", None),  # same row once cleaned: a repeat
        ("u2", day("2024-01-01"), "email", "mobile", "India"),
        ("u2", day("2024-01-01"), "email", "mobile", "Mexico"),  # key conflict: both set aside
        ("u3", None, "email", "mobile", None),  # NOT NULL broken
    ])
    orders = table(spark, "shop_orders", [
        ("o1", "u1", ts("2024-01-01 10:00:00"), Decimal("1.00"), "email", "mobile", 0, None),
        ("o2", "u2", ts("2024-01-01 10:00:00"), Decimal("1.00"), "email", "mobile", 0, None),  # parent set aside
        ("o3", "u1", ts("2024-01-01 10:00:00"), Decimal("1.00"), "email", "mobile", 0, "X" * 21),  # too long
    ])
    load = ShopLoad({"shoppers": shoppers, "shop_orders": orders})
    reasons = sorted((r.user_id, r.reason) for r in load.quarantined("shoppers").collect())
    assert reasons == [("u2", "key_conflict"), ("u2", "key_conflict"), ("u3", "null")]
    assert [r.channel for r in load.loaded("shoppers").collect()] == ["email"]
    assert sorted((r.order_id, r.reason) for r in load.quarantined("shop_orders").collect()) == [("o2", "orphan"), ("o3", "too_long")]
    (c,) = load.counts("shoppers").collect()
    assert (c.rows_read, c.rows_repeated, c.rows_quarantined, c.rows_loaded) == (5, 1, 3, 1)


def test_clean_labels_is_narrow_and_idempotent(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.01"
    raw = read_shop_tables(spark, folder)
    report = {(r.table_name, r.column_name): r.rows_changed for r in jobs.clean_labels(spark, folder, out_dir).collect()}
    assert len(report) == 7 and all(v >= 0 for v in report.values())
    cleaned = store.read_tables(spark, out_dir)
    again = {(r.table_name, r.column_name): r.rows_changed for r in audit.clean_labels_report(cleaned, list(cleaned)).collect()}
    assert set(again.values()) == {0}
    for t, df in cleaned.items():
        assert df.count() == raw[t].count()
    values = table(spark, "shoppers", [
        ("a", None, " email\r", "m", None), ("b", None, "Email", "m", None), ("c", None, " email ", "m", None),
        ("d", None, "\temail\r\r ", "m", None), ("e", None, None, "m", None),
    ])
    got = [r.channel for r in audit.cleaned_tables({"shoppers": values}, ["shoppers"])["shoppers"].orderBy("user_id").collect()]
    assert got == ["email", "Email", " email ", "\temail", None]


# Lines of a re-delivered order file, made up for the test, with the usual damage.
BOM = "﻿"
EXTRACT_LINES = [
    BOM + "order_id,user_id,order_ts,total_amount,channel,device_type,coupon_used,coupon_code\r",
    "O1,U1,2024-03-01 10:00:00,12.50,organic,mobile,1,\"SAVE10\"\r",
    "",
    "\r",
    "O2,U2,2024-03-01 10:00:00,\"12,50\",organic,mobile,0,",
    "O3,U3,2024-03-01 10:00:00,12.5,\"organic, promo\",mobile,,",
    "order_id,user_id,order_ts,total_amount,channel,device_type,coupon_used,coupon_code",
    "O4,U4,2024-02-30 10:00:00,1.00,organic,mobile,0,",
    "O5,U5,2024-03-01 10:00:60,1.00,organic,mobile,0,",
    "O6,U6,2024-03-01 10:00:00,N/A,organic,mobile,0,",
    "O7,U7,2024-03-01 10:00:00,$5.00,organic,mobile,0,",
    "O8,U8,2024-03-01 10:00:00,5.00,organic,mobile,yes,",
    "O9,U9,2024-03-01 10:00:00,5.00,organic,mobile",
    "O10,U10,03/01/2024 10:00:00,5.00,organic,mobile,0,",
    "O11,U11,2024-03-01 10:00:00,123456789.00,organic,mobile,0,",
    "O12,U12,2024-03-01 10:00:00,5.,Organic ,Mobile,2,",
    "O13,,2024-03-01 10:00:00,5.00,organic,mobile,0,",
    "O14,U14,2024-03-01 10:00:00,5.001,organic,mobile,0,",
    "O15,U15,2024-03-01 10:00:00,5,organic\r,mobile,1, lower ",
]
HEADER = "order_id,user_id,order_ts,total_amount,channel,device_type,coupon_used,coupon_code"


def _split(text: str) -> list[str]:
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def brute_force_parse(line: str):
    """'skip', 'bad' or the typed row, one line at a time."""
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith(BOM) else text
    if text == "" or text == HEADER:
        return "skip"
    f = _split(text)
    if len(f) != 8 or any(x == "" for x in f[:6]):
        return "bad"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f[2]):
        return "bad"
    try:
        when = dt.datetime.strptime(f[2], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad"
    if not re.fullmatch(r"[0-9]+(\.[0-9]{0,2})?", f[3]) or Decimal(f[3]) >= Decimal("100000000"):
        return "bad"
    if f[6] not in ("", "0", "1"):
        return "bad"
    return (f[0], f[1], when, Decimal(f[3]).quantize(Decimal("0.01")), f[4], f[5], int(f[6]) if f[6] else None, f[7] or None)


def _parse_both(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line_text string")
    parsed = {r.line_no: tuple(r)[2:] for r in order_extract.order_extract_load(df).collect()}
    bad = {r.line_no for r in order_extract.order_extract_quarantine(df).collect()}
    expect = {i + 1: brute_force_parse(t) for i, t in enumerate(lines)}
    return parsed, bad, expect


def test_parser_matches_a_line_by_line_parse(spark):
    parsed, bad, expect = _parse_both(spark, EXTRACT_LINES)
    assert parsed == {n: v for n, v in expect.items() if v not in ("skip", "bad")}
    assert bad == {n for n, v in expect.items() if v == "bad"}
    assert parsed[2][7] == "SAVE10" and parsed[6][4] == "organic, promo"


def test_parser_on_delivered_extract(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "order_extract_lines").orderBy("source_file", "line_no").collect()
    by_file: dict[str, list[str]] = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r.line_text)
    lines = [t for f in sorted(by_file) for t in by_file[f]]
    parsed, bad, expect = _parse_both(spark, lines)
    assert parsed == {n: v for n, v in expect.items() if v not in ("skip", "bad")}
    assert bad == {n for n, v in expect.items() if v == "bad"}
    assert parsed and bad


def test_merge_takes_latest_redelivery_and_is_idempotent(spark):
    cols = "order_id string, user_id string, order_ts timestamp_ntz, total_amount decimal(10,2), channel string, device_type string, coupon_used tinyint, coupon_code string"
    t0 = ts("2024-01-01 10:00:00")
    loaded = spark.createDataFrame([
        ("o1", "u1", t0, Decimal("1.00"), "email", "mobile", 0, None),
        ("o2", "u2", t0, Decimal("2.00"), "email", "mobile", 0, None),
    ], cols)
    parsed = spark.createDataFrame([
        ("a.csv", 5, "o1", "u1", t0, Decimal("9.00"), "email", "mobile", 0, None),
        ("b.csv", 2, "o1", "u1", t0, Decimal("8.00"), "email\r", "mobile", 0, None),  # greatest file wins
        ("a.csv", 7, "o3", "u3", t0, Decimal("3.00"), "email", "mobile", None, None),
    ], "source_file string, line_no bigint, " + cols)
    once = extract.merge_redelivered_orders(loaded, parsed)
    got = sorted((r.order_id, r.total_amount, r.channel) for r in once.collect())
    assert got == [("o1", Decimal("8.00"), "email"), ("o2", Decimal("2.00"), "email"), ("o3", Decimal("3.00"), "email")]
    twice = extract.merge_redelivered_orders(once, parsed)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_upsert_job_replaces_orders_in_place(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.01"
    merged = jobs.order_extract_upsert(spark, folder, out_dir)
    assert merged.count() == merged.select("order_id").distinct().count()
    first = sorted(merged.collect())
    again = extract.merge_into_load(spark, out_dir, order_extract.order_extract_load(read_table(spark, folder, "order_extract_lines")))
    assert sorted(again.collect()) == first


def test_conform_fills_defaults_and_casts(spark):
    feed = spark.createDataFrame([("u1", "2024-01-02", "email", "mobile"), ("u2", "not a date", "email", "mobile")],
                                 "user_id string, signup_date string, channel string, device_type string")
    got = conform.conform_table(feed, "shoppers").collect()
    assert [tuple(r) for r in got] == [("u1", dt.date(2024, 1, 2), "email", "mobile", "India"), ("u2", None, "email", "mobile", "India")]
    lines = spark.createDataFrame([("i1", "o1", "p1", "Toys", "1.50", None)],
                                  "item_id string, order_id string, product_id string, category string, unit_price string, quantity int")
    # a present NULL stays NULL; an absent column gets the default
    assert conform.conform_table(lines, "order_lines").first().quantity is None
    assert conform.conform_table(lines.drop("quantity"), "order_lines").first().quantity == 1


def test_conform_numbers_spend_rows_consecutively_across_partitions(spark):
    rows = [(day(f"2024-01-{d:02d}"), ch, Decimal(amt)) for d in range(1, 29) for ch in ("b", "a", "B") for amt in ("2.00", "1.00")]
    rows += rows[:5]  # rows equal in every column
    feed = spark.createDataFrame(rows, "spend_date date, channel string, spend_usd decimal(10,2)").repartition(8)
    out = conform.conform_table(feed, "ad_spend").orderBy("spend_id").collect()
    assert [r.spend_id for r in out] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:] for r in out] == sorted(rows)


def test_extract_fields_with_stray_carriage_returns(spark):
    good = "O1,U1,2024-03-01 10:00:00,12.50,email,mobile,1,"
    lines = [
        good + "SAVE10\r\r",
        good.replace(":00,", ":00\r,") + "A",
        good.replace("12.50", "12.50\r") + "A",
        good + '"A\rB"',
        "﻿" + good + "C\r",
    ]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "source_file string, line_no long, line_text string")
    got = {r.line_no: (r._parsed, r.order_id, r.coupon_code) for r in order_extract.parse_order_lines(df).collect()}
    assert got[0] == (True, "O1", "SAVE10\r")
    assert not got[1][0] and not got[2][0]
    assert got[3] == (True, "O1", "A\rB")
    assert got[4] == (True, "O1", "C")


def test_a_line_of_many_quotes_is_parsed_or_set_aside(spark):
    good = "O1,U1,2024-03-01 10:00:00,12.50,email,mobile,1,"
    texts = [good + '"' * 100_000, good + ',"' * 50_001, good + '"' + "a,b" * 50_000 + '"']
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "source_file string, line_no long, line_text string")
    assert [(r.line_no, len(r.coupon_code)) for r in order_extract.order_extract_load(df).orderBy("line_no").collect()] == [(0, 99_998), (2, 150_000)]
    assert [r.line_no for r in order_extract.order_extract_quarantine(df).collect()] == [1]


def test_values_that_do_not_fit_are_listed(spark):
    feed = spark.createDataFrame([("S1", "12"), ("S2", "soon"), ("S3", None)], "session_id string, duration_sec string")
    assert [(r.session_id, r.misfits) for r in conform.misfit_rows(feed, "web_sessions").collect()] == [("S2", ["duration_sec"])]


def test_the_load_reads_small_pieces_and_leaves_the_session_as_it_is(spark, data_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    events = raw_tables(spark, f"{data_dir}/odd", ["shop_events"])["shop_events"]
    assert events.sparkSession.conf.get(key) == LOAD_CONF[key] != before
    assert spark.conf.get(key) == before
