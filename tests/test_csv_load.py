"""Loading CSV deliveries: header names, damaged lines, rejected files, and a full round trip."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
from decimal import Decimal

from pyspark.sql import types as T

from helpers import as_bag
from shoplens import jobs, store
from shoplens.plans.load import written_counts
from shoplens.schemas import TABLE_ORDER, TABLES
from shoplens.sources import csv_lines
from shoplens.sources.tables import read_shop_tables

LINES = "source_file string, table_name string, line_no long, line_text string"

# Files made up for the test, with the usual damage.
FILES = {
    ("a.csv", "shop_orders"): [
        "﻿order_id,user_id,order_ts,total_amount,channel,device_type,coupon_used,coupon_code\r",
        'O1,U1,2024-03-01 10:00:00,12.5,"organic, promo",mobile,1,"SAVE10"\r',
        "O2,U2,2024-02-30 10:00:00,1.00,organic,mobile,0,\r",
        "\r",
        "O3,,2024-03-01 23:59:60,1.00,organic,mobile,0,\r",
        "order_id,user_id,order_ts,total_amount,channel,device_type,coupon_used,coupon_code\r",
        "O4,,,1,organic, mobile ,,\r",
        "O5,U5,2024-03-01 10:00:00,1.,organic,mobile,0,\r",
        "O6,U5,2024-03-01 10:00:00,123456789.00,organic,mobile,0,\r",
        "O7,U5,2024-03-01 10:00:00,-1.00,organic,mobile,0,\r",
        "O8,U5,2024-03-01 10:00:00,1.00,organic,mobile\r",
        "O9,U5,2024-03-01 10:00:00,1.00,organic,mobile,2,\r",
        'O10,U5,2024-03-01 10:00:00,"1,50",organic,mobile,0,\r',
        "O11,U5,2024-03-01 10:00:00,1.00,organic,mobile,0,,\r",
        '"O12",U5,2024-03-01 10:00:00,1.00,"say ""hi""",mobile,0,""\r',
    ],
    ("b.csv", "web_sessions"): [
        "duration_sec,channel,device_type,session_id,user_id,session_date",
        '-5,"email","mobile","S1","U1",2024-01-31',
        "99999999999,email,mobile,S2,U1,2024-01-31",
        ",email\r,mobile,S3,U1,2024-1-31",
        ",email\r,mobile,S4,U1,2024-01-31",
    ],
    ("other columns.csv", "ad_spend"): ["spend_id,spend_date,channel,amount", "1,2024-01-01,email,1.00", ""],
    ("twice.csv", "ad_spend"): ["spend_id,spend_date,channel,spend_usd,spend_usd", "1,2024-01-01,email,1.00,1.00"],
    ("empty first line.csv", "ad_spend"): ["", "spend_id,spend_date,channel,spend_usd", "1,2024-01-01,email,1.00"],
    ("unknown table.csv", "returns"): ["spend_id", "1"],
}


def line_rows():
    return [(f, t, n, text) for (f, t), lines in FILES.items() for n, text in enumerate(lines, 1)] + [("no first line.csv", "ad_spend", 2, "1,2024-01-01,email,1.00")]


def fields_of(text):
    out, quoted = [""], False
    for ch in text:
        quoted ^= ch == '"'
        if ch == "," and not quoted:
            out.append("")
        else:
            out[-1] += ch
    return [f[1:-1] if re.fullmatch(r'(?s)".*"', f) else f for f in out]


def value_of(text, dtype):
    """The typed value; ValueError if the text does not fit."""
    if text == "":
        return None
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        form = "%Y-%m-%d" if isinstance(dtype, T.DateType) else "%Y-%m-%d %H:%M:%S"
        value = dt.datetime.strptime(text, form)
        if value.strftime(form) != text:
            raise ValueError(text)
        return value.date() if isinstance(dtype, T.DateType) else value
    if isinstance(dtype, T.StringType):
        return text
    pattern, most = {T.DecimalType: (r"[0-9]+(\.[0-9]{1,2})?", 10**8), T.ByteType: "[01] 2".split(), T.IntegerType: (r"-?[0-9]+", 2**31), T.LongType: (r"-?[0-9]+", 2**63)}[type(dtype)]
    if not re.fullmatch(pattern, text) or abs(Decimal(text)) >= int(most):
        raise ValueError(text)
    return Decimal(text) if isinstance(dtype, T.DecimalType) else int(text)


def by_hand():
    loaded, aside = [], []
    for (file, table), lines in {**FILES, ("no first line.csv", "ad_spend"): [None, "1,2024-01-01,email,1.00"]}.items():
        texts = [t and t.removesuffix("\r") for t in lines]
        header = texts[0] and texts[0].removeprefix("﻿")
        names = fields_of(header or "")
        good_file = table in TABLES and sorted(names) == sorted(TABLES[table].column_names)
        for n, text in enumerate(texts, 1):
            if not text or good_file and text in (header, "﻿" + header):
                continue
            fields = fields_of(text)
            try:
                if not good_file or len(fields) != len(names):
                    raise ValueError(text)
                values = {c: value_of(f, TABLES[table].column(c).dtype) for c, f in zip(names, fields)}
                loaded.append((file, n, table, values))
            except ValueError:
                aside.append((file, n, lines[n - 1]))
    return loaded, aside


def test_lines_load_or_are_set_aside_as_by_hand(spark, out_dir):
    lines = spark.createDataFrame(line_rows(), LINES).repartition(4)
    out_dir += "/tables"
    rows, rejected = csv_lines.write_csv_tables(lines, out_dir)
    loaded, aside = by_hand()
    assert len(loaded) == 5
    got = {(r.source_file, r.line_no): r.asDict() for r in rows.collect()}
    assert got == {(f, n): {**dict.fromkeys(rows.columns), "source_file": f, "line_no": n, "table_name": t, **v} for f, n, t, v in loaded}
    assert as_bag(store.read_entry(spark, rejected).collect()) == as_bag(aside)
    tables = read_shop_tables(spark, out_dir)
    assert {t: df.schema for t, df in tables.items()} == {t: TABLES[t].schema for t in TABLE_ORDER}
    assert {t: df.count() for t, df in tables.items() if df.count()} == {"shop_orders": 3, "web_sessions": 2}


def as_csv(rows, names, rng, quoting, line_end):
    """CSV text of ``rows`` with the columns in a random order."""
    order = rng.sample(names, len(names))
    out = io.StringIO()
    writer = csv.writer(out, quoting=quoting, lineterminator=line_end)
    writer.writerow(order)
    writer.writerows([r[c] for c in order] for r in rows)
    return out.getvalue()


def test_tables_delivered_as_csv_load_like_the_tables_themselves(spark, data_dir, out_dir):
    folder, rng = f"{data_dir}/sf0.001", random.Random(1)
    raw = read_shop_tables(spark, folder)
    for table, df in raw.items():
        rows = [r.asDict() for r in df.collect()]
        for part in range(2):
            text = as_csv(rows[part::2], df.columns, rng, csv.QUOTE_MINIMAL if part else csv.QUOTE_NONNUMERIC, "\r\n" if part else "\n")
            with open(f"{out_dir}/{table}-{part}.csv", "w", newline="", encoding="utf-8-sig" if part else "utf-8") as file:
                file.write(text)
    lines = csv_lines.csv_file_lines(spark, {t: f"{out_dir}/{t}-*.csv" for t in raw})
    lines.write.parquet(f"{out_dir}/shop_csv_lines.parquet")
    assert jobs.load_csv(spark, out_dir, f"{out_dir}/out").count() == sum(df.count() for df in raw.values())
    assert store.read_tables(spark, f"{out_dir}/out")["rejected_lines"].isEmpty()
    assert as_bag(written_counts(spark, f"{out_dir}/out").collect()) == as_bag(jobs.shop_tables_load(spark, folder).collect())


def test_lines_of_a_file_in_many_blocks_are_numbered_in_order(spark, out_dir):
    with open(f"{out_dir}/spend.csv", "w") as file:
        file.writelines(f"line {i}\n" for i in range(1, 5001))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = csv_lines.csv_file_lines(spark, {"ad_spend": f"{out_dir}/spend.csv"}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.line_no for r in rows) == list(range(1, 5001))
    assert all(r.line_text == f"line {r.line_no}" for r in rows)
