"""Parsing re-delivered order CSV files from their raw lines.

Input rows are physical lines: (source_file, line_no, line_text).  Every line
is parsed on its own with JVM-side string functions, so files of any size
split across tasks like any other table.

Per line: one trailing ``\\r`` and a leading byte-order mark are dropped;
blank lines and header lines are skipped; the rest is split on commas outside
double quotes and enclosing quotes are stripped.  A line parses when it has
exactly eight fields, the six required fields are non-empty, ``order_ts`` is a
real ``yyyy-MM-dd HH:mm:ss`` time, ``total_amount`` is digits with at most two
decimals fitting decimal(10,2), and ``coupon_used`` is empty, 0 or 1.  Other
lines are quarantined with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import MONEY
from shoplens.sources.csv_lines import split_fields, without_line_end, without_mark

# The header of an order extract, in file order.
HEADER_FIELDS = ("order_id", "user_id", "order_ts", "total_amount", "channel", "device_type", "coupon_used", "coupon_code")
HEADER = ",".join(HEADER_FIELDS)
REQUIRED = ("order_id", "user_id", "order_ts", "total_amount", "channel", "device_type")

# ``$`` would also match before a final line break, so patterns end in ``\z``.
_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_AMOUNT = r"^[0-9]+(\.[0-9]{0,2})?\z"


def _timestamp(field: F.Column) -> F.Column:
    parts = [F.regexp_extract(field, _TS, i).cast("int") for i in range(1, 7)]
    # make_timestamp would carry a second of 60 into the next minute.
    valid = field.rlike(_TS) & (parts[5] < 60)
    return F.when(valid, F.try_make_timestamp_ntz(*parts))


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their fields and typed values."""
    text = without_mark(without_line_end("line_text"))
    body = lines.select("source_file", "line_no", "line_text", text.alias("_text")).filter(
        (F.col("_text") != "") & (F.col("_text") != HEADER)
    )
    return body.withColumn("_fields", split_fields(F.col("_text")))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its typed fields and a ``_parsed`` flag."""
    df = split_lines(lines)
    f = {name: F.get(F.col("_fields"), i) for i, name in enumerate(HEADER_FIELDS)}
    ts = _timestamp(f["order_ts"])
    amount = F.when(f["total_amount"].rlike(_AMOUNT), f["total_amount"].try_cast(MONEY))
    coupon_ok = f["coupon_used"].isin("", "0", "1")
    ok = F.size("_fields") == len(HEADER_FIELDS)
    for c in REQUIRED:
        ok = ok & (f[c] != "")
    ok = ok & ts.isNotNull() & amount.isNotNull() & coupon_ok
    return df.select(
        "source_file",
        "line_no",
        "line_text",
        F.coalesce(ok, F.lit(False)).alias("_parsed"),
        f["order_id"].alias("order_id"),
        f["user_id"].alias("user_id"),
        ts.alias("order_ts"),
        amount.alias("total_amount"),
        f["channel"].alias("channel"),
        f["device_type"].alias("device_type"),
        F.when(f["coupon_used"] != "", f["coupon_used"].try_cast("tinyint")).alias("coupon_used"),
        F.when(f["coupon_code"] != "", f["coupon_code"]).alias("coupon_code"),
    )


PARSED_COLUMNS = ("source_file", "line_no") + HEADER_FIELDS


def order_extract_load(lines: DataFrame) -> DataFrame:
    """Typed orders from the lines that parse, keyed by (source_file, line_no)."""
    return parse_order_lines(lines).filter("_parsed").select(*PARSED_COLUMNS)


def order_extract_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, header nor parseable, with file, number and text."""
    return parse_order_lines(lines).filter(~F.col("_parsed")).select("source_file", "line_no", "line_text")
