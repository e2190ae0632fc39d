"""Only rows that can match a list of keys are shuffled; the others are written as they are read."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import day, table
from shoplens.functions.membership import mark_possible_matches
from shoplens.plans.delivery import merge_delivery
from shoplens.plans.load import read_loaded_tables, write_loaded_tables
from shoplens.sources.csv_lines import COLUMNS

USERS = [f"u{n:03}" for n in reversed(range(200))]


def _shoppers(spark):
    return table(spark, "shoppers", [(u, day("2024-01-01"), "email", "mobile", None) for u in USERS])


def _stretches(spark, out_dir) -> list[str]:
    """The users of the written table, file by file, in the order in which the files begin."""
    files: dict[str, list[str]] = {}
    for r in read_loaded_tables(spark, out_dir, ("shoppers",))["shoppers"].select("user_id", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append(r.user_id)
    return [u for users in sorted(files.values(), reverse=True) for u in users]


def test_no_match_is_lost(spark):
    rows = spark.createDataFrame([(u,) for u in [*USERS, None]], "user_id string")
    keys = spark.createDataFrame([("u007",), ("u007",), ("u150",), (None,)], "k string")
    marked = mark_possible_matches(rows, "user_id", keys, "hit").collect()
    assert len(marked) == len(USERS) + 1
    assert {r.user_id for r in marked if r.hit} == {"u007", "u150", None}


def test_the_load_keeps_rows_without_repeats_in_place(spark, out_dir):
    write_loaded_tables(spark, {"shoppers": _shoppers(spark)}, out_dir, ("shoppers",))
    assert _stretches(spark, out_dir) == USERS


def test_a_merge_keeps_rows_that_were_not_delivered_in_place(spark, out_dir):
    write_loaded_tables(spark, {"shoppers": _shoppers(spark)}, out_dir, ("shoppers",))
    schema = "source_file string, line_no long, table_name string, " + ", ".join(f"{c} {t.simpleString()}" for c, t in COLUMNS.items())
    new = {"user_id": "u007", "signup_date": day("2024-02-02"), "channel": "email", "device_type": "mobile"}
    delivered = spark.createDataFrame([("a.csv", 2, "shoppers", *(new.get(c) for c in COLUMNS))], schema)
    merge_delivery(spark, out_dir, delivered, ("shoppers",))
    merged = read_loaded_tables(spark, out_dir, ("shoppers",))["shoppers"].collect()
    assert [u for u in _stretches(spark, out_dir) if u != "u007"] == [u for u in USERS if u != "u007"]
    assert len(merged) == len(USERS)
    assert [r.signup_date for r in merged if r.user_id == "u007"] == [day("2024-02-02")]
