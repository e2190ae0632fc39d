"""Tables that change in one step, and the load that is kept while its inputs stay the same."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from helpers import as_bag
from shoplens import jobs, store
from shoplens.plans.load import ShopLoad, kept_load, read_loaded_tables, write_loaded_tables
from shoplens.schemas import TABLE_ORDER
from shoplens.sources.tables import read_shop_tables


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: int) -> None:
    """Let the job stop at its ``step``-th write; the last step is the one that publishes."""
    left = [step]

    def counted(original):
        def call(*args, **options):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return original(*args, **options)

        return call

    monkeypatch.setattr(DataFrameWriter, "parquet", counted(DataFrameWriter.parquet))
    monkeypatch.setattr(store.paths, "replace_text", counted(store.paths.replace_text))


def test_readers_find_whole_tables_wherever_a_job_stops(spark, out_dir, monkeypatch):
    old, new = ({name: spark.range(n * size).toDF("n") for size, name in enumerate(["a", "b", "c"], 1)} for n in (1, 10))
    store.write_tables(spark, out_dir, old)
    sizes = lambda: {name: df.count() for name, df in store.read_tables(spark, out_dir).items()}
    for step in range(4):
        with monkeypatch.context() as patch:
            stop_at(patch, step)
            with pytest.raises(Stopped):
                store.write_tables(spark, out_dir, new, jobs=1)
        assert sizes() == {"a": 1, "b": 2, "c": 3}
    reading = store.read_tables(spark, out_dir)["c"]
    store.write_tables(spark, out_dir, new)
    assert sizes() == {"a": 10, "b": 20, "c": 30}
    assert reading.count() == 3  # a reader that started earlier keeps its version


def test_a_load_that_stops_leaves_the_loaded_tables(spark, data_dir, out_dir, monkeypatch):
    raw = read_shop_tables(spark, f"{data_dir}/sf0.001", tables=["shoppers", "shop_orders"])
    write_loaded_tables(spark, raw, out_dir, ["shoppers", "shop_orders"])
    count = lambda: [df.count() for df in read_loaded_tables(spark, out_dir, ["shoppers", "shop_orders"]).values()]
    before = count()
    for step in range(6):
        with monkeypatch.context() as patch:
            stop_at(patch, step)
            with pytest.raises(Stopped):
                write_loaded_tables(spark, {t: df.limit(5) for t, df in raw.items()}, out_dir, ["shoppers", "shop_orders"])
        assert count() == before


def test_kept_load_equals_the_planned_one(spark, data_dir):
    folder = f"{data_dir}/odd"
    kept, plan = read_loaded_tables(spark, kept_load(spark, folder)), ShopLoad(read_shop_tables(spark, folder))
    for table in TABLE_ORDER:
        assert kept[table].schema == plan.raw[table].schema
        assert as_bag(kept[table].collect()) == as_bag(plan.loaded(table).collect())


def test_only_changed_inputs_are_loaded_again(spark, data_dir, out_dir):
    source = read_shop_tables(spark, f"{data_dir}/sf0.001", tables=["shoppers", "shop_orders", "shop_events"])
    for table, df in source.items():
        df.write.parquet(f"{out_dir}/{table}.parquet")
    orders = lambda: jobs.revenue_summary(spark, out_dir).first().total_orders
    places = lambda: {t: e["path"] for t, e in store.catalogue(spark, kept_load(spark, out_dir, [])).items()}
    first = orders()
    jobs.event_type_mix(spark, out_dir).collect()
    before = places()
    assert orders() == first and places() == before
    source["shop_orders"].limit(1).selectExpr("'new' as order_id", *source["shop_orders"].columns[1:]).write.mode("append").parquet(f"{out_dir}/shop_orders.parquet")
    assert orders() == first + 1
    assert {t for t, path in places().items() if path != before[t]} == {"shop_orders"}
    # new parents may make loaded rows of what were orphans
    source["shoppers"].limit(1).selectExpr("'new' as user_id", *source["shoppers"].columns[1:]).write.mode("append").parquet(f"{out_dir}/shoppers.parquet")
    orders()
    jobs.event_type_mix(spark, out_dir).collect()
    assert not set(places().values()) & set(before.values())


def test_reports_read_only_their_columns_from_the_kept_load(spark, data_dir):
    plan = jobs.funnel(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and re.search(r"ReadSchema: struct<user_id:string,event_type:string>", scans[0])
    assert "isnotnull(_outcome" in scans[0] and "loaded" in scans[0]
