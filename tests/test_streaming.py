"""Running reports: final results, and restarts that neither lose nor double-count rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.streaming import StreamingQuery

from builders import day, events, orders
from helpers import as_bag, duck_views
from shoplens import jobs
from shoplens.functions.labels import clean_labels
from shoplens.operators import funnel, overview, revenue
from shoplens.reference_sql import reference_sql
from shoplens.schemas import TABLES
from shoplens.session import STREAM_CONF, session_beside

STREAMS = [n for n in sorted(reference_sql()) if n.startswith("stream_")]
#: The reports of distinct users, with their rows for five users who each visit, fill a cart and buy on one day.
USER_STREAMS = {
    "stream_funnel_by_device": [("mobile", 5, 5, 100.0, 0.0)],
    "stream_daily_active_users": [(day("2024-01-02"), 5)],
    "stream_funnel": [("visit", 5, None, 100.0), ("add_to_cart", 5, 100.0, 100.0), ("purchase", 5, 100.0, 100.0)],
    "stream_cart_abandonment": [(5, 5, 0, 0.0)],
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_final_result_equals_duckdb(spark, data_dir, out_dir, name):
    folder = f"{data_dir}/odd"
    df = getattr(jobs, name)(spark, folder, out_dir)
    cur = duck_views(folder).execute(reference_sql()[name])
    assert df.columns == [c[0] for c in cur.description]
    assert as_bag(df.collect()) == as_bag(cur.fetchall())


def _add_file(df, folder: str, table: str) -> None:
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _batch_view(df, table):
    return clean_labels(df, TABLES[table].label_columns).distinct()


def test_event_streams_resume_after_a_stop(spark, out_dir):
    src = f"{out_dir}/src"
    first = events(spark, [
        ("E1", "u1", "visit", "2024-01-02 10:00:00", "email", "mobile\r"),
        ("E2", "u1", "add_to_cart", "2024-01-02 10:01:00"),
        ("E3", "u2", "visit", "2024-01-03 10:00:00"),
        ("E3", "u2", "visit", "2024-01-03 10:00:00"),  # exact repeat in the same file
    ])
    second = events(spark, [
        ("E1", "u1", "visit", "2024-01-02 10:00:00", "email", "mobile\r"),  # repeat arriving late
        ("E4", "u3", "visit", "2024-01-01 09:00:00"),  # late visit for an earlier day
        ("E5", "u2", "purchase", "2024-01-04 10:00:00"),
        ("E2", "u1", "add_to_cart", "2024-01-02 10:05:00"),  # same id, another time: a new row
    ])
    _add_file(first, src, "shop_events")
    runs = {
        "ingest": lambda: jobs.stream_events_ingest(spark, src, f"{out_dir}/ingest"),
        "mix": lambda: jobs.stream_event_type_mix(spark, src, f"{out_dir}/mix"),
        "funnel": lambda: jobs.stream_funnel(spark, src, f"{out_dir}/funnel"),
        "dau": lambda: jobs.stream_daily_active_users(spark, src, f"{out_dir}/dau"),
        "device": lambda: jobs.stream_funnel_by_device(spark, src, f"{out_dir}/device"),
    }
    for run in runs.values():
        run().collect()
    _add_file(second, src, "shop_events")
    got = {k: run().collect() for k, run in runs.items()}
    # a further run with nothing new changes nothing
    assert as_bag(runs["ingest"]().collect()) == as_bag(got["ingest"])
    everything = _batch_view(first.unionByName(second), "shop_events")
    assert as_bag(got["ingest"]) == as_bag(everything.collect())
    assert len(got["ingest"]) == 6
    assert as_bag(got["mix"]) == as_bag(overview.event_type_mix(everything).collect())
    assert as_bag(got["funnel"]) == as_bag(funnel.funnel(everything).collect())
    assert as_bag(got["device"]) == as_bag(funnel.funnel_by_device(everything).collect())
    assert sorted((str(d), n) for d, n in got["dau"]) == [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-03", 1)]


@pytest.mark.parametrize("name", ["stream_funnel", "stream_channel_revenue_share"])
def test_a_backlog_of_small_files_is_one_batch(spark, out_dir, name):
    for n in range(3):
        _add_file(events(spark, [(f"E{n}", "u1", "visit", "2024-01-02 10:00:00")]), f"{out_dir}/src", "shop_events")
        _add_file(orders(spark, [(f"O{n}", "u1", "2024-01-02 10:00:00", "1.00", "email", 0)]), f"{out_dir}/src", "shop_orders")
    getattr(jobs, name)(spark, f"{out_dir}/src", f"{out_dir}/run").collect()
    assert [f for f in os.listdir(f"{out_dir}/run/_checkpoint/commits") if f.isdigit()] == ["0"]


@pytest.mark.parametrize("name", USER_STREAMS)
def test_repeats_are_folded_before_they_are_looked_up_in_the_state(spark, out_dir, monkeypatch, name):
    looked_up = []
    wait = StreamingQuery.awaitTermination

    def noting(query, *args):
        wait(query, *args)
        looked_up.append(sum(s["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for s in p["stateOperators"]))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", noting)
    kinds = ["visit", "add_to_cart", "search"]
    _add_file(events(spark, [(f"E{n}", "u1", kinds[n % 3], "2024-01-02 10:00:00") for n in range(300)]), f"{out_dir}/src", "shop_events")
    getattr(jobs, name)(spark, f"{out_dir}/src", f"{out_dir}/run").collect()
    assert 0 < looked_up[0] <= 3


@pytest.mark.parametrize("name", USER_STREAMS)
def test_a_batch_run_again_after_a_stop_counts_its_users_once(spark, out_dir, name):
    def run():
        return as_bag(getattr(jobs, name)(spark, f"{out_dir}/src", f"{out_dir}/run").collect())

    for n in range(3):
        rows = [(f"E{n}-{u}", f"u{u}", kind, "2024-01-02 10:00:00") for u in range(n, n + 3) for kind in ("visit", "add_to_cart", "purchase")]
        _add_file(events(spark, rows + rows[:1]), f"{out_dir}/src", "shop_events")
        got = run()
    for mark in ("2", ".2.crc"):  # as if the job had stopped after its output, before the batch was marked as done
        os.remove(f"{out_dir}/run/_checkpoint/commits/{mark}")
    assert run() == got == as_bag(USER_STREAMS[name])


def test_streams_keep_their_state_in_rocksdb_without_changing_the_session(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    plain = spark.newSession()
    plain.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    plain.conf.set("spark.sql.shuffle.partitions", "3")
    own = session_beside(plain, STREAM_CONF)
    assert own.conf.get(key).endswith("RocksDBStateStoreProvider") and own.conf.get("spark.sql.shuffle.partitions") == "3"
    assert plain.conf.get(key).endswith("HDFSBackedStateStoreProvider")


def test_settings_of_the_state_store_reach_the_session_beside(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
    own = session_beside(spark, {key: "9"})
    assert own.conf.get(key) == "9" and spark.conf.get(key) == STREAM_CONF[key]


def test_order_streams_resume_after_a_stop(spark, out_dir):
    src = f"{out_dir}/src"
    first = orders(spark, [
        ("O1", "u1", "2024-12-30 10:00:00", "10.00", "email\r", 1),
        ("O2", "u2", "2025-01-01 10:00:00", "5.005", "email", None),
    ])
    second = orders(spark, [
        ("O1", "u1", "2024-12-30 10:00:00", "10.00", "email\r", 1),  # late repeat: counts once
        ("O1", "u1", "2024-12-30 10:00:00", "12.00", "email", 1),  # a correction: counts as well
        ("O3", "u3", "2024-01-01 10:00:00", "1.00", None, 0),
    ])
    _add_file(first, src, "shop_orders")
    runs = {
        "summary": lambda: jobs.stream_revenue_summary(spark, src, f"{out_dir}/summary"),
        "weekly": lambda: jobs.stream_weekly_revenue(spark, src, f"{out_dir}/weekly"),
        "channel": lambda: jobs.stream_channel_revenue_share(spark, src, f"{out_dir}/channel"),
    }
    for run in runs.values():
        run().collect()
    _add_file(second, src, "shop_orders")
    got = {k: run().collect() for k, run in runs.items()}
    everything = _batch_view(first.unionByName(second), "shop_orders")
    assert as_bag(got["summary"]) == as_bag(revenue.revenue_summary(everything).collect())
    assert got["summary"][0].total_orders == 4
    assert as_bag(got["weekly"]) == as_bag(revenue.weekly_revenue(everything).collect())
    from shoplens.operators import channels

    assert as_bag(got["channel"]) == as_bag(channels.channel_revenue_share(everything).collect())
