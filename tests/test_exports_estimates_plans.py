"""CSV exports, the one-call refresh, the estimated reports and plan shapes."""

from __future__ import annotations

import csv
import os

import pytest

from shoplens import jobs, store
from shoplens.operators import approx, engagement, funnel, products
from shoplens.plans import export, refresh
from shoplens.plans.load import kept_load, read_loaded_tables, write_loaded_tables
from shoplens.sources.tables import read_shop_tables


def _text(v):
    if v is None:
        return ""
    return str(v)


def test_exports_round_trip_and_rerun_replaces_files(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.001"
    counts = dict(jobs.export_results(spark, folder, out_dir).collect())
    assert set(counts) == set(export.EXPORTS.values())
    datasets = refresh.report_datasets(read_loaded_tables(spark, kept_load(spark, folder)))
    for report, name in export.EXPORTS.items():
        with open(f"{out_dir}/result_{name}.csv", newline="") as fh:
            rows = list(csv.reader(fh))
        df = datasets[report]
        assert rows[0] == df.columns
        assert len(rows) - 1 == counts[name]
        want = [[_text(v) for v in r] for r in df.collect()]
        # numbers compare as numbers, everything else as text, in the result's order
        assert [[_num(x) for x in r] for r in rows[1:]] == [[_num(x) for x in r] for r in want]
    before = sorted(os.listdir(out_dir))
    jobs.export_results(spark, folder, out_dir).collect()
    assert sorted(os.listdir(out_dir)) == before


def _num(x: str):
    try:
        return round(float(x), 6)
    except ValueError:
        return x


def test_refresh_reports_every_dataset(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.001"
    got = dict(jobs.dashboard_refresh(spark, folder, out_dir).collect())
    assert len(got) == 26
    assert {name: df.count() for name, df in store.read_tables(spark, f"{out_dir}/datasets").items()} == got
    assert got["funnel"] == jobs.funnel(spark, folder).count()
    assert len([f for f in os.listdir(f"{out_dir}/exports") if f.endswith(".csv")]) == 15


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("loaded"))
    write_loaded_tables(spark, read_shop_tables(spark, f"{data_dir}/sf0.01"), out)
    return read_loaded_tables(spark, out)


def _close(est, exact, tol):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= tol * abs(exact)


def test_estimated_funnel_and_engagement_within_bounds(loaded):
    ev = loaded["shop_events"]
    exact = {r.stage: r for r in funnel.funnel(ev).collect()}
    est = {r.stage: r for r in approx.approx_funnel(ev).collect()}
    assert set(est) == set(exact)
    for s in exact:
        assert _close(est[s].users_estimate, exact[s].users, 0.05)
        assert _close(est[s].overall_cvr_pct_estimate, exact[s].overall_cvr_pct, 0.10)
    days = engagement.daily_active_users(ev).collect()
    daily = approx.daily_visitors(ev)
    by_month: dict[str, list[int]] = {}
    for d in days:
        by_month.setdefault(d.month, []).append(d.dau)
    mau = {r.month: r.mau_estimate for r in approx.approx_monthly_active_users(daily).collect()}
    ratios = {r.month: r for r in approx.approx_dau_mau(daily).collect()}
    for m, dau in by_month.items():
        r = ratios[m]
        assert _close(r.avg_dau, sum(dau) / len(dau), 0.05)
        assert _close(r.peak_dau, max(dau), 0.05)
        assert _close(mau[m], r.mau, 0.05)


def test_estimated_channels_and_cohorts_within_bounds(loaded):
    from shoplens.operators import channels, cohorts

    ev, od, sp = loaded["shop_events"], loaded["shop_orders"], loaded["ad_spend"]
    exact = {r.channel: r for r in channels.channel_performance(ev, od, sp).collect()}
    est = {r.channel: r for r in approx.approx_channel_visitors(ev).collect()}
    assert set(est) == set(exact)
    for c, r in exact.items():
        assert _close(est[c].visitors_estimate, r.visitors, 0.05)
        assert _close(est[c].purchasers_estimate, r.purchasers, 0.05)
    long = {(r.cohort_month, r.week_number): r for r in cohorts.cohort_retention_long(ev).collect()}
    est_long = approx.approx_cohort_retention_long(ev).collect()
    assert [(r.cohort_month, r.week_number) for r in est_long] == list(long)
    for r in est_long:
        x = long[(r.cohort_month, r.week_number)]
        assert _close(r.active_users_estimate, x.active_users, 0.05)
        assert _close(r.cohort_size_estimate, x.cohort_size, 0.05)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_prune_their_scans(spark, loaded):
    ev, lines = loaded["shop_events"], loaded["order_lines"]
    for df in refresh.report_datasets(loaded).values():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(funnel.funnel(ev))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "In(event_type" in pushed
    assert "ReadSchema: struct<user_id:string,event_type:string>" in plan
    assert "TakeOrderedAndProject" in _plan(products.top_products(lines))
