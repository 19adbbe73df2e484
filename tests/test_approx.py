"""Approximate reports stay within their stated accuracy of the exact results, for any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import approx
from viewpulse.operators import events as ev
from viewpulse.operators import reports as rp
from viewpulse.queries import analytics
from viewpulse.sources.tables import read_events

DATASETS = ["sf0.01", "odd"]


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("partitions", [1, 7])
def test_approx_usage_by_hour(spark, data_dir, dataset, partitions):
    events = read_events(spark, f"{data_dir}/{dataset}").repartition(partitions)
    base = ev.calendar_parts(events)
    exact = {r.hour: tuple(r) for r in rp.usage_by_key(base, "hour").collect()}
    est = {r.hour: tuple(r) for r in approx.approx_usage_by_key(base, "hour").collect()}
    assert est.keys() == exact.keys()
    for hour, row in exact.items():
        assert est[hour][:5] == row[:5]
        assert _within(est[hour][5], row[5])


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_users_by_month(spark, data_dir, dataset):
    events = read_events(spark, f"{data_dir}/{dataset}")
    exact = {(r.year, r.month): r.user_count for r in rp.users_by_month(events).collect()}
    est = {(r.year, r.month): r.user_count for r in approx.approx_users_by_month(events).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert (est[key] == 0) if n == 0 else _within(est[key], n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_top_items_by_users(spark, data_dir, dataset):
    events = read_events(spark, f"{data_dir}/{dataset}")
    item = F.col("item_id")
    exact = {r.item_id: r.n for r in events.filter(item.isNotNull() & (item != ""))
             .groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    top = [tuple(r) for r in rp.top_items_by_users(events).collect()]
    floor = top[-1][1]
    got = [tuple(r) for r in approx.approx_top_items_by_users(events).collect()]
    assert len(got) == min(10, len(exact)) == len({i for i, _ in got})
    for item_id, estimate in got:
        assert _within(estimate, exact[item_id])
        assert exact[item_id] >= 0.9 * floor


@pytest.mark.parametrize("dataset", DATASETS)
def test_session_length_quantiles_rank_bounds(spark, data_dir, dataset):
    paired = ev.paired_sessions(read_events(spark, f"{data_dir}/{dataset}"))
    got = {r.service: r for r in approx.session_length_quantiles(paired).collect()}
    for col, service in (("vod_session_sec", "VOD"), ("iptv_session_sec", "IPTV"), ("ts_session_sec", "Timeshift")):
        values = [r[0] for r in paired.filter(F.col(col).isNotNull()).select(col).collect()]
        if not values:
            assert service not in got
            continue
        row = got[service]
        assert row.pairs == len(values)
        n = len(values)
        for name, q in approx.QUANTILES:
            v = row[name]
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01


def test_registered_approx_reports_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for report in ("approx_usage_by_hour", "approx_users_by_month", "approx_top_items_by_users", "session_length_quantiles"):
        assert getattr(analytics, report)(spark, root).count() > 0


def test_session_gaps_against_brute_force(spark, data_dir):
    import math

    from viewpulse.operators import users as us

    linked = ev.next_event(read_events(spark, f"{data_dir}/sf0.001"))
    got = {r.user_id: r for r in us.session_gaps(linked).collect()}
    gaps = {}
    for r in linked.filter("session_ts IS NOT NULL AND next_ts IS NOT NULL").collect():
        gaps.setdefault(r.user_id, []).append(float(math.floor((r.next_ts - r.session_ts).total_seconds())))
    assert got.keys() == gaps.keys()
    for user, values in gaps.items():
        row = got[user]
        assert row.gaps == len(values) and row.max_gap_sec == max(values)
        n = len(values)
        for v, q in ((row.median_gap_sec, 0.5), (row.p90_gap_sec, 0.9)):
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01
