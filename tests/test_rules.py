"""Business rules and a small worked example whose results follow from the rules by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.rules import DEFAULT_RULES, DEFAULT_TENURE
from viewpulse.operators import events as ev
from viewpulse.operators import reports as rp
from viewpulse.operators import users as us

FEATURE_SCHEMA = ("vod_ratio double, iptv_ratio double, play_vod_cnt long, iptv_sessions long, "
                  "zapping_ratio double, explore_events long, total_events long")

SEGMENT_CASES = [
    ((0.6, 0.0, 10, 0, 0.0, 0, 100), "heavy_vod"),
    ((0.59, 0.0, 10, 0, 0.0, 0, 100), "mixed"),
    ((0.6, 0.0, 9, 0, 0.0, 0, 100), "mixed"),
    ((0.0, 0.6, 0, 10, 0.0, 0, 100), "heavy_iptv"),
    ((0.0, 0.5, 0, 10, 0.7, 0, 100), "zapper"),
    ((0.0, 0.5, 0, 10, 0.69, 0, 100), "mixed"),
    ((0.0, 0.0, 5, 0, 0.0, 5, 100), "explorer"),
    ((0.0, 0.0, 6, 0, 0.0, 5, 100), "mixed"),
    ((0.0, 0.0, 0, 0, 0.0, 0, 4), "inactive"),
    ((0.0, 0.0, 0, 0, 0.0, 0, 5), "mixed"),
    ((0.7, 0.0, 10, 0, 0.0, 9, 1), "heavy_vod"),
]


def test_segment_rule_boundaries(spark):
    df = spark.createDataFrame([c for c, _ in SEGMENT_CASES], FEATURE_SCHEMA)
    assert [r[0] for r in df.select(DEFAULT_RULES.segment()).collect()] == [s for _, s in SEGMENT_CASES]


def test_tenure_buckets(spark):
    df = spark.createDataFrame([(-1,), (29,), (30,), (179,), (180,), (None,)], "days int")
    got = [r[0] for r in df.select(DEFAULT_TENURE.bucket(F.col("days"))).collect()]
    assert got == ["new_user", "new_user", "mid_user", "mid_user", "loyal_user", "loyal_user"]


@pytest.mark.parametrize("num,den,digits,want", [(1, 8, 2, 0.13), (3, 20000, 4, 0.0002), (1, 3, 4, 0.3333),
                                                 (2, 3, 4, 0.6667), (5, 0, 4, None), (0, 7, 4, 0.0), (7, 7, 4, 1.0)])
def test_rounded_ratio_is_half_up(spark, num, den, digits, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(rp.rounded_ratio(F.col("n"), F.col("d"), digits)).first()[0] == want


def _example(spark):
    # Made-up viewing events for the test: boxes A and B watch, E sends one unknown event.
    t = dt.datetime
    rows = [
        ("01", "A", "EnterVOD", None, 0.0, t(2024, 1, 1, 10, 0, 0)),
        ("02", "A", "PlayVOD", "m1", 0.0, t(2024, 1, 1, 10, 0, 10)),
        ("03", "A", "StopVOD", "m1", 118.5, t(2024, 1, 1, 10, 2, 10)),
        ("04", "A", "StartChannel", "c1", 0.0, t(2024, 1, 1, 11, 0, 0)),
        ("05", "A", "StopChannel", "c1", 59.0, t(2024, 1, 1, 11, 0, 59)),
        ("06", "B", "StartChannel", "c1", 0.0, t(2024, 1, 1, 11, 0, 0)),
        ("07", "B", "StopChannel", "c1", 0.0, t(2024, 1, 1, 11, 1, 0)),
        ("08", "B", "StartVOD", "m1", 0.0, t(2024, 1, 2, 9, 0, 0)),
        ("09", "B", "PauseVOD", "m1", 0.0, t(2024, 1, 2, 9, 0, 30)),
        ("10", "B", "StopVOD", "m1", 40.0, t(2024, 1, 2, 9, 1, 0)),
        ("11", "E", "Mystery", None, 0.0, None),
    ]
    events = spark.createDataFrame(
        [(u, "app", lid, e, i, p, ts, 0.0) for lid, u, e, i, p, ts in rows],
        "user_id string, app_name string, log_id string, event string, item_id string, play_sec double, session_ts timestamp_ntz, millis double",
    )
    subs = spark.createDataFrame([("A", "BOX1", 29), ("B", "BOX1", 30), ("C", "BOX2", 180), ("D", "BOX2", None)],
                                 "user_id string, device_type string, days int")
    return events, subs


def _by_user(df, cols):
    return {r.user_id: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("minutes", [1, ev.BUCKET_MINUTES])
def test_worked_example(spark, minutes):
    events, subs = _example(spark)
    paired = ev.paired_sessions(events, minutes)
    assert _by_user(us.user_service_counts(events), ["vod", "iptv", "timeshift", "system", "other", "total_events"]) == {
        "A": (3, 2, 0, 0, 0, 5), "B": (3, 2, 0, 0, 0, 5), "E": (0, 0, 0, 0, 1, 1)}
    assert _by_user(us.vod_funnel(events), ["enter_vod", "start_vod", "play_vod", "stop_vod"]) == {
        "A": (1, 0, 1, 1), "B": (0, 1, 0, 1)}
    assert _by_user(us.user_sessions(paired), ["total_watch_sec", "avg_session_sec", "num_sessions", "zapping_sessions"]) == {
        "A": (356.5, 71.3, 5, 1), "B": (100.0, 20.0, 5, 0), "E": (0.0, 0.0, 1, 0)}
    assert _by_user(us.active_days(events), ["active_days"]) == {"A": (1,), "B": (2,), "E": (0,)}
    seg = {r.segment: r.user_count for r in us.segment_summary(us.user_features(paired, subs), us.subscribers_without_events(subs, events)).collect()}
    assert seg == {"mixed": 2, "inactive_no_log": 2, "inactive": 1}
    conv = tuple(rp.vod_conversion(us.vod_funnel(events)).first())
    assert conv == (1, 1, 1, 2, 1.0, 1.0, 2.0)
    assert tuple(rp.iptv_conversion(us.iptv_funnel(events)).first()) == (0, 2, 2, None, 1.0)
    top = [tuple(r) for r in rp.top_items_by_playtime(events).collect()]
    assert top == [("m1", 158.5), ("c1", 59.0)]
    assert [tuple(r) for r in rp.top_items_by_playtime_with_null(events).collect()] == [("m1", 158.5), ("c1", 59.0), (None, 0.0)]
    assert [tuple(r) for r in rp.top_items_by_users(events).collect()] == [("c1", 2), ("m1", 2)]
    assert sorted(tuple(r) for r in us.tenure_segment_count(subs).collect()) == [("loyal_user", 2), ("mid_user", 1), ("new_user", 1)]


def test_service_totals_on_empty_input_are_null(spark):
    events, _ = _example(spark)
    assert tuple(rp.service_totals(ev.service_classify(events.limit(0))).first()) == (None,) * 5


def test_funnel_rejects_unknown_service(spark):
    events, _ = _example(spark)
    with pytest.raises(ValueError):
        us.funnel(events, "Timeshift")


def test_conversion_of_empty_funnels_counts_zero_users(spark):
    events, _ = _example(spark)
    empty = events.limit(0)
    assert tuple(rp.vod_conversion(us.vod_funnel(empty)).first()) == (0, 0, 0, 0, None, None, None)
    assert tuple(rp.iptv_conversion(us.iptv_funnel(empty)).first()) == (0, 0, 0, None, None)
