"""Property test: pairing with every box split into buckets equals a plain-Python reading of the
ordering and pair rules, on random event sequences with NULL, NaN and infinite values and ties."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewpulse.operators import events as ev

SCHEMA = ("user_id string, app_name string, log_id string, event string, item_id string, "
          "play_sec double, session_ts timestamp_ntz, millis double")
EVENTS = ["StartVOD", "PlayVOD", "StopVOD", "PauseVOD", "StartChannel", "StopChannel", "StartTimeshift",
          "StopTimeshift", "Standby", None]
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)

# Made-up event rows for the test: a few boxes, times within a few minutes so buckets interleave.
row = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["VOD", None]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(EVENTS),
    st.sampled_from(["m", None]),
    st.sampled_from([0.0, 5.0, -1.0]),
    st.one_of(st.none(), st.integers(0, 400).map(lambda s: T0 + dt.timedelta(seconds=s))),
    st.sampled_from([None, 0.0, 1.5, 999.0, float("nan"), float("inf"), -float("inf")]),
)

# Made-up rows as unreadable log lines give them: nothing but, at most, the seconds played or the application.
blank_row = st.tuples(st.sampled_from(["A", None]), st.sampled_from(["VOD", None]), st.none(), st.none(), st.none(),
                      st.sampled_from([0.0, 5.0, -1.0]), st.none(), st.none())


def _key(r):
    def part(v):
        if v is None:
            return (0,)
        if isinstance(v, float) and math.isnan(v):
            return (1, 1, 0.0)
        return (1, 0, v)

    return tuple(part(r[i]) for i in (6, 7, 2, 3, 4, 5, 1))


def _expected(rows):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    pairs = {"PlayVOD": "StopVOD", "StartVOD": "StopVOD", "StartChannel": "StopChannel", "StartTimeshift": "StopTimeshift"}
    for user_rows in by_user.values():
        ordered = sorted(user_rows, key=_key)
        for i, r in enumerate(ordered):
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            next_event, next_ts = (nxt[3], nxt[6]) if nxt else (None, None)
            dur = None
            if r[3] in pairs and next_event == pairs[r[3]] and r[6] is not None and next_ts is not None:
                dur = float((next_ts - r[6]).total_seconds())
            out.append((r[0], r[3], r[6], next_event, next_ts, dur if dur is not None else r[5]))
    return out


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(row, blank_row), min_size=1, max_size=40))
def test_split_pairing_matches_plain_rules(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = ev.paired_sessions(df, 1).select(
        "user_id", "event", "session_ts", "next_event", "next_ts", "session_sec").collect()
    assert _norm([tuple(r) for r in got]) == _norm(_expected(rows))


def test_calendar_parts_are_not_moved_between_tasks(spark):
    paired = ev.paired_sessions(spark.createDataFrame([], SCHEMA).repartition(2))
    plan = paired._jdf.queryExecution().analyzed().toString()
    assert "weekday" in plan and "weekday" not in plan[plan.index("Window"):]
