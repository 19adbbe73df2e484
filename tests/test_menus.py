"""Menu paths against a plain-Python count over all pieces of a small log."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from viewpulse.operators import events as ev
from viewpulse.operators import menus
from viewpulse.operators.audience import viewing_sittings
from viewpulse.sources.tables import read_events

SCHEMA = ("user_id string, app_name string, log_id string, event string, item_id string, play_sec double, "
          "session_ts timestamp_ntz, millis double")
MENU = ["EnterVOD", "EnterFolderVOD", "SearchVOD", "StopVOD"]


def _log(seed):
    """Made-up events: menus, plays, other services, breaks, and times within one second."""
    rng, rows = random.Random(seed), []
    for user in ("a", "b", None):
        at = dt.datetime(2026, 3, 1, 10)
        for i in range(400):
            at += dt.timedelta(seconds=rng.choice([0, 5, 60, 60, 600, 2400]))
            rows.append((user, "x", None, rng.choice([*MENU, "PlayVOD", "StartChannel", "StopChannel"]), "m", 0.0, at, float(i)))
    return rows


def _pieces(rows):
    """Run-ups and dead ends, read row by row."""
    run_ups, dead_ends = [], []
    pairs = {"PlayVOD": "StopVOD", "StartChannel": "StopChannel"}
    for user in ("a", "b"):
        own = sorted((r for r in rows if r[0] == user), key=lambda r: (r[6], r[7]))
        piece = []
        for row, after in zip(own, [*own[1:], None]):
            if row[3] == "PlayVOD":
                run_ups.append(tuple(piece))
                piece = []
            elif row[3] in MENU:
                piece.append(row[3])
            if after is None or after[6] - row[6] >= dt.timedelta(minutes=30) and pairs.get(row[3]) != after[3]:
                dead_ends.append(tuple(piece))
                piece = []
    return run_ups, dead_ends


def _contained(piece):
    return {" > ".join(part) for n in range(1, len(piece) + 1) for part in itertools.combinations(piece, n)}


def test_paths_equal_a_plain_count(spark):
    rows = _log(1)
    run_ups, dead_ends = _pieces(rows)
    pieces = menus.menu_pieces(ev.paired_sessions(spark.createDataFrame(rows, SCHEMA))).cache()
    got = Counter((r.played, tuple(r.names)) for r in pieces.collect())
    assert got == Counter([(True, p) for p in run_ups] + [(False, p) for p in dead_ends if p])
    plays = Counter(path for piece in run_ups for path in _contained(piece))
    dead = Counter(path for piece in dead_ends for path in _contained(piece))
    found = menus.paths_to_play(pieces, one_in=20).collect()
    assert {r.path: (r.plays, r.dead_ends) for r in found} == {p: (n, dead[p]) for p, n in plays.items() if 20 * n >= len(run_ups)}
    assert len(found) > 10 and menus.paths_to_play(pieces.limit(0)).count() == 0


def test_only_rows_that_matter_to_the_menus_are_put_in_order(spark):
    at = dt.datetime(2026, 3, 1, 10)
    names = ["EnterVOD", "Standby", "StartChannel", None, "PlayVOD", "ShowEPG"]  # made-up events, a break after the last but one
    rows = [("a", "x", None, name, "m", 0.0, at + dt.timedelta(seconds=i + 9999 * (i > 4)), 0.0) for i, name in enumerate(names)]
    kept = menus.menu_rows(ev.paired_sessions(spark.createDataFrame([*rows, ("a", "x", None, "Standby", "m", 0.0, at + dt.timedelta(1), 0.0)], SCHEMA)))
    assert [(r.event, r.play, r.ends) for r in kept.orderBy("session_ts").collect()] == [
        ("EnterVOD", False, False), ("PlayVOD", True, True), ("ShowEPG", False, True)]


def test_every_play_has_a_run_up(spark, data_dir):
    paired = ev.paired_sessions(read_events(spark, f"{data_dir}/odd"))
    plays = paired.filter("event IN ('PlayVOD', 'StartVOD') AND user_id IS NOT NULL AND year(session_ts) = 2026").count()
    assert menus.menu_pieces(paired).filter("played").count() == plays
    assert viewing_sittings(paired).count() > 0
