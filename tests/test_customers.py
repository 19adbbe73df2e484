"""Related titles, churn scores, pseudonymous exports and viewers per span against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import churn, pseudonyms, titles
from viewpulse.plans import viewers
from viewpulse.queries import jobs
from viewpulse.sources.tables import read_events, read_subscribers

SCHEMA = "user_id string, event string, item_id string, session_ts timestamp_ntz"


@pytest.mark.parametrize("block_titles", [3, 200])
def test_titles_of_busy_boxes_are_paired_in_blocks(spark, block_titles):
    rng = random.Random(1)  # made-up plays: one box plays every title
    plays = {("demo", str(i)) for i in range(30)} | {(f"box{rng.randrange(12)}", str(rng.randrange(30))) for _ in range(90)}
    rows = [(u, "PlayVOD", i, None) for u, i in plays] * 2 + [(None, "PlayVOD", "1", None), ("demo", "StopVOD", "99", None)]
    boxes = defaultdict(set)
    for user, item in plays:
        boxes[item].add(user)
    want = set()
    for item, own in boxes.items():
        shared = sorted((-len(own & other), len(other), name) for name, other in boxes.items() if name != item and own & other)
        want |= {(item, name, i, -n) for i, (n, _, name) in enumerate(shared[:10], 1)}
    assert {tuple(r) for r in titles.related_titles(spark.createDataFrame(rows, SCHEMA), block_titles=block_titles).collect()} == want


def test_churn_scores_rank_lost_boxes_and_ignore_later_rows(spark, data_dir):
    events, cutoff = read_events(spark, f"{data_dir}/sf0.1"), dt.date(2026, 5, 1)
    found = churn.churn_scores(events, cutoff).collect()
    lost = [r.churn_score for r in found if r.churned]
    rest = [r.churn_score for r in found if not r.churned]
    wins = sum((a > b) + (a == b) / 2 for a in lost for b in rest)
    assert len(lost) >= 30 and wins >= 0.8 * len(lost) * len(rest)
    assert all(0 <= r.churn_score <= 1 for r in found)
    before = churn.churn_scores(events.filter(F.col("session_ts") < F.lit(cutoff)).repartition(5), cutoff).collect()
    assert {r.user_id: r.churn_score for r in before} == {r.user_id: r.churn_score for r in found}
    assert all(r.churned for r in before)


def test_churn_scores_without_history(spark):
    rows = [("a", "Standby", None, dt.datetime(2026, 4, 30)), ("b", "Standby", None, dt.datetime(2026, 5, 2))]
    found = churn.churn_scores(spark.createDataFrame(rows, SCHEMA), dt.date(2026, 5, 1)).collect()
    assert [tuple(r) for r in found] == [("a", True, 0.5)]


def test_pseudonyms_link_rows_and_hide_the_key(spark, data_dir, capfd):
    key = b"made-up key for this test"
    root = f"{data_dir}/odd"
    exported = jobs.pseudonymous_export(spark, root, key)
    events = read_events(spark, root)
    named = events.select(pseudonyms.pseudonym(F.col("user_id"), key).alias("viewer_id"), *events.columns)
    ids = named.select("user_id", "viewer_id").distinct().collect()
    assert len(ids) == len({r.user_id for r in ids}) == len({r.viewer_id for r in ids})
    assert [r.viewer_id for r in ids if r.user_id is None] == [None]
    want = named.drop("user_id")
    assert exported.columns == want.columns and exported.exceptAll(want).isEmpty() and exported.count() == events.count()
    folder = exported.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
    subscribers = spark.read.parquet(f"{folder}/subscribers")
    assert subscribers.count() == read_subscribers(spark, root).count()
    assert subscribers.join(exported, "viewer_id", "left_semi").count() > 0
    named.explain("extended")
    texts = [capfd.readouterr().out.encode(), *(open(f, "rb").read() for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))]
    assert len(texts) > 2 and not any(key in t or key.hex().encode() in t for t in texts)
    other = events.select(pseudonyms.pseudonym(F.col("user_id"), b"another made-up key").alias("viewer_id"))
    assert other.join(exported, "viewer_id").isEmpty()
    with pytest.raises(ValueError):
        pseudonyms.pseudonym(F.col("user_id"), b"short")


def test_viewers_of_every_span(spark, data_dir):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 5, 31)
    events = read_events(spark, f"{data_dir}/sf0.1")
    late = F.pmod(F.xxhash64("session_ts"), F.lit(10)) == 0
    summaries = viewers.add_events(viewers.summarise_days(events.filter(~late)), events.filter(late))
    found = {(r.first_day, r.last_day): r.viewers for r in viewers.viewers_by_span(summaries, first, last).collect()}
    assert len(found) == 92 * 93 // 2
    active = defaultdict(set)
    for row in events.filter("user_id IS NOT NULL").select(F.to_date("session_ts").alias("day"), "user_id").distinct().collect():
        active[row.day].add(row.user_id)
    for start in (first + dt.timedelta(days=n) for n in range(0, 92, 7)):
        seen, day = set(), start
        while day <= last:
            seen |= active[day]
            assert abs(found[start, day] - len(seen)) <= max(1, 0.05 * len(seen))
            day += dt.timedelta(days=1)


def test_spans_without_viewers(spark):
    rows = [("a", "Standby", None, dt.datetime(2026, 3, 2)), ("a", "Standby", None, None), (None, "Standby", None, dt.datetime(2026, 3, 1))]
    summaries = viewers.summarise_days(spark.createDataFrame(rows, SCHEMA))
    found = viewers.viewers_by_span(summaries, dt.date(2026, 3, 1), dt.date(2026, 3, 3)).collect()
    assert {(r.first_day.day, r.last_day.day): r.viewers for r in found} == {(1, 1): 0, (1, 2): 1, (1, 3): 1, (2, 2): 1, (2, 3): 1, (3, 3): 0}
