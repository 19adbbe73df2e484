"""Streams: final results equal the batch reports for any split of the input into arriving files,
restarts from the checkpoint neither lose nor double count, and late rows revise earlier pairs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import events as ev
from viewpulse.operators.ingest import clean_events
from viewpulse.sources.tables import read_events
from viewpulse.streaming import pairing


@pytest.fixture()
def folder(scratch_dir):
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def _split(events, parts):
    keyed = events.withColumn("_p", F.pmod(F.xxhash64(*events.columns), F.lit(parts)))
    return [keyed.filter(F.col("_p") == i).drop("_p") for i in range(parts)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_paired_stream_equals_batch_pairs(spark, data_dir, folder):
    events = read_events(spark, f"{data_dir}/sf0.001")
    src = f"{folder}/src"
    for i, part in enumerate(_split(events, 3)):
        part.write.parquet(f"{src}/p{i}")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck", max_files_per_trigger=1)
    want = ev.paired_sessions(events).select(*pairing.PAIRED_STREAM_COLUMNS)
    assert _same(got, want)


def test_days_of_a_box_are_put_in_order_without_python_workers(spark, data_dir):
    events = read_events(spark, f"{data_dir}/odd")
    days = pairing.box_days(events)
    assert "Python" not in days._jdf.queryExecution().executedPlan().toString()
    assert days.agg(F.sum(F.size("rows"))).first()[0] == events.count()
    assert days.filter("rows != sort_array(rows)").isEmpty()


def test_late_row_breaks_an_earlier_pair(spark, folder):
    # Made-up events for the test: a start and stop arrive first, then a late pause between them.
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    schema = "user_id string, app_name string, log_id string, event string, item_id string, play_sec double, session_ts timestamp_ntz, millis double"
    first = [("BOX", "VOD", "1", "StartVOD", "m", 0.0, t0, 1.0), ("BOX", "VOD", "2", "StopVOD", "m", 90.0, t0 + dt.timedelta(seconds=90), 1.0)]
    late = [("BOX", "VOD", "3", "PauseVOD", "m", 0.0, t0 + dt.timedelta(seconds=30), 1.0)]
    src = f"{folder}/src"
    spark.createDataFrame(first, schema).write.parquet(f"{src}/a")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck")
    assert [r.vod_session_sec for r in got.filter("event = 'StartVOD'").collect()] == [90.0]
    spark.createDataFrame(late, schema).write.parquet(f"{src}/b")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck")
    start = got.filter("event = 'StartVOD'").collect()
    assert [(r.next_event, r.vod_session_sec, r.session_sec) for r in start] == [("PauseVOD", None, 0.0)]
    assert got.count() == 3


def _write_file(path, lines, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_paired_stream_with_time_ordered_batches_and_late_rows(spark, data_dir, folder):
    events = read_events(spark, f"{data_dir}/odd")
    cut = events.select(F.percentile_approx("session_ts", 0.5)).first()[0]
    part = (F.when(F.pmod(F.xxhash64(*events.columns), F.lit(10)) == 0, F.lit(2))
            .when(F.col("session_ts") < F.lit(cut), F.lit(0)).otherwise(F.lit(1)))
    keyed = events.withColumn("_p", part)
    src = f"{folder}/src"
    for i in range(3):
        keyed.filter(F.col("_p") == i).drop("_p").write.parquet(f"{src}/p{i}")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck", max_files_per_trigger=1)
    assert _same(got, ev.paired_sessions(events).select(*pairing.PAIRED_STREAM_COLUMNS))


def test_late_row_on_a_middle_day_breaks_a_pair_across_days(spark, folder):
    # Made-up events for the test: a start on day 1 whose stop arrives on day 4, then a late row on day 3.
    schema = "user_id string, app_name string, log_id string, event string, item_id string, play_sec double, session_ts timestamp_ntz, millis double"
    day = lambda d, s=0: dt.datetime(2026, 3, d, 23, 59, s)
    src = f"{folder}/src"
    spark.createDataFrame([("BOX", "VOD", "1", "StartVOD", "m", 0.0, day(1), 1.0)], schema).write.parquet(f"{src}/a")
    pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck")
    spark.createDataFrame([("BOX", "VOD", "2", "StopVOD", "m", 5.0, day(4), 1.0)], schema).write.parquet(f"{src}/b")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck")
    assert [r.vod_session_sec for r in got.filter("event = 'StartVOD'").collect()] == [3 * 86400.0]
    spark.createDataFrame([("BOX", "SYSTEM", "3", "Standby", None, 0.0, day(3), 1.0)], schema).write.parquet(f"{src}/c")
    got = pairing.paired_sessions(spark, f"{src}/*", f"{folder}/state", f"{folder}/ck")
    start = got.filter("event = 'StartVOD'").collect()
    assert [(r.next_event, r.vod_session_sec) for r in start] == [("Standby", None)]
    assert [r.next_event for r in got.filter("event = 'Standby'").collect()] == ["StopVOD"]
