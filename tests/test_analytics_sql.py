"""Every analytics report equals its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows
from viewpulse.operators import events
from viewpulse.queries import analytics, analytics_sql
from viewpulse.sources.tables import read_events

REPORTS = sorted(name[: -len("_SQL")].lower() for name in dir(analytics_sql) if name.endswith("_SQL"))
# Reports whose row order is part of the result.
ORDERED = {"segment_summary", "active_days_histogram", "box_activity_share"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, data_dir, dataset, report):
    root = f"{data_dir}/{dataset}"
    df = getattr(analytics, report)(spark, root)
    cols, expected = duck_rows(duck_connection(root), getattr(analytics_sql, f"{report.upper()}_SQL"))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=report in ORDERED)


@pytest.mark.parametrize("minutes", [1, 60, 1_000_000])
def test_split_pairing_matches_sql(spark, data_dir, minutes):
    root = f"{data_dir}/odd"
    df = events.paired_sessions(read_events(spark, root), minutes)
    cols, expected = duck_rows(duck_connection(root), analytics_sql.PAIRED_SESSIONS_SQL)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_rows_without_any_value_are_spread_over_buckets(spark):
    schema = "user_id string, log_id string, event string, item_id string, session_ts timestamp_ntz, millis double"
    empty = spark.range(1000).selectExpr("cast(null as string) user_id").selectExpr(
        "user_id", *[f"cast(null as {x.split()[1]}) {x.split()[0]}" for x in schema.split(", ")[1:]], "cast(null as string) app_name", "0D play_sec")
    largest, = empty.groupBy(events._bucket(60).alias("b")).count().agg({"count": "max"}).first()
    assert largest <= 10
