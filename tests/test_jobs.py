"""Lake, warehouse and catalog sinks, the batch jobs, and incremental ingest across stops."""

from __future__ import annotations

import uuid

import duckdb
import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows
from viewpulse.operators import reports as rp
from viewpulse.operators import users as us
from viewpulse.operators.events import service_classify
from viewpulse.plans import jobs
from viewpulse.plans import incremental as inc
from viewpulse.queries import analytics_sql, ingest_sql, jobs_sql
from viewpulse.queries import jobs as jq
from viewpulse.sources.catalog import replace_table
from viewpulse.sources.lake import read_dataset, write_dataset
from viewpulse.sources.tables import read_events, read_subscribers
from viewpulse.sources.warehouse import CatalogWarehouse, ParquetWarehouse


@pytest.fixture()
def folder(scratch_dir):
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def test_lake_round_trip_replace_and_append(spark, data_dir, folder):
    events = read_events(spark, f"{data_dir}/odd")
    write_dataset(events, folder, "df")
    back = read_dataset(spark, folder, "df")
    assert back.schema == events.schema
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    write_dataset(events, folder, "df")
    assert read_dataset(spark, folder, "df").count() == events.count()
    write_dataset(events, folder, "df", mode="append")
    assert read_dataset(spark, folder, "df").count() == 2 * events.count()


def test_lake_read_of_missing_dataset_names_the_path(spark, folder):
    with pytest.raises(FileNotFoundError, match=f"{folder}/never"):
        read_dataset(spark, folder, "never")


def test_lake_rejects_unknown_mode(spark, data_dir, folder):
    with pytest.raises(ValueError):
        write_dataset(read_events(spark, f"{data_dir}/sf0.001"), folder, "df", mode="ignore")


@pytest.mark.parametrize("kind", ["parquet", "catalog"])
def test_warehouse_keeps_wall_clock_times(spark, data_dir, folder, kind):
    root = f"{data_dir}/odd"
    wh = ParquetWarehouse(folder) if kind == "parquet" else CatalogWarehouse()
    table = f"dw_unsub_{uuid.uuid4().hex[:8]}"
    result = us.unsubscribed_viewers(read_events(spark, root), read_subscribers(spark, root))
    wh.write(result, table)
    back = wh.read(spark, table)
    assert dict(back.dtypes)["first_ts"] == "timestamp_ntz"
    cols, expected = duck_rows(duck_connection(root), jobs_sql.PUBLISHED_UNSUBSCRIBED_VIEWERS_SQL)
    assert_same_rows([tuple(r) for r in back.collect()], expected)
    with pytest.raises(LookupError):
        wh.read(spark, f"{table}_missing")


def test_table_replace_replaces_rows_and_schema(spark, data_dir, folder):
    name = f"dw_replace_{uuid.uuid4().hex[:8]}"
    spark.range(3).selectExpr("id AS other_column").write.option("path", f"{folder}/old").saveAsTable(name)
    hist = rp.active_days_histogram(us.active_days(read_events(spark, f"{data_dir}/sf0.001")))
    replace_table(hist, name, f"{folder}/tables")
    first = [tuple(r) for r in spark.table(name).collect()]
    replace_table(hist, name, f"{folder}/tables")
    second = [tuple(r) for r in spark.table(name).collect()]
    assert spark.table(name).columns == ["active_days", "user_count"]
    assert sorted(first) == sorted(second) == sorted(tuple(r) for r in hist.collect())


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _sql_counts(root, sql):
    _, rows = duck_rows(duck_connection(root), sql)
    return dict(rows)


# Summary tables that are built from staged aggregates, and what they must equal.
SUMMARY_TABLES = {
    "dw_events_by_hour": analytics_sql.EVENTS_BY_HOUR_SQL,
    "dw_usage_by_hour": analytics_sql.USAGE_BY_HOUR_SQL,
    "dw_events_by_weekday": analytics_sql.EVENTS_BY_WEEKDAY_SQL,
    "dw_usage_by_weekday": analytics_sql.USAGE_BY_WEEKDAY_SQL,
    "dw_user_count_by_month": analytics_sql.USERS_BY_MONTH_SQL,
    "dw_top_items_by_playtime": analytics_sql.TOP_ITEMS_BY_PLAYTIME_SQL,
    "dw_top_items_by_userid": analytics_sql.TOP_ITEMS_BY_USERS_SQL,
    "dw_total_events_by_service": analytics_sql.SERVICE_TOTALS_SQL,
}


class StagedParquetWarehouse(ParquetWarehouse):
    """A Parquet warehouse that jobs treat like a remote database, so they stage their copies."""

    reads_files = False


@pytest.mark.parametrize("warehouse_kind", [ParquetWarehouse, StagedParquetWarehouse])
def test_behavior_usage_and_summary_jobs(spark, data_dir, folder, warehouse_kind):
    root = f"{data_dir}/odd"
    wh = warehouse_kind(f"{folder}/wh")
    events, subs = read_events(spark, root), read_subscribers(spark, root)
    assert _counts(jobs.behavior_job(spark, events, subs, wh, f"{folder}/staging")) == _sql_counts(root, jobs_sql.BEHAVIOR_JOB_COUNTS_SQL)
    assert _counts(jobs.usage_job(spark, events, subs, wh, f"{folder}/staging")) == _sql_counts(root, jobs_sql.USAGE_JOB_COUNTS_SQL)
    for table, want in (("dw_usage_by_user", us.usage_by_user(events)), ("dw_event_count", us.user_event_counts(events))):
        assert_same_rows([tuple(r) for r in wh.read(spark, table).collect()], [tuple(r) for r in want.collect()])
    first = _counts(jobs.summary_refresh_job(spark, wh, f"{folder}/staging"))
    assert first == _sql_counts(root, jobs_sql.SUMMARY_REFRESH_COUNTS_SQL)
    for table, sql in SUMMARY_TABLES.items():
        cols, expected = duck_rows(duck_connection(root), sql)
        got = wh.read(spark, table)
        assert got.columns == cols, table
        assert_same_rows([tuple(r) for r in got.collect()], expected)
    segment_rows = sorted(tuple(r) for r in wh.read(spark, "dw_user_segment_summary").collect())
    assert _counts(jobs.summary_refresh_job(spark, wh, f"{folder}/staging")) == first
    assert sorted(tuple(r) for r in wh.read(spark, "dw_user_segment_summary").collect()) == segment_rows


def test_failed_publish_names_the_table(spark, data_dir, folder):
    class Broken(ParquetWarehouse):
        def write(self, df, table, mode="overwrite"):
            if table == "dw_vod_conv":
                raise OSError("disk full")
            super().write(df, table, mode)

    root = f"{data_dir}/sf0.001"
    wh = Broken(f"{folder}/wh")
    events, subs = read_events(spark, root), read_subscribers(spark, root)
    jobs.behavior_job(spark, events, subs, wh, f"{folder}/staging")
    jobs.usage_job(spark, events, subs, wh)
    with pytest.raises(RuntimeError, match="dw_vod_conv"):
        jobs.summary_refresh_job(spark, wh, f"{folder}/staging")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_merged_subscriber_list(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    got = jq.subscriber_snapshot_merge(spark, root)
    cols, expected = duck_rows(duck_connection(root), ingest_sql.SUBSCRIBER_SNAPSHOT_MERGE_SQL)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_resent_file_is_a_new_file(spark, folder):
    # Made-up landing lines for the test: one file and the same lines re-sent under another name.
    line = "{'Mac': 'AAAAAAAAAAAA', 'Event': 'Standby'}"
    rows = [("log_a.txt", None, 1, line), ("log_a_resent.txt", None, 1, line)]
    lines = spark.createDataFrame(rows, "file_name string, file_mtime timestamp_ntz, line_no bigint, line string")
    lake = f"{folder}/lake"
    inc.ingest_new_files(spark, lines.filter("file_name = 'log_a.txt'"), lake)
    inc.ingest_new_files(spark, lines, lake)
    assert inc.lake_events(spark, lake).count() == 2


def test_behavior_tables_equal_the_standalone_reports(spark, data_dir, folder):
    from viewpulse.operators import events as ev

    root = f"{data_dir}/odd"
    wh = ParquetWarehouse(f"{folder}/wh")
    events, subs = read_events(spark, root), read_subscribers(spark, root)
    jobs.behavior_job(spark, events, subs, wh, f"{folder}/staging")
    paired = ev.paired_sessions(events)
    standalone = {
        "dw_user_service_cnt": us.user_service_ratios(events),
        "dw_vod_funnel_user": us.vod_funnel(events),
        "dw_iptv_funnel_user": us.iptv_funnel(events),
        "dw_user_sessions": us.user_sessions(paired),
        "dw_explore_play": us.explore_play(events),
        "dw_features": us.user_features(paired, subs),
        "dw_inactive_hard": us.subscribers_without_events(subs, events),
    }
    for name, want in standalone.items():
        got = wh.read(spark, name)
        assert got.columns == want.columns, name
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_jdbc_warehouse_raises_when_it_cannot_publish(spark, data_dir):
    from viewpulse.sources.warehouse import JdbcWarehouse

    # No database is reachable under this made-up URL; publishing must fail loudly.
    wh = JdbcWarehouse("jdbc:viewpulse-missing://nowhere/dw", {"user": "reader"})
    with pytest.raises(Exception):
        wh.write(us.user_event_counts(read_events(spark, f"{data_dir}/sf0.001")), "dw_event_count")


def test_session_settings_select_the_warehouse(spark, folder):
    from viewpulse.sources.warehouse import JDBC_URL_CONF, JdbcWarehouse, session_warehouse

    assert isinstance(session_warehouse(spark, folder), ParquetWarehouse)
    spark.conf.set(JDBC_URL_CONF, "jdbc:viewpulse-missing://nowhere/dw")
    try:
        wh = session_warehouse(spark, folder)
        assert isinstance(wh, JdbcWarehouse) and wh.url.endswith("/dw")
    finally:
        spark.conf.unset(JDBC_URL_CONF)
