"""The batch jobs.

Each job writes its datasets, reads them back from where it wrote them and returns one row per
dataset with its row count. Shared intermediates (the enriched event table and the paired log) are
written once to a staging folder and every later table is built from that copy, so the event log is
scanned and sorted once per job instead of once per output, and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import events as ev
from viewpulse.operators import ingest as ing
from viewpulse.operators import reports as rp
from viewpulse.operators import users as us
from viewpulse.operators.joins import join_subscriber_events
from viewpulse.sources.decode import decode_records
from viewpulse.sources.landing import scan_log_lines, subscriber_fields
from viewpulse.sources.lake import read_dataset, write_dataset
from viewpulse.sources.tables import EVENT_COLUMNS

RESULT_SCHEMA = "table_name string, row_count bigint"

# Lake dataset names written by the ingest job.
LAKE_EVENTS, LAKE_SUBSCRIBERS, LAKE_JOINED = "df", "df1", "df2"
QUARANTINE = "quarantine"


def _result(spark: SparkSession, counts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(n, int(c)) for n, c in counts], RESULT_SCHEMA)


def ingest_job(spark: SparkSession, log_lines: DataFrame, subscriber_lines: DataFrame, lake_root: str,
               quarantine: bool = False) -> DataFrame:
    """Raw landing lines to the lake datasets df (events), df1 (subscribers) and df2 (their join).

    Every line is decoded exactly once: the join is built from the events read back from the lake.
    With quarantine=True, lines that are not a complete dict literal go to their own dataset
    instead of becoming empty events.
    """
    decoded = decode_records(scan_log_lines(log_lines), keep=("file_name", "line_no", "line"))
    if quarantine:
        decoded_back = _stage(decoded, lake_root, "_decoded")
        write_dataset(decoded_back.filter("NOT decodable").select("file_name", "line_no", "line"), lake_root, QUARANTINE)
        decoded = decoded_back.filter("decodable")
    write_dataset(ing.clean_events(decoded), lake_root, LAKE_EVENTS)
    write_dataset(ing.clean_subscribers(subscriber_fields(subscriber_lines)), lake_root, LAKE_SUBSCRIBERS)
    events = read_dataset(spark, lake_root, LAKE_EVENTS)
    subscribers = read_dataset(spark, lake_root, LAKE_SUBSCRIBERS)
    write_dataset(join_subscriber_events(subscribers, events), lake_root, LAKE_JOINED)
    names = (LAKE_EVENTS, LAKE_SUBSCRIBERS, LAKE_JOINED) + ((QUARANTINE,) if quarantine else ())
    return _result(spark, [(n, read_dataset(spark, lake_root, n).count()) for n in names])


def _stage(df: DataFrame, staging_root: str, name: str) -> DataFrame:
    write_dataset(df, staging_root, name)
    return read_dataset(df.sparkSession, staging_root, name)


# Independent tables of one job are published by this many concurrent Spark jobs, so the scheduler
# can fill the cluster while small tables finish.
PUBLISH_PARALLELISM = 4


def _publish(spark: SparkSession, warehouse, tables: Sequence[tuple[str, Callable[[], DataFrame]]],
             job: str, parallelism: int = PUBLISH_PARALLELISM) -> list[tuple[str, int]]:
    """Write each table (replacing it) and count it as read back; a failure names the table.

    Tables are independent of each other, so they are written concurrently; every table is
    attempted, and the first failure in table order is raised after the others finished.
    """
    def one(name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        warehouse.write(build(), name)
        return name, warehouse.read(spark, name).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [(name, pool.submit(one, name, build)) for name, build in tables]
    counts = []
    for name, fut in futures:
        exc = fut.exception()
        if exc is not None:
            raise RuntimeError(f"{job}: publishing table {name!r} failed: {exc}") from exc
        counts.append(fut.result())
    return counts


def behavior_job(spark: SparkSession, events: DataFrame, subscribers: DataFrame, warehouse,
                 staging_root: str) -> DataFrame:
    """Publish the nine behaviour tables: base events, service counts, funnels, paired log, sessions,
    explore counts, features and hard-inactive subscribers.

    The enriched event table and the paired log are written once: as the published tables when the
    warehouse stores files Spark reads directly, else as Parquet copies under staging_root (for
    example with a JDBC warehouse). One per-user aggregate of the paired log, staged as well, then
    feeds all seven per-user tables, so the event-sized data is sorted once and aggregated once.
    """
    direct = getattr(warehouse, "reads_files", False)

    def materialize(df: DataFrame, name: str, staged: str) -> tuple[DataFrame, int]:
        if direct:
            warehouse.write(df, name)
            back = warehouse.read(spark, name)
            return back, back.count()
        return _stage(df, staging_root, staged), -1

    counts = {}
    base, counts["dw_base_svc"] = materialize(ev.calendar_parts(events.select(*EVENT_COLUMNS)), "dw_base_svc", "base_svc")
    paired, counts["dw_paired_log"] = materialize(ev.paired_sessions(base.select(*EVENT_COLUMNS)), "dw_paired_log", "paired_log")
    # One aggregate over the paired log feeds every per-user table; it has one row per user.
    agg = _stage(us.user_aggregates(paired), staging_root, "user_aggregates")
    vod_funnel, iptv_funnel = us.funnels_from_aggregates(agg)
    subs = subscribers.select("user_id", "device_type", "days")
    tables = [
        ("dw_base_svc", lambda: base),
        ("dw_user_service_cnt", lambda: us.service_ratios_from_aggregates(agg)),
        ("dw_vod_funnel_user", lambda: vod_funnel),
        ("dw_iptv_funnel_user", lambda: iptv_funnel),
        ("dw_paired_log", lambda: paired),
        ("dw_user_sessions", lambda: us.sessions_from_aggregates(agg)),
        ("dw_explore_play", lambda: us.explore_from_aggregates(agg)),
        ("dw_features", lambda: us.features_from_behavior(us.behavior_from_aggregates(agg), subs)),
        ("dw_inactive_hard", lambda: us.subscribers_without_events(subs, agg)),
    ]
    todo = [(n, b) for n, b in tables if counts.get(n, -1) < 0]
    counts.update(dict(_publish(spark, warehouse, todo, "behavior_job")))
    return _result(spark, [(n, counts[n]) for n, _ in tables])


def usage_job(spark: SparkSession, events: DataFrame, subscribers: DataFrame, warehouse,
              staging_root: str | None = None) -> DataFrame:
    """Publish the six usage and tenure tables.

    Rows per (user, event) and play time per user come from one staged aggregate at (user, event)
    grain when a staging folder is given, so the event log is shuffled once for both tables.
    """
    if staging_root:
        per_event = _stage(
            events.groupBy("user_id", "event").agg(
                F.count(F.lit(1)).alias("event_count"), F.sum(F.coalesce("play_sec", F.lit(0.0))).alias("play")
            ),
            staging_root, "user_event_usage",
        )
        by_user = lambda: per_event.groupBy("user_id").agg(F.sum("play").alias("total_playing_time"))
        by_event = lambda: per_event.select("user_id", "event", "event_count")
    else:
        by_user = lambda: us.usage_by_user(events)
        by_event = lambda: us.user_event_counts(events)
    tables = [
        ("dw_usage_by_user", by_user),
        ("dw_usage_by_device", lambda: us.usage_by_app(events)),
        ("dw_user_segment_count", lambda: us.tenure_segment_count(subscribers)),
        ("dw_event_count", by_event),
        ("dw_active_days", lambda: us.active_days(events)),
        ("dw_content_diversity", lambda: us.content_diversity(events)),
    ]
    return _result(spark, _publish(spark, warehouse, tables, "usage_job"))


def summary_refresh_job(spark: SparkSession, warehouse, staging_root: str) -> DataFrame:
    """Rebuild the thirteen summary tables from the published behaviour and usage tables.

    No summary is built from another, so every rerun gives the same tables. The base event table is read
    twice, for a staged aggregate per box and hour and for one per item and box; the reports over time and
    items are built from these.
    """
    def t(name: str) -> DataFrame:
        return warehouse.read(spark, name)

    times = _stage(rp.usage_by_user_and_time(t("dw_base_svc")), staging_root, "user_times")
    items = _stage(rp.usage_by_item_and_user(t("dw_base_svc")), staging_root, "item_users")

    tables = [
        ("dw_active_days_summary", lambda: rp.active_days_histogram(t("dw_active_days"))),
        ("dw_events_by_hour", lambda: rp.summed_events_by_key(times, "hour")),
        ("dw_usage_by_hour", lambda: rp.summed_usage_by_key(times, "hour")),
        ("dw_events_by_weekday", lambda: rp.summed_events_by_key(times, "weekday")),
        ("dw_usage_by_weekday", lambda: rp.summed_usage_by_key(times, "weekday")),
        ("dw_user_count_by_month", lambda: times.groupBy("year", "month").agg(F.count_distinct("user_id").alias("user_count"))),
        ("dw_top_items_by_playtime", lambda: rp.top_items_by_playtime(items)),
        ("dw_top_items_by_userid", lambda: rp.top_items_by_users(items)),
        ("dw_total_events_by_service", lambda: rp.service_totals_from_counts(t("dw_user_service_cnt"))),
        ("dw_avg_ratio_by_service", lambda: rp.avg_service_ratios(t("dw_user_service_cnt"))),
        ("dw_vod_conv", lambda: rp.vod_conversion(t("dw_vod_funnel_user"))),
        ("dw_iptv_conv", lambda: rp.iptv_conversion(t("dw_iptv_funnel_user"))),
        ("dw_user_segment_summary", lambda: us.segment_summary(t("dw_features"), t("dw_inactive_hard"))),
    ]
    return _result(spark, _publish(spark, warehouse, tables, "summary_refresh_job"))


def nightly_full_refresh(spark: SparkSession, log_lines: DataFrame, subscriber_lines: DataFrame,
                         lake_root: str, warehouse, staging_root: str) -> DataFrame:
    """Ingest, behaviour, usage and summary jobs in order; each starts only after the previous one
    succeeded, and an error stops the run. Returns the 31 (table_name, row_count) rows."""
    steps = []
    ingested = ingest_job(spark, log_lines, subscriber_lines, lake_root)
    steps.append(ingested.collect())
    events = read_dataset(spark, lake_root, LAKE_EVENTS)
    subscribers = read_dataset(spark, lake_root, LAKE_SUBSCRIBERS)
    steps.append(behavior_job(spark, events, subscribers, warehouse, staging_root).collect())
    steps.append(usage_job(spark, events, subscribers, warehouse, staging_root).collect())
    steps.append(summary_refresh_job(spark, warehouse, staging_root).collect())
    return _result(spark, [(r.table_name, r.row_count) for rows in steps for r in rows])
