"""Ready-to-run sinks and jobs over the tables of a data root.

Every run writes into a fresh folder under the session's shared checkpoint folder (see
viewpulse.sources.workspace), so runs never overwrite each other. The warehouse is the JDBC database
named by the session settings spark.viewpulse.warehouse.* when present, else Parquet tables in the
run folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import ingest as ing
from viewpulse.operators import events as ev
from viewpulse.operators import menus, pseudonyms
from viewpulse.operators import reports as rp
from viewpulse.operators import users as us
from viewpulse.plans import daily_usage, jobs, viewers
from viewpulse.plans import incremental as inc
from viewpulse.queries.ingest import clean_subscribers
from viewpulse.sources.catalog import replace_table
from viewpulse.sources.lake import read_dataset, write_dataset
from viewpulse.sources.tables import read_events, read_log_lines, read_subscriber_lines, read_subscribers
from viewpulse.sources.warehouse import session_warehouse
from viewpulse.sources.workspace import run_folder


def _warehouse(spark: SparkSession, folder: str):
    return session_warehouse(spark, f"{folder}/warehouse")


def lake_write(spark: SparkSession, root: str) -> DataFrame:
    """Write tv_events to a lake as dataset 'df' and return the dataset read back."""
    lake = run_folder(spark, "lake")
    write_dataset(read_events(spark, root), lake, jobs.LAKE_EVENTS)
    return read_dataset(spark, lake, jobs.LAKE_EVENTS)


def lake_read(spark: SparkSession, root: str) -> DataFrame:
    """Load the events dataset of a lake that lake_write filled."""
    lake = run_folder(spark, "lake")
    write_dataset(read_events(spark, root), lake, jobs.LAKE_EVENTS)
    return read_dataset(spark, lake, jobs.LAKE_EVENTS)


def warehouse_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish user_event_counts as dw_event_count and return the table read back."""
    wh = _warehouse(spark, run_folder(spark, "warehouse"))
    wh.write(us.user_event_counts(read_events(spark, root)), "dw_event_count")
    return wh.read(spark, "dw_event_count")


def warehouse_read(spark: SparkSession, root: str) -> DataFrame:
    """Publish unsubscribed_viewers and read the table back with wall-clock timestamps."""
    wh = _warehouse(spark, run_folder(spark, "warehouse"))
    wh.write(us.unsubscribed_viewers(read_events(spark, root), read_subscribers(spark, root)), "dw_unsubscribed_viewers")
    return wh.read(spark, "dw_unsubscribed_viewers")


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace catalog table dw_active_days_summary with the active-days histogram; read it back."""
    replace_table(rp.active_days_histogram(us.active_days(read_events(spark, root))), "dw_active_days_summary")
    return spark.table("dw_active_days_summary")


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines and subscriber file to the lake datasets df, df1 and df2; one row per dataset."""
    lake = run_folder(spark, "lake")
    return jobs.ingest_job(spark, read_log_lines(spark, root), read_subscriber_lines(spark, root), lake)


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ingest with undecodable lines set aside; return the quarantined lines."""
    lake = run_folder(spark, "lake")
    jobs.ingest_job(spark, read_log_lines(spark, root), read_subscriber_lines(spark, root), lake, quarantine=True)
    return read_dataset(spark, lake, jobs.QUARANTINE)


def behavior_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the nine behaviour tables from tv_events and subscribers; one row per table."""
    folder = run_folder(spark, "behavior")
    return jobs.behavior_job(spark, read_events(spark, root), read_subscribers(spark, root),
                             _warehouse(spark, folder), f"{folder}/staging")


def usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six usage and tenure tables; one row per table."""
    folder = run_folder(spark, "usage")
    return jobs.usage_job(spark, read_events(spark, root), read_subscribers(spark, root), _warehouse(spark, folder),
                          f"{folder}/staging")


def summary_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the behaviour and usage tables the summaries read, then rebuild the summaries."""
    folder = run_folder(spark, "summary")
    wh = _warehouse(spark, folder)
    events, subs = read_events(spark, root), read_subscribers(spark, root)
    jobs.behavior_job(spark, events, subs, wh, f"{folder}/staging").collect()
    jobs.usage_job(spark, events, subs, wh, f"{folder}/staging").collect()
    return jobs.summary_refresh_job(spark, wh, f"{folder}/staging")


def nightly_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, behaviour, usage and summary jobs in order; the 31 (table, row count) rows."""
    folder = run_folder(spark, "nightly")
    return jobs.nightly_full_refresh(
        spark, read_log_lines(spark, root), read_subscriber_lines(spark, root), f"{folder}/lake",
        _warehouse(spark, folder), f"{folder}/staging",
    )


def incremental_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Seed a lake with tv_events, ingest the landing files, run again (a no-op) and return the lake."""
    lake = run_folder(spark, "incremental")
    inc.seed_lake(spark, read_events(spark, root), lake)
    lines = read_log_lines(spark, root)
    inc.ingest_new_files(spark, lines, lake)
    inc.ingest_new_files(spark, lines, lake)
    return inc.lake_events(spark, lake)


def daily_usage_merge(spark: SparkSession, root: str) -> DataFrame:
    """Usage per day, box and service: start the table from tv_events, merge the landing files, read it."""
    folder = run_folder(spark, "daily-usage")
    daily_usage.start_table(spark, read_events(spark, root), folder)
    daily_usage.merge_new_files(spark, read_log_lines(spark, root), folder)
    return daily_usage.read_usage(spark, folder)


def subscriber_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newer subscriber file into the list, removed registrations included, as a new table.

    The list it starts from stays as it is, so a failed merge loses nothing.
    """
    lake = run_folder(spark, "subscribers")
    merged = ing.merge_subscriber_snapshot(read_subscribers(spark, root), clean_subscribers(spark, root))
    write_dataset(merged, lake, "subscribers")
    return read_dataset(spark, lake, "subscribers")


def pseudonymous_export(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Write the event log and the subscriber list with pseudonyms for box ids, and return the exported log.

    The same key gives the same pseudonyms in every export. Without one, a random key is used once and forgotten, so
    that the export can't be linked with any other.
    """
    key = secrets.token_bytes(32) if key is None else key
    folder = run_folder(spark, "export")
    write_dataset(pseudonyms.pseudonymised(read_subscribers(spark, root), key), folder, "subscribers")
    write_dataset(pseudonyms.pseudonymised(read_events(spark, root), key), folder, "events")
    return read_dataset(spark, folder, "events")


def unique_viewers_by_span(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 3, 1),
                           last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Write a summary of each day's viewers, and tell from them how many boxes were active in every span of days."""
    folder = run_folder(spark, "daily-viewers")
    write_dataset(viewers.summarise_days(read_events(spark, root)), folder, "days")
    return viewers.viewers_by_span(read_dataset(spark, folder, "days"), first, last)


def paths_to_play(spark: SparkSession, root: str) -> DataFrame:
    """Frequent ways through the video menus that lead to a play, and how often the same ways lead nowhere."""
    folder = run_folder(spark, "menu-paths")
    write_dataset(menus.menu_pieces(ev.paired_sessions(read_events(spark, root))), folder, "pieces")
    return menus.paths_to_play(read_dataset(spark, folder, "pieces"))
