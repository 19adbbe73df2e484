"""Cleaning of decoded landing data into the lake's event and subscriber rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.parsing import play_seconds, session_millis, session_timestamp
from viewpulse.functions.taxonomy import OTHER, service_of
from viewpulse.sources.tables import EVENT_COLUMNS

DEVICE_ID_LENGTH = 16
DEVICE_TYPE_LENGTH = 4


def clean_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lake's eight typed event columns from decoded records, one row per line.

    Nothing is filtered or deduplicated; undecodable lines give rows with NULL texts and play_sec 0.0.
    """
    smm = F.col("session_main_menu")
    return decoded.select(
        F.col("mac").alias("user_id"),
        "app_name",
        "log_id",
        "event",
        "item_id",
        play_seconds(F.col("real_time_playing")).alias("play_sec"),
        session_timestamp(smm).alias("session_ts"),
        session_millis(smm).alias("millis"),
        *keep,
    )


def clean_subscribers(fields: DataFrame) -> DataFrame:
    """Subscriber rows from split lines: 16-character device ids only, split into type and user id."""
    dev = F.col("device_id")
    return fields.filter(F.length(dev) == DEVICE_ID_LENGTH).select(
        F.substring(dev, DEVICE_TYPE_LENGTH + 1, DEVICE_ID_LENGTH - DEVICE_TYPE_LENGTH).alias("user_id"),
        F.substring(dev, 1, DEVICE_TYPE_LENGTH).alias("device_type"),
        F.col("days").cast("int").alias("days"),
    )


def log_union(lake_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Append cleaned events to the lake's events by column name, keeping every duplicate."""
    return lake_events.select(*EVENT_COLUMNS).unionByName(new_events.select(*EVENT_COLUMNS))


def log_quality_report(decoded: DataFrame) -> DataFrame:
    """Per ingest file: lines, undecodable lines, lines without user, time or known event, and repeats.

    ``decoded`` holds the decoded records with file_name and the raw line. One pass: rows are first
    counted per (file, line text), then per file, so repeats need no separate distinct count.
    """
    cleaned = clean_events(decoded, keep=("file_name", "line", "decodable"))
    per_text = cleaned.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("decodable")).alias("bad"),
        F.count_if(F.col("user_id").isNull()).alias("no_user"),
        F.count_if(F.col("session_ts").isNull()).alias("no_time"),
        F.count_if(service_of(F.col("event")) == F.lit(OTHER)).alias("other"),
    )
    return per_text.groupBy("file_name").agg(
        F.sum("n").alias("line_count"),
        F.sum("bad").alias("undecodable"),
        F.sum("no_user").alias("no_user"),
        F.sum("no_time").alias("no_time"),
        F.sum("other").alias("other_event"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
    )


def resent_log_files(lines: DataFrame) -> DataFrame:
    """Files that repeat another file's lines under a new name, with the earliest such file.

    Files are compared by the number of their lines and two sums of hashes over line numbers and texts, so
    only hashes are shuffled and a file may have any size.
    """
    text = (F.col("line_no"), F.col("line").isNull(), F.col("line"))
    hashed = lines.select("file_name", "file_mtime", F.xxhash64(*text).alias("a"), F.xxhash64(F.lit("second"), *text).alias("b"))
    files = hashed.groupBy("file_name").agg(
        F.min("file_mtime").alias("landed"), F.count("*").alias("line_count"),
        F.sum(F.col("a").cast("decimal(20,0)")).alias("a"), F.sum(F.col("b").cast("decimal(20,0)")).alias("b"))
    content = ["line_count", "a", "b"]
    place = F.struct(F.col("landed").isNull().alias("unknown"), "landed", "file_name")
    originals = files.groupBy(*content).agg(F.min(place)["file_name"].alias("original_file"), F.count("*").alias("files"))
    return (files.join(originals.filter("files > 1"), content).filter("file_name <> original_file")
            .select("file_name", "original_file", "line_count"))


def merge_subscriber_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Registrations (user_id, device_type) of the list and of a newer snapshot, and what became of each.

    change is kept, added or removed; days is the largest tenure in the snapshot, or in the list for
    removed registrations.
    """
    both = current.select("user_id", "device_type", F.col("days").alias("old"), F.lit(None).cast("int").alias("new"),
                          F.lit(True).alias("listed")).unionByName(
        snapshot.select("user_id", "device_type", F.lit(None).cast("int").alias("old"), F.col("days").alias("new"),
                        F.lit(False).alias("listed")))
    change = (F.when(F.min("listed"), "removed").when(F.max("listed"), "kept").otherwise("added"))
    days = F.when(F.min("listed"), F.max("old")).otherwise(F.max("new"))
    return both.groupBy("user_id", "device_type").agg(days.alias("days"), change.alias("change"))
