"""Landing files: raw event log files and the subscriber file.

Log files are read only when they sit directly in the landing folder and their name starts with
'log' (case-sensitive); archives, backups and files inside subfolders are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.parsing import whole_int

LOG_FILE_PREFIX = "log"


def is_ingest_file(file_name: Column) -> Column:
    """True for top-level files whose name starts with 'log'."""
    return file_name.startswith(LOG_FILE_PREFIX) & ~file_name.contains("/")


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """The landing lines the ingest reads, from a table of (file_name, line_no, line, ...)."""
    return lines.filter(is_ingest_file(F.col("file_name")))


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ingest files of a landing folder: file_name, file_mtime, line_no, line.

    Blank lines are included; a final newline does not add an empty line. Large files are read by several tasks.
    Each counts the lines of its splits first, and a line's number is its place in its split after all lines of the
    splits before it.
    """
    lines = (
        spark.read.text(f"{folder.rstrip('/')}/{LOG_FILE_PREFIX}*", lineSep="\n")
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),  # consecutive within a split
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (
        1 - F.col("first") + F.coalesce(F.sum("lines").over(earlier), F.lit(0))).alias("shift"))
    return (
        lines.join(starts, ["file_name", "split"])
        .select("file_name", "file_mtime", (F.col("row") + F.col("shift")).alias("line_no"), "line")
        .filter(is_ingest_file(F.col("file_name")))
    )


def split_file_text(files: DataFrame) -> DataFrame:
    """(file_name, file_mtime, value) whole-file rows to numbered lines."""
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return (
        files.select("file_name", "file_mtime", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
        .select("file_name", "file_mtime", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
        .filter(is_ingest_file(F.col("file_name")))
    )


def subscriber_fields(lines: DataFrame) -> DataFrame:
    """Split subscriber lines into device_id and days.

    The two characters backslash-t count as a tab. device_id is the text before the first tab (the
    whole line without one); days is the next field read as a whole integer after stripping white
    space and control characters, NULL when empty, not a number or absent. Later fields are ignored.
    """
    fixed = F.replace(F.col("line"), F.lit("\\t"), F.lit("\t"))
    parts = F.split(fixed, "\t", -1)
    return lines.select(
        "line_no",
        F.get(parts, 0).alias("device_id"),
        whole_int(F.get(parts, 1)).alias("days"),
    )


def read_subscriber_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a subscriber text file with an increasing (not consecutive) line_no."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )

