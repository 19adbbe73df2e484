"""Input tables of a data root: one Parquet dataset per table, named '<root>/<name>.parquet'.

Readers project the columns each table contributes, so scans read only what the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_COLUMNS: tuple[str, ...] = (
    "user_id", "app_name", "log_id", "event", "item_id", "play_sec", "session_ts", "millis",
)
SUBSCRIBER_COLUMNS: tuple[str, ...] = ("user_id", "device_type", "days")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def conform_events(df: DataFrame) -> DataFrame:
    """Events with the lake's eight columns and types; session_ts is a wall-clock TIMESTAMP_NTZ."""
    return df.select(
        F.col("user_id").cast("string"),
        F.col("app_name").cast("string"),
        F.col("log_id").cast("string"),
        F.col("event").cast("string"),
        F.col("item_id").cast("string"),
        F.col("play_sec").cast("double"),
        F.col("session_ts").cast("timestamp_ntz"),
        F.col("millis").cast("double"),
    )


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned event log (tv_events)."""
    return conform_events(read_table(spark, root, "tv_events"))


def read_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned subscriber list (subscribers), not deduplicated."""
    df = read_table(spark, root, "subscribers")
    return df.select(
        F.col("user_id").cast("string"), F.col("device_type").cast("string"), F.col("days").cast("int")
    )


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing log lines (log_lines): file_name, file_mtime, line_no, line."""
    return read_table(spark, root, "log_lines").select("file_name", "file_mtime", "line_no", "line")


def read_subscriber_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw subscriber file lines (subscriber_lines): line_no, line."""
    return read_table(spark, root, "subscriber_lines").select("line_no", "line")
