"""A usage table per day, box and service that grows by merging new landing files.

Each merge adds a batch of sums, so it reads only the new files and never the earlier log; readers add the
batches up. A batch and the record of its files commit together, as in viewpulse.plans.incremental: a run
that stops early leaves a batch nobody reads, and the next run merges those files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.taxonomy import service_of
from viewpulse.functions.timeparts import day_of
from viewpulse.operators.ingest import clean_events
from viewpulse.plans.incremental import SEED_BATCH, batch_path, committed_batches, pending_lines, record_files
from viewpulse.sources.decode import decode_records

USAGE_DIR = "usage"
KEYS = ("day", "user_id", "service")


def _add_batch(spark: SparkSession, events: DataFrame, root: str, batch: str) -> None:
    """Sums of events (with file_name) as a new batch, then the record of its files."""
    usage = events.groupBy("file_name", day_of(F.col("session_ts")).alias("day"), "user_id",
                           service_of(F.col("event")).alias("service")).agg(
        F.count("*").alias("events"), F.sum("play_sec").alias("play_sec"))
    path = batch_path(root, USAGE_DIR, batch)
    usage.write.mode("overwrite").parquet(path)
    record_files(spark.read.parquet(path), root, batch)


def start_table(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Start the table in the folder root from events already in the lake; does nothing if it was started."""
    if SEED_BATCH not in committed_batches(spark, root):
        _add_batch(spark, events.withColumn("file_name", F.lit(None).cast("string")), root, SEED_BATCH)


def merge_new_files(spark: SparkSession, log_lines: DataFrame, root: str) -> None:
    """Merge the landing files that no earlier merge recorded."""
    todo = decode_records(pending_lines(spark, log_lines, root))
    _add_batch(spark, clean_events(todo, keep=("file_name",)), root, uuid.uuid4().hex)


def read_usage(spark: SparkSession, root: str) -> DataFrame:
    """The table: day, user_id, service, events and play_sec."""
    paths = [batch_path(root, USAGE_DIR, batch) for batch in committed_batches(spark, root)]
    return spark.read.parquet(*paths).groupBy(*KEYS).agg(F.sum("events").alias("events"), F.sum("play_sec").alias("play_sec"))
