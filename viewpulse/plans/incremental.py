"""Incremental ingest: append to the lake only landing files no earlier run ingested.

Layout under the lake root:
  events/batch=<id>/    cleaned event rows of one run, with the source file_name of each row
  manifest/batch=<id>/  the distinct file names of that batch, written after the events

A batch counts only when its manifest was written completely (Spark's _SUCCESS marker), so the
append and the record of ingested files commit together. A run that stops before its manifest is
complete leaves a batch nobody reads; the next run ingests those files again under a new batch. Runs
must not overlap: one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.ingest import clean_events
from viewpulse.sources.decode import decode_records
from viewpulse.sources.landing import scan_log_lines
from viewpulse.sources.tables import EVENT_COLUMNS

EVENTS_DIR, MANIFEST_DIR = "events", "manifest"
SEED_BATCH = "seed"


def batch_path(lake_root: str, kind: str, batch: str) -> str:
    return f"{lake_root.rstrip('/')}/{kind}/batch={batch}"


def committed_batches(spark: SparkSession, lake_root: str) -> list[str]:
    """Batch ids whose manifest is complete, oldest name first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{lake_root.rstrip('/')}/{MANIFEST_DIR}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    batches = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                batches.append(name[len("batch="):])
    return sorted(batches)


def record_files(written: DataFrame, lake_root: str, batch: str) -> None:
    """Commit a batch by recording the file names of its written rows."""
    (written.select("file_name").filter(F.col("file_name").isNotNull()).distinct()
     .write.mode("overwrite").parquet(batch_path(lake_root, MANIFEST_DIR, batch)))


def write_batch(spark: SparkSession, rows: DataFrame, lake_root: str, batch: str) -> None:
    """Write a batch of event rows (8 columns plus file_name) without committing it."""
    rows.select(*EVENT_COLUMNS, F.col("file_name").cast("string")).write.mode("overwrite").parquet(
        batch_path(lake_root, EVENTS_DIR, batch)
    )


def seed_lake(spark: SparkSession, events: DataFrame, lake_root: str) -> None:
    """Start a lake from existing event rows (no source file recorded)."""
    if SEED_BATCH in committed_batches(spark, lake_root):
        return
    write_batch(spark, events.withColumn("file_name", F.lit(None).cast("string")), lake_root, SEED_BATCH)
    record_files(spark.read.parquet(batch_path(lake_root, EVENTS_DIR, SEED_BATCH)), lake_root, SEED_BATCH)


def ingested_files(spark: SparkSession, lake_root: str) -> DataFrame:
    batches = committed_batches(spark, lake_root)
    paths = [batch_path(lake_root, MANIFEST_DIR, b) for b in batches]
    if not paths:
        return spark.createDataFrame([], "file_name string")
    return spark.read.parquet(*paths).select("file_name").distinct()


def pending_lines(spark: SparkSession, log_lines: DataFrame, lake_root: str) -> DataFrame:
    """Landing lines of ingest files that no committed batch recorded."""
    return scan_log_lines(log_lines).join(ingested_files(spark, lake_root), "file_name", "left_anti")


def ingest_new_files(spark: SparkSession, log_lines: DataFrame, lake_root: str, batch: str | None = None) -> str | None:
    """One run: clean the lines of files not ingested before, append them and record the files.

    Returns the committed batch id, or None when there was nothing new.
    """
    batch = batch or uuid.uuid4().hex
    todo = pending_lines(spark, log_lines, lake_root)
    write_batch(spark, clean_events(decode_records(todo), keep=("file_name",)), lake_root, batch)
    written = spark.read.parquet(batch_path(lake_root, EVENTS_DIR, batch))
    if written.isEmpty():
        return None
    record_files(written, lake_root, batch)
    return batch


def lake_events(spark: SparkSession, lake_root: str, with_source: bool = False) -> DataFrame:
    """All committed event rows of the lake."""
    paths = [batch_path(lake_root, EVENTS_DIR, b) for b in committed_batches(spark, lake_root)]
    if not paths:
        raise FileNotFoundError(f"no committed batch under {lake_root}")
    df = spark.read.parquet(*paths)
    cols = [*EVENT_COLUMNS, "file_name"] if with_source else list(EVENT_COLUMNS)
    return df.select(*cols)

