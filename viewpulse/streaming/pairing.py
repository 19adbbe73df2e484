"""The paired event log as a stream: start and stop events find each other while rows arrive in any order.

Each box's timeline is cut into days, and the state store keeps the rows of every (box, day). When rows arrive, only
the days they belong to are put in order and written anew, whatever the length of the log, and even a box that sends a
large share of all rows is spread over many keys. Each such day is written under the number of the batch, and its newest
version counts. So a late row between a start and its stop breaks their pair.

Successors are found when the result is read. That of a day's last event is the first event of the box's next day with
any, which needs one row per box and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators import events as ev
from viewpulse.streaming.jobs import run_available
from viewpulse.streaming.sources import EVENT_SCHEMA, event_stream

#: Columns of the streamed paired log.
PAIRED_STREAM_COLUMNS: tuple[str, ...] = (
    "user_id", "event", "session_ts", "millis", "log_id", "item_id", "play_sec", "next_event", "next_ts",
    "vod_session_sec", "iptv_session_sec", "ts_session_sec", "session_sec",
)

DAY_MINUTES = 24 * 60

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What a day keeps of its rows, in the order that sorts them. Rows that differ in nothing but their application give the
# same results in any order.
_ROW_COLUMNS = tuple(c for c in ev.EVENT_ORDER if c != "app_name")
_ROW = ", ".join(f"{c}: {EVENT_SCHEMA[c].dataType.simpleString()}" for c in _ROW_COLUMNS)
_DAYS = f"user_id string, bucket long, rows array<struct<{_ROW}>>, first struct<{_ROW}>, batch long"


def box_days(events: DataFrame, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """(user_id, bucket, rows): the rows of each box and day in order. Of a stream, the days that changed."""
    bucket = ev._bucket(bucket_minutes, (F.rand(0) * 1e6).cast("long"))
    return (events.withColumn("bucket", bucket).groupBy("user_id", "bucket")
            .agg(F.sort_array(F.collect_list(F.struct(*_ROW_COLUMNS))).alias("rows")))


def paired_sessions(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """Pair the events available at source with all that came before, and return the whole paired log.

    out holds one folder per batch. A batch that runs again after a failure starts from the same state and
    replaces its folder.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keeps the state on disk; the query keeps the setting it starts with
    try:
        days = box_days(event_stream(spark, source, max_files_per_trigger), bucket_minutes)
        query = (days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, n: batch.withColumn("first", F.get("rows", F.lit(0))).write.mode("overwrite")
                               .parquet(f"{out.rstrip('/')}/batch={n}"))
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    run_available(query)
    return read_paired_log(spark, out)


def read_paired_log(spark: SparkSession, out: str) -> DataFrame:
    """The paired log as of the last batch, from the newest version of every day."""
    versions = spark.read.schema(_DAYS).parquet(out)
    of_box = Window.partitionBy("user_id").orderBy("bucket")
    newest = F.max(F.struct("batch", "first.event", "first.session_ts")).alias("head")
    heads = versions.groupBy("user_id", "bucket").agg(newest).select(
        F.col("user_id").alias("_user"), F.col("bucket").alias("_bucket"), F.col("head.batch").alias("_batch"),
        F.lead("head").over(of_box).alias("_following"))
    current = versions.join(heads, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("bucket") == F.col("_bucket"))
                            & (F.col("batch") == F.col("_batch")))

    def following(column: str) -> Column:
        return F.concat(F.slice(F.col(f"rows.{column}"), 2, F.size("rows")), F.array(f"_following.{column}"))

    lists = current.select("user_id", "rows", following("event").alias("next_event"), following("session_ts").alias("next_ts"))
    linked = lists.select("user_id", F.explode(F.arrays_zip("rows", "next_event", "next_ts")).alias("x")).select(
        "user_id", "x.rows.*", "x.next_event", "x.next_ts")
    return ev.pair_durations(linked).select(*PAIRED_STREAM_COLUMNS)
