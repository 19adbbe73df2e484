"""The Parquet lake: named datasets under a lake root, written and read through one path rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("overwrite", "append")


def dataset_path(root: str, name: str) -> str:
    """The one path rule shared by writers and readers: <root>/<name>."""
    if not name or "/" in name:
        raise ValueError(f"invalid dataset name {name!r}")
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_dataset(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> str:
    """Write df as the dataset ``name`` under ``root``; overwrite replaces it, append adds to it.

    Errors propagate, so a failed write fails the job instead of being reported as success.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    path = dataset_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the dataset ``name`` under ``root``; raise FileNotFoundError naming the path if absent."""
    path = dataset_path(root, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"lake dataset {name!r} does not exist at {path}")
    return spark.read.parquet(path)
