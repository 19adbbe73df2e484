"""Replacing catalog tables so reruns are safe."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from viewpulse.sources.workspace import shared_root


def replace_table(df: DataFrame, name: str, location_root: str | None = None) -> str:
    """Make df the catalog table ``name``, in place of any earlier one.

    The rows are written before the old table leaves the catalog, so df may read it, and a failing
    query leaves it as it was.

    The new table's files go to a fresh folder under location_root (by default the session's shared
    folder), so no earlier file is touched and a stale folder can never block the rerun. Returns
    the folder written.
    """
    spark = df.sparkSession
    root = (location_root or f"{shared_root(spark)}/viewpulse/tables").rstrip("/")
    location = f"{root}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return location
