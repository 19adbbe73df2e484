"""Warehouses the jobs publish to: a relational database over JDBC, the Spark catalog, or Parquet
tables under a folder. All three replace a table by default and raise on failure; connection
details always come from the caller. ``reads_files`` tells jobs whether reading a published table
back is as cheap as reading a staged Parquet copy."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from viewpulse.sources.lake import dataset_path, path_exists


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in a relational database reached over JDBC.

    ``properties`` carries user, password and driver; ``options`` carries write tuning such as
    batchsize, numPartitions or truncate. ``read_options`` has options by table name; partitionColumn,
    lowerBound, upperBound and numPartitions there let many tasks read a large table, which otherwise comes
    over one connection. Reads keep wall-clock timestamps unshifted (preferTimestampNTZ).
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, dict[str, str]] = field(default_factory=dict)
    reads_files = False

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        (df.write.format("jdbc").option("url", self.url).option("dbtable", table)
         .options(**self.properties).options(**self.options).mode(mode).save())

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return (spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
                .option("preferTimestampNTZ", "true").options(**self.properties)
                .options(**self.read_options.get(table, {})).load())


@dataclass(frozen=True)
class CatalogWarehouse:
    """Tables of the Spark catalog, optionally inside one database."""

    database: str | None = None
    reads_files = True

    def name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).saveAsTable(self.name(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        name = self.name(table)
        if not spark.catalog.tableExists(name):
            raise LookupError(f"warehouse table {name!r} does not exist")
        return spark.table(name)


@dataclass(frozen=True)
class ParquetWarehouse:
    """Tables stored as Parquet datasets under one folder, compressed with zstd, as the event tables take most of the disk."""

    root: str
    reads_files = True

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).option("compression", "zstd").parquet(dataset_path(self.root, table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = dataset_path(self.root, table)
        if not path_exists(spark, path):
            raise LookupError(f"warehouse table {table!r} does not exist at {path}")
        return spark.read.parquet(path)


# Session settings that select a JDBC warehouse for the ready-to-run jobs.
JDBC_URL_CONF = "spark.viewpulse.warehouse.url"
JDBC_PROPERTY_CONFS = {
    "user": "spark.viewpulse.warehouse.user",
    "password": "spark.viewpulse.warehouse.password",
    "driver": "spark.viewpulse.warehouse.driver",
}


def session_warehouse(spark: SparkSession, fallback_root: str):
    """The JDBC warehouse named by the session's settings, else Parquet tables under fallback_root."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        return ParquetWarehouse(fallback_root)
    props = {k: spark.conf.get(c, None) for k, c in JDBC_PROPERTY_CONFS.items()}
    return JdbcWarehouse(url, {k: v for k, v in props.items() if v})
