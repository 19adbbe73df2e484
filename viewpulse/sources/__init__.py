"""Readers and writers: input tables, landing files, the Parquet lake, the warehouse and the catalog."""
