"""Helpers for locating and loading input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.sources.tables import read_table


def get_table_paths(data_dir: str, *tables: str) -> dict[str, str]:
    """Map each table name to its Parquet path, for use as job keyword arguments."""
    return {table: f"{data_dir}/{table}.parquet" for table in tables}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table(spark, table, get_table_paths(data_dir, table)[table])
