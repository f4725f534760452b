"""Explicit schemas and readers for the Parquet landing tables.

The first column of an append-only table is its arrival sequence number, which is higher for later arrivals. Rows
with the same ``seq`` are duplicates of one record.
"""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.frames import estimated_bytes
from rackwatt.session import apply_defaults

_SITE_SCHEMA = (
    "server_id STRING, facility_id STRING, rack_id STRING, country_code STRING"
)

SCHEMAS = {
    "host_points": f"seq BIGINT, {_SITE_SCHEMA}, measurement STRING, tags MAP<STRING, STRING>, fields MAP<STRING, DOUBLE>, "
    "ts_ns BIGINT, received_at TIMESTAMP",
    "exporter_samples": "seq BIGINT, measurement STRING, instance STRING, device STRING, cpu STRING, mode STRING, "
    "tags MAP<STRING, STRING>, fields MAP<STRING, STRING>, ts_ns BIGINT, received_at TIMESTAMP",
    "metric_lines": "seq BIGINT, feed STRING, line STRING, received_at TIMESTAMP",
    "series_exports": "export_id BIGINT, facility_id STRING, rack_id STRING, polled_at TIMESTAMP, body STRING",
    "scrape_pages": f"scrape_id BIGINT, {_SITE_SCHEMA}, scraped_at TIMESTAMP, body STRING",
    "container_listings": "listing_id BIGINT, server_id STRING, listed_at TIMESTAMP, body STRING",
    "label_requests": "request_id BIGINT, server_id STRING, requested_at TIMESTAMP, body STRING",
    "server_maps": "map_id BIGINT, facility_id STRING, saved_at TIMESTAMP, body STRING",
    "item_polls": "poll_id BIGINT, facility_id STRING, poller STRING, hostid BIGINT, polled_at TIMESTAMP, body STRING",
    "grid_polls": "poll_id BIGINT, facility_id STRING, feed STRING, polled_at TIMESTAMP, body STRING",
    "facilities": "facility_id STRING, country_code STRING, grid_zone STRING, item_prefix STRING, "
    "monitor_host STRING, export_zone STRING",
    "monitor_hosts": "hostid BIGINT, facility_id STRING, host STRING",
}

# Tables whose rows are far more expensive to decode than to read.
_EXPENSIVE_TABLES = {"series_exports", "scrape_pages", "item_polls", "grid_polls"}
_SMALL_BYTES_PER_CORE = 2 << 20


def arrival_column(table: str) -> str:
    """Return the name of a table's arrival sequence column."""
    return SCHEMAS[table].split()[0]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since it may be a single row group. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the input ``table`` from a Parquet file or folder."""
    apply_defaults(spark)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    return repartition_if_small(df) if table in _EXPENSIVE_TABLES else df


def read_stream(
    spark: SparkSession, table: str, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the input ``table`` from a folder of Parquet files, reading at most ``max_files`` per micro-batch.

    Subfolders of any name are read recursively without partition discovery, so each file must contain all columns.
    """
    apply_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)
