"""Validate all raw JSON payloads with the same decoders that the jobs use."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.sinks.quarantine import (
    quarantine,
    quarantine_table,
    to_quarantine_records,
)
from rackwatt.sources.grid_polls import decode_grid_polls
from rackwatt.sources.inventory import (
    decode_label_requests,
    decode_listings,
    decode_server_maps,
)
from rackwatt.sources.item_polls import decode_item_polls
from rackwatt.sources.series_exports import decode_exports
from rackwatt.sources.tables import arrival_column, read_table


def run_validation(
    spark: SparkSession,
    series_exports: str,
    item_polls: str,
    grid_polls: str,
    container_listings: str,
    label_requests: str,
    server_maps: str,
    output: str,
) -> DataFrame:
    """Quarantine error responses and empty, malformed or incomplete payloads, and return the quarantine table."""
    sources = (
        ("series_exports", series_exports, decode_exports),
        ("item_polls", item_polls, decode_item_polls),
        ("grid_polls", grid_polls, decode_grid_polls),
        ("container_listings", container_listings, decode_listings),
        ("label_requests", label_requests, decode_label_requests),
        ("server_maps", server_maps, decode_server_maps),
    )
    quarantine(
        output,
        *(
            to_quarantine_records(
                decode(read_table(spark, table, path)), table, arrival_column(table)
            )
            for table, path, decode in sources
        ),
    )
    return quarantine_table(spark, output).read()
