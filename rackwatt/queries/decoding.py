"""Queries that decode raw payloads into typed rows and serialize points as line protocol."""

import json

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import SITE_TAGS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.tags import serialize_tags
from rackwatt.operators.ordered import dedup_arrivals, dedup_stored_arrivals
from rackwatt.plans.host import build_gauge_metrics
from rackwatt.plans.validation import run_validation
from rackwatt.queries.inputs import load, get_table_paths
from rackwatt.scratch import scratch_path
from rackwatt.sinks import buckets, line_protocol
from rackwatt.sources import grid_polls, inventory, item_polls, scrape_pages
from rackwatt.sources.line_protocol import field_number, field_text, parse_lines
from rackwatt.sources.series_exports import block_samples, decode_exports, valid_blocks
from rackwatt.sources.tables import repartition_if_small


def read_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each valid line, and one row flagged as ``rejected`` per invalid line."""
    points = with_columns(
        parse_lines(
            repartition_if_small(dedup_arrivals(load(spark, data_dir, "metric_lines")))
        ),
        tags=serialize_tags(),
    )
    return points.selectExpr(
        "*", "explode_outer(raw_fields) AS (field, literal)"
    ).selectExpr(
        "seq",
        "measurement",
        "IF(error IS NULL, tags, NULL) AS tags",
        "field",
        f"{field_text('literal')} AS raw_value",
        f"{field_number('literal')} AS value",
        "ts_ns",
        "error IS NOT NULL AS rejected",
    )


def read_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples from valid exports, with both raw and UTC timestamps."""
    blocks = with_columns(
        valid_blocks(decode_exports(load(spark, data_dir, "series_exports"))),
        tags=serialize_tags(),
    )
    samples = block_samples(blocks, load(spark, data_dir, "facilities"))
    return samples.select(
        "export_id",
        "pos",
        "facility_id",
        "measurement",
        "tags",
        "value",
        "raw_ms",
        "ts_ns",
    )


def read_scrape_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric samples from the stored Prometheus exposition pages."""
    return scrape_pages.read_scrape_pages(
        load(spark, data_dir, "scrape_pages")
    ).selectExpr(
        "scrape_id",
        "line_no",
        "server_id",
        "measurement",
        f"{serialize_tags()} AS tags",
        "field",
        "value",
        "ts_ns",
    )


def read_item_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item in each successful monitoring poll."""
    items = item_polls.read_item_snapshots(load(spark, data_dir, "item_polls"))
    return items.select(
        "poll_id",
        "facility_id",
        "poller",
        "hostid",
        "item_key",
        "value",
        "clock",
        "valid",
    )


def read_grid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable entry of the carbon-intensity and renewable-share histories."""
    return grid_polls.read_grid_history(load(spark, data_dir, "grid_polls"))


def read_pod_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pod's current labels and their source listing."""
    pods = inventory.read_pod_labels(load(spark, data_dir, "container_listings"))
    return pods.selectExpr(
        "pod_id",
        "listing_id",
        "server_id",
        f"{serialize_tags('labels')} AS labels",
        "namespace",
    )


def read_server_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current server id for each facility and instance."""
    return inventory.read_server_map(load(spark, data_dir, "server_maps"))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, id and rejection reason of each quarantined JSON payload."""
    payload_tables = (
        "series_exports",
        "item_polls",
        "grid_polls",
        "container_listings",
        "label_requests",
        "server_maps",
    )
    rejected = run_validation(
        spark,
        **get_table_paths(data_dir, *payload_tables),
        output=scratch_path(spark, "validation"),
    )
    return rejected.select("source", "payload_id", "reason")


def write_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export host points with their site tags as line protocol and return the exported lines."""
    points = dedup_stored_arrivals(load(spark, data_dir, "host_points"))
    return line_protocol.write_line_protocol(
        points, scratch_path(spark, "export"), SITE_TAGS, "host_points"
    )


def record_delivery(bucket: str, lines: list[str]) -> str:
    """Acknowledge a batch with a JSON summary of its contents. Used as the sender for dry runs."""
    timestamps = [int(line.rpartition(" ")[2]) for line in lines]
    return json.dumps(
        {
            "bucket": bucket,
            "lines": len(lines),
            "first": min(timestamps),
            "last": max(timestamps),
        }
    )


def write_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a batched delivery of the host gauges and return statistics per facility bucket."""
    lines = line_protocol.render_metrics(
        build_gauge_metrics(load(spark, data_dir, "host_points"))
    )
    receipts = buckets.deliver(
        lines, buckets.Delivery(record_delivery), scratch_path(spark, "delivery")
    )
    batch_stats = receipts.selectExpr(
        "from_json(acknowledgement, 'bucket STRING, lines LONG, first LONG, last LONG') AS got"
    )
    return summarize(
        batch_stats,
        ["got.bucket AS bucket"],
        points="sum(got.lines)",
        first_ts_ns="min(got.first)",
        last_ts_ns="max(got.last)",
        batches="count(*)",
        largest_batch="max(got.lines)",
    )
