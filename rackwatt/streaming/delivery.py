"""End-to-end stream that runs the three line processors on text files and delivers to each facility's bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.frames import with_columns
from rackwatt.functions.tags import extract_serialized_tag
from rackwatt.operators.enrich import match_pods, unresolved_pods
from rackwatt.operators.transforms import union_points
from rackwatt.plans import energy
from rackwatt.plans.ingest import filter_accepted_lines, rejected_lines, route_lines
from rackwatt.plans.intervals import build_interval_metrics
from rackwatt.plans.pods import render_labelled
from rackwatt.scratch import materialize
from rackwatt.sinks.buckets import Delivery, deliver
from rackwatt.sinks.line_protocol import render_metrics
from rackwatt.sinks.quarantine import quarantine, report_table, clear_valid_payloads
from rackwatt.sources.inventory import read_pod_labels
from rackwatt.sources.line_files import read_line_stream
from rackwatt.sources.line_protocol import parse_lines
from rackwatt.sources.tables import read_table
from rackwatt.streaming import operators
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
)


def start_line_delivery(
    spark: SparkSession,
    sensor_text: str,
    exporter_text: str,
    container_text: str,
    container_listings: str,
    output: str,
    delivery: Delivery,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream line protocol from three folders, and deliver joules, interval metrics and labelled lines to buckets.

    The folders may contain another job's text output. Each point is routed to a bucket by its ``facility_id`` tag.
    Malformed lines and undeliverable points are quarantined, and cgroups with no matching pod are reported.
    A delivery failure fails the batch, which is retried on restart. Container listings are read once at startup.
    """
    pods = materialize(
        read_pod_labels(read_table(spark, "container_listings", container_listings)),
        "pods",
    )
    feed_paths = {
        "sensor": sensor_text,
        "exporter": exporter_text,
        "container": container_text,
    }

    def process_batch(batch: MicroBatch) -> None:
        lines = batch.numbered(batch.rows.drop("received_at"))
        sensors, exports, containers = (
            parse_lines(lines.where(f"feed = '{feed}'").drop("feed"))
            for feed in feed_paths
        )
        sensors = batch.keep(energy.extract_sensor_power(sensors))
        exports = batch.keep(route_lines(exports).drop("raw_fields"))
        containers = batch.keep(clear_valid_payloads(containers.drop("fields"), "line"))
        batch.submit(
            quarantine,
            output,
            *map(rejected_lines, (sensors, exports, containers)),
            token=batch.token,
        )
        matched = match_pods(containers, pods)
        batch.submit(
            report_table(batch.spark, output, "unresolved_pods").append,
            unresolved_pods(matched),
            batch.token,
        )
        results = (
            _render_energy_batch(batch, sensors),
            _render_interval_batch(batch, exports),
            render_labelled(matched),
        )
        rendered = union_points(*(df.select("tags", "line", "error") for df in results))
        deliver(
            with_columns(rendered, facility_id=extract_serialized_tag("facility_id")),
            delivery,
            output,
            batch.token,
        )

    feed_streams = (
        with_columns(read_line_stream(spark, path, pace.max_files), feed=f"'{feed}'")
        for feed, path in feed_paths.items()
    )
    return start_stream(union_points(*feed_streams), process_batch, output, pace)


def _render_energy_batch(batch: MicroBatch, sensors: DataFrame) -> DataFrame:
    readings = energy.filter_valid_power_readings(sensors)
    joules = operators.energy_joules(
        batch, readings, energy.OUTPUT_KEYS, energy.POWER_COMPONENTS, energy.UNIT_KEYS
    )
    return energy.render_joules(joules)


def _render_interval_batch(batch: MicroBatch, exports: DataFrame) -> DataFrame:
    return render_metrics(
        build_interval_metrics(filter_accepted_lines(exports), operators.pairing(batch))
    )
