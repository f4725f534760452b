"""Streaming versions of the host and fleet jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.operators.ordered import dedup_arrivals
from rackwatt.operators.selectors import Selector
from rackwatt.operators.transforms import filter_probes, union_points
from rackwatt.plans import fleet, host
from rackwatt.scratch import materialize
from rackwatt.sinks.buckets import Delivery, deliver, live_buckets
from rackwatt.sinks.line_protocol import render_metrics
from rackwatt.sinks.quarantine import quarantine, report_table, clear_valid_payloads
from rackwatt.sources.inventory import read_server_map
from rackwatt.sources.series_exports import decode_exports
from rackwatt.sources.tables import read_stream, read_table
from rackwatt.streaming import operators
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
)


def _emit(batch: MicroBatch, points: DataFrame, delivery: Delivery | None) -> None:
    buckets = live_buckets(batch.spark, batch.output)
    buckets.append(points, batch.token)
    if delivery:
        deliver(
            render_metrics(buckets.last_load()), delivery, batch.output, batch.token
        )


def start_host(
    spark: SparkSession,
    host_points: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    probe_lists: Mapping[str, host.DeviceAllowlists] | None = None,
    delivery: Delivery | None = None,
) -> StreamingQuery:
    """Rename gauges and compute counter deltas as points arrive. Late gauges are kept; late counters are dropped."""

    def process_batch(batch: MicroBatch) -> None:
        gauges = batch.unseen(
            dedup_arrivals(filter_probes(batch.rows, host.GAUGE_PROBES)), ["seq"]
        )
        counters = host.build_counter_metrics(
            batch.rows, operators.pairing(batch), probe_lists
        )
        _emit(
            batch,
            union_points(host.build_gauge_metrics(gauges, has_copies=False), counters),
            delivery,
        )

    points = read_stream(spark, "host_points", host_points, pace.max_files).drop(
        "received_at"
    )
    return start_stream(points, process_batch, output, pace)


def start_container_cpu(
    spark: SparkSession,
    scrape_pages: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    delivery: Delivery | None = None,
) -> StreamingQuery:
    """Deduplicate unchanged container counters and compute CPU utilization as scrape pages arrive."""

    def process_batch(batch: MicroBatch) -> None:
        batch.submit(
            quarantine,
            output,
            host.get_rejected_page_lines(batch.rows),
            token=batch.token,
        )
        samples = host.extract_container_samples(batch.rows)
        new_samples = operators.drop_stale(
            batch, samples, host.CONTAINER_KEYS, host.PAGE_ARRIVAL
        )
        deduped_df = operators.dedup_values(
            batch, new_samples, host.LABEL_KEYS, ["value"]
        )
        _emit(
            batch,
            host.compute_container_utilization(deduped_df, emit="fresh"),
            delivery,
        )

    return start_stream(
        read_stream(spark, "scrape_pages", scrape_pages, pace.max_files),
        process_batch,
        output,
        pace,
    )


def start_fleet(
    spark: SparkSession,
    series_exports: str,
    server_maps: str,
    facilities: str,
    output: str,
    selectors: Sequence[Selector] = fleet.SELECTORS,
    pace: TriggerConfig = AVAILABLE_NOW,
    delivery: Delivery | None = None,
) -> StreamingQuery:
    """Run the fleet job on overlapping exports as they arrive. The inventory is read once at startup."""
    facilities_df = materialize(
        read_table(spark, "facilities", facilities), "facilities"
    )
    servers_df = materialize(
        read_server_map(read_table(spark, "server_maps", server_maps)), "servers"
    )

    def process_batch(batch: MicroBatch) -> None:
        blocks = batch.keep(clear_valid_payloads(decode_exports(batch.rows)))
        batch.submit(
            quarantine, output, fleet.rejected_blocks(blocks), token=batch.token
        )
        for name, report in fleet.reports(
            blocks, servers_df, facilities_df, selectors
        ).items():
            batch.submit(
                report_table(batch.spark, output, name).append, report, batch.token
            )
        samples = fleet.sited_samples(blocks, servers_df, facilities_df, selectors)
        _emit(batch, fleet.server_points(samples, operators.pairing(batch)), delivery)

    return start_stream(
        read_stream(spark, "series_exports", series_exports, pace.max_files),
        process_batch,
        output,
        pace,
    )
