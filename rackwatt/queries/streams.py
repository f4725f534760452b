"""Queries that replay a data directory through the streaming jobs and operators, restarting between micro-batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.operators.counters import counter_diff, sum_interval_deltas
from rackwatt.operators.energy import energy_kwh
from rackwatt.operators.enrich import attach_server_id
from rackwatt.plans.facility import grid_table
from rackwatt.plans.ingest import read_keyed_tables
from rackwatt.plans.pods import read_labelled
from rackwatt.queries.inputs import load, get_table_paths
from rackwatt.scratch import scratch_path
from rackwatt.sinks.buckets import live_buckets
from rackwatt.sinks.tables import results_table
from rackwatt.sources.exporter_samples import DEVICE_KEYS, device_series, power_series
from rackwatt.sources.host_points import chassis_power, gpu_power, package_power
from rackwatt.sources.inventory import read_server_map
from rackwatt.sources.item_polls import ITEM_KEYS, item_series
from rackwatt.sources.series_exports import decode_exports, valid_blocks
from rackwatt.sources.tables import read_stream
from rackwatt.streaming import (
    exporters,
    facilities,
    lines,
    monitoring,
    operators,
    servers,
)
from rackwatt.streaming.batches import MicroBatch, stream_to_table
from rackwatt.streaming.replay import replay


def _replay(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str,
    **options
) -> str:
    """Replay ``tables`` through a streaming job and return its output directory."""
    output = scratch_path(spark, "stream")
    replay(
        spark,
        partial(start, spark, output=output),
        get_table_paths(data_dir, *tables),
        **options
    )
    return output


def _replay_step(
    spark: SparkSession,
    data_dir: str,
    table: str,
    preprocess: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[MicroBatch], DataFrame],
) -> DataFrame:
    """Replay one table through the stateless ``preprocess`` and then ``process_batch``, and return all output rows."""

    def start(session: SparkSession, output: str, **input_paths: str) -> StreamingQuery:
        return stream_to_table(
            preprocess(read_stream(session, table, input_paths[table])),
            process_batch,
            output,
        )

    return results_table(spark, _replay(spark, data_dir, start, table)).read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay metric lines through streaming ingestion and return the keyed tables."""
    return read_keyed_tables(
        spark, _replay(spark, data_dir, lines.start_ingest, "metric_lines", batches=3)
    )


def stream_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy in kWh and counter deltas from streamed exporter samples."""
    return results_table(
        spark, _replay(spark, data_dir, exporters.start_intervals, "exporter_samples")
    ).read()


def stream_energy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy in joules from streamed sensor lines."""
    output = _replay(spark, data_dir, lines.start_energy, "metric_lines")
    return results_table(spark, output).read().drop("line", "error")


def stream_pod_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich container lines with their pod's labels as of the time each line was received."""
    listings_table = "container_listings"
    return read_labelled(
        spark,
        _replay(
            spark,
            data_dir,
            lines.start_pod_labels,
            "metric_lines",
            listings_table,
            ahead=[listings_table],
        ),
    )


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay exporter samples and return the latest row for each series key."""
    return exporters.latest_table(
        spark, _replay(spark, data_dir, exporters.start_latest, "exporter_samples")
    ).read()


def stream_host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gauges and counter deltas from streamed host points."""
    return live_buckets(
        spark, _replay(spark, data_dir, servers.start_host, "host_points")
    ).read()


def stream_container_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute container CPU busy fractions from streamed scrape pages."""
    return live_buckets(
        spark, _replay(spark, data_dir, servers.start_container_cpu, "scrape_pages")
    ).read()


def stream_fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute server metrics from a stream of overlapping exports."""
    start = partial(
        servers.start_fleet, **get_table_paths(data_dir, "server_maps", "facilities")
    )
    return (
        live_buckets(spark, _replay(spark, data_dir, start, "series_exports"))
        .read()
        .drop("measurement", "seq")
    )


def stream_facility_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract meter readings from streamed item polls."""
    start = partial(
        facilities.start_items,
        **get_table_paths(data_dir, "monitor_hosts", "facilities")
    )
    return live_buckets(spark, _replay(spark, data_dir, start, "item_polls")).read()


def stream_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history redelivered by each grid poll and return the resulting grid table."""
    start = partial(facilities.start_grid, **get_table_paths(data_dir, "facilities"))
    return (
        grid_table(spark, _replay(spark, data_dir, start, "grid_polls"))
        .read()
        .drop("pos")
    )


def stream_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's traffic totals per five-minute window."""
    output = _replay(spark, data_dir, exporters.start_device_totals, "exporter_samples")
    return exporters.device_totals_table(spark, output).read()


def stream_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's network and disk totals per sampling interval."""
    output = _replay(
        spark, data_dir, exporters.start_interval_totals, "exporter_samples"
    )
    return (
        exporters.interval_totals_table(spark, output)
        .read()
        .withColumnRenamed("parts", "devices")
    )


def stream_carbon_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly server carbon emissions per facility."""
    output = _replay(
        spark, data_dir, exporters.start_carbon, "exporter_samples", "grid_polls"
    )
    return (
        exporters.carbon_table(spark, output)
        .read()
        .where("kwh IS NOT NULL")
        .drop("revision")
    )


def stream_power_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window power statistics per rack."""
    output = _replay(
        spark, data_dir, monitoring.start_power_windows, "exporter_samples"
    )
    return monitoring.power_windows_table(spark, output).read().drop("sum_watts")


def stream_power_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and cleared power alerts."""
    output = _replay(spark, data_dir, monitoring.start_power_alerts, "exporter_samples")
    return monitoring.alerts_table(spark, output).read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows during which each agent was reporting."""
    return monitoring.sessions_table(
        spark, _replay(spark, data_dir, monitoring.start_sessions, "host_points")
    ).read()


def stream_counter_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates from streamed network and disk counter samples."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return counter_diff(
            batch.rows,
            DEVICE_KEYS,
            ["value"],
            ratio=True,
            pair=operators.pairing(batch),
        )

    return _replay_step(
        spark, data_dir, "exporter_samples", device_series, process_batch
    )


def stream_energy_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy in kWh per interval from streamed power readings."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return energy_kwh(batch.rows, ["instance"], pair=operators.pairing(batch))

    return _replay_step(
        spark, data_dir, "exporter_samples", power_series, process_batch
    )


def stream_interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas from streamed network and disk counter samples, for intervals shorter than a day."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return sum_interval_deltas(
            batch.rows, DEVICE_KEYS, "value", pair=operators.pairing(batch)
        ).drop("parts")

    return _replay_step(
        spark, data_dir, "exporter_samples", device_series, process_batch
    )


def stream_server_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's total energy in joules from streamed host agent points."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return operators.energy_joules(batch, batch.rows, ["server_id"], ["watts"])

    return _replay_step(spark, data_dir, "host_points", chassis_power, process_batch)


def stream_cpu_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and DRAM energy in joules, buffering unpaired readings until the matching reading arrives."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return operators.energy_joules(
            batch, batch.rows, ["server_id"], ["cpu_watts", "dram_watts"], ["package"]
        )

    return _replay_step(spark, data_dir, "host_points", package_power, process_batch)


def stream_gpu_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's GPU energy in joules, finalizing each sum when a later timestamp arrives."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return operators.energy_joules(
            batch, batch.rows, ["server_id"], ["watts"], ["gpu"]
        )

    return _replay_step(spark, data_dir, "host_points", gpu_power, process_batch)


def stream_dedup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stale power readings and deduplicate unchanged values, re-emitting them after ten minutes."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        new_readings = operators.drop_stale(batch, batch.rows, ["instance"])
        return (
            operators.dedup_values(batch, new_readings, ["instance"], ["watts"])
            .where("fresh")
            .drop("fresh")
        )

    return _replay_step(
        spark, data_dir, "exporter_samples", power_series, process_batch
    )


def stream_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items from all monitored hosts whose clock has changed since the same poller last polled them."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        return operators.drop_repeated_clock(batch, batch.rows, ITEM_KEYS, ["poll_id"])

    return _replay_step(spark, data_dir, "item_polls", item_series, process_batch)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed exports with their server ID, reloading the inventory for each micro-batch."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        enriched = attach_server_id(
            valid_blocks(batch.rows),
            read_server_map(load(batch.spark, data_dir, "server_maps")),
        )
        return enriched.select(
            "export_id", "facility_id", "measurement", "instance", "server_id"
        )

    return _replay_step(
        spark, data_dir, "series_exports", decode_exports, process_batch
    )
