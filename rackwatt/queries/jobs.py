"""Queries that run the batch jobs and their individual branches against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.functions.times import arrived_within
from rackwatt.operators import enrich
from rackwatt.plans import backfill, facility, fleet, host, pods, store
from rackwatt.plans.energy import run_energy
from rackwatt.plans.ingest import parse_feed, run_ingest
from rackwatt.plans.intervals import run_intervals
from rackwatt.queries.inputs import load, get_table_paths
from rackwatt.scratch import scratch_path
from rackwatt.sources.inventory import read_pod_labels, read_server_map
from rackwatt.sources.series_exports import decode_exports
from rackwatt.streaming.replay import split_into_batches

_HOST_TABLES = ("host_points", "scrape_pages")
_FLEET_TABLES = ("series_exports", "server_maps", "facilities")
_METER_TABLES = ("item_polls", "monitor_hosts", "facilities")


def host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the host job and return the stored server points."""
    return host.run_host(
        spark,
        **get_table_paths(data_dir, *_HOST_TABLES),
        output=scratch_path(spark, "host"),
    )


def host_gauge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host job's power, fan, GPU and CPU gauges."""
    return host.build_gauge_metrics(load(spark, data_dir, "host_points"))


def host_counter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host job's network and disk counter deltas."""
    return host.build_counter_metrics(load(spark, data_dir, "host_points"))


def container_cpu_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host job's CPU utilization per container, as a fraction."""
    return host.container_cpu_metrics(load(spark, data_dir, "scrape_pages"))


def fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet job and return the stored server points."""
    return fleet.run_fleet(
        spark,
        **get_table_paths(data_dir, *_FLEET_TABLES),
        output=scratch_path(spark, "fleet"),
    )


def fleet_first_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first sample in each selected export's one-hour lookback window."""
    return fleet.run_first_samples(
        spark,
        **get_table_paths(data_dir, *_FLEET_TABLES),
        output=scratch_path(spark, "first-samples"),
    )


def unknown_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances that appear in exports but are missing from the inventory."""
    exports, server_maps, facilities = (
        load(spark, data_dir, table) for table in _FLEET_TABLES
    )
    return fleet.unknown_instances(
        decode_exports(exports), read_server_map(server_maps), facilities
    )


def facility_item_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new meter readings from each poller."""
    return facility.run_items(
        spark,
        **get_table_paths(data_dir, *_METER_TABLES),
        output=scratch_path(spark, "meters"),
    )


def missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls in which each expected meter was missing or invalid."""
    polls, hosts, facilities = (load(spark, data_dir, table) for table in _METER_TABLES)
    items = facility.extract_meter_items(
        facility.decode_meter_polls(polls, facilities, hosts)
    )
    return facility.missing_items(items, enrich.resolve_meter_hosts(facilities, hosts))


def grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the grid polls in two successive batches and return the grid table."""
    output = scratch_path(spark, "grid")
    facilities = load(spark, data_dir, "facilities")
    for polls in split_into_batches(load(spark, data_dir, "grid_polls"), "poll_id", 2):
        facility.upsert_grid_values(polls, facilities, output)
    return facility.grid_table(spark, output).read().drop("pos")


def facility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the facility job and return the stored facility points."""
    return facility.run_facility(
        spark,
        **get_table_paths(data_dir, *_METER_TABLES, "grid_polls"),
        output=scratch_path(spark, "facility"),
    )


def load_facility_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the host, fleet and facility jobs and summarize the resulting bucket contents."""
    table_paths = get_table_paths(
        data_dir, *_HOST_TABLES, *_FLEET_TABLES, *_METER_TABLES, "grid_polls"
    )
    return store.run_buckets(
        spark, **table_paths, output=scratch_path(spark, "buckets")
    )


def merge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the host points in two successive batches and return one row per stored point and field."""
    output = scratch_path(spark, "points")
    for points in split_into_batches(load(spark, data_dir, "host_points"), "seq", 2):
        store.load_points(points, output)
    fields = (
        store.point_table(spark, output)
        .read()
        .selectExpr("*", "inline(writes)", "size(writes) AS field_count")
    )
    return fields.select(
        "measurement", "tags", "ts_ns", "field", "value", "seq", "field_count"
    )


def ingest_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exporter lines into keyed tables and read them back."""
    return run_ingest(
        spark,
        **get_table_paths(data_dir, "metric_lines"),
        output=scratch_path(spark, "ingest"),
    )


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval job and return the stored energy in kWh and counter deltas."""
    return run_intervals(
        spark,
        **get_table_paths(data_dir, "metric_lines"),
        output=scratch_path(spark, "intervals"),
    )


def energy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the energy job and return the stored energy in joules."""
    return run_energy(
        spark,
        **get_table_paths(data_dir, "metric_lines"),
        output=scratch_path(spark, "energy"),
    )


def backfill_late_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings that arrived over a minute late and return the energy table with each row's upsert outcome."""
    output = scratch_path(spark, "backfill")
    samples = load(spark, data_dir, "exporter_samples")
    backfill.upsert_energy(samples.where(arrived_within(60)), output, "on-time")
    backfill.upsert_energy(samples.where(f"NOT {arrived_within(60)}"), output, "late")
    return backfill.read_upsert_outcomes(spark, output, "late")


def attach_pod_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the container lines that were enriched with pod labels."""
    table_paths = get_table_paths(data_dir, "metric_lines", "container_listings")
    return pods.run_pod_labels(
        spark, **table_paths, output=scratch_path(spark, "pod-labels")
    )


def unresolved_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cgroups whose lines cannot be matched to pod labels."""
    points = parse_feed(load(spark, data_dir, "metric_lines"), "container")
    return enrich.unresolved_pods(
        enrich.match_pods(
            points, read_pod_labels(load(spark, data_dir, "container_listings"))
        )
    )


def lookup_pod_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for each pod id in each label request."""
    table_paths = get_table_paths(data_dir, "label_requests", "container_listings")
    return pods.run_label_lookup(
        spark, **table_paths, output=scratch_path(spark, "label-lookup")
    )


def pod_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the container listings in two successive batches and return the pod label history."""
    output = scratch_path(spark, "label-history")
    for listings in split_into_batches(
        load(spark, data_dir, "container_listings"), "listing_id", 2
    ):
        pods.upsert_label_history(listings, output)
    return pods.history_table(spark, output).read().drop("last_listing_id")
