"""Report queries for energy, carbon, capacity, tenants and data quality."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.analytics import (
    capacity,
    energy,
    facilities,
    quality,
    servers,
    sketches,
    tenants,
)
from rackwatt.operators.transforms import union_points
from rackwatt.plans import facility, footprint, host
from rackwatt.queries.inputs import load, get_table_paths
from rackwatt.queries.jobs import container_cpu_metrics
from rackwatt.scratch import scratch_path
from rackwatt.sinks.buckets import VALUE_KEYS, last_writes
from rackwatt.sources.grid_polls import read_grid_history
from rackwatt.sources.inventory import read_pod_labels


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "exporter_samples")


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "host_points")


def _load_pod_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pod_labels(load(spark, data_dir, "container_listings"))


def _load_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility.build_item_metrics(
        *(
            load(spark, data_dir, name)
            for name in ("item_polls", "facilities", "monitor_hosts")
        )
    )


def server_energy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's energy consumption per clock hour."""
    return energy.server_energy_hourly(_load_samples(spark, data_dir))


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily server energy to instance, rack, facility and overall totals."""
    return energy.energy_rollup(_load_samples(spark, data_dir))


def top_energy_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten servers by energy consumption per facility and day."""
    return energy.top_energy_servers(_load_samples(spark, data_dir))


def server_carbon_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily emissions and renewable energy."""
    return energy.server_carbon_daily(
        _load_samples(spark, data_dir),
        facility.get_latest_grid_values(load(spark, data_dir, "grid_polls")),
    )


def server_energy_with_pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily energy, applying PUE to include its share of facility overhead."""
    return energy.server_energy_with_pue(
        _load_samples(spark, data_dir), _load_meter_readings(spark, data_dir)
    )


def counter_increase_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily increase, adjusted for resets on reboot, and its reset count."""
    return capacity.counter_increase_daily(_load_samples(spark, data_dir))


def resample_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each server's power to aligned five-minute intervals."""
    return capacity.resample_power(_load_samples(spark, data_dir))


def rack_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack's daily coincident peak power."""
    return capacity.rack_peak_power(resample_power(spark, data_dir))


def network_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th-percentile and peak throughput of each network interface."""
    return capacity.network_p95(_load_samples(spark, data_dir))


def downsample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the host job's points into five-minute and hourly tiers."""
    points = host.server_points(
        _load_points(spark, data_dir), load(spark, data_dir, "scrape_pages")
    )
    return capacity.downsample(
        last_writes(points, [*VALUE_KEYS, "server_id"]), scratch_path(spark, "tiers")
    )


def facility_power_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's hourly power flows, grid mix, and reported and metered PUE."""
    grid_history = read_grid_history(load(spark, data_dir, "grid_polls"))
    return facilities.facility_power_hourly(
        facility.merge_readings(_load_meter_readings(spark, data_dir), grid_history)
    )


def facility_carbon_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's daily energy supply, grid emissions and renewable share."""
    return facilities.facility_carbon_daily(facility_power_hourly(spark, data_dir))


def greenest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the lowest grid carbon intensity per facility and day."""
    return facilities.greenest_windows(
        facility.get_latest_grid_values(load(spark, data_dir, "grid_polls"))
    )


def server_power_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each server's total power, component power and CPU load per minute."""
    return servers.server_power_minutes(_load_points(spark, data_dir))


def component_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily energy by component."""
    return servers.component_energy_daily(server_power_minutes(spark, data_dir))


def idle_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return servers with consistently low CPU utilisation and their idle power draw."""
    return servers.idle_servers(server_power_minutes(spark, data_dir))


def gpu_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each GPU's daily utilisation and power."""
    return servers.gpu_usage_daily(_load_points(spark, data_dir))


def namespace_cpu_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum CPU seconds per tenant, facility and day."""
    return tenants.namespace_cpu_daily(
        container_cpu_metrics(spark, data_dir), _load_pod_labels(spark, data_dir)
    )


def namespace_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute measured server energy to tenants per facility and day."""
    minute_power = server_power_minutes(spark, data_dir)
    cpu_usage = container_cpu_metrics(spark, data_dir)
    return tenants.namespace_energy_daily(
        minute_power, cpu_usage, _load_pod_labels(spark, data_dir)
    )


def workload_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pod's hourly share of server energy, with facility overhead, emissions and renewable energy."""
    table_paths = get_table_paths(
        data_dir, "host_points", "scrape_pages", "container_listings"
    )
    table_paths |= get_table_paths(
        data_dir, "item_polls", "monitor_hosts", "facilities", "grid_polls"
    )
    return footprint.run_footprint(
        spark, **table_paths, output=scratch_path(spark, "footprint")
    )


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps with multiple samples for the same series."""
    return quality.conflicting_samples(_load_samples(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps per server and probe."""
    return quality.reporting_gaps(_load_points(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag and out-of-order point counts for each server."""
    return quality.arrival_lag(_load_points(spark, data_dir))


def metric_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measurement's tags and fields with counts and value ranges."""
    return quality.metric_catalogue(_load_points(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's daily and overall series cardinality; overall rows have a null ``utc_day``."""
    output_path = scratch_path(spark, "cardinality")
    sketches.load_series_sketches(_load_points(spark, data_dir), output_path)
    daily_sketches = sketches.series_sketch_table(spark, output_path).read()
    return union_points(
        *(
            sketches.count_series(daily_sketches, group_keys)
            for group_keys in (["facility_id", "utc_day"], ["facility_id"])
        )
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each gauge per facility."""
    return sketches.metric_quantiles(_load_points(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tag values that occur in at least 1% of points."""
    return sketches.frequent_tags(_load_points(spark, data_dir))
