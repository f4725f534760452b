"""Queries that apply each ordered time-series operator to its intended input series."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import CPU_SECONDS
from rackwatt.frames import evaluate_once, with_columns
from rackwatt.functions.numbers import numeric_fields
from rackwatt.functions.tags import serialize_tags
from rackwatt.functions.times import NS_PER_SECOND
from rackwatt.operators import counters, dedup, energy, ordered, scripts
from rackwatt.plans import intervals
from rackwatt.queries.decoding import read_series_export
from rackwatt.queries.inputs import load
from rackwatt.scratch import materialize
from rackwatt.sources.exporter_samples import (
    ALL_COUNTERS,
    DEVICE_KEYS,
    SERIES_KEYS,
    counter_series,
    device_series,
    power_readings,
    power_series,
    sample_pairing,
)
from rackwatt.sources.host_points import chassis_power, gpu_power, package_power
from rackwatt.sources.item_polls import ITEM_KEYS, item_series

CORE_KEYS = ("instance", "cpu")


def energy_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's energy consumption in kWh per sampling interval."""
    return intervals.compute_server_energy(load(spark, data_dir, "exporter_samples"))


def with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each power reading with the previous reading for the same instance."""
    return ordered.with_previous(
        power_series(load(spark, data_dir, "exporter_samples")), ["instance"], ["watts"]
    )


def filter_valid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of consecutive power readings that are less than a day apart."""
    return counters.filter_valid_intervals(with_previous(spark, data_dir))


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta between consecutive samples of each network and disk counter."""
    return counters.counter_delta(
        device_series(load(spark, data_dir, "exporter_samples")), DEVICE_KEYS, ["value"]
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time each core spent in each CPU mode."""
    cpu_seconds = counter_series(
        load(spark, data_dir, "exporter_samples"), [CPU_SECONDS]
    ).drop("measurement", "device")
    return counters.counter_rate(cpu_seconds, [*CORE_KEYS, "mode"], ["value"])


def busy_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time each core was busy from its idle counter."""
    idle_seconds = counter_series(
        load(spark, data_dir, "exporter_samples"), [CPU_SECONDS]
    ).where("mode = 'idle'")
    return counters.busy_fraction(
        idle_seconds.select(*CORE_KEYS, "ts_ns", "seq", "value"), CORE_KEYS, ["value"]
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's value, delta and per-second rate between consecutive samples."""
    samples = load(spark, data_dir, "exporter_samples")
    pairs = counters.build_intervals(
        counter_series(samples),
        SERIES_KEYS,
        ["value"],
        sample_pairing(samples, ALL_COUNTERS),
    )
    rates = with_columns(
        pairs,
        delta=counters.increase_expr("value"),
        rate=counters.rate_per_second_expr("value"),
    )
    return rates.select(*SERIES_KEYS, "ts_ns", "prev_ts_ns", "value", "delta", "rate")


def sum_interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum network and disk counter deltas across devices per instance and sampling interval."""
    return intervals.compute_device_increases(load(spark, data_dir, "exporter_samples"))


def non_idle_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each interval that a core spent in non-idle modes."""
    samples = load(spark, data_dir, "exporter_samples")
    cpu_seconds = counter_series(samples, [CPU_SECONDS]).drop("measurement", "device")
    return counters.non_idle_fraction(
        cpu_seconds, pair=sample_pairing(samples, [CPU_SECONDS])
    )


def hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average power between consecutive readings of each facility energy meter."""
    keys = ["facility_id", "hostid", "item_key"]
    meters = item_series(load(spark, data_dir, "item_polls")).where(
        "endswith(item_key, '_Energy_Meter_Wh')"
    )
    readings = materialize(
        meters.selectExpr(*keys, "ts_ns", "poll_id AS seq", "value"), "energy-meters"
    )
    rates = counters.hourly_rate(readings, keys, "value")
    return rates.selectExpr(
        *keys,
        f"ts_ns DIV {NS_PER_SECOND} AS clock",
        "amount AS delta_wh",
        "per_hour AS avg_watts",
    )


def pair_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU, DRAM and total power of each CPU package."""
    package_readings = package_power(load(spark, data_dir, "host_points"))
    return energy.pair_fields(
        package_readings, ["server_id", "package"], "cpu_watts", "dram_watts"
    )


def sum_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum GPU power per server and timestamp."""
    readings = energy.get_first_values(
        gpu_power(load(spark, data_dir, "host_points")), ["server_id", "gpu"], ["watts"]
    )
    return energy.sum_by_time(readings, ["server_id"], "watts")


def server_energy_joules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's total energy in joules per interval from its host agent's points."""
    return energy.server_energy_joules(
        chassis_power(load(spark, data_dir, "host_points")), ["server_id"]
    )


def cpu_energy_joules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's CPU and DRAM energy in joules per interval."""
    return energy.cpu_energy_joules(
        package_power(load(spark, data_dir, "host_points")), ["server_id"]
    )


def gpu_energy_joules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's GPU energy in joules per interval."""
    return energy.gpu_energy_joules(
        gpu_power(load(spark, data_dir, "host_points")), ["server_id"]
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each series key."""
    return intervals.get_latest_samples(load(spark, data_dir, "exporter_samples"))


def dedup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive host points with unchanged values, keeping at least one every ten minutes."""
    keys = ["server_id", "measurement", "tags"]
    points = load(spark, data_dir, "host_points")
    series = evaluate_once(
        points,
        tags=serialize_tags(),
        numbers=f"sort_array(map_entries({numeric_fields()}))",
    )
    series = series.where("size(numbers) > 0").select("seq", *keys, "ts_ns", "numbers")
    skew_boundaries = ordered.compute_skew_boundaries(
        points, ["server_id", "measurement"]
    )
    return dedup.dedup_values(series, keys, ["numbers"], cuts=skew_boundaries).drop(
        "numbers"
    )


def drop_repeated_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose clock has changed since the same poller last polled them."""
    polls = load(spark, data_dir, "item_polls")
    skew_boundaries = ordered.compute_skew_boundaries(
        polls, ["facility_id", "poller", "hostid"], "poll_id"
    )
    return dedup.drop_repeated_clock(
        item_series(polls), ITEM_KEYS, ["poll_id"], skew_boundaries
    )


def drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported samples that are newer than all previously exported samples in their series."""
    keys = ["facility_id", "measurement", "tags"]
    samples = read_series_export(spark, data_dir).select(
        "export_id", "pos", *keys, "ts_ns", "value"
    )
    return dedup.drop_stale(
        materialize(samples, "exported-samples"), keys, ["export_id", "pos"]
    )


def apply_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter power readings with a 25-watt deadband, run as a user-defined script."""
    readings = power_readings(load(spark, data_dir, "exporter_samples"))
    schema = "instance STRING, ts_ns BIGINT, watts DOUBLE, skipped BIGINT"
    constants = {"band": 25}
    return scripts.apply_per_series(
        readings,
        ["instance"],
        scripts.dead_band,
        schema,
        constants,
        may_start_cold=True,
    )
