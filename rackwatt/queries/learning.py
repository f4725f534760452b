"""Model-fitting queries: baselines, segmentation, power curves, forecasting, clustering and fault detection."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.analytics import baselines, compression, level_shifts
from rackwatt.catalogue import POWER_GAUGE
from rackwatt.models import faults, forecasts, power, profiles
from rackwatt.operators.ordered import compute_skew_boundaries
from rackwatt.operators.selectors import filter_measurement
from rackwatt.plans.facility import get_latest_grid_values
from rackwatt.queries.inputs import load
from rackwatt.queries.reports import server_energy_hourly, server_power_minutes
from rackwatt.scratch import materialize, scratch_path
from rackwatt.sources.exporter_samples import power_readings
from rackwatt.sources.tables import read_table


def _load_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_readings(load(spark, data_dir, "exporter_samples"))


def compress_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each power series into piecewise-constant segments with a maximum error of 10 W."""
    samples = load(spark, data_dir, "exporter_samples")
    skew_boundaries = compute_skew_boundaries(
        filter_measurement(samples, POWER_GAUGE), ["instance"]
    )
    return compression.compress_power_series(
        power_readings(samples), cuts=skew_boundaries
    )


def power_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's baseline power and dispersion, excluding sensor spikes."""
    return baselines.power_baseline(_load_power_readings(spark, data_dir))


def power_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each server's power history at persistent level shifts."""
    return level_shifts.power_level_shifts(_load_power_readings(spark, data_dir))


def fit_power_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's idle power and additional power at full load."""
    return power.fit_power_curves(server_power_minutes(spark, data_dir))


def estimate_unmetered_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict each server's power per minute from load and component readings."""
    minute_power = materialize(server_power_minutes(spark, data_dir), "power-minutes")
    model_table = power.power_model_table(spark, scratch_path(spark, "power-model"))
    model_table.replace(power.fit_power_model(minute_power))
    return power.predict_power(minute_power, model_table.read())


def forecast_server_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's actual and forecast hourly energy for the last day, training on earlier days."""
    return forecasts.forecast_server_energy(server_energy_hourly(spark, data_dir))


def forecast_grid_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's actual and forecast grid carbon intensity for the last day, training on earlier days."""
    return forecasts.forecast_grid_intensity(
        get_latest_grid_values(load(spark, data_dir, "grid_polls"))
    )


def cluster_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign servers to four clusters by the shape of their daily power profile."""
    return profiles.cluster_load_profiles(_load_power_readings(spark, data_dir))


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalled fans, stuck sensors and implausible readings per sensor and hour."""
    return faults.detect_sensor_faults(load(spark, data_dir, "host_points"))


def worn_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor faults on older servers, many of which report neither CPU load nor package power."""
    return faults.detect_sensor_faults(
        read_table(spark, "host_points", f"{data_dir}/aged_host_points.parquet")
    )
