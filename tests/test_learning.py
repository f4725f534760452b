"""Tests for models with no reference SQL, validated against exact brute-force results or held-out data."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from rackwatt.analytics.baselines import power_baseline
from rackwatt.analytics.compression import compress_power_series
from rackwatt.analytics.level_shifts import power_level_shifts
from rackwatt.catalogue import PACKAGE_POWER, POWER_SENSOR
from rackwatt.frames import with_columns
from rackwatt.models import faults, forecasts, power, profiles
from rackwatt.queries import learning, reports
from rackwatt.queries.inputs import load
from rackwatt.scratch import materialize
from rackwatt.sources.exporter_samples import power_readings
from tests.rows import SECOND, make_df, from_epoch_seconds, values

_RNG = random.Random(7)
WATTS = {
    "single": [5.0],
    "flat": [0.1] * 130,
    "on the limit": [100.1] * 9 + [200.7],
    "spiky": [
        _RNG.gauss(200, 5) + _RNG.choice([0] * 30 + [40, 900, -200]) for _ in range(200)
    ],
    "stepped": [
        level + _RNG.randrange(5)
        for level in [100.0] * 40 + [180.0] * 50 + [130.0] * 30 + [400.0] * 10
    ],
    "symmetric": [0.0] * 30 + [50.0] * 30 + [0.0] * 30,
    **{
        f"tied {low} {high}": [low] * 24 + [high] * 23 + [low] * 24
        for low, high in itertools.product(
            [106.3, 0.7, 1e6 + 0.1, 99.9], [302.7, 110.1, 1e6 + 0.3]
        )
    },
    "on a high limit": [1e6 + 0.1] * 9 + [1e6 + 0.8],
    "ramp": [-0.5 * step for step in range(150)],
}
parametrize_task_rows = pytest.mark.parametrize("task_rows", [1_000_000, 1])


def make_readings_df(
    spark, watts_by_instance: dict[str, list[float]], step_s: int = 300
):
    rows = [
        (instance, i * step_s * SECOND, watts)
        for instance, readings in watts_by_instance.items()
        for i, watts in enumerate(readings)
    ]
    return make_df(
        spark,
        "instance STRING, ts_ns BIGINT, watts DOUBLE",
        random.Random(0).sample(rows, len(rows)),
    )


def squared_error(readings: list[Fraction]) -> Fraction:
    return sum(watts * watts for watts in readings) - sum(readings) ** 2 / len(readings)


@parametrize_task_rows
def test_baselines_match_exact_sigma_clipping(spark, task_rows):
    def sigma_clip(readings, iterations=0):
        mean = sum(readings) / len(readings)
        variance = squared_error(readings) / len(readings)
        inliers = [watts for watts in readings if (watts - mean) ** 2 <= 9 * variance]
        return (
            sigma_clip(inliers, iterations + 1)
            if inliers != readings
            else (len(inliers), iterations, float(mean), math.sqrt(variance))
        )

    actual = {
        row[0]: row[1:]
        for row in values(
            power_baseline(make_readings_df(spark, WATTS), task_rows=task_rows)
        )
    }
    assert actual == {
        instance: pytest.approx((len(series), *sigma_clip(list(map(Fraction, series)))))
        for instance, series in WATTS.items()
    }


@parametrize_task_rows
def test_level_shifts_match_exact_binary_segmentation(spark, task_rows):
    def find_segment_sizes(readings):
        splits = [
            (squared_error(readings[:i]) + squared_error(readings[i:]), i)
            for i in range(24, len(readings) - 23)
        ]
        cost, i = min(splits, default=(math.inf, 0))
        return (
            find_segment_sizes(readings[:i]) + find_segment_sizes(readings[i:])
            if 5 * cost < 4 * squared_error(readings)
            else [len(readings)]
        )

    actual = values(
        power_level_shifts(make_readings_df(spark, WATTS), task_rows=task_rows)
    )
    for instance, series in WATTS.items():
        bounds = itertools.pairwise(
            itertools.accumulate(
                find_segment_sizes(list(map(Fraction, series))), initial=0
            )
        )
        assert [row[1:] for row in actual if row[0] == instance] == [
            (
                segment_number,
                start * 300 * SECOND,
                (stop - 1) * 300 * SECOND,
                stop - start,
                pytest.approx(np.mean(series[start:stop])),
            )
            for segment_number, (start, stop) in enumerate(bounds, 1)
        ]


@pytest.mark.usefixtures("either_split")
def test_compression_bounds_error_and_segment_count(spark):
    def count_min_segments(readings):
        prefix_length = max(
            size
            for size in range(1, len(readings) + 1)
            if max(readings[:size]) - min(readings[:size]) <= 20
        )
        return 1 + (
            count_min_segments(readings[prefix_length:])
            if readings[prefix_length:]
            else 0
        )

    actual = values(compress_power_series(make_readings_df(spark, WATTS)))
    for instance, series in WATTS.items():
        segments, start = [row[1:] for row in actual if row[0] == instance], 0
        for first_ts_ns, last_ts_ns, count, level in segments:
            assert (first_ts_ns, last_ts_ns) == (
                start * 300 * SECOND,
                (start + count - 1) * 300 * SECOND,
            )
            assert all(
                abs(watts - level) <= 10 for watts in series[start : start + count]
            )
            start += count
        assert start == len(series)
        assert len(segments) < 2 * count_min_segments(series)


def test_power_estimates_beat_median_baseline_on_held_out_servers(spark, data_dir):
    estimates_pdf = learning.estimate_unmetered_power(spark, data_dir).toPandas()
    metered_pdf = estimates_pdf.dropna(subset="server_watts")
    assert (
        len(metered_pdf) < len(estimates_pdf)
        and (estimates_pdf.predicted_watts >= 0).all()
    )
    mae = (metered_pdf.predicted_watts - metered_pdf.server_watts).abs().mean()
    assert (
        mae
        <= 0.3
        * (metered_pdf.server_watts.median() - metered_pdf.server_watts).abs().mean()
    )


def test_server_predictions_do_not_depend_on_own_power_sensor(spark, data_dir):
    minutes_df = materialize(reports.server_power_minutes(spark, data_dir), "minutes")
    server_filter = f"server_id = '{min(values(minutes_df.dropna(subset='server_watts'), 'server_id'))}'"
    perturbed_df = with_columns(
        minutes_df, server_watts=f"IF({server_filter}, 50 * server_watts, server_watts)"
    )
    before, after = (
        values(
            power.predict_power(df, power.fit_power_model(df)).where(server_filter),
            "predicted_watts",
        )
        for df in (minutes_df, perturbed_df)
    )
    assert before == after


def test_forecasts_beat_training_mean_on_last_day(spark, data_dir):
    energy_df = reports.server_energy_hourly(spark, data_dir).where(
        "covered_seconds = 3600"
    )
    grid_df = reports.facility_power_hourly(spark, data_dir).withColumnRenamed(
        "grid_emission_factor_grams", "grams"
    )
    for forecast_fn, history_pdf, key_col, value_col in (
        (learning.forecast_server_energy, energy_df.toPandas(), "instance", "kwh"),
        (learning.forecast_grid_intensity, grid_df.toPandas(), "facility_id", "grams"),
    ):
        forecast_pdf = forecast_fn(spark, data_dir).toPandas()
        training_means = (
            history_pdf[history_pdf.hour_start < forecast_pdf.hour_start.min()]
            .groupby(key_col)[value_col]
            .mean()
        )
        assert (
            len(forecast_pdf) > 100
            and np.isfinite(forecast_pdf[f"predicted_{value_col}"]).all()
        )
        mae = (
            (forecast_pdf[f"predicted_{value_col}"] - forecast_pdf[value_col])
            .abs()
            .mean()
        )
        assert (
            mae
            <= 0.6
            * (forecast_pdf[key_col].map(training_means) - forecast_pdf[value_col])
            .abs()
            .mean()
        )


def test_forecast_has_no_holdout_leakage_and_requires_minimum_history(spark):
    def predict(holdout_value: float):
        rows = [
            (
                "a",
                from_epoch_seconds(hour * 3600),
                (
                    100 + 50 * math.sin(hour * math.pi / 12)
                    if hour < 72
                    else holdout_value
                ),
            )
            for hour in range(96)
        ]
        rows += [
            ("short", from_epoch_seconds(hour * 3600), 1.0) for hour in range(70, 96)
        ]
        hourly_df = make_df(spark, "k STRING, hour_start TIMESTAMP, v DOUBLE", rows)
        forecast_df = forecasts.daily_cycle_forecast(
            hourly_df, "k", "v", "unix_seconds(hour_start) < 72 * 3600", 12
        )
        return [row[1] for row in values(forecast_df, "hour_start", "predicted_v")]

    expected = [100 + 50 * math.sin(hour * math.pi / 12) for hour in range(24)]
    assert predict(0.0) == predict(1e9) == pytest.approx(expected, abs=2)


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir):
    actual = values(learning.cluster_load_profiles(spark, data_dir))
    profiles_df = profiles.build_load_profiles(
        power_readings(load(spark, data_dir, "exporter_samples"))
    )
    points = np.array(
        [profile for _, profile in values(profiles_df, "instance", "profile")]
    )
    labels = np.array([row[1] for row in actual])
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(4)],
        axis=2,
    )
    assert list(distances.argmin(axis=1)) == list(labels)
    assert [row[2] for row in actual] == pytest.approx(distances.min(axis=1))
    assert [row[3] for row in actual] == list(points.argmax(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert values(learning.cluster_load_profiles(spark, data_dir)) == actual


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    day_profile = [1.0] * 12 + [3.0] * 12
    watts_by_instance = {
        "day": day_profile,
        "day twice": [2 * watts for watts in day_profile],
        "night": day_profile[::-1],
        "off": [0.0] * 24,
        "new": day_profile[:23],
    }
    actual = dict(
        values(
            profiles.cluster_load_profiles(
                make_readings_df(spark, watts_by_instance, 3600)
            ),
            "instance",
            "cluster_id",
        )
    )
    assert actual in (
        {"day": 0, "day twice": 0, "night": 1},
        {"day": 1, "day twice": 1, "night": 0},
    )


def test_detects_injected_sensor_faults_without_false_positives(spark):
    rng, rows = random.Random(8), []
    for server, minute in itertools.product(
        ["ok 1", "ok 2", "ok 3", "stalled", "dead", "stuck", "spike"], range(60)
    ):
        cpu_usage = 50 + 40 * math.sin(minute / 6)
        faulty_rpm = {
            "stalled": 0 if minute >= 45 else None,
            "dead": 0,
            "stuck": 6000,
        }.get(server)
        server_watts = (
            900
            if (server, minute) == ("spike", 20)
            else 120 + 2.2 * cpu_usage + rng.gauss(0, 2)
        )
        for measurement, tags, fields in [
            ("cpu", {"cpu": "0"}, {"usage_active": cpu_usage}),
            (
                "powerstat_package",
                {"package": "0"},
                {PACKAGE_POWER: 30 + 2 * cpu_usage},
            ),
            ("ipmi_sensor", {"name": POWER_SENSOR}, {"value": server_watts}),
            (
                "ipmi_sensor",
                {"name": "fan1", "unit": "rpm"},
                {
                    "value": (
                        3600 + 50 * cpu_usage + rng.gauss(0, 60)
                        if faulty_rpm is None
                        else faulty_rpm
                    )
                },
            ),
            (
                "ipmi_sensor",
                {"name": "inlet", "unit": "degrees_c"},
                {"value": 22 if minute else math.nan},
            ),
        ]:
            rows.append(
                (
                    len(rows),
                    server,
                    "f",
                    None,
                    None,
                    measurement,
                    tags,
                    fields,
                    minute * 60 * SECOND,
                    None,
                )
            )
    assert values(
        faults.detect_sensor_faults(make_df(spark, "host_points", rows)),
        "server_id",
        "kind",
        "fault",
        "minute_count",
    ) == [
        ("dead", "fan", "stalled_fan", 60),
        ("spike", "power", "implausible_reading", 1),
        ("stalled", "fan", "stalled_fan", 15),
        ("stuck", "fan", "stuck_sensor", 60),
    ]


def test_detects_sensor_faults_without_cpu_usage_package_power_or_units(spark):
    rng, rows = random.Random(9), []
    for server, minute in itertools.product(["bare", "load only", "sound"], range(60)):
        cpu_usage = 50 + 40 * math.sin(minute / 6)
        readings = {
            "FAN3": 3600 + 50 * cpu_usage + rng.gauss(0, 60),
            POWER_SENSOR: 120 + 2.2 * cpu_usage + rng.gauss(0, 2),
        }
        # Inject synthetic faults.
        if server != "sound":
            readings |= {"FAN3": 0} if 10 <= minute < 40 else {}
            readings |= (
                {POWER_SENSOR: 65535}
                if minute == 5
                else {POWER_SENSOR: 900} if minute == 50 else {}
            )
            readings |= {POWER_SENSOR: 231} if 25 <= minute < 33 else {}
        points = [
            ("ipmi_sensor", {"name": name}, {"value": value})
            for name, value in readings.items()
        ]
        points += [("cpu", {"cpu": "0"}, {"usage_active": cpu_usage})] * (
            server == "load only" and minute > 15
        )
        for point in points:
            rows.append(
                (len(rows), server, "f", None, None, *point, minute * 60 * SECOND, None)
            )
    faults_df = faults.detect_sensor_faults(make_df(spark, "host_points", rows))
    injected_faults = [
        ("fan", "stalled_fan", 30),
        ("power", "implausible_reading", 2),
        ("power", "stuck_sensor", 8),
    ]
    assert values(faults_df, "server_id", "kind", "fault", "minute_count") == [
        (server, *fault)
        for server in ("bare", "load only")
        for fault in injected_faults
    ]
