"""Detect faulty sensors whose readings no longer track server activity.

Total power correlates with component power, and fan speeds and temperatures with CPU load. Each sensor's history is
regressed on each predictor, falling back to the fleet's median slope when the fit is poor. Each minute is checked
against the best predictor the server reported, or against the sensor's usual range if there is none.
"""

from pyspark.sql import DataFrame

from rackwatt.analytics.servers import (
    MINUTE_KEYS,
    SERVER_KEYS,
    pivot_unit_minutes,
    aggregate_unit_minutes,
)
from rackwatt.catalogue import POWER_SENSOR
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.times import HOUR, MINUTE, window_start
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import (
    earliest_by_key,
    build_series_order,
    with_running_aggregate,
)
from rackwatt.operators.selectors import filter_measurement
from rackwatt.operators.transforms import round_time, to_series
from rackwatt.scratch import materialize

_SENSOR_KEYS = (*SERVER_KEYS, "sensor", "kind")
_REGRESSION_KEYS = (*_SENSOR_KEYS, "basis")
# Upper bounds in watts, RPM and degrees Celsius. Higher readings are invalid regardless of the sensor's history.
_MAX_PLAUSIBLE_VALUE = (
    "CASE kind WHEN 'power' THEN 20000 WHEN 'fan' THEN 40000 ELSE 150 END"
)
_IS_PLAUSIBLE = f"lowest > 0 AND highest <= {_MAX_PLAUSIBLE_VALUE}"
_IN_USUAL_RANGE = "lowest >= usual[0] / 2 AND highest <= usual[2] * 2"


def sensor_minutes(points: DataFrame) -> DataFrame:
    """Aggregate power, fan and temperature sensors per minute, and left-join ``load`` and ``component_watts``."""
    kind_expr = f"""CASE WHEN name = '{POWER_SENSOR}' THEN 'power'
        WHEN coalesce(unit = 'rpm', name ILIKE '%fan%') THEN 'fan'
        WHEN coalesce(unit = 'degrees_c', name ILIKE '%temp%') THEN 'temperature' END AS kind"""
    series = to_series(
        round_time(filter_measurement(points, "ipmi_sensor")),
        ["name", "unit"],
        ["value"],
    )
    readings = (
        series.selectExpr(
            "seq", *SERVER_KEYS, "name AS sensor", kind_expr, "ts_ns", "value"
        )
        .dropna()
        .distinct()
    )
    minutes = summarize(
        readings,
        [*_SENSOR_KEYS, f"{window_start(MINUTE)} AS minute_start"],
        ts_ns="min(ts_ns)",
        value="avg(value)",
        lowest="min(value)",
        highest="max(value)",
    )
    # Ignore component power when a CPU package or GPU did not report, as total power would look too high against it.
    hour_window = f"OVER (PARTITION BY facility_id, server_id, unix_seconds(minute_start) DIV {HOUR})"
    is_complete = f"components = max(components) {hour_window}"
    activity = pivot_unit_minutes(aggregate_unit_minutes(points)).selectExpr(
        *MINUTE_KEYS,
        "busy_cores / cores AS load",
        f"IF({is_complete}, cpu_watts + coalesce(dram_watts, 0) + coalesce(gpu_watts, 0), NULL) AS component_watts",
    )
    return minutes.join(activity, list(MINUTE_KEYS), "left")


def _with_runs_and_baseline(minutes: DataFrame) -> DataFrame:
    """Add each minute's constant-value ``run``, its length in ``run_minutes``, and the sensor's baseline.

    The baseline is ``usual`` (10th, 50th and 90th percentiles) and ``brief`` (the fraction of one-minute runs). Each
    run counts once regardless of length, so the baseline holds even for a sensor that is stuck most of the time.
    """
    order = build_series_order(minutes, _SENSOR_KEYS, ["ts_ns"])
    df = with_running_aggregate(
        minutes, order, name="before", value="struct(ts_ns, lowest, highest)"
    )
    is_unchanged = "least(lowest, before.lowest) = greatest(highest, before.highest) AND before IS NOT NULL"
    df = with_running_aggregate(
        df, order, name="run", value=f"IF({is_unchanged}, NULL, ts_ns)", inclusive=True
    ).drop("before")
    runs = summarize(
        df,
        [*_SENSOR_KEYS, "run"],
        run_minutes="count(*)",
        shown=f"max(value) FILTER (WHERE {_IS_PLAUSIBLE})",
    )
    baselines = summarize(
        runs,
        _SENSOR_KEYS,
        usual="percentile_approx(shown, array(0.1D, 0.5D, 0.9D))",
        brief="count_if(run_minutes = 1) / (count(*) + 1)",
    )
    return null_safe_join(
        null_safe_join(df, runs.drop("shown"), [*_SENSOR_KEYS, "run"]),
        baselines,
        _SENSOR_KEYS,
    )


def _explode_by_basis(minutes: DataFrame) -> DataFrame:
    """Unpivot each minute to one row per available predictor (``basis``), with its ``activity`` and ``preference``."""
    stack_expr = """stack(3, 'components', component_watts, IF(kind = 'power', 0, 2), 'load', load, 1, 'own', 0D, 3)
        AS (basis, activity, preference)"""
    return (
        minutes.selectExpr("*", stack_expr)
        .where("activity IS NOT NULL")
        .drop("load", "component_watts")
    )


def fit_sensor_regressions(minutes: DataFrame) -> DataFrame:
    """Regress readings on activity per sensor and basis, returning ``slope``, ``level`` (intercept) and ``noise``.

    The fit uses the ``healthy`` minutes. A sensor with none uses the fleet slope, with the intercept and noise
    estimated from all of its readings.
    """
    healthy_value = "IF(healthy, value, NULL)"
    healthy_activity = "IF(healthy, activity, NULL)"
    r_squared = f"try_divide(pow(covar_pop({healthy_value}, activity), 2), var_pop({healthy_value}) * var_pop({healthy_activity}))"
    sensor_slopes = summarize(
        minutes,
        _REGRESSION_KEYS,
        clear=f"count({healthy_value}) >= 10 AND {r_squared} >= 0.8",
        slope=f"regr_slope({healthy_value}, activity)",
    )
    fleet_slopes = summarize(
        sensor_slopes.where("clear"),
        ["kind", "basis"],
        fleet_slope="percentile_approx(slope, 0.5)",
    )
    slopes = null_safe_join(sensor_slopes, fleet_slopes, ["kind", "basis"]).selectExpr(
        *_REGRESSION_KEYS, "IF(clear, slope, fleet_slope) AS slope"
    )
    quartiles = (
        f"percentile_approx({y} - slope * activity, array(0.25D, 0.5D, 0.75D))"
        for y in (healthy_value, "value")
    )
    regressions = summarize(
        null_safe_join(minutes, slopes.dropna(), _REGRESSION_KEYS, "inner"),
        [*_REGRESSION_KEYS, "slope"],
        found=f"coalesce({', '.join(quartiles)})",
    )
    return regressions.selectExpr(
        *_REGRESSION_KEYS,
        "slope",
        "found[1] AS level",
        "(found[2] - found[0]) / 2 AS noise",
    )


def detect_sensor_faults(
    points: DataFrame, tolerance: float = 0.25, min_stuck_minutes: int = 5
) -> DataFrame:
    """Return one row per sensor, hour and ``fault``, with the affected minutes and their observed and expected means.

    A ``stalled_fan`` runs below 10% of its expected speed. A ``stuck_sensor`` reports a constant value for at least
    ``min_stuck_minutes``, although it normally changes almost every minute or was expected to vary by more than
    ``tolerance`` of its mean. An ``implausible_reading`` deviates by more than that fraction and by far more than the
    sensor's noise, or is outside the physical limits. When no predictor is available, a reading is implausible below
    half the low end or above twice the high end of the sensor's usual range. Every minute of every power, fan and
    temperature sensor is checked.
    """
    minutes = materialize(sensor_minutes(points), "sensor-minutes")
    candidates = _explode_by_basis(
        materialize(_with_runs_and_baseline(minutes), "sensor-history")
    )
    training_df = candidates.where(f"basis != 'own' AND {_IS_PLAUSIBLE}")
    regressions = fit_sensor_regressions(
        with_columns(
            training_df,
            healthy=f"{_IN_USUAL_RANGE} AND run_minutes < {min_stuck_minutes}",
        )
    )
    candidates = null_safe_join(candidates, regressions, _REGRESSION_KEYS)
    valid_candidates = candidates.where("basis = 'own' OR slope IS NOT NULL")
    scored_df = earliest_by_key(
        valid_candidates, [*_SENSOR_KEYS, "minute_start"], ["preference"]
    )
    scored_df = materialize(
        with_columns(
            scored_df, expected="coalesce(level + slope * activity, usual[1])"
        ),
        "judged",
    )
    should_vary = f"max(expected) - min(expected) > {tolerance} * avg(expected)"
    long_runs = summarize(
        scored_df.where(f"run_minutes >= {min_stuck_minutes}"),
        [*_SENSOR_KEYS, "run"],
        should_move=should_vary,
    )
    is_outlier = f"IF(basis = 'own', NOT ({_IN_USUAL_RANGE}), abs(value - expected) > greatest({tolerance} * expected, 8 * noise))"
    fault_expr = f"""CASE
        WHEN kind = 'fan' AND lowest >= 0 AND (lowest = 0 OR lowest < 0.1 * expected) THEN 'stalled_fan'
        WHEN should_move OR should_move IS NOT NULL AND kind != 'temperature' AND brief >= 0.85 THEN 'stuck_sensor'
        WHEN NOT ({_IS_PLAUSIBLE}) OR {is_outlier} THEN 'implausible_reading' END"""
    return summarize(
        with_columns(
            null_safe_join(scored_df, long_runs, [*_SENSOR_KEYS, "run"]),
            fault=fault_expr,
        ).where("fault IS NOT NULL"),
        [*_SENSOR_KEYS, f"{window_start(HOUR)} AS hour_start", "fault"],
        first_minute="min(minute_start)",
        last_minute="max(minute_start)",
        minute_count="count(*)",
        observed="round(avg(value), 3)",
        expected="round(avg(expected), 3)",
    )
