"""Power as a function of load: per-server linear fits, and a fleet-wide model for servers without a power sensor."""

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rackwatt.analytics.servers import MINUTE_KEYS, SERVER_KEYS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import double
from rackwatt.functions.times import utc_day
from rackwatt.sinks.tables import Table

FOLDS = 8

# Power measured by the probes, and features that explain the remainder: conversion losses, fans, disks and the board.
_COMPONENT_WATTS = (
    "(coalesce(cpu_watts, 0) + coalesce(dram_watts, 0) + coalesce(gpu_watts, 0))"
)
_FEATURES = (
    "1D",
    f"{_COMPONENT_WATTS} / 100",
    "busy_cores / cores",
    "ln(cores)",
    "IF(gpu_watts IS NULL, 0D, 1D)",
    "IF(dram_watts IS NULL, 1D, 0D)",
    "IF(cpu_watts IS NULL, 1D, 0D)",
    "IF(cpu_watts IS NULL, busy_cores / cores, 0D)",
)
_RIDGE_PENALTY = 1.0


def fit_power_curves(minutes: DataFrame) -> DataFrame:
    """Fit each server's idle power and additional power at full load by least squares, excluding GPUs.

    The fit is null with fewer than three minutes of data or a near-constant load. Each server has one row per minute
    regardless of its sampling rate, so window partitions stay small.
    """
    training_df = minutes.dropna(subset=["server_watts", "busy_cores"]).selectExpr(
        *SERVER_KEYS,
        "busy_cores / cores AS x",
        "server_watts - coalesce(gpu_watts, 0) AS y",
    )
    server_window = "OVER (PARTITION BY facility_id, server_id)"
    can_fit = f"count(*) {server_window} >= 3 AND max(x) {server_window} - min(x) {server_window} >= 0.001"
    fitted_df = with_columns(
        training_df,
        idle_watts=f"IF({can_fit}, regr_intercept(y, x) {server_window}, NULL)",
        load_watts=f"IF({can_fit}, regr_slope(y, x) {server_window}, NULL)",
    )
    return summarize(
        fitted_df,
        SERVER_KEYS,
        minute_count="count(*)",
        idle_watts="max(idle_watts)",
        load_watts="max(load_watts)",
        rmse="sqrt(avg(pow(y - idle_watts - load_watts * x, 2)))",
    )


def power_model_table(spark: SparkSession, output: str) -> Table:
    """Return the table that stores the power model's ``weights`` for each ``fold`` of servers."""
    return Table(spark, f"{output}/power_model")


def _with_features(minutes: DataFrame) -> DataFrame:
    minutes_with_load = minutes.where("busy_cores IS NOT NULL")
    return with_columns(
        minutes_with_load,
        fold=f"int(pmod(xxhash64(server_id), {FOLDS}))",
        x=f"array({', '.join(_FEATURES)})",
    )


def fit_power_model(minutes: DataFrame) -> DataFrame:
    """Fit a ridge regression on the metered minutes to estimate the power that component probes do not measure.

    Servers are hashed into folds and each fold's weights are trained on the other folds only, so a server's own sensor
    never leaks into its predictions. Only one small moment matrix per fold is collected to the driver.
    """
    metered_df = with_columns(
        _with_features(minutes).where("server_watts > 0"),
        y=f"server_watts - {_COMPONENT_WATTS}",
    )
    # Detect sensor spikes per server and day to keep the folds independent.
    server_day_window = (
        f"OVER (PARTITION BY facility_id, server_id, {utc_day('minute_start')})"
    )
    flagged_df = with_columns(
        metered_df,
        usual=f"abs(y - median(y) {server_day_window}) <= 0.25 * median(server_watts) {server_day_window}",
    )
    num_features = len(_FEATURES)
    terms = [*(f"x[{i}]" for i in range(num_features)), "y"]
    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in itertools.product(terms[:num_features], terms)
    )
    moments = np.zeros((FOLDS, num_features, num_features + 1))
    for fold, values in summarize(
        flagged_df.where("usual"), ["fold"], moments=f"array({sums})"
    ).collect():
        moments[fold] = np.reshape(values, (num_features, num_features + 1))

    def fold_weights_expr(fold: int) -> str:
        train_moments = np.delete(moments, fold, axis=0).sum(axis=0)
        weights = np.linalg.solve(
            train_moments[:, :num_features] + _RIDGE_PENALTY * np.eye(num_features),
            train_moments[:, num_features],
        )
        return f"array({', '.join(map(double, weights.round(4)))})"

    all_weights = ", ".join(map(fold_weights_expr, range(FOLDS)))
    return minutes.sparkSession.sql(
        f"SELECT posexplode(array({all_weights})) AS (fold, weights)"
    )


def predict_power(minutes: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_watts`` and the measured ``server_watts`` for every minute with a known load."""
    overhead_watts = " + ".join(f"x[{i}] * weights[{i}]" for i in range(len(_FEATURES)))
    joined_df = _with_features(minutes).join(model, "fold")
    return joined_df.selectExpr(
        *MINUTE_KEYS,
        "server_watts",
        f"greatest(0D, {_COMPONENT_WATTS} + {overhead_watts}) AS predicted_watts",
    )
