"""Day-ahead forecasts of hourly series, backtested on the last day."""

from pyspark.sql import DataFrame

from rackwatt.analytics.facilities import hourly_intensity
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.times import DAY, HOUR
from rackwatt.scratch import materialize

_LEVEL_HOURS = 12
# Limits the seasonal amplitude when the training hours cover only part of the day.
_RIDGE_PENALTY = 0.01


def _with_daily_seasonality(df: DataFrame, series_window: str) -> DataFrame:
    """Add ``wave``: a ridge regression of non-null ``y`` on the cosine ``c`` and sine ``s`` of the time of day."""
    df = with_columns(
        df, c="cos(hour_of_day * pi() / 12)", s="sin(hour_of_day * pi() / 12)"
    )

    def covariance_expr(left: str, right: str) -> str:
        return f"covar_pop(IF(y IS NULL, NULL, {left}), {right}) {series_window}"

    moments = with_columns(
        df,
        mean=f"avg(y) {series_window}",
        centred_c=f"c - regr_avgx(y, c) {series_window}",
        centred_s=f"s - regr_avgx(y, s) {series_window}",
        cc=f"{covariance_expr('c', 'c')} + {_RIDGE_PENALTY}",
        ss=f"{covariance_expr('s', 's')} + {_RIDGE_PENALTY}",
        cs=covariance_expr("c", "s"),
        cy=covariance_expr("c", "y"),
        sy=covariance_expr("s", "y"),
    )
    seasonality_expr = "mean + (centred_c * (cy * ss - sy * cs) + centred_s * (sy * cc - cy * cs)) / (cc * ss - cs * cs)"
    return with_columns(moments, wave=seasonality_expr)


def daily_cycle_forecast(
    hourly_df: DataFrame,
    key: str,
    value: str,
    train_condition: str,
    min_train_hours: int,
) -> DataFrame:
    """Train on the hours matching ``train_condition`` and return the remaining hours with ``predicted_<value>``.

    The forecast is the sum of a daily sinusoid, the typical residual for that hour of day, and the level of the latest
    training hours. The last two use medians to be robust to spikes. Keys with fewer than ``min_train_hours`` training
    hours are dropped. ``hourly_df`` has one row per key and ``hour_start``, so window partitions stay small regardless
    of the sampling rate.
    """
    series_window = f"OVER (PARTITION BY {key})"
    df = with_columns(
        hourly_df,
        y=f"IF({train_condition}, {value}, NULL)",
        hour_of_day=f"pmod(unix_seconds(hour_start), {DAY}) DIV {HOUR}",
    )
    df = with_columns(
        df,
        known_hours=f"count(y) {series_window}",
        age=f"row_number() OVER (PARTITION BY {key} ORDER BY y IS NULL, hour_start DESC)",
    )
    df = _with_daily_seasonality(
        df.where(f"known_hours >= {min_train_hours}"), series_window
    )
    hour_window = f"OVER (PARTITION BY {key}, hour_of_day)"
    shrinkage_factor = f"count(y) {hour_window} / (count(y) {hour_window} + 3)"
    df = with_columns(
        df,
        usual=f"wave + coalesce(median(y - wave) {hour_window} * {shrinkage_factor}, 0)",
    )
    level_expr = f"median(IF(age <= {_LEVEL_HOURS}, y - usual, NULL)) {series_window}"
    forecast = with_columns(
        df, **{f"predicted_{value}": f"round(greatest(0D, usual + {level_expr}), 6)"}
    )
    return forecast.where("y IS NULL").select(
        key, "hour_start", value, f"predicted_{value}"
    )


def forecast_server_energy(
    hourly_energy: DataFrame, min_train_hours: int = 48
) -> DataFrame:
    """Forecast each instance's energy for the fleet's last day from its history, using only fully covered hours."""
    hourly_df = summarize(
        hourly_energy,
        ["instance", "hour_start"],
        kwh="sum(kwh)",
        covered="sum(covered_seconds)",
    )
    hourly_df = materialize(hourly_df.where(f"covered = {HOUR}"), "covered-hours")
    latest_hour_s = hourly_df.selectExpr(
        "coalesce(unix_seconds(max(hour_start)), 0)"
    ).first()[0]
    return daily_cycle_forecast(
        hourly_df,
        "instance",
        "kwh",
        f"unix_seconds(hour_start) <= {latest_hour_s - DAY}",
        min_train_hours,
    )


def forecast_grid_intensity(
    grid_values: DataFrame, min_train_hours: int = 12
) -> DataFrame:
    """Forecast the emission factors for each facility's last day from its history."""
    train_condition = f"unix_seconds(hour_start) <= unix_seconds(max(hour_start) OVER (PARTITION BY facility_id)) - {DAY}"
    return daily_cycle_forecast(
        hourly_intensity(grid_values),
        "facility_id",
        "grams",
        train_condition,
        min_train_hours,
    )
