"""Facility-level power flows, efficiency and emissions."""

from pyspark.sql import DataFrame

from rackwatt.catalogue import GRID_GRAMS, GRID_RENEWABLE, METER_FIELDS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.times import (
    HOUR,
    event_time,
    is_on_the_hour,
    utc_day,
    window_start,
)

_GRID_WATTS = "grid_transformers_avg_watts"
_ON_SITE_WATTS = "coalesce(onsite_renewable_energy_avg_watts, 0)"


def facility_power_hourly(readings_df: DataFrame) -> DataFrame:
    """Pivot readings to one row per facility and hour with each field's mean, total supply and metered PUE."""
    fields = [*METER_FIELDS.values(), GRID_GRAMS, GRID_RENEWABLE]
    mean_exprs = {
        field: f"avg(value) FILTER (WHERE field = '{field}')" for field in fields
    }
    hourly_df = summarize(
        readings_df,
        ["facility_id", f"{window_start(HOUR)} AS hour_start"],
        **mean_exprs,
    )
    hourly_df = with_columns(
        hourly_df,
        supply_watts=f"{_GRID_WATTS} + coalesce(total_generator_avg_watts, 0) + {_ON_SITE_WATTS}",
    )
    return with_columns(
        hourly_df,
        metered_pue="try_divide(supply_watts, it_power_usage_level1_avg_watts)",
    )


def facility_carbon_daily(hourly_df: DataFrame) -> DataFrame:
    """Compute daily supply, grid emissions and renewable share, excluding hours with missing grid power or mix."""
    valid_df = with_columns(
        hourly_df.dropna(subset=[_GRID_WATTS, GRID_GRAMS, GRID_RENEWABLE]),
        kwh=f"{_GRID_WATTS} / 1000",
    )
    renewable_kwh_expr = f"kwh * {GRID_RENEWABLE} / 100 + {_ON_SITE_WATTS} / 1000"
    return summarize(
        valid_df,
        ["facility_id", f"{utc_day('hour_start')} AS utc_day"],
        hour_count="count(*)",
        supply_kwh="sum(supply_watts / 1000)",
        grid_kwh="sum(kwh)",
        grams=f"sum(kwh * {GRID_GRAMS})",
        renewable_share=f"try_divide(sum({renewable_kwh_expr}), sum(supply_watts / 1000))",
    )


def hourly_intensity(grid_df: DataFrame) -> DataFrame:
    """Return each facility's emission factors timestamped exactly on the hour, as ``hour_start`` and ``grams``."""
    factors_df = grid_df.where(f"field = '{GRID_GRAMS}' AND {is_on_the_hour()}")
    return factors_df.selectExpr(
        "facility_id", f"{event_time()} AS hour_start", "value AS grams"
    )


def greenest_windows(grid_df: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find the ``window_hours`` window with the lowest mean carbon intensity per start day, plus the highest mean."""
    frame = f"RANGE BETWEEN CURRENT ROW AND {(window_hours - 1) * HOUR} FOLLOWING"
    window_spec = f"PARTITION BY facility_id ORDER BY unix_seconds(hour_start) {frame}"
    windows_df = with_columns(
        hourly_intensity(grid_df),
        total=f"sum(grams) OVER ({window_spec})",
        known=f"count(*) OVER ({window_spec})",
    )
    return summarize(
        windows_df.where(f"known = {window_hours}"),
        ["facility_id", f"{utc_day('hour_start')} AS utc_day"],
        window_start="min_by(hour_start, struct(round(total, 9), hour_start))",
        best_grams=f"min(total) / {window_hours}",
        worst_grams=f"max(total) / {window_hours}",
    )
