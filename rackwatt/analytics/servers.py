"""Server power broken down by component and compared with load."""

from pyspark.sql import DataFrame

from rackwatt.catalogue import CPU_BUSY, CPU_WATTS, DRAM_WATTS, GPU_WATTS, SERVER_WATTS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import is_finite
from rackwatt.functions.text import is_in
from rackwatt.functions.times import MINUTE, event_time, utc_day, window_start
from rackwatt.operators.ordered import earliest_by_key
from rackwatt.operators.selectors import filter_measurement
from rackwatt.operators.transforms import round_time, to_series
from rackwatt.plans.host import standardize_gauge_points

SERVER_KEYS = ("facility_id", "server_id")
MINUTE_KEYS = (*SERVER_KEYS, "minute_start")
WATT_MINUTES_PER_KWH = 60000

_COLUMNS = {
    SERVER_WATTS: "server_watts",
    CPU_WATTS: "cpu_watts",
    DRAM_WATTS: "dram_watts",
    GPU_WATTS: "gpu_watts",
    CPU_BUSY: "busy_cores",
}


def aggregate_unit_minutes(points_df: DataFrame) -> DataFrame:
    """Compute the per-minute ``mean`` of each power or load ``field`` by ``unit`` (server, package, GPU or core)."""
    gauges_df = standardize_gauge_points(points_df, ["cpu", "index"]).selectExpr(
        "seq",
        *SERVER_KEYS,
        f"{window_start(MINUTE)} AS minute_start",
        "CASE measurement WHEN 'ipmi_sensor' THEN '' WHEN 'nvidia_smi' THEN index ELSE cpu END AS unit",
        "explode_outer(fields) AS (field, value)",
    )
    readings_df = gauges_df.where(
        f"{is_in('field', _COLUMNS)} AND {is_finite('value')}"
    ).distinct()
    return summarize(
        readings_df, [*MINUTE_KEYS, "field", "unit"], mean="avg(value)"
    ).where("unit IS NOT NULL")


def pivot_unit_minutes(units_df: DataFrame) -> DataFrame:
    """Pivot ``aggregate_unit_minutes`` output to one row per server and minute, summing and counting the units."""
    sum_exprs = {
        column: f"sum(mean) FILTER (WHERE field = '{field}')"
        for field, column in _COLUMNS.items()
    }
    cores_expr = f"count_if(field = '{CPU_BUSY}')"
    components_expr = f"count_if({is_in('field', [CPU_WATTS, DRAM_WATTS, GPU_WATTS])})"
    return summarize(
        units_df,
        MINUTE_KEYS,
        **sum_exprs,
        cores=f"nullif({cores_expr}, 0)",
        components=components_expr,
    )


def server_power_minutes(points_df: DataFrame) -> DataFrame:
    """Compute total, CPU, memory and GPU power per server and minute, with busy and reporting core counts."""
    return pivot_unit_minutes(aggregate_unit_minutes(points_df)).drop("components")


def component_energy_daily(minutes_df: DataFrame) -> DataFrame:
    """Compute each server's daily energy over its metered minutes, split into CPU, memory, GPU and other."""
    prefixes = ("server", "cpu", "dram", "gpu")
    daily_df = summarize(
        minutes_df.where("server_watts IS NOT NULL"),
        [*SERVER_KEYS, f"{utc_day('minute_start')} AS utc_day"],
        minute_count="count(*)",
        **{
            f"{prefix}_kwh": f"sum(coalesce({prefix}_watts, 0)) / {WATT_MINUTES_PER_KWH}"
            for prefix in prefixes
        },
    )
    return with_columns(daily_df, other_kwh="server_kwh - cpu_kwh - dram_kwh - gpu_kwh")


def idle_servers(
    minutes_df: DataFrame, max_load: float = 0.05, min_idle_percent: int = 95
) -> DataFrame:
    """Find servers with load below ``max_load`` for at least ``min_idle_percent`` of minutes, and their idle power."""
    flagged_df = with_columns(
        minutes_df.where("busy_cores IS NOT NULL"),
        idle=f"round(busy_cores / cores, 9) < {max_load}",
    )
    servers_df = summarize(
        flagged_df,
        SERVER_KEYS,
        minute_count="count(*)",
        idle_minutes="count_if(idle)",
        idle_watts="avg(server_watts) FILTER (WHERE idle)",
    )
    return servers_df.where(f"idle_minutes * 100 >= minute_count * {min_idle_percent}")


def gpu_usage_daily(points_df: DataFrame) -> DataFrame:
    """Compute each GPU's daily utilisation, mean power and idle power."""
    series_df = to_series(
        round_time(filter_measurement(points_df, "nvidia_smi")),
        ["index"],
        ["power_draw", "utilization_gpu"],
    )
    samples_df = series_df.selectExpr(
        "server_id", "index AS gpu", "ts_ns", "seq", "power_draw", "utilization_gpu"
    ).dropna()
    return summarize(
        earliest_by_key(samples_df, ["server_id", "gpu", "ts_ns"]),
        ["server_id", "gpu", f"{utc_day(event_time())} AS utc_day"],
        samples="count(*)",
        idle_samples="count_if(utilization_gpu = 0)",
        busy_fraction="avg(utilization_gpu) * 0.01D",
        mean_watts="avg(power_draw)",
        idle_watts="avg(power_draw) FILTER (WHERE utilization_gpu = 0)",
    )
