"""Per-server energy and emissions accounting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rackwatt.catalogue import GRID_GRAMS, GRID_RENEWABLE, POWER_GAUGE
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import floor_div
from rackwatt.functions.tags import tag
from rackwatt.functions.times import (
    HOUR,
    epoch_seconds,
    event_time,
    is_on_the_hour,
    utc_day,
)
from rackwatt.operators.energy import JOULES_PER_KWH
from rackwatt.operators.joins import asof_join, null_safe_join
from rackwatt.operators.ordered import compute_skew_boundaries
from rackwatt.operators.selectors import filter_measurement
from rackwatt.plans.intervals import compute_power_intervals

_DAY = f"{utc_day('hour_start')} AS utc_day"
_KWH = f"sum(watt_seconds) / {JOULES_PER_KWH}"


def _split_intervals_by_hour(samples_df: DataFrame) -> DataFrame:
    """Split power intervals at hour boundaries. Each is shorter than a day, so it yields at most 25 rows."""
    intervals_df = compute_power_intervals(
        samples_df, ["facility_id", "rack_id"]
    ).where("seconds > 0")
    spans_df = with_columns(
        intervals_df, since=epoch_seconds("prev_ts_ns"), until=epoch_seconds()
    )
    hourly_df = spans_df.selectExpr(
        "*",
        f"explode(sequence({floor_div('since', HOUR)}, {floor_div('until - 1', HOUR)})) AS hour",
    )
    overlap_expr = f"least(until, (hour + 1) * {HOUR}) - greatest(since, hour * {HOUR})"
    return hourly_df.selectExpr(
        "facility_id",
        "rack_id",
        "instance",
        f"timestamp_seconds(hour * {HOUR}) AS hour_start",
        f"{overlap_expr} AS covered_seconds",
        f"watts * ({overlap_expr}) AS watt_seconds",
    )


def server_energy_hourly(samples_df: DataFrame) -> DataFrame:
    """Compute each instance's energy and seconds covered by readings, per rack and clock hour."""
    keys = ["facility_id", "rack_id", "instance", "hour_start"]
    return summarize(
        _split_intervals_by_hour(samples_df),
        keys,
        covered_seconds="sum(covered_seconds)",
        kwh=_KWH,
    )


def energy_rollup(samples_df: DataFrame) -> DataFrame:
    """Roll up daily energy by instance, rack, facility and total. ``rollup_level`` tells subtotals from null keys."""
    levels = ["facility_id", "rack_id", "instance"]
    daily_df = summarize(
        _split_intervals_by_hour(samples_df),
        [_DAY, *levels],
        watt_seconds="sum(watt_seconds)",
    )
    grouping_sets = [["utc_day", *levels[:depth]] for depth in range(len(levels) + 1)]
    level_expr = "element_at(array('instance', 'rack', 'facility', 'total'), bit_count(grouping_id()) + 1) AS rollup_level"
    totals_df = daily_df.groupingSets(grouping_sets, "utc_day", *levels).agg(
        expr(level_expr),
        expr(f"{_KWH} AS kwh"),
        expr("count(DISTINCT instance) AS instances"),
    )
    return totals_df.select("utc_day", "rollup_level", *levels, "kwh", "instances")


def top_energy_servers(samples_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` instances by energy use per facility and day, with their share of the facility total."""
    keys = ["facility_id", "utc_day"]
    daily_df = summarize(
        _split_intervals_by_hour(samples_df),
        ["facility_id", _DAY, "instance"],
        kwh=_KWH,
    )
    # The rank filter lets Spark keep only each task's top N rows before shuffling by facility and day.
    rank_expr = "row_number() OVER (PARTITION BY facility_id, utc_day ORDER BY kwh DESC, instance)"
    top_df = with_columns(daily_df, place=rank_expr).where(f"place <= {top_n}")
    joined_df = null_safe_join(
        top_df, summarize(daily_df, keys, total="sum(kwh)"), keys
    )
    return joined_df.selectExpr(
        *keys, "place", "instance", "kwh", "try_divide(kwh, total) AS share"
    )


def server_carbon_daily(samples_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Compute each instance's daily emissions and renewable energy from its facility's hourly grid mix.

    ``unrated_kwh`` is the energy used during hours with no emission factor.
    """
    grid_mix_df = summarize(
        grid_df.where(is_on_the_hour()),
        ["facility_id", f"{event_time()} AS hour_start"],
        factor=f"max(value) FILTER (WHERE field = '{GRID_GRAMS}')",
        percentage=f"max(value) FILTER (WHERE field = '{GRID_RENEWABLE}')",
    )
    return summarize(
        null_safe_join(
            server_energy_hourly(samples_df), grid_mix_df, ["facility_id", "hour_start"]
        ),
        ["facility_id", "instance", _DAY],
        kwh="sum(kwh)",
        grams="sum(kwh * factor)",
        renewable_kwh="sum(kwh * percentage / 100)",
        unrated_kwh="sum(IF(factor IS NULL, kwh, 0))",
    )


def server_energy_with_pue(
    samples_df: DataFrame, meter_df: DataFrame, pue_field: str = "pue_1_ratio"
) -> DataFrame:
    """Compute each instance's daily energy including facility overhead, using the PUE as of each interval's end.

    ``unrated_kwh`` is the energy used before the facility's first PUE reading.
    """
    intervals_df = compute_power_intervals(samples_df, ["facility_id"])
    power_df = with_columns(
        filter_measurement(samples_df, POWER_GAUGE), facility_id=tag("facility_id")
    )
    boundaries = compute_skew_boundaries(power_df, ["facility_id"])
    pue_df = meter_df.where(f"field = '{pue_field}'").selectExpr(
        "facility_id", "ts_ns", "poll_id", "value AS pue"
    )
    return summarize(
        asof_join(
            intervals_df,
            pue_df,
            ["facility_id"],
            ["pue"],
            version=["ts_ns", "poll_id"],
            cuts=boundaries,
        ),
        ["facility_id", "instance", f"{utc_day(event_time())} AS utc_day"],
        kwh="sum(kwh)",
        gross_kwh="sum(kwh * pue)",
        unrated_kwh="sum(IF(pue IS NULL, kwh, 0))",
    )
