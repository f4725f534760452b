"""Capacity planning and dashboard metrics: rack power, traffic totals and percentiles, and downsampled tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import floor_div
from rackwatt.functions.text import translate
from rackwatt.functions.times import NS_PER_SECOND, event_time, utc_day, window_start
from rackwatt.operators.counters import (
    filter_valid_intervals,
    increase_across_resets,
    rate_per_second_expr,
)
from rackwatt.operators.ordered import with_next_time
from rackwatt.operators.ranks import exact_percentile
from rackwatt.operators.transforms import union_points
from rackwatt.sinks.tables import Table
from rackwatt.sources.exporter_samples import (
    ALL_COUNTERS,
    SERIES_KEYS,
    counter_series,
    power_series,
    sample_pairing,
)

_DIRECTIONS = {
    "node_network_transmit_bytes_total": "transmit",
    "node_network_receive_bytes_total": "receive",
}
_TIER_KEYS = ("facility_id", "server_id", "tags", "field")


def resample_power(
    samples_df: DataFrame, step_s: int = 300, max_age_s: int = 1800
) -> DataFrame:
    """Resample each instance's power to a common time grid, forward-filling readings less than ``max_age_s`` old.

    Each reading is exploded into the grid timestamps it covers, which avoids a join against a calendar table.
    """
    step_ns = step_s * NS_PER_SECOND

    def ceil_to_step_index(ts_ns: str) -> str:
        return f"({floor_div(f'{ts_ns} - 1', step_ns)} + 1)"

    readings_df = with_next_time(
        power_series(samples_df, ["facility_id", "rack_id"]), ["instance"]
    )
    readings_df = with_columns(
        readings_df,
        until_ns=f"least(next_ts_ns, try_add(ts_ns, {max_age_s * NS_PER_SECOND}))",
    )
    readings_df = with_columns(
        readings_df,
        first=ceil_to_step_index("ts_ns"),
        stop=ceil_to_step_index("until_ns"),
    )
    exploded_df = readings_df.where("first < stop").selectExpr(
        "*", "explode(sequence(first, stop - 1)) AS step"
    )
    return exploded_df.selectExpr(
        "instance",
        f"timestamp_seconds(step * {step_s}) AS grid_time",
        "facility_id",
        "rack_id",
        "watts",
        "ts_ns AS reading_ts_ns",
    )


def rack_peak_power(resampled_df: DataFrame) -> DataFrame:
    """Compute each rack's daily peak and mean concurrent power, and the time the peak was first reached."""
    keys = ["facility_id", "rack_id"]
    totals_df = summarize(
        resampled_df.dropna(subset=keys),
        [*keys, "grid_time"],
        total="sum(watts)",
        members="count(*)",
    )
    # Round so that floating-point summation order cannot break a tie.
    peak_sort_key = "struct(-round(total, 6), grid_time)"
    return summarize(
        totals_df,
        [*keys, f"{utc_day('grid_time')} AS utc_day"],
        peak_watts="max(total)",
        peak_time=f"min_by(grid_time, {peak_sort_key})",
        instances=f"min_by(members, {peak_sort_key})",
        mean_watts="avg(total)",
    )


def counter_increase_daily(samples_df: DataFrame) -> DataFrame:
    """Compute each counter's daily increase, handling resets on reboot. Intervals are assigned to their end date."""
    pair_samples = sample_pairing(samples_df, ALL_COUNTERS)
    return summarize(
        increase_across_resets(
            counter_series(samples_df), SERIES_KEYS, "value", pair_samples
        ),
        [*SERIES_KEYS, f"{utc_day(event_time())} AS utc_day"],
        increase="sum(increase)",
        intervals="count(*)",
        resets="count_if(reset)",
    )


def network_p95(samples_df: DataFrame) -> DataFrame:
    """Compute exact p95 and peak bits per second for each interface and direction, excluding counter resets."""
    keys = ["instance", "device", "direction"]
    series_df = with_columns(
        counter_series(samples_df, list(_DIRECTIONS)),
        direction=translate("measurement", _DIRECTIONS),
    )
    pair_samples = sample_pairing(samples_df, list(_DIRECTIONS))
    pairs_df = filter_valid_intervals(
        pair_samples(series_df.select(*keys, "ts_ns", "seq", "value"), keys, ["value"])
    )
    throughput_df = pairs_df.where("value >= prev_value").selectExpr(
        *keys, f"8 * {rate_per_second_expr('value')} AS bps"
    )
    return exact_percentile(throughput_df, keys, "bps", 95).selectExpr(
        *keys, "n AS intervals", "percentile AS p95_bps", "maximum AS peak_bps"
    )


def _downsample_tier(source_df: DataFrame, width_s: int) -> DataFrame:
    return summarize(
        source_df,
        [*_TIER_KEYS, f"{window_start(width_s, 'last_ts_ns')} AS window_start"],
        points="sum(points)",
        min_value="min(min_value)",
        max_value="max(max_value)",
        sum_value="sum(sum_value)",
        mean_value="sum(sum_value) / sum(points)",
        last_value="max_by(last_value, last_ts_ns)",
        last_ts_ns="max(last_ts_ns)",
    )


def downsample(
    points_df: DataFrame, output: str, widths_s: Sequence[int] = (300, 3600)
) -> DataFrame:
    """Downsample standard points into one table per window width under ``output``, and return the union of all tiers.

    Each tier is aggregated from the previous tier, so each width must be a multiple of the previous width.
    """
    if any(
        width % prev_width
        for prev_width, width in zip(widths_s, widths_s[1:], strict=False)
    ):
        raise ValueError(f"Each width must be a multiple of the one before: {widths_s}")
    tier_df = with_columns(
        points_df,
        points="1L",
        min_value="value",
        max_value="value",
        sum_value="value",
        last_value="value",
        last_ts_ns="ts_ns",
    )
    tier_dfs = []
    for width_s in widths_s:
        table = Table(points_df.sparkSession, f"{output}/every_{width_s}s")
        table.replace(_downsample_tier(tier_df, width_s))
        tier_df = table.read()
        tier_dfs.append(
            tier_df.drop("last_ts_ns").selectExpr(f"{width_s} AS width_s", "*")
        )
    return union_points(*tier_dfs)
