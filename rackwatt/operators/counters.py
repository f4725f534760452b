"""Convert counters to deltas, rates and fractions.

Results keep the later sample's timestamp and columns, and the first sample of a series produces no row. A counter
reset produces a negative delta, which is left uncorrected except by ``increase_across_resets``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.catalogue import MAX_GAP_SECONDS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import numeric_fields
from rackwatt.functions.times import HOUR, elapsed_seconds, whole_seconds
from rackwatt.operators.ordered import PairingFunction, with_previous


def increase_expr(value: str) -> str:
    """Return SQL for the increase in ``value`` since the previous sample of a paired row."""
    return f"({value} - prev_{value})"


def rate_per_second_expr(value: str) -> str:
    """Return SQL for the per-second increase in ``value`` on a paired row, using fractional elapsed seconds."""
    return f"({increase_expr(value)} / {elapsed_seconds()})"


def build_intervals(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Add ``prev_ts_ns`` and ``prev_<value>``, dropping samples that have no previous sample."""
    return pair(series, keys, values).where("prev_ts_ns IS NOT NULL")


def filter_valid_intervals(
    pairs: DataFrame, max_gap_s: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Add each pair's duration in whole ``seconds`` and keep pairs with distinct timestamps under ``max_gap_s`` apart."""
    return with_columns(pairs, seconds=whole_seconds()).where(
        f"ts_ns != prev_ts_ns AND seconds < {max_gap_s}"
    )


def counter_diff(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    ratio: bool = False,
    invert: bool = False,
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Replace each of ``values`` with its delta. ``ratio`` makes it per second, and ``invert`` subtracts it from 1.

    Integer and decimal columns are subtracted before the cast to double, so counters above 2^53 stay exact.
    """
    delta_exprs = {
        name: rate_per_second_expr(name) if ratio else f"double({increase_expr(name)})"
        for name in values
    }
    if invert:
        delta_exprs = {name: f"1 - {expr}" for name, expr in delta_exprs.items()}
    return with_columns(
        build_intervals(series, keys, values, pair), **delta_exprs
    ).drop(*(f"prev_{name}" for name in values))


def counter_delta(
    series: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Replace each of ``values`` with its increase since the previous sample, regardless of the time gap."""
    return counter_diff(series, keys, values)


def counter_rate(
    series: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Replace each of ``values`` with its increase per second."""
    return counter_diff(series, keys, values, ratio=True)


def busy_fraction(
    series: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Replace idle-seconds counters with the fraction of non-idle time, without clamping."""
    return counter_diff(series, keys, values, ratio=True, invert=True)


def compute_point_deltas(
    points: DataFrame, keys: Sequence[str], pair: PairingFunction = with_previous
) -> DataFrame:
    """Replace every numeric field of each point with its delta.

    The series key is the measurement, the ``keys`` columns and the set of field names, so a point that lacks a field
    is only compared with points that also lack it.
    """
    entries = with_columns(
        points, _entries=f"sort_array(map_entries({numeric_fields()}))"
    )
    series = with_columns(
        entries, _names="_entries.key", numbers="_entries.value"
    ).drop("fields", "_entries")
    pairs = build_intervals(series, ["measurement", *keys, "_names"], ["numbers"], pair)
    deltas_expr = "map_from_arrays(_names, zip_with(numbers, prev_numbers, (_now, _before) -> _now - _before))"
    return with_columns(pairs, fields=deltas_expr).select(*points.columns)


def hourly_rate(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    diff: bool = True,
    rate: bool = True,
) -> DataFrame:
    """Add ``amount`` and, if ``rate`` is set, its ``per_hour`` rate. For an energy meter in Wh, this is mean watts.

    The amount is the delta of ``value`` if ``diff`` is set, otherwise the raw value (for meters that reset on read).
    """
    pairs = with_columns(
        build_intervals(series, keys, [value]),
        amount=increase_expr(value) if diff else value,
    )
    return (
        with_columns(pairs, per_hour=f"amount / ({elapsed_seconds()} / {HOUR})")
        if rate
        else pairs
    )


def sum_interval_deltas(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    group_by: Sequence[str] | None = None,
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Return the sum (``total``) and count (``parts``) of deltas per ``group_by`` (default ``keys``) and valid interval.

    Only deltas over exactly the same interval are summed, so a series that missed a sample gets a separate row.
    """
    pairs = filter_valid_intervals(pair(series, keys, [value]))
    group_keys = [
        *(keys if group_by is None else group_by),
        "prev_ts_ns",
        "ts_ns",
        "seconds",
    ]
    return summarize(
        pairs, group_keys, total=f"sum({increase_expr(value)})", parts="count(*)"
    )


def non_idle_fraction(
    series: DataFrame,
    group_by: Sequence[str] = ("instance", "cpu"),
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Compute the non-idle ``fraction`` of each interval from CPU seconds per instance, cpu and mode."""
    totals = sum_interval_deltas(
        series.where("mode != 'idle'"),
        ["instance", "cpu", "mode"],
        "value",
        group_by,
        pair,
    )
    return totals.selectExpr(
        *group_by,
        "prev_ts_ns",
        "ts_ns",
        "seconds",
        "parts AS modes",
        "try_divide(total, seconds) AS fraction",
    )


def increase_across_resets(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Add ``increase`` and ``reset``. A decrease is treated as a reset to zero, so the increase is the current value."""
    is_reset = f"{value} < prev_{value}"
    return with_columns(
        build_intervals(series, keys, [value], pair),
        reset=is_reset,
        increase=f"IF({is_reset}, {value}, {increase_expr(value)})",
    )
