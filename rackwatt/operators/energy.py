"""Convert power readings to energy.

Downstream consumers depend on two different conventions. Kilowatt-hours use an interval's *later* reading and
timestamp, with whole seconds. Joules use its *earlier* reading and timestamp, with fractional seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.times import HOUR, elapsed_seconds
from rackwatt.operators.counters import filter_valid_intervals
from rackwatt.operators.ordered import (
    Cuts,
    PairingFunction,
    compute_skew_boundaries,
    with_previous,
)

JOULES_PER_KWH = 3600000


def kwh_expr(watts: str, seconds: str = "seconds") -> str:
    """Return SQL for the kilowatt-hours consumed at ``watts`` over ``seconds``."""
    return f"({seconds} / {HOUR} * {watts} / 1000)"


def energy_kwh(
    series: DataFrame,
    keys: Sequence[str],
    watts: str = "watts",
    pair: PairingFunction = with_previous,
) -> DataFrame:
    """Return readings less than a day after the previous one, with ``seconds`` and ``kwh`` added."""
    return with_columns(
        filter_valid_intervals(pair(series, keys, [])), kwh=kwh_expr(watts)
    )


def get_first_values(
    series: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per key and timestamp, taking the first non-null arrival of each of ``values`` independently."""
    agg_exprs = {
        name: f"min_by({name}, seq) FILTER (WHERE {name} IS NOT NULL)"
        for name in values
    }
    return summarize(series, [*keys, "ts_ns"], **agg_exprs)


def _with_total_watts(readings: DataFrame, power_cols: Sequence[str]) -> DataFrame:
    return with_columns(readings, watts=" + ".join(power_cols)).where(
        "watts IS NOT NULL"
    )


def pair_fields(
    series: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Match two fields by key and timestamp and sum them as ``watts``. Incomplete pairs are dropped."""
    return _with_total_watts(
        get_first_values(series, keys, [left, right]), [left, right]
    )


def sum_by_time(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum ``value`` per key and timestamp, for example across a server's GPUs."""
    return summarize(series, [*keys, "ts_ns"], **{value: f"sum({value})"})


def integrate_readings(
    readings: DataFrame,
    keys: Sequence[str],
    power_cols: Sequence[str],
    cuts: Cuts | None = None,
) -> DataFrame:
    """Integrate the output of ``get_first_values`` into joules, holding each complete reading until the next.

    ``joules`` is the value downstream consumers expect: watt-hours times the joules in a *kilo*watt-hour,
    which is 1000 times the physical value. ``si_joules`` is the physical value.
    """
    totals = sum_by_time(_with_total_watts(readings, power_cols), keys, "watts")
    pairs = with_previous(totals, keys, ["watts"], arrival=(), cuts=cuts).where(
        "prev_ts_ns IS NOT NULL"
    )
    return with_columns(pairs, _seconds=elapsed_seconds()).selectExpr(
        *keys,
        "prev_ts_ns AS ts_ns",
        f"prev_watts * (_seconds / {HOUR}) * {JOULES_PER_KWH} AS joules",
        "prev_watts * _seconds AS si_joules",
    )


def energy_joules(
    series: DataFrame,
    keys: Sequence[str],
    power_cols: Sequence[str],
    unit_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute joules per key and interval, summing ``power_cols`` over the units (``unit_keys``) that report them all."""
    return integrate_readings(
        get_first_values(series, [*keys, *unit_keys], power_cols),
        keys,
        power_cols,
        compute_skew_boundaries(series, keys),
    )


def server_energy_joules(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute joules from a server's total ``watts``."""
    return energy_joules(series, keys, ["watts"])


def cpu_energy_joules(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute joules from ``cpu_watts`` plus ``dram_watts``, summed over every ``package`` that reports both."""
    return energy_joules(series, keys, ["cpu_watts", "dram_watts"], ["package"])


def gpu_energy_joules(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute joules from ``watts`` summed over every ``gpu``."""
    return energy_joules(series, keys, ["watts"], ["gpu"])
