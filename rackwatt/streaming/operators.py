"""Ordered operators that maintain state across micro-batches.

Each takes a batch and its rows, and returns the new results. Rows are processed in arrival order, so results do not
depend on batch boundaries, and state is retained for idle series. ``pairing(batch)`` turns any
operator with a ``pair`` argument into its streaming equivalent::

    stream_to_table(series, lambda batch: energy_kwh(batch.rows, keys, pair=pairing(batch)), output)

A sum over several series can span batches, so ``sum_interval_deltas`` accumulates it in a table.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.text import all_of
from rackwatt.functions.times import NS_PER_SECOND
from rackwatt.operators import counters, dedup, scripts
from rackwatt.operators.energy import get_first_values, integrate_readings
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import (
    PairingFunction,
    latest_by_key,
    build_series_order,
    with_running_aggregate,
    with_previous_arrival,
)
from rackwatt.sinks.tables import KeyedTable, get_value_range
from rackwatt.streaming.batches import CARRYOVER_SEQ, MicroBatch


def pairing(
    batch: MicroBatch,
    state_name: str = "last_sample",
    forget_after_s: int | None = None,
) -> PairingFunction:
    """Return a streaming ``with_previous`` that keeps only samples newer than all earlier arrivals in their series.

    Saves each series' latest sample as state. Use a distinct ``state_name`` for each pairing in a stream. To handle
    series churn, ``forget_after_s`` evicts series lagging that far behind the newest; they restart with no state.
    """

    def pair_with_previous(
        series: DataFrame,
        keys: Sequence[str],
        values: Sequence[str] = (),
        arrival: Sequence[str] = ("seq",),
    ) -> DataFrame:
        rows = batch.resume(state_name, series, arrival[0])
        paired_df = with_previous_arrival(rows, keys, values, arrival)
        order_by = ["ts_ns", *(f"~{name}" for name in arrival)]
        latest_samples = latest_by_key(
            rows.select(*keys, "ts_ns", *arrival, *values), keys, order_by
        )
        if forget_after_s is not None:
            latest_samples = latest_samples.where(
                f"ts_ns >= {get_value_range(rows, 'ts_ns').high - forget_after_s * NS_PER_SECOND}"
            )
        batch.carry_over(state_name, latest_samples)
        return paired_df.where(f"{arrival[0]} != {CARRYOVER_SEQ}")

    return pair_with_previous


def drop_stale(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str] = ("seq",),
) -> DataFrame:
    """Keep only samples that are newer than all earlier arrivals in their series."""
    return pairing(batch, "newest_time")(series, keys, (), arrival).drop("prev_ts_ns")


def drop_repeated_clock(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str] = ("seq",),
) -> DataFrame:
    """Drop samples that repeat the previous arrival's timestamp. Saves each series' last timestamp as state."""
    rows = batch.resume("last_clock", series, arrival[0])
    deduped_df = dedup.drop_repeated_clock(rows, keys, arrival)
    batch.carry_over(
        "last_clock",
        latest_by_key(rows.select(*keys, "ts_ns", *arrival), keys, arrival),
    )
    return deduped_df.where(f"{arrival[0]} != {CARRYOVER_SEQ}")


def dedup_values(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    interval_s: int = 600,
) -> DataFrame:
    """Deduplicate repeated values within ``interval_s`` in samples already filtered by ``drop_stale``.

    Saves the last retained sample of each series as state. The next batch returns these again with ``fresh`` set to
    false, for downstream steps that need each new sample's predecessor.
    """
    rows = batch.resume("last_kept", with_columns(series, fresh="true"))
    deduped_df = batch.keep(
        dedup.dedup_values(
            rows, keys, values, interval_s, arrival=(), store=batch.store
        )
    )
    batch.carry_over(
        "last_kept",
        with_columns(latest_by_key(deduped_df, keys, ["ts_ns"]), fresh="false"),
    )
    return deduped_df


def sum_interval_deltas(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    totals_table: KeyedTable,
) -> None:
    """Merge each series' increases into ``totals_table``, keyed by a subset of ``keys``, ``prev_ts_ns`` and ``ts_ns``.

    Intervals never close, so an interval's ``parts`` sum to one ``total`` regardless of when they arrive.
    """
    group_by = [name for name in totals_table.keys if name in keys]
    batch_totals = counters.sum_interval_deltas(
        series, keys, value, group_by, pairing(batch)
    )
    totals_table.merge(
        batch_totals,
        lambda rows: summarize(
            rows, totals_table.keys, total="sum(total)", parts="sum(parts)"
        ),
        token=batch.token,
    )


def apply_per_series(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    script: scripts.Script,
    schema: str,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a user-defined script on the samples that pass ``drop_stale``. Saves the script's state for each series."""
    rows = batch.resume(
        "script_state", scripts.as_single_block(drop_stale(batch, series, keys))
    )
    results = batch.keep(
        scripts.run_blocks(rows, keys, partial(script, **(constants or {})), schema)
    )
    batch.carry_over(
        "script_state",
        results.where("_end IS NOT NULL").selectExpr(*keys, "_block", "_end AS _start"),
    )
    return scripts.extract_script_output(results)


def energy_joules(
    batch: MicroBatch,
    series: DataFrame,
    keys: Sequence[str],
    components: Sequence[str],
    unit_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute joules for the intervals closed by this batch, dropping readings that arrive out of order for their key.

    The number of units per server is unknown, so the latest timestamp stays open for more readings until a later one
    arrives. Saves those open readings as state, along with the ones that start the current interval.
    """
    rows = batch.resume("open_readings", series.distinct(), "seq")
    rows = with_running_aggregate(
        rows,
        build_series_order(rows, keys, ["seq", "ts_ns"]),
        name="_newest",
        value="ts_ns",
        inclusive=True,
    )
    readings = batch.keep(
        get_first_values(rows.where("ts_ns = _newest"), [*keys, *unit_keys], components)
    )
    is_complete = all_of(f"{component} IS NOT NULL" for component in components)
    interval_bounds = summarize(
        readings,
        keys,
        _open="max(ts_ns)",
        _start=f"max(ts_ns) FILTER (WHERE {is_complete})",
    )
    state_df = null_safe_join(readings, interval_bounds, keys, "inner").where(
        "ts_ns IN (_open, _start)"
    )
    batch.carry_over("open_readings", state_df.drop("_open", "_start"))
    return integrate_readings(readings, keys, components)


def find_runs_above_limit(
    batch: MicroBatch, series: DataFrame, keys: Sequence[str], limit_watts: float
) -> DataFrame:
    """Return runs of consecutive readings with ``watts`` above ``limit_watts`` that are open or ended in this batch.

    Each run has ``start_ts_ns``, ``cleared_ts_ns`` (null while open), ``readings`` and ``peak_watts``. Saves the
    open runs as state.
    """
    paired_df = pairing(batch)(series, keys, ["watts"])
    flagged_df = with_columns(
        paired_df,
        high=f"watts > {limit_watts}",
        was_high=f"(prev_watts > {limit_watts}) IS TRUE",
    )
    run_events = flagged_df.where("high OR was_high").selectExpr(
        *keys,
        "ts_ns",
        "IF(was_high, NULL, ts_ns) AS start_ts_ns",
        "IF(high, NULL, ts_ns) AS cleared_ts_ns",
        "IF(high, 1L, 0L) AS readings",
        "IF(high, watts, NULL) AS peak_watts",
    )
    run_events = batch.resume("open_runs", run_events)
    run_events = with_running_aggregate(
        run_events,
        build_series_order(run_events, keys, ["ts_ns"]),
        name="start_ts_ns",
        value="start_ts_ns",
        inclusive=True,
    )
    runs = summarize(
        run_events,
        [*keys, "start_ts_ns"],
        cleared_ts_ns="max(cleared_ts_ns)",
        readings="sum(readings)",
        peak_watts="max(peak_watts)",
        ts_ns="max(ts_ns)",
    )
    runs = batch.keep(runs)
    batch.carry_over("open_runs", runs.where("cleared_ts_ns IS NULL"))
    return runs.drop("ts_ns")
