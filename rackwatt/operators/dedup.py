"""Deduplicate time series by dropping stale and repeated samples."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rackwatt.frames import struct_of, summarize, with_columns
from rackwatt.functions.arrays import count_below
from rackwatt.functions.times import NS_PER_SECOND
from rackwatt.operators.joins import asof_join, null_safe_join
from rackwatt.operators.ordered import (
    Cuts,
    SeriesOrder,
    compute_skew_boundaries,
    build_series_order,
    with_running_aggregate,
    with_previous_arrival,
)
from rackwatt.scratch import Materializer, materialize

# Maximum timestamps per chunk. Bounds array size regardless of the sampling rate or how long a value stays constant.
_PIECE_ROWS = 1024


def drop_stale(
    series: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str] = ("seq",),
    cuts: Cuts | None = None,
) -> DataFrame:
    """Keep only samples with a later timestamp than every earlier arrival in their series."""
    return with_previous_arrival(series, keys, (), arrival, cuts).drop("prev_ts_ns")


def drop_repeated_clock(
    series: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str] = ("seq",),
    cuts: Cuts | None = None,
) -> DataFrame:
    """Drop samples that repeat the previous arrival's timestamp, even if the value changed. Late samples are kept."""
    order = build_series_order(series, keys, arrival, cuts)
    lagged_df = with_running_aggregate(
        series, order, name="_before", value=struct_of([*arrival, "ts_ns"])
    )
    return lagged_df.where("NOT _before.ts_ns <=> ts_ns").drop("_before")


def dedup_values(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    interval_s: int = 600,
    arrival: Sequence[str] = ("seq",),
    cuts: Cuts | None = None,
    store: Materializer = materialize,
) -> DataFrame:
    """Drop samples that repeat the ``values`` of the last *retained* sample less than ``interval_s`` after it.

    Samples are ordered by timestamp, then arrival, and exact duplicates count once. A sample that differs from the
    previous one, or follows a long gap, is always retained and starts a run. Only samples in runs that outlast the
    interval depend on which earlier samples were retained. Intermediate results are materialized with ``store``.
    """
    interval_ns = interval_s * NS_PER_SECOND
    values_expr = struct_of(values)
    order = build_series_order(series, keys, ["ts_ns", *arrival], cuts)
    unsplit_order = replace(order, cuts=Cuts())
    candidates = _candidates(
        _mark_run_starts(series, unsplit_order, values_expr, interval_ns),
        unsplit_order,
        interval_ns,
    )
    # Spark pushes the key filter below the shuffle, so skewed series never reach the windows above.
    candidates = order.where_hot(
        candidates,
        lambda _: _get_skewed_candidates(
            series, order, values_expr, interval_ns, store
        ),
    )
    candidates = store(candidates, "value-runs")
    heartbeats = _throttle_samples(
        candidates.where("NOT _starts"), [*keys, "_run"], interval_ns, store
    )
    return candidates.where("_starts").unionByName(heartbeats).select(*series.columns)


def _mark_run_starts(
    series: DataFrame, order: SeriesOrder, values_expr: str, interval_ns: int
) -> DataFrame:
    """Add the run-start flag ``_starts`` and previous timestamp ``_before``, dropping same-timestamp duplicates."""
    lagged_df = with_running_aggregate(
        series,
        order,
        name="_before",
        value=struct_of([*order.columns, f"{values_expr} AS content"]),
    )
    is_repeat = f"_before.content = {values_expr} AND try_subtract(ts_ns, _before.ts_ns) < {interval_ns}"
    flagged_df = with_columns(
        lagged_df, _starts=f"({is_repeat}) IS NOT TRUE", _before="_before.ts_ns"
    )
    return flagged_df.where("_starts OR ts_ns > _before")


def _candidates(
    flagged_df: DataFrame, order: SeriesOrder, interval_ns: int
) -> DataFrame:
    """Return the samples that start a ``_run`` and those at least ``interval_ns`` after its start.

    The latter are chunked by ``_block`` and ``_piece``. ``_entered`` flags the first of them in each run, and
    ``_continues`` flags the first in each subsequent chunk.
    """
    runs = with_running_aggregate(
        flagged_df, order, name="_run", value="IF(_starts, ts_ns, NULL)", inclusive=True
    )
    candidates = with_columns(
        runs.where(f"_starts OR ts_ns - _run >= {interval_ns}"),
        _block=order.cuts.block("ts_ns"),
        _entered=f"NOT _starts AND _before - _run < {interval_ns}",
    )
    # Number rows per series to reuse the existing sort order. Partitioning the window by run would add another sort.
    partition_by = ", ".join(order.keys)
    order_by = ", ".join(order.columns)
    running_window = f"OVER (PARTITION BY _block, {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    numbered_df = with_columns(candidates, _row=f"row_number() {running_window}")
    offsets_df = with_columns(
        numbered_df,
        _place=f"IF(_starts, 0, _row - max(IF(_entered, _row, 1)) {running_window})",
    )
    return with_columns(
        offsets_df,
        _piece=f"_place DIV {_PIECE_ROWS}",
        _continues=f"_place % {_PIECE_ROWS} = 0 AND NOT (_starts OR _entered)",
    ).drop("_before", "_row", "_place")


def _get_skewed_candidates(
    series: DataFrame,
    order: SeriesOrder,
    values_expr: str,
    interval_ns: int,
    store: Materializer,
) -> DataFrame:
    """Return ``_candidates`` for skewed series. Merging blocks reads the input twice, so it is materialized."""
    skewed_df = series.where(order.cuts.hot)
    arrival = order.columns[1:]
    if arrival:
        # Every resend of a timestamp matters here, so they cannot be aggregated and may need splitting by arrival.
        skewed_df = store(
            skewed_df.dropDuplicates([*order.columns, *order.keys]), "samples"
        )
        order = replace(
            order,
            tie_cuts=compute_skew_boundaries(
                skewed_df.where(order.on_a_cut), [*order.keys, "ts_ns"], arrival[0]
            ).points,
        )
    return _candidates(
        store(
            _mark_run_starts(skewed_df, order, values_expr, interval_ns),
            "marked-samples",
        ),
        order,
        interval_ns,
    )


def _pieces(samples: DataFrame, run: Sequence[str]) -> DataFrame:
    """Collect ``_times`` in chunks of up to ``_PIECE_ROWS`` samples, with the first retained ``_entry`` if known."""
    return summarize(
        samples,
        [*run, "_block", "_piece"],
        _times="sort_array(collect_list(ts_ns))",
        _entry="min(ts_ns) FILTER (WHERE _entered)",
    )


def _retained_timestamps_expr(interval_ns: int) -> str:
    """Return SQL for a chunk's retained timestamps, assuming ``_entry`` is retained. The last one may be repeated."""
    last_ts = "element_at(_kept, -1)"
    next_ts = f"coalesce(get(_times, {count_below('_times', f'{last_ts} + {interval_ns}')}), {last_ts})"
    num_steps = f"int(least(size(_times), (element_at(_times, -1) - _entry) DIV {max(interval_ns, 1)}))"
    return f"aggregate(array_repeat(0, {num_steps}), array(_entry), (_kept, _step) -> array_append(_kept, {next_ts}))"


def _throttle_samples(
    samples: DataFrame, run: Sequence[str], interval_ns: int, store: Materializer
) -> DataFrame:
    """Retain each run's first sample, then each next sample at least ``interval_ns`` after the last retained one.

    Selection is sequential, but chunks can be processed in parallel once their entry points are known. Most runs fit
    in a single chunk, whose entry point is its first sample.
    """
    flagged_df = samples
    # Parquet statistics on this materialized flag let Spark skip row groups that have no multi-chunk run.
    long_runs = samples.where("_continues").select(*run)
    if not long_runs.isEmpty():
        chunks = _pieces(
            null_safe_join(samples, long_runs.distinct(), run, "left_semi"), run
        )
        entry_points = with_columns(
            _entries(chunks, run, interval_ns, store), _reached="true"
        )
        flagged_df = with_columns(
            null_safe_join(samples, entry_points, [*run, "ts_ns"]),
            _entered="_entered OR _reached",
        )
    reachable_chunks = _pieces(flagged_df, run).where("_entry IS NOT NULL")
    retained_timestamps = reachable_chunks.selectExpr(
        *run,
        f"explode(array_distinct({_retained_timestamps_expr(interval_ns)})) AS ts_ns",
    )
    return null_safe_join(samples, retained_timestamps, [*run, "ts_ns"], "left_semi")


def _entries(
    chunks: DataFrame, run: Sequence[str], interval_ns: int, store: Materializer
) -> DataFrame:
    """Return the entry point (first retained timestamp) of each chunk that has one.

    Candidate entry points are limited to a chunk's first interval, and each links to one entry point in a later chunk.
    Following these links by pointer jumping takes O(log n) passes for n visited chunks.
    """
    join_keys = [*run, "ts_ns"]
    candidates_expr = f"explode(filter(_times, _time -> _time - _times[0] <= {interval_ns} OR _time = _beyond)) AS _entry"
    candidates = with_columns(
        chunks,
        _beyond=f"get(_times, {count_below('_times', f'_times[0] + {interval_ns}')})",
    )
    candidates = candidates.selectExpr(
        *run, "_times", "_entry AS _first", candidates_expr
    )
    # Bitwise NOT reverses the time order, so the as-of join finds the first entry at or after the next eligible time.
    next_eligible_expr = f"~(element_at({_retained_timestamps_expr(interval_ns)}, -1) + {interval_ns}) AS _time"
    exits = store(
        candidates.selectExpr(
            *run, "_entry AS ts_ns", "_entry = _first AS _opens", next_eligible_expr
        ),
        "piece-exits",
    )
    targets = exits.selectExpr(*run, "~ts_ns AS _time", "ts_ns AS _next")
    edges = asof_join(exits, targets, run, ["_next"], time="_time", version=["_time"])

    visited = exits.where("_opens").select(*join_keys)
    while True:
        edges = store(
            edges.where("_next IS NOT NULL").select(*join_keys, "_next"), "hops"
        )
        new_entries = store(
            null_safe_join(visited, edges, join_keys, "inner").selectExpr(
                *run, "_next AS ts_ns"
            ),
            "entries",
        )
        if new_entries.isEmpty():
            return visited
        visited = visited.unionByName(new_entries)
        midpoints = edges.selectExpr(*run, "ts_ns AS _from", "_next AS ts_ns")
        edges = with_columns(
            null_safe_join(midpoints, edges, join_keys, "inner"), ts_ns="_from"
        )
