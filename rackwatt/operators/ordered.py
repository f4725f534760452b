"""Ordered per-series operators with skew handling.

A window partitioned by series processes each series on a single core, so these operators first count rows per series.
Skewed series are split into blocks at quantiles of their sort order: each block is aggregated to one value before the
shuffle, a small window over those aggregates computes the carry-over from preceding blocks, and the rows are sorted
per series *and block*. All other series are left unsplit and need only one shuffle and one window.

The block boundaries (``cuts``) never affect the result. Callers can therefore run ``compute_skew_boundaries`` on any
DataFrame that is cheaper to scan, such as undecoded payloads, and pass the result to skip the operator's own count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rackwatt.frames import struct_of, summarize, with_columns
from rackwatt.functions.arrays import count_below

# "auto" counts rows to detect skew. "always" splits every series and "never" splits none; both skip the count.
SPLIT_SETTING = "spark.rackwatt.splitSeries"

_MIN_ROWS_TO_SPLIT = 100_000
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 4096
# Hash buckets per task for skew detection; enough that a skewed series shares its bucket with few others.
_CELLS_PER_TASK = 16
# Number of 64-bit words in the bitmap of duplicate sequence numbers. Caps its size regardless of the duplicate count.
_BITMAP_WORDS = 1 << 18

# Takes (series, keys, values[, arrival]) and adds prev_ts_ns and prev_<value>: with_previous or a streaming equivalent.
PairingFunction = Callable[..., DataFrame]


def dedup_arrivals(rows: DataFrame, arrival: str = "seq") -> DataFrame:
    """Deduplicate rows by arrival sequence number.

    Spark applies the one-row group limit in each task before the shuffle. Unlike ``dropDuplicates``, this does not
    copy each row's map columns through an aggregation buffer.
    """
    numbered = with_columns(
        rows, _copy=f"row_number() OVER (PARTITION BY {arrival} ORDER BY {arrival})"
    )
    return numbered.where("_copy = 1").drop("_copy")


def dedup_stored_arrivals(rows: DataFrame, arrival: str = "seq") -> DataFrame:
    """Deduplicate like ``dedup_arrivals``, for inputs such as tables that are cheaper to rescan than sort and shuffle.

    Only the sequence numbers are counted, and duplicates are hashed into a fixed-size bitmap. Only rows that match the
    bitmap are shuffled. A false positive merely shuffles an extra row, so the result is exact.
    """
    word_index = f"pmod(xxhash64({arrival}), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned(xxhash64({arrival}), 58)))"
    duplicates = summarize(rows, [arrival], _copies="count(*)").where("_copies > 1")
    bitmap = summarize(
        duplicates, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})"
    )
    joined = with_columns(rows, _word=word_index).join(
        bitmap.hint("broadcast"), "_word", "left"
    )
    in_bitmap = f"(coalesce(_bits, 0) & {bit_mask}) != 0"
    unique, candidates = (
        joined.where(condition).drop("_word", "_bits")
        for condition in (f"NOT {in_bitmap}", in_bitmap)
    )
    return unique.unionByName(dedup_arrivals(candidates, arrival))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = order[0] if len(order) == 1 else struct_of(order)
    # Keys share long prefixes and are slow to compare; a leading hash resolves nearly every sort comparison.
    group_keys = [f"xxhash64({', '.join(keys)}) AS _hash", *keys]
    selected = summarize(
        rows, group_keys, _row=f"{agg_func}({struct_of(value_cols)}, {sort_key})"
    )
    return selected.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def earliest_by_key(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row to arrive for each key. Duplicates and resends are combined before the shuffle."""
    return _select_row_per_key(rows, keys, arrival, "min_by")


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str] = ("ts_ns", "seq")
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. On a stream, this is an update-mode aggregation."""
    return _select_row_per_key(rows, keys, version, "max_by")


def get_task_count(rows: DataFrame) -> int:
    """Return the target number of tasks for processing ``rows``."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_quantile_boundaries(rows: DataFrame, column: str, parts: int) -> list[int]:
    """Return ascending boundaries that split an integer column into roughly equal ``parts``. Triggers a Spark job."""
    if parts < 2:
        return []
    fractions = ", ".join(f"{part / parts}D" for part in range(1, parts))
    quantiles = rows.selectExpr(
        f"percentile_approx({column}, array({fractions}), {max(100, 4 * parts)})"
    ).first()[0]
    return sorted(set(quantiles or ()))


def _format_long_literals(values: Sequence[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def block_index_expr(cuts: Sequence[int], column: str) -> str:
    """Return a SQL expression for a row's zero-based block index, given the ascending boundaries ``cuts``."""
    return count_below(f"array({_format_long_literals(cuts)})", column) if cuts else "0"


@dataclass(frozen=True)
class Cuts:
    """Ascending split ``points`` for the skewed series selected by ``hot``, a SQL predicate on ``keys``."""

    points: Sequence[int] = ()
    hot: str = "true"
    keys: Sequence[str] = ()

    def __bool__(self) -> bool:
        return bool(self.points)

    def block(self, column: str) -> str:
        """Return a SQL expression for a row's block index. A non-skewed series is a single block."""
        return (
            f"IF({self.hot}, {block_index_expr(self.points, column)}, 0)"
            if self
            else "0"
        )


def detect_skewed_series(
    rows: DataFrame, keys: Sequence[str], weight: str = "1"
) -> str | None:
    """Return a SQL predicate on ``keys`` that matches series with more rows than the per-task average.

    Returns None if no series is skewed. Each row counts ``weight`` times. Triggers a Spark job on the key columns.
    """
    split_mode = rows.sparkSession.conf.get(SPLIT_SETTING, "auto")
    if split_mode != "auto":
        return {"always": "true", "never": None}[split_mode]
    num_tasks = get_task_count(rows)
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_CELLS_PER_TASK * num_tasks})"
    bucket_sizes = dict(
        summarize(rows, [bucket_expr], size=f"coalesce(sum({weight}), 0)").collect()
    )
    threshold = max(_MIN_ROWS_TO_SPLIT, sum(bucket_sizes.values()) / num_tasks)
    skewed_buckets = sorted(
        bucket for bucket, size in bucket_sizes.items() if size > threshold
    )
    return (
        f"({bucket_expr} IN ({_format_long_literals(skewed_buckets)}))"
        if skewed_buckets
        else None
    )


def compute_skew_boundaries(
    rows: DataFrame, keys: Sequence[str], column: str = "ts_ns", weight: str = "1"
) -> Cuts:
    """Compute boundaries on ``column`` that split skewed series into blocks of a fraction of the per-task row count."""
    is_skewed = detect_skewed_series(rows, keys, weight)
    if is_skewed is None:
        return Cuts()
    num_blocks = min(_BLOCKS_PER_TASK * get_task_count(rows), _MAX_BLOCKS)
    return Cuts(
        compute_quantile_boundaries(rows.where(is_skewed), column, num_blocks),
        is_skewed,
        keys,
    )


@dataclass(frozen=True)
class SeriesOrder:
    """A per-series ordering: partition ``keys``, non-null sort ``columns``, and ``cuts`` on the first sort column.

    A very frequent value in the first column becomes a block boundary. ``tie_cuts`` further split the rows with that
    value on the second column.
    """

    keys: Sequence[str]
    columns: Sequence[str]
    cuts: Cuts
    tie_cuts: Sequence[int] = ()

    def __post_init__(self) -> None:
        if not set(self.cuts.keys) <= set(self.keys):
            raise ValueError(
                f"Cuts found by {list(self.cuts.keys)} do not fit series keyed by {list(self.keys)}."
            )

    @property
    def on_a_cut(self) -> str:
        """SQL predicate for rows that fall exactly on a block boundary of their series."""
        return f"{self.cuts.hot} AND {self.columns[0]} IN ({_format_long_literals(self.cuts.points)})"

    @property
    def block(self) -> str:
        """SQL expression for a row's block, which is non-decreasing in sort order."""
        block_index = self.cuts.block(self.columns[0])
        if not self.tie_cuts:
            return block_index
        return f"struct({block_index}, IF({self.on_a_cut}, 1 + {block_index_expr(self.tie_cuts, self.columns[1])}, 0))"

    def where_hot(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the rows of skewed series, leaving other rows unchanged."""
        is_skewed = self.cuts.hot
        return (
            rows.where(f"NOT {is_skewed}").unionByName(transform(rows.where(is_skewed)))
            if self.cuts
            else rows
        )


def build_series_order(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cuts: Cuts | None = None,
) -> SeriesOrder:
    """Build a per-series ordering by ``columns`` (the first must be an integer), computing ``cuts`` if not given."""
    return SeriesOrder(
        keys,
        columns,
        compute_skew_boundaries(rows, keys, columns[0]) if cuts is None else cuts,
    )


def with_running_aggregate(
    rows: DataFrame,
    order: SeriesOrder,
    *,
    name: str,
    value: str,
    combine: str = "max",
    inclusive: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running ``combine`` (max, min or sum) of ``value`` over a series' preceding rows.

    If ``inclusive`` is set, the current row is included. Taking the max of a struct that starts with the sort columns
    gives the previous row, so this can also implement ``lag``.
    """

    def window_expr(
        values: str,
        partition_cols: Sequence[str],
        columns: Sequence[str],
        include_current: bool,
    ) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_current else '1 PRECEDING'}"
        return f"{combine}({values}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(columns)} {frame})"

    if not order.cuts:
        return with_columns(
            rows, **{name: window_expr(value, order.keys, order.columns, inclusive)}
        )
    with_blocks = with_columns(rows, _block=order.block, _value=value)
    block_aggs = summarize(
        with_blocks.where(order.cuts.hot),
        ["_block", *order.keys],
        _value=f"{combine}(_value)",
    )
    carry_over = with_columns(
        block_aggs,
        _value=window_expr("_value", order.keys, ["_block"], False),
        _inherited="true",
    )
    # Carry-over rows have null sort columns, so they sort first within their block.
    unioned = with_blocks.unionByName(carry_over, allowMissingColumns=True)
    aggregated = with_columns(
        unioned,
        **{
            name: window_expr(
                "_value", ["_block", *order.keys], order.columns, inclusive
            )
        },
    )
    return aggregated.where("_inherited IS NULL").drop("_block", "_value", "_inherited")


def _pair_in_order_samples(
    series: DataFrame, order: SeriesOrder, values: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """Keep rows newer than all preceding rows in ``order``, adding the latest preceding sample as ``prev_*``."""
    if arrival:
        # Block boundaries cannot split duplicates of one sample, so deduplicate them before the shuffle.
        series = order.where_hot(
            series,
            lambda skewed: earliest_by_key(skewed, [*order.keys, "ts_ns"], arrival),
        )
    sample_struct = struct_of(["ts_ns", *(f"~{name}" for name in arrival), *values])
    paired = with_running_aggregate(
        series, order, name="_previous", value=sample_struct
    )
    in_order = paired.where("_previous IS NULL OR ts_ns > _previous.ts_ns")
    return with_columns(
        in_order, **{f"prev_{name}": f"_previous.{name}" for name in ("ts_ns", *values)}
    ).drop("_previous")


def with_previous(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
    arrival: Sequence[str] = ("seq",),
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add ``prev_ts_ns`` and ``prev_<value>`` from the previous sample by event time (null for the first in a series).

    Late samples are reordered by event time, and samples with the same timestamp are deduplicated to the first arrival.
    Pass an empty ``arrival`` if timestamps are already unique within each series.
    """
    return _pair_in_order_samples(
        series,
        build_series_order(series, keys, ["ts_ns", *arrival], cuts),
        values,
        arrival,
    )


def with_previous_arrival(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
    arrival: Sequence[str] = ("seq",),
    cuts: Cuts | None = None,
) -> DataFrame:
    """Like ``with_previous``, but in arrival order: a sample is kept only if it is newer than all earlier arrivals."""
    return _pair_in_order_samples(
        series, build_series_order(series, keys, arrival, cuts), values, arrival
    )


def with_next_time(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``with_previous``, but add ``next_ts_ns``, which is null for the last sample of a series."""
    reversed_series = with_previous(with_columns(series, ts_ns="~ts_ns"), keys)
    return with_columns(reversed_series, ts_ns="~ts_ns", next_ts_ns="~prev_ts_ns").drop(
        "prev_ts_ns"
    )
