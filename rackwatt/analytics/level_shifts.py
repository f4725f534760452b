"""Change point detection for server power levels, using binary segmentation with a squared-error cost.

Large segments are split using distributed prefix sums, and small ones within a single task. Both paths quantize
readings to integer steps over the segment's range, so their sums are exact and identical, and both compute gains with
the same floating-point operations. The result therefore does not depend on which path is used.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import double
from rackwatt.operators.arrow_rows import table_of
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import (
    Cuts,
    SeriesOrder,
    compute_quantile_boundaries,
    with_running_aggregate,
    get_task_count,
)
from rackwatt.operators.transforms import union_points
from rackwatt.scratch import materialize

_SEGMENT_KEYS = ["instance", "path"]
_SCHEMA = pa.schema(
    {
        "instance": pa.string(),
        "first_ts_ns": pa.int64(),
        "last_ts_ns": pa.int64(),
        "readings": pa.int64(),
        "mean_watts": pa.float64(),
    }
)
_SEGMENT_AGGREGATES = {
    "first_ts_ns": "min(ts_ns)",
    "last_ts_ns": "max(ts_ns)",
    "readings": "count(*)",
    "mean_watts": "avg(watts)",
}
_QUANTIZATION_STEPS = 2**40
# With more rows, the sum of quantized values could overflow a 64-bit integer.
_MAX_TASK_ROWS = 2**22
# Relative tolerance for treating costs as equal, so that rounding error cannot break a tie.
_TIE_TOLERANCE = 1e-10


def power_level_shifts(
    readings_df: DataFrame,
    min_readings: int = 24,
    max_cost_ratio: float = 0.8,
    task_rows: int = 200_000,
) -> DataFrame:
    """Split each instance's readings (one per timestamp) into numbered segments of stable ``watts``.

    A segment is split at the point that minimizes squared error with at least ``min_readings`` on each side, provided
    the error falls below ``max_cost_ratio`` times the unsplit error. Ties go to the earliest split. Once a segment
    has at most ``task_rows`` readings, its remaining splits are computed in a single task.
    """
    pending_df = readings_df.selectExpr("instance", "'' AS path", "ts_ns", "watts")
    result_dfs = []
    schema = from_arrow_schema(_SCHEMA)
    while True:
        pending_df = materialize(pending_df, "segments")
        stats_df = summarize(
            pending_df,
            _SEGMENT_KEYS,
            **_SEGMENT_AGGREGATES,
            low="min(watts)",
            high="max(watts)",
        )
        large_df = stats_df.where(f"readings > {min(task_rows, _MAX_TASK_ROWS)}")
        small_groups = null_safe_join(
            pending_df, large_df.select(*_SEGMENT_KEYS), _SEGMENT_KEYS, "left_anti"
        ).groupBy(*_SEGMENT_KEYS)
        result_dfs.append(
            small_groups.applyInArrow(
                lambda group: _segment_locally(group, min_readings, max_cost_ratio),
                schema,
            )
        )
        if large_df.isEmpty():
            break
        splits_df = materialize(
            _find_best_splits(
                null_safe_join(pending_df, large_df, _SEGMENT_KEYS, "inner"),
                min_readings,
                max_cost_ratio,
            ),
            "cuts",
        )
        result_dfs.append(
            null_safe_join(large_df, splits_df, _SEGMENT_KEYS, "left_anti").select(
                "instance", *_SEGMENT_AGGREGATES
            )
        )
        to_split_df = null_safe_join(pending_df, splits_df, _SEGMENT_KEYS, "inner")
        pending_df = with_columns(
            to_split_df, path="concat(path, IF(ts_ns <= cut_ts_ns, 'L', 'R'))"
        ).drop("cut_ts_ns")
    segment_no_expr = (
        "row_number() OVER (PARTITION BY instance ORDER BY first_ts_ns) AS segment_no"
    )
    return union_points(*result_dfs).selectExpr(
        "instance", segment_no_expr, *_SEGMENT_AGGREGATES
    )


def _find_best_splits(
    df: DataFrame, min_readings: int, max_cost_ratio: float
) -> DataFrame:
    quantize_expr = f"CAST(bigint(rint((watts - low) / (high - low) * {_QUANTIZATION_STEPS})) AS DECIMAL(28))"
    df = with_columns(df.where("high > low"), steps=quantize_expr)
    stats_df = summarize(
        df,
        _SEGMENT_KEYS,
        mean="double(sum(steps)) / count(*)",
        cost="var_pop(steps) * count(*)",
    )
    order = SeriesOrder(
        _SEGMENT_KEYS,
        ["ts_ns"],
        Cuts(compute_quantile_boundaries(df, "ts_ns", 2 * get_task_count(df))),
    )
    df = with_running_aggregate(
        df, order, name="left_count", value="1D", combine="sum", inclusive=True
    )
    df = with_running_aggregate(
        df, order, name="left_sum", value="steps", combine="sum", inclusive=True
    )
    candidates_df = null_safe_join(
        df.where(f"left_count BETWEEN {min_readings} AND readings - {min_readings}"),
        stats_df,
        _SEGMENT_KEYS,
    )
    candidates_df = with_columns(
        candidates_df, excess="double(left_sum) - left_count * mean"
    )
    gain_expr = (
        "excess * excess * readings / (left_count * (readings - left_count)) AS gain"
    )
    gains_df = materialize(
        candidates_df.selectExpr(*_SEGMENT_KEYS, "ts_ns", "cost", gain_expr), "gains"
    )
    max_gains_df = summarize(
        gains_df, _SEGMENT_KEYS, best="max(gain)", cost="max(cost)"
    )
    splittable_df = max_gains_df.where(
        f"best > {double(1 - max_cost_ratio + _TIE_TOLERANCE)} * cost"
    ).drop("cost")
    tied_df = null_safe_join(gains_df, splittable_df, _SEGMENT_KEYS, "inner").where(
        f"gain >= best * {double(1 - _TIE_TOLERANCE)}"
    )
    return summarize(tied_df, _SEGMENT_KEYS, cut_ts_ns="min(ts_ns)")


def _find_best_split_index(
    watts: np.ndarray, min_readings: int, max_cost_ratio: float
) -> int | None:
    size = len(watts)
    low = watts.min()
    high = watts.max()
    if size < 2 * min_readings or high == low:
        return None
    quantized = np.rint((watts - low) / (high - low) * _QUANTIZATION_STEPS).astype(
        np.int64
    )
    left_counts = np.arange(min_readings, size - min_readings + 1)
    cusum = quantized.cumsum()[left_counts - 1] - left_counts * (
        float(quantized.sum()) / size
    )
    gains = cusum * cusum * size / (left_counts * (size - left_counts))
    if gains.max() <= (1 - max_cost_ratio + _TIE_TOLERANCE) * (quantized.var() * size):
        return None
    return left_counts[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))]


def _segment_locally(
    readings: pa.Table, min_readings: int, max_cost_ratio: float
) -> pa.Table:
    readings = readings.sort_by("ts_ns")
    instance = readings["instance"][0].as_py()
    segments = []
    stack = [(readings["ts_ns"].to_numpy(), readings["watts"].to_numpy())]
    while stack:
        timestamps, watts = stack.pop()
        if split_idx := _find_best_split_index(watts, min_readings, max_cost_ratio):
            stack += [
                (timestamps[:split_idx], watts[:split_idx]),
                (timestamps[split_idx:], watts[split_idx:]),
            ]
        else:
            segments.append(
                (instance, timestamps[0], timestamps[-1], len(watts), watts.mean())
            )
    return table_of(segments, _SCHEMA)
