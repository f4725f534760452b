"""Per-server power baselines, computed by iterative outlier removal (sigma clipping)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import double
from rackwatt.operators.arrow_rows import table_of
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.transforms import union_points
from rackwatt.scratch import materialize

_SCHEMA = pa.schema(
    {
        "instance": pa.string(),
        "readings": pa.int64(),
        "kept": pa.int64(),
        "rounds": pa.int32(),
        "mean_watts": pa.float64(),
        "stddev_watts": pa.float64(),
    }
)

# Prevent rounding from clipping a reading exactly at the threshold, e.g. one that differs from nine equal readings.
_TOLERANCE_FACTOR = 1 + 1e-12


def power_baseline(
    readings_df: DataFrame, num_stddevs: float = 3.0, task_rows: int = 200_000
) -> DataFrame:
    """Compute the mean and standard deviation of ``watts`` per instance after sigma clipping at ``num_stddevs``.

    Order does not matter, so readings are first counted per distinct value. Instances with at most ``task_rows``
    distinct values are clipped in a single task, and larger ones in distributed passes. Both paths offset values by
    the minimum retained value and apply the same outlier test.
    """
    threshold = num_stddevs * _TOLERANCE_FACTOR
    counts_df = materialize(
        summarize(readings_df, ["instance", "watts"], weight="count(*)"), "power-levels"
    )
    large_df = summarize(counts_df, ["instance"], size="count(*)").where(
        f"size > {task_rows}"
    )
    small_groups = null_safe_join(
        counts_df, large_df, ["instance"], "left_anti"
    ).groupBy("instance")
    baselines_df = small_groups.applyInArrow(
        lambda group: _sigma_clip_local(group, threshold), from_arrow_schema(_SCHEMA)
    )
    if large_df.isEmpty():
        return baselines_df
    return baselines_df.unionByName(
        _sigma_clip_distributed(
            null_safe_join(counts_df, large_df, ["instance"], "left_semi"), threshold
        )
    )


def _sigma_clip_local(counts: pa.Table, threshold: float) -> pa.Table:
    counts = counts.sort_by("watts")
    watts = counts["watts"].to_numpy()
    weights = counts["weight"].to_numpy()
    num_readings, rounds = weights.sum(), 0
    while True:
        mean_offset = np.average(watts - watts[0], weights=weights)
        deviation = np.abs(watts - watts[0] - mean_offset)
        mean = watts[0] + mean_offset
        stddev = np.sqrt(np.average(deviation * deviation, weights=weights))
        is_outlier = deviation > threshold * stddev
        if not is_outlier.any():
            return table_of(
                [
                    (
                        counts["instance"][0].as_py(),
                        num_readings,
                        weights.sum(),
                        rounds,
                        mean,
                        stddev,
                    )
                ],
                _SCHEMA,
            )
        watts = watts[~is_outlier]
        weights = weights[~is_outlier]
        rounds = rounds + 1


def _sigma_clip_distributed(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip in distributed passes, carrying over only per-instance bounds since retained values form a range."""
    bounds_df = summarize(
        counts_df,
        ["instance"],
        readings="sum(weight)",
        low="min(watts)",
        high="max(watts)",
    )
    converged_dfs = []
    while not bounds_df.isEmpty():
        inliers_df = null_safe_join(counts_df, bounds_df, ["instance"], "inner").where(
            "watts BETWEEN low AND high"
        )
        mean_offsets_df = summarize(
            inliers_df, ["instance"], centre="sum((watts - low) * weight) / sum(weight)"
        )
        inliers_df = null_safe_join(
            inliers_df, materialize(mean_offsets_df, "centres"), ["instance"], "inner"
        )
        inliers_df = with_columns(inliers_df, distance="abs(watts - low - centre)")
        stddev_df = summarize(
            inliers_df,
            ["instance"],
            stddev_watts="sqrt(sum(distance * distance * weight) / sum(weight))",
        )
        is_inlier = f"distance <= {double(threshold)} * stddev_watts"
        stats_df = summarize(
            null_safe_join(inliers_df, stddev_df, ["instance"], "inner"),
            ["instance", "readings", "low + centre AS mean_watts", "stddev_watts"],
            kept="sum(weight)",
            stable=f"every({is_inlier})",
            low=f"min(watts) FILTER (WHERE {is_inlier})",
            high=f"max(watts) FILTER (WHERE {is_inlier})",
        )
        stats_df = with_columns(
            materialize(stats_df, "clipping-pass"), rounds=str(len(converged_dfs))
        )
        converged_dfs.append(stats_df.where("stable").drop("stable", "low", "high"))
        bounds_df = stats_df.where("NOT stable").select(
            "instance", "readings", "low", "high"
        )
    return union_points(*converged_dfs)
