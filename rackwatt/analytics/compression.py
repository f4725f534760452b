"""Error-bounded, piecewise-constant compression of power series for archiving."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rackwatt.operators.ordered import Cuts, compute_skew_boundaries

# Sentinel block id that groups the first and last segments of a series' blocks for merging across boundaries.
_BOUNDARY_BLOCK = -1


def compress_power_series(
    readings_df: DataFrame, max_error: float = 10.0, cuts: Cuts | None = None
) -> DataFrame:
    """Compress consecutive readings (one per instance and timestamp) into constant segments within ``max_error``.

    Greedily extending each segment minimizes the segment count. When series are split into blocks, each block is
    segmented independently, and a second pass over only their first and last segments merges across boundaries. No
    adjacent segments can be merged after that, so the segment count is less than twice the optimum.
    """
    cuts = compute_skew_boundaries(readings_df, ["instance"]) if cuts is None else cuts
    spans_df = readings_df.selectExpr(
        "instance",
        f"{cuts.block('ts_ns')} AS block",
        "ts_ns AS first_ts_ns",
        "ts_ns AS last_ts_ns",
        "1L AS readings",
        "watts AS low",
        "watts AS high",
        "true AS joinable",
    )
    segments_df = _merge_adjacent_spans(spans_df, max_error)
    if cuts:
        segments_df = _merge_adjacent_spans(segments_df, max_error)
    return segments_df.selectExpr(
        "instance",
        "first_ts_ns",
        "last_ts_ns",
        "readings",
        "low / 2 + high / 2 AS watts",
    )


def _merge_adjacent_spans(spans_df: DataFrame, max_error: float) -> DataFrame:
    """Merge spans per instance and block. First and last segments go to the boundary block for the next pass."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The trailing segment may continue into the next batch. It is ``joinable`` if it is the first in its block.
        open_segment = None
        for batch in filter(len, batches):
            starts_block = open_segment is None or open_segment["joinable"][0].as_py()
            rows = (
                batch
                if open_segment is None
                else pa.concat_batches([open_segment, batch])
            )
            segments = _build_greedy_segments(rows, starts_block, max_error)
            is_block_start = segments["joinable"].to_numpy(zero_copy_only=False)
            yield _assign_boundary_block(
                segments[:-1], is_block_start[:-1] | is_block_start[1:]
            )
            open_segment = segments[-1:]
        if open_segment is not None:
            yield _assign_boundary_block(open_segment, np.array([True]))

    sorted_df = spans_df.repartition("instance", "block").sortWithinPartitions(
        "instance", "block", "first_ts_ns"
    )
    return sorted_df.mapInArrow(merge_partition, spans_df.schema.toNullable())


def _assign_boundary_block(
    segments: pa.RecordBatch, mask: np.ndarray
) -> pa.RecordBatch:
    return segments.set_column(
        1,
        "block",
        pa.array(np.where(mask, _BOUNDARY_BLOCK, segments["block"].to_numpy())),
    )


def _build_greedy_segments(
    spans: pa.RecordBatch, starts_block: bool, max_error: float
) -> pa.RecordBatch:
    """Segment a batch greedily, using vectorized binary lifting to find the furthest segment end from every span."""
    instances = spans["instance"].dictionary_encode("encode").indices.to_numpy()
    blocks, lows, highs = (spans[name].to_numpy() for name in ("block", "low", "high"))
    is_block_start = np.append(
        starts_block, (instances[1:] != instances[:-1]) | (blocks[1:] != blocks[:-1])
    )
    must_split = is_block_start | ~spans["joinable"].to_numpy(zero_copy_only=False)
    # Min and max of the 1, 2, 4, ... spans starting at each index, or NaN if any of them cannot extend a segment.
    sparse_table = [
        tuple(
            np.append(np.where(must_split, np.nan, values), np.nan)
            for values in (lows, highs)
        )
    ]
    for level in range(len(spans).bit_length()):
        jump_idx, (low, high) = (
            np.minimum(np.arange(len(spans) + 1) + 2**level, len(spans)),
            sparse_table[-1],
        )
        sparse_table.append(
            (np.minimum(low, low[jump_idx]), np.maximum(high, high[jump_idx]))
        )
    ends = np.arange(len(spans)) + 1
    for level, (low, high) in reversed(list(enumerate(sparse_table))):
        new_lows = np.minimum(lows, low[ends])
        new_highs = np.maximum(highs, high[ends])
        midpoints = new_lows / 2 + new_highs / 2
        fits = (midpoints - new_lows <= max_error) & (
            new_highs - midpoints <= max_error
        )
        lows, highs, ends = (
            np.where(fits, new_lows, lows),
            np.where(fits, new_highs, highs),
            ends + fits * 2**level,
        )
    starts, next_start = [0], ends.tolist()
    while next_start[starts[-1]] < len(spans):
        starts.append(next_start[starts[-1]])
    merged_columns = {
        "last_ts_ns": spans["last_ts_ns"].take(ends[starts] - 1),
        "readings": np.add.reduceat(spans["readings"].to_numpy(), starts),
        "low": lows[starts],
        "high": highs[starts],
        "joinable": is_block_start[starts],
    }
    key_columns = {
        name: spans[name].take(starts) for name in ("instance", "block", "first_ts_ns")
    }
    return pa.record_batch(key_columns | merged_columns, schema=spans.schema)
