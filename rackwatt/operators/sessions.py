"""Gap-based sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import floor_div
from rackwatt.functions.times import NS_PER_SECOND

_SPAN_AGGREGATES = {
    "first_ts_ns": "min(first_ts_ns)",
    "last_ts_ns": "max(last_ts_ns)",
    "points": "sum(points)",
}


def points_to_spans(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each point to a single-point span for ``merge_spans``."""
    return points.selectExpr(
        *keys, "ts_ns AS first_ts_ns", "ts_ns AS last_ts_ns", "1L AS points"
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Merge each key's spans (``first_ts_ns``, ``last_ts_ns``, ``points``) that are at most ``gap_s`` seconds apart.

    Spans that start in the same time bucket of that width belong to one session, so they are aggregated before the
    shuffle. The window then processes at most one row per key and bucket, regardless of the number of points.
    """
    gap_ns = gap_s * NS_PER_SECOND
    buckets = summarize(
        spans,
        [*keys, f"{floor_div('first_ts_ns', gap_ns)} AS _slot"],
        **_SPAN_AGGREGATES,
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _slot ROWS BETWEEN UNBOUNDED PRECEDING"
    buckets = with_columns(
        buckets, _reach=f"max(last_ts_ns) OVER ({window_prefix} AND 1 PRECEDING)"
    )
    new_session_flag = f"IF(try_subtract(first_ts_ns, _reach) <= {gap_ns}, 0, 1)"
    sessionized = with_columns(
        buckets,
        _session=f"sum({new_session_flag}) OVER ({window_prefix} AND CURRENT ROW)",
    )
    return summarize(sessionized, [*keys, "_session"], **_SPAN_AGGREGATES).drop(
        "_session"
    )
