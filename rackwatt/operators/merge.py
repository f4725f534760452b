"""Uniting points the way a time-series store does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import is_finite
from rackwatt.functions.tags import filling
from rackwatt.operators.ordered import detect_skewed_series, latest_by_key
from rackwatt.operators.transforms import with_tag_text

POINT_KEYS = ("measurement", "tags", "ts_ns")


def to_field_writes(points: DataFrame, site_columns: Sequence[str] = ()) -> DataFrame:
    """Points as ``measurement``, tag text, ``ts_ns`` and ``writes``: a list of ``field``, ``seq`` and ``value``.

    ``site_columns`` fill absent tags. Of the rows of a point that have the same numeric fields only the last is kept,
    so however often a point is sent, few of its rows are left to gather. The rows of a point end up in one task, so
    ``merge_writes`` needs no second shuffle. This runs a job to find hot instants, whose rows are combined first.
    """
    numbers = f"filter(map_entries(fields), _field -> {is_finite('_field.value')})"
    writes = f"transform({numbers}, _field -> struct(_field.key AS field, seq AS seq, _field.value AS value))"
    rows = with_tag_text(points, filling(site_columns)).selectExpr(
        *POINT_KEYS, "seq", f"{writes} AS writes"
    )
    if hot := detect_skewed_series(points, ["measurement", "ts_ns"]):
        rows = rows.where(f"NOT {hot}").unionByName(
            _dedup_by_field_set(rows.where(hot))
        )
    return (
        _dedup_by_field_set(rows.repartition(*POINT_KEYS))
        .drop("seq")
        .where("size(writes) > 0")
    )


def _dedup_by_field_set(rows: DataFrame) -> DataFrame:
    named = with_columns(rows, _names="sort_array(writes.field)")
    return latest_by_key(named, [*POINT_KEYS, "_names"], ["seq"]).drop("_names")


def merge_writes(points: DataFrame) -> DataFrame:
    """One row per measurement, tags and time with the last write of every field.

    Each field remembers which write it came from, so merged points can be merged again in any order.
    """
    groups = [f"xxhash64({', '.join(POINT_KEYS)})", *POINT_KEYS]
    gathered = summarize(
        points, groups, _all="sort_array(flatten(collect_list(writes)))"
    )
    last_per_field = (
        "filter(_all, (_write, _at) -> NOT _write.field <=> get(_all, _at + 1).field)"
    )
    return gathered.selectExpr(*POINT_KEYS, f"{last_per_field} AS writes")


def merge_points(points: DataFrame) -> DataFrame:
    """Unite the numeric fields of points that share a measurement, tags and time; the highest ``seq`` wins a field."""
    return merge_writes(to_field_writes(points))
