"""Sketches and summaries of ingested points that use map-side aggregation and stay small regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import SITE_TAGS
from rackwatt.frames import summarize
from rackwatt.functions.numbers import is_finite
from rackwatt.functions.tags import tag, serialize_tags
from rackwatt.functions.times import event_time, utc_day
from rackwatt.plans.host import standardize_gauge_points
from rackwatt.sinks.tables import KeyedTable

# 2^14 registers give a standard error of 0.8 percent in at most 16 KiB.
_SKETCH_BITS = 14
_DAY_KEYS = ("facility_id", "utc_day")


def series_sketch_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table storing one HyperLogLog ``sketch`` of distinct series per facility and day."""
    return KeyedTable(spark, f"{output}/series_sketches", _DAY_KEYS)


def load_series_sketches(points_df: DataFrame, output: str) -> None:
    """Merge the series in ``points_df`` into the stored daily sketches. Replaying points leaves estimates unchanged."""
    daily_df = summarize(
        points_df,
        ["facility_id", f"{utc_day(event_time())} AS utc_day"],
        sketch=f"hll_sketch_agg(xxhash64(server_id, measurement, {serialize_tags()}), {_SKETCH_BITS})",
    )
    table = series_sketch_table(points_df.sparkSession, output)
    table.merge(
        daily_df, lambda df: summarize(df, _DAY_KEYS, sketch="hll_union_agg(sketch)")
    )


def count_series(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the distinct ``series`` count from any subset of daily sketches, without rescanning the points."""
    return summarize(
        sketches_df, keys, series="hll_sketch_estimate(hll_union_agg(sketch))"
    )


def metric_quantiles(points_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 per gauge and facility, as observed values with rank error at most 1/``accuracy``."""
    values_df = standardize_gauge_points(points_df).selectExpr(
        "seq", "facility_id", "explode_outer(fields) AS (field, value)"
    )
    quantiles_df = summarize(
        values_df.where(is_finite("value")).distinct(),
        ["facility_id", "field"],
        points="count(*)",
        found=f"percentile_approx(value, array(0.5D, 0.95D, 0.99D), {accuracy})",
    )
    return quantiles_df.selectExpr(
        "facility_id",
        "field",
        "points",
        "found[0] AS p50",
        "found[1] AS p95",
        "found[2] AS p99",
    )


def frequent_tags(points_df: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return tag values, including site tags, that appear in at least ``min_percent`` of the stored rows.

    Each task shuffles only one count per distinct tag value, so exact counting is cheap enough.
    """
    site_tags_expr = ", ".join(
        f"struct('{name}' AS key, IF({tag(name)} IS NULL, {name}, NULL) AS value)"
        for name in SITE_TAGS
    )
    tags_df = points_df.selectExpr(
        f"inline(concat(map_entries(tags), array({site_tags_expr}))) AS (tag_key, tag_value)"
    )
    counts_df = summarize(
        tags_df.where("tag_value != ''"), ["tag_key", "tag_value"], points="count(*)"
    )
    return counts_df.where(f"points * 100 >= {min_percent} * {points_df.count()}L")
