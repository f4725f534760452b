"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import double
from rackwatt.operators.joins import null_safe_join


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, percent: int, accuracy: int = 10000
) -> DataFrame:
    """Compute the count ``n``, ``maximum`` and ``percentile`` (the value at rank ``ceil(percent * n / 100)``) per key.

    A quantile sketch with a known rank error gives lower and upper bounds. Values below the bounds are only counted and
    those above are ignored, so only a few in every ``accuracy`` rows are sorted. ``df`` is scanned twice.
    """
    margin = 2 / accuracy
    low = max(0.0, percent / 100 - margin)
    high = min(1.0, percent / 100 + margin)
    bounds = summarize(
        df,
        keys,
        n=f"count({value})",
        maximum=f"max({value})",
        _bracket=f"percentile_approx({value}, array({double(low)}, {double(high)}), {accuracy})",
    )
    candidates = null_safe_join(df, bounds, keys, "inner").where(
        f"{value} <= _bracket[1]"
    )
    bucket_expr = f"IF({value} < _bracket[0], NULL, {value}) AS _level"
    histogram = summarize(
        candidates, [*keys, "n", "maximum", bucket_expr], _rows="count(*)"
    )
    ranked = with_columns(
        histogram,
        _rank=f"sum(_rows) OVER (PARTITION BY {', '.join(keys)} ORDER BY _level)",
    )
    return summarize(
        ranked.where(f"_rank * 100 >= {percent} * n"),
        [*keys, "n", "maximum"],
        percentile="min(_level)",
    )
