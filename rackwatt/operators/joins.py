"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rackwatt.frames import struct_of, summarize, with_columns
from rackwatt.functions.text import all_of
from rackwatt.operators.ordered import Cuts, build_series_order, with_running_aggregate


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise shuffles both sides and
    splits skewed partitions. Skew join optimization requires both sides to be shuffled for the join itself, which the
    null-safe condition ensures even when ``lookup_df`` has just been grouped by the same keys.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        all_of(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def find_unmatched(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the keys in ``df`` missing from ``lookup_df``, with per-key ``aggregates`` (``row_count`` by default)."""
    key_stats = summarize(df, keys, **(aggregates or {"row_count": "count(*)"}))
    return null_safe_join(key_stats, lookup_df.select(*keys), keys, "left_anti")


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    time: str = "ts_ns",
    version: Sequence[str] = ("ts_ns",),
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add ``values`` from ``changes`` as of each row's ``time`` (nanoseconds), or null if no change applies yet.

    Each row matches the change with the highest ``version`` among those with the same key at or before that time, with
    no lookback limit. Both sides are unioned and sorted together, so a row never matches more than one change.
    """
    change_struct = struct_of(list(dict.fromkeys([*version, *values])))
    unioned = df.unionByName(
        summarize(changes, [time, *keys], _change=f"max({change_struct})"),
        allowMissingColumns=True,
    )
    order = build_series_order(unioned, keys, [time, "_change IS NULL"], cuts)
    filled = with_running_aggregate(
        unioned, order, name="_in_force", value="_change", inclusive=True
    )
    matched = with_columns(
        filled.where("_change IS NULL"),
        **{name: f"_in_force.{name}" for name in values},
    )
    return matched.drop("_change", "_in_force")
