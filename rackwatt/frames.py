"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def evaluate_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns like ``with_columns``, but prevent downstream filters from re-evaluating expensive expressions.

    Catalyst pushes a predicate below a projection by inlining the projected expression, so a parser would run once
    per reference. A generator blocks that pushdown, and a single-row ``stack`` is the cheapest generator.
    """
    passthrough = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.selectExpr(
        *passthrough,
        f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})",
    )


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions and compute the named aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items())
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For a plain table scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def struct_of(columns: Sequence[str]) -> str:
    """Build a struct expression from columns or aliased expressions. Structs compare field by field."""
    return f"struct({', '.join(columns)})"
