"""Quarantine sink that records invalid input with a reason instead of failing the job or silently dropping data."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.frames import with_columns
from rackwatt.functions.text import quote
from rackwatt.operators.transforms import union_points
from rackwatt.sinks.tables import KeyedTable, Table


def to_quarantine_records(
    rows: DataFrame,
    source: str,
    payload_id_expr: str,
    body_expr: str = "body",
    part_expr: str = "NULL",
) -> DataFrame:
    """Select the ``rows`` that have an ``error`` and project them to the quarantine table schema.

    ``part_expr`` distinguishes multiple rejected records from the same payload, such as the lines of a page.
    """
    return rows.where("error IS NOT NULL").selectExpr(
        f"{quote(source)} AS source",
        f"{payload_id_expr} AS payload_id",
        f"CAST({part_expr} AS STRING) AS part",
        "error AS reason",
        f"{body_expr} AS body",
    )


def clear_valid_payloads(rows: DataFrame, body_column: str = "body") -> DataFrame:
    """Null out the raw payload of rows without an ``error`` to reduce cache size, as only rejected rows need it."""
    return with_columns(
        rows, **{body_column: f"IF(error IS NULL, NULL, {body_column})"}
    )


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the quarantine table for jobs that write to ``output``."""
    return KeyedTable(spark, f"{output}/quarantine", ["source", "payload_id", "part"])


def quarantine(output: str, *rejected: DataFrame, token: str | None = None) -> None:
    """Upsert DataFrames from ``to_quarantine_records``, so rejecting a payload again creates no duplicates."""
    quarantine_table(rejected[0].sparkSession, output).upsert(
        union_points(*rejected), token
    )


def report_table(spark: SparkSession, output: str, name: str) -> Table:
    """Return a data quality report table, stored alongside a job's results, for parseable input that needs review."""
    return Table(spark, f"{output}/reports/{name}")
