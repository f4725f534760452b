"""Helpers for building small test inputs and collecting results."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rackwatt.sources.tables import SCHEMAS

SECOND = 10**9

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "MAP<STRING,STRING>": pa.map_(pa.string(), pa.string()),
    "MAP<STRING,DOUBLE>": pa.map_(pa.string(), pa.float64()),
}


def from_epoch_seconds(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is DDL or an input table name."""
    columns = [
        column.split()
        for column in SCHEMAS.get(schema, schema)
        .replace("<STRING, ", "<STRING,")
        .split(", ")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_series_df(
    spark: SparkSession, *samples: tuple[float, float], value: str = "value"
) -> DataFrame:
    """Build a single time series with key column ``k`` from (seconds, value) pairs in arrival order."""
    rows = [
        ("a", round(seconds * SECOND), seq, reading)
        for seq, (seconds, reading) in enumerate(samples)
    ]
    return make_df(spark, f"k STRING, ts_ns BIGINT, seq BIGINT, {value} DOUBLE", rows)


def land(path: Path, schema: str, rows: Sequence[tuple | dict]) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


class LandingDir:
    """A landing directory where each ``land`` call adds a file with a later modification time than the previous one."""

    def __init__(self, base_dir: Path, table: str):
        self.folder = base_dir / table
        self.path = str(base_dir / table)
        self.table = table
        self.files = 0
        self.folder.mkdir()

    def land(self, *rows) -> None:
        self.files += 1
        staging_path = land(self.folder / ".draft", self.table, rows)
        os.utime(staging_path, (self.files, self.files))
        os.rename(staging_path, self.folder / f"{self.files}.parquet")


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted results, nulls first: scalars if one column or expression is given, otherwise tuples."""
    collected = [
        tuple(row) for row in rows.selectExpr(*columns or rows.columns).collect()
    ]
    collected.sort(
        key=lambda row: [
            (cell is not None, sorted(cell) if isinstance(cell, dict) else cell)
            for cell in row
        ]
    )
    return [row[0] for row in collected] if len(columns) == 1 else collected


def collect_by_time(rows: DataFrame, value: str = "value") -> dict[float, float]:
    """Collect values into a dict keyed by epoch seconds, asserting that timestamps are unique."""
    pairs = values(rows, "ts_ns / 1e9", value)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def list_data_files(directory: str) -> list[Path]:
    """List the non-empty Parquet part files under a directory."""
    return sorted(
        path
        for path in Path(directory).rglob("part-*.parquet")
        if pq.read_metadata(path).num_rows
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
