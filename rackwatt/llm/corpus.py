"""Shared Spark helpers for corpus operators: document columns, sharding, checkpointing and vector aggregation."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

from rackwatt.llm.arrays import slice_batches
from rackwatt.scratch import scratch_path
from rackwatt.sinks.files import Folder

# Target bytes of text in memory per Python call. Intermediate arrays are about twenty times as large.
SHARD_BYTES = 4 << 20

_ROW_BYTES = 64
_VECTOR_PARTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Checkpoint directories created by ``stored`` in the innermost ``temporary_steps`` block.
_steps: ContextVar[list[str]] = ContextVar("steps")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_docs_with_id(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and ``extra_columns`` from rows with a non-null id."""
    rows = docs.where(col("doc_id").isNotNull())
    return rows.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns
    )


def held_out() -> Column:
    """Check whether a row is in the 20% holdout set for model evaluation, based on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def shard_count(rows: DataFrame, row_size: Column, shard_bytes: int) -> int:
    """Return the number of shards needed for about ``shard_bytes`` each, with a minimum that keeps all cores busy."""
    total_bytes = rows.agg(F.sum(row_size.cast("long") + _ROW_BYTES)).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )


def with_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column by hashing only ``doc_id``, so sources and duplicate groups are evenly distributed."""
    return rows.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
    )


def write_parquet(rows: DataFrame, path: str, **options: object) -> None:
    """Write a new Parquet directory and, by default, delete its shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    is_configured = conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None
    if not is_configured:
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(compression="zstd", **options).parquet(path)
    finally:
        if not is_configured:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet in the shared scratch directory, so the result survives executor loss."""
    path = scratch_path(rows.sparkSession, name)
    write_parquet(rows, path)
    _steps.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``stored`` created in this block. Write any results before exiting."""
    checkpoint_paths: list[str] = []
    token = _steps.set(checkpoint_paths)
    try:
        yield
    finally:
        _steps.reset(token)
        for path in checkpoint_paths:
            parent, _, basename = path.rpartition("/")
            Folder(spark, parent).remove(basename)


def sum_vectors(
    rows: DataFrame,
    map_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    column: str = "text",
) -> np.ndarray:
    """Sum the arrays that ``map_func`` returns for all batches of ``rows``, sliced by the byte size of ``column``.

    Each task computes a partial sum, and the partial sums are reduced in chunks, so the driver collects only one
    array of ``shape`` regardless of the number of tasks.
    """

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, column):
            total += map_func(batch)
        if total.any():
            parts = [
                part.tobytes() for part in np.array_split(total.ravel(), _VECTOR_PARTS)
            ]
            yield pa.record_batch({"part": np.arange(_VECTOR_PARTS), "values": parts})

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(values.as_py())
            for batch in batches
            for values in batch["values"]
        )
        yield pa.record_batch({"part": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "part long, values binary"
    result = np.zeros(shape)
    parts = np.array_split(result.reshape(-1), _VECTOR_PARTS)
    for part, values in (
        rows.mapInArrow(partial_sum, schema)
        .groupBy("part")
        .applyInArrow(merge_sums, schema)
        .collect()
    ):
        parts[part][:] = np.frombuffer(values)
    return result
