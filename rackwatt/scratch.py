"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rackwatt.sinks.files import Folder

# Writes a DataFrame to storage under a given name and reads it back: materialize, or a micro-batch's equivalent.
Materializer = Callable[[DataFrame, str], DataFrame]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster has to name one that all executors share.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rackwatt-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/rackwatt-{sc.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back to avoid recomputation and truncate lineage."""
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession, name))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, then delete the staging directory."""
    path = scratch_path(rows.sparkSession, "staged")
    parent_dir, _, dir_name = path.rpartition("/")
    materialized = _materialize_to_parquet(rows, path)
    try:
        yield materialized
    finally:
        Folder(rows.sparkSession, parent_dir).remove(dir_name)


@contextmanager
def cached(rows: DataFrame, now: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes within the ``with`` block. Lost partitions are recomputed.

    If ``now`` is true, populate the cache eagerly so that concurrent writes do not each compute the rows.
    """
    try:
        rows.persist()
        if now:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
