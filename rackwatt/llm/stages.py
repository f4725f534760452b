"""Run corpus stages in sequence with checkpoints, so an interrupted run can resume after the last completed stage."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatt.llm.corpus import temporary_steps, write_parquet
from rackwatt.sinks.files import Folder

# Takes a Spark session, the previous stage's output documents, and the directory containing the other tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SUCCESS_MARKER = "/_SUCCESS"
_log = logging.getLogger(__name__)


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply the named ``stages`` in order, checkpointing each output under ``work_dir`` for the next stage to read.

    A stage is skipped if it has a completed checkpoint for the same upstream stages. Every attempt writes to a new
    directory, so partial output is ignored rather than overwritten. A stage's intermediate data is deleted as soon as
    its output is written.
    """
    spark = docs.sparkSession
    work_folder = Folder(docs.sparkSession, work_dir)
    checkpoint_key = ""
    for name, stage in stages:
        checkpoint_key = f"{checkpoint_key}+{name}" if checkpoint_key else name
        if success_markers := work_folder.find(f"{checkpoint_key}/*{_SUCCESS_MARKER}"):
            path = min(success_markers).removesuffix(_SUCCESS_MARKER)
        else:
            path = f"{work_dir}/{checkpoint_key}/{uuid.uuid4().hex[:12]}"
            with temporary_steps(spark):
                write_parquet(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "%s: %d rows %s %s",
                name,
                docs.count(),
                "found in" if success_markers else "written to",
                path,
            )
    return docs


def input_version(*tables: DataFrame) -> str:
    """Return a short hash of the input file paths of ``tables``. Files overwritten in place are not detected."""
    files = sorted(file for table in tables for file in table.inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
