"""Read text files as lines with sequence numbers, ordered by file name and then by position in the file."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.frames import summarize, with_columns
from rackwatt.operators.joins import null_safe_join
from rackwatt.scratch import Materializer, materialize
from rackwatt.session import apply_defaults

_COLUMNS = (
    "value AS line",
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split",
)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a folder, into ``line`` and ``seq`` columns."""
    apply_defaults(spark)
    return number_lines(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(*_COLUMNS)
    )


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines under a folder as input for ``number_lines``. File names should sort in arrival order.

    A line's ``received_at`` is the modification time of its file.
    """
    apply_defaults(spark)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    lines = reader.text(path, recursiveFileLookup=True)
    return lines.selectExpr(
        *_COLUMNS, "_metadata.file_modification_time AS received_at"
    )


def number_lines(
    lines: DataFrame, start_seq: int = 0, materializer: Materializer = materialize
) -> DataFrame:
    """Add a ``seq`` column starting at ``start_seq``. The lines must still be in their original read order.

    Each task numbers the file splits it reads, so only one count per split has to be shuffled.
    """
    split_keys = [
        "_file",
        "_split",
        *(name for name in lines.columns if name not in ("line", "_file", "_split")),
    ]
    indexed = materializer(
        with_columns(lines, _read="monotonically_increasing_id()"), "lines"
    )
    split_stats = summarize(indexed, split_keys, _opens="min(_read)", _size="count(*)")
    preceding_count = f"sum(_size) OVER (ORDER BY {', '.join(split_keys)}) - _size"
    offsets = split_stats.selectExpr(
        *split_keys, f"{start_seq}L + {preceding_count} - _opens AS _shift"
    ).hint("broadcast")
    return with_columns(
        null_safe_join(indexed, offsets, split_keys), seq="_read + _shift"
    ).drop("_file", "_split", "_read", "_shift")
