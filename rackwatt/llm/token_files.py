"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A dataset is a directory with ``ids`` (one file per ``doc_id`` range) and ``index`` (one row per file). Row groups and
pages are small and sorted, and Parquet's page indexes record their id ranges, so a filter on ``doc_id`` reads only a
few pages, and a query that omits the ``ids`` column reads no token data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rackwatt.llm.arrays import to_list_array, slice_batches
from rackwatt.llm.corpus import select_docs_with_id, write_parquet
from rackwatt.llm.tokenizer import SharedTokenizer

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, first_token long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    ``encoding`` applies to the token ids: ``dictionary`` bit-packs them to the width a row group's vocabulary needs,
    and ``delta`` lets a single page be read without a dictionary page. The other columns are always delta-encoded.
    If ``files`` is not set, one file is written per shuffle partition.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    files: int | None = None

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is 'dictionary' or 'delta', not {self.encoding!r}."
            )

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # One row can be a whole book, so sizes have to be checked more often than every hundred rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``path`` in ``doc_id`` order.

    A null or empty text encodes to just ``end_id``, and long texts are not truncated. Rows with duplicate ids are all
    written, sorted by text. Rows with a null id have no sort position and are dropped. Other columns are ignored.
    Empty input produces an empty dataset. The index is written last, so its presence marks the dataset as complete.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file, end_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids.astype(np.int32), offsets),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing, because sampling the range partition boundaries evaluates the input a second time.
    texts = select_docs_with_id(docs)
    texts = (
        texts.repartitionByRange(layout.files, "doc_id")
        if layout.files
        else texts.repartitionByRange("doc_id")
    )
    tokenized_docs = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        tokenize_partition, _TOKENS_SCHEMA
    )
    write_parquet(tokenized_docs, f"{path}/ids", **layout.options())
    write_parquet(
        _build_shard_index(spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/ids")),
        f"{path}/index",
    )


def _build_shard_index(tokenized_docs: DataFrame) -> DataFrame:
    shard_stats = tokenized_docs.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    return shard_stats.withColumn(
        "first_token", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document."""
    tokenized_docs = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/ids")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    return tokenized_docs.join(index, "shard").selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "ids"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the token ids in the global offset range ``[start, end)`` as ``doc_id``, ``start`` and ``ids``.

    The index is used to skip files that do not overlap the range.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    matching_shards = index.where(
        f"first_token < {end} AND first_token + tokens > {start}"
    )
    first_shard, last_shard = matching_shards.agg(
        F.min("shard"), F.max("shard")
    ).first()
    tokenized_docs = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/ids")
        .where(col("shard").between(first_shard, last_shard))
    )
    clipped_ranges = tokenized_docs.join(matching_shards, "shard").selectExpr(
        "doc_id",
        "ids",
        "first_token + offset AS opens",
        f"greatest(first_token + offset, {start}) AS start",
        f"least(first_token + offset + n_tokens, {end}) AS stop",
    )
    overlapping_docs = clipped_ranges.where("start < stop")
    return overlapping_docs.selectExpr(
        "doc_id",
        "start",
        "slice(ids, int(start - opens + 1), int(stop - start)) AS ids",
    )
