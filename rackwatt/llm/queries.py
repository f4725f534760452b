"""Corpus operators with production settings, each taking a Spark session and a data directory."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2

from rackwatt.llm import warc
from rackwatt.llm.corpus import held_out
from rackwatt.llm.decontamination import flag_contaminated
from rackwatt.llm.jaccard import near_duplicate_groups
from rackwatt.llm.line_chunks import remove_repeated_chunks
from rackwatt.llm.packing import pack_mixture
from rackwatt.llm.quality import judge_quality
from rackwatt.llm.repeated_phrases import remove_repeated_phrases
from rackwatt.llm.token_files import read_token_files, write_token_files
from rackwatt.llm.tokenizer import vocabulary_file
from rackwatt.llm.toxicity import score_toxicity, train_toxicity
from rackwatt.scratch import scratch_path
from rackwatt.session import apply_defaults
from rackwatt.sources.tables import repartition_if_small

END_ID = 1
STORAGE_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"

# WARC records require a timestamp, but the source pages do not have one.
_UNKNOWN_CRAWL_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to Parquet, read them back, and return their offset, count and CRC-32."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    path = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, vocabulary_file(STORAGE_VOCABULARY), END_ID)
    return read_token_files(spark, path).mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, keeping the first occurrence."""
    return remove_repeated_chunks(_documents(spark, data_dir).select("doc_id", "text"))


def repeated_phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word phrases and return each document's word counts and the remaining text's SHA-256."""
    deduplicated = remove_repeated_phrases(
        _documents(spark, data_dir), window=35, keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 2048-token windows that match the corpus's source mixture, and return the pieces with their CRC-32."""
    pieces = pack_mixture(
        _documents(spark, data_dir),
        vocabulary_file(TRAINING_VOCABULARY),
        END_ID,
        window=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% held-out split."""
    docs = _documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the WARC records back, and return each record's type, payload size and SHA-1."""
    path = scratch_path(spark, "warc-archive")
    warc.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), path, _UNKNOWN_CRAWL_TIME
    )
    return warc.parse_records(warc.read_archive(spark, path)).select(
        "page_id",
        length("content").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("content")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=5, threshold=0.8
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the matching items."""
    return flag_contaminated(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the filter, and the learned rule rejecting it, if any."""
    results = judge_quality(
        _documents(spark, data_dir), training_labels(spark, data_dir)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "rule")
