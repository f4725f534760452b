"""Build packed training windows from raw documents: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

Each stage takes the previous stage's output and the directory containing ``labels`` and ``benchmark``.
All stages but the last preserve the input columns, regardless of their names, and return empty output for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from rackwatt.llm.decontamination import drop_contaminated
from rackwatt.llm.jaccard import drop_near_duplicates
from rackwatt.llm.line_chunks import remove_repeated_chunks
from rackwatt.llm.packing import assemble_sequences, pack_mixture
from rackwatt.llm.queries import (
    END_ID,
    TRAINING_VOCABULARY,
    read_corpus_table,
    training_labels,
)
from rackwatt.llm.stages import input_version, run_stages
from rackwatt.llm.tokenizer import vocabulary_file
from rackwatt.llm.toxicity import drop_toxic, train_toxicity
from rackwatt.scratch import scratch_path
from rackwatt.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.5 or higher.

    Each row is scored on its full text only, with null treated as empty. Nothing is dropped without toxic examples.
    """
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and drop documents that become empty as a result.

    ``n_chars`` is recomputed when the text changes. Rows with null or empty text or a null id pass through unchanged,
    and identical rows produce identical results.
    """
    deduped_df = remove_repeated_chunks(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    is_changed = col("n_removed_chunks") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.where(~is_changed | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, using a 0.8 Jaccard threshold on full-text five-word shingles.

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item anywhere in their text.

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with token ids, packed into 2048-token windows that each match the remaining source mix.

    Null or empty text yields only the end token. Duplicate rows are all packed, and rows with a null id are dropped.
    """
    pieces_df = pack_mixture(
        docs, vocabulary_file(TRAINING_VOCABULARY), END_ID, window=2048
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new scratch directory for the next stage to read."""
    return run_stages(
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
        sf_dir,
        scratch_path(spark, "stages"),
    )


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run with checkpoints in ``work_dir``, resuming after the last completed stage if input files are unchanged."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    version = input_version(
        docs,
        *(read_corpus_table(spark, sf_dir, table) for table in ("labels", "benchmark")),
    )
    return run_stages(docs, STAGES, sf_dir, f"{work_dir}/{version}")


def main() -> None:
    """Run the pipeline and write one row of token ids per training window."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the windows")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results, from which a stopped run goes on",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rackwatt").setLevel(logging.INFO)
    spark = build_session()
    pieces_df = (
        run(spark, args.input)
        if args.work is None
        else resume(spark, args.input, args.work)
    )
    assemble_sequences(pieces_df, window=2048).write.parquet(args.output)


if __name__ == "__main__":
    main()
