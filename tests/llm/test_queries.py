import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from rackwatt.llm import decontamination, queries, queries_sql
from rackwatt.llm.corpus import stored
from rackwatt.llm.tokenizer import vocabulary_file
from tests.comparison import assert_same_rows
from tests.llm.test_toxicity import make_corpus
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    make_labels_df,
    prose,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_phrase_dedup, queries_sql.REPEATED_PHRASE_DEDUP),
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
    ],
    ids=["repeated_phrase_dedup", "jaccard_groups"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        assert_same_rows(query(spark, data_dir), pa.table(conn.sql(sql)))


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert (
        sum(row.predicted and row.toxic for row in rows)
        > sum(row.toxic for row in rows) / 2
    )


def write_tables(spark, data_dir, rows, benchmark_text):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)], "toxic"
    ).write.parquet(f"{data_dir}/labels.parquet")
    make_df(
        spark, [(1, benchmark_text)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents(spark, output):
    benchmark_text = prose("item", 30)
    page = prose("page", 200, 5)
    article = prose("article", 300)
    texts = dict(make_corpus(0, 300)) | dict(enumerate(EDGE_CASE_TEXTS, 1000))
    texts |= {
        401: page,
        402: page,
        403: f"{prose(403, 300, 50)}\n{page}",
        404: article,
        405: replace_random_words(article, 1, 2),
    }
    texts |= {406: f"{prose(406, 20_000)} {benchmark_text}"}
    write_tables(
        spark, output, [*texts.items(), (None, "no id"), (1, texts[1])], benchmark_text
    )
    docs, removed_ids = spark.read.parquet(f"{output}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, output), name)
        assert docs.dtypes == before.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in before.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            }
        )
    assert removed_ids == [set(range(0, 300, 6)), {402}, {405}, {406}]

    trimmed = docs.where("doc_id = 403").first()
    assert trimmed.n_chars == len(trimmed.text) < len(texts[403])
    segments = (
        corpus_pipeline.packed(spark, docs, output)
        .where("doc_id = 403")
        .orderBy("start")
        .collect()
    )
    ids = np.frombuffer(b"".join(segment.ids for segment in segments), "<u4").tolist()
    assert (
        Tokenizer.from_file(vocabulary_file(queries.TRAINING_VOCABULARY)).decode(
            ids[:-1]
        )
        == trimmed.text
    )


def test_pipeline_handles_empty_input(spark, output):
    write_tables(spark, output, [], prose("item", 30))
    assert corpus_pipeline.run(spark, output).count() == 0


def test_decontamination_stage_fits_on_all_input_documents(spark, output, monkeypatch):
    fit_inputs = []
    original_fit = decontamination.fit_term_vectors
    monkeypatch.setattr(
        decontamination,
        "fit_term_vectors",
        lambda *args: fit_inputs.append(args[0]) or original_fit(*args),
    )
    write_tables(
        spark,
        output,
        [(doc_id, prose(doc_id, 20)) for doc_id in range(2500)],
        prose(7, 20),
    )
    docs = queries.read_corpus_table(spark, output, "documents")
    assert corpus_pipeline.without_benchmark_leaks(spark, docs, output).count() == 2499
    assert [df.count() for df in fit_inputs] == [2501]
