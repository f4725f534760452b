from pathlib import Path
from urllib.parse import urlparse

import pytest

from rackwatt.llm.corpus import stored
from rackwatt.llm.stages import input_version, run_stages
from tests.llm.texts import make_documents_df


def make_filter_stage(condition: str, calls: list[str]):
    def stage(_spark, docs, _data_dir):
        calls.append(condition)
        return docs.where(condition)

    return stage


def test_failed_run_resumes_after_last_completed_stage(spark, output):
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in range(10)])
    calls = []
    even_stage = make_filter_stage("doc_id % 2 = 0", calls)
    failing_stage = make_filter_stage("doc_id < 8 OR raise_error('disk full')", [])
    with pytest.raises(Exception, match="disk full"):
        run_stages(docs, [("even", even_stage), ("small", failing_stage)], "", output)
    for _ in range(2):
        result = run_stages(
            docs,
            [("even", even_stage), ("small", make_filter_stage("doc_id < 5", calls))],
            "",
            output,
        )
        assert result.columns == docs.columns and sorted(
            row.doc_id for row in result.collect()
        ) == [0, 2, 4]
    assert calls == ["doc_id % 2 = 0", "doc_id < 5"]


def test_checkpoint_is_not_reused_when_upstream_stages_change(spark, output):
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in range(10)])
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0", []))
    small_stage = ("small", make_filter_stage("doc_id < 5", []))
    assert run_stages(docs, [even_stage, small_stage], "", output).count() == 3
    assert run_stages(docs, [small_stage], "", output).count() == 5


def test_cleanup_removes_only_intermediate_files_written_by_stage(spark, output):
    docs = stored(make_documents_df(spark, [(1, "text")]), "input")
    files = []

    def stage(_spark, df, _data_dir):
        intermediate_df = stored(df, "step")
        files.extend(Path(urlparse(file).path) for file in intermediate_df.inputFiles())
        return intermediate_df

    assert run_stages(docs, [("copy", stage)], "", output).collect() == docs.collect()
    assert files and not any(file.exists() for file in files)


def test_input_version_changes_when_files_are_appended(spark, output):
    make_documents_df(spark, [(1, "text")]).write.parquet(output)
    initial_version = input_version(spark.read.parquet(output))
    assert input_version(spark.read.parquet(output)) == initial_version
    make_documents_df(spark, [(2, "text")]).write.mode("append").parquet(output)
    assert input_version(spark.read.parquet(output)) != initial_version
