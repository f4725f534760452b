from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from rackwatt.concurrency import side_by_side
from rackwatt.frames import summarize
from rackwatt.operators.ordered import latest_by_key
from rackwatt.scratch import scratch_path
from rackwatt.sinks.files import Folder
from rackwatt.sinks.tables import KeyedTable, ValueRange, Table
from tests.rows import list_data_files, make_df, values

ROW_SCHEMA = "site STRING, n BIGINT"


def test_special_partition_values_round_trip(spark, output):
    rows = [
        ("", 1),
        ("007", 2),
        ("a/b=c,d %", 3),
        ("sähkö", 4),
        ("x*?[{y}]:", 5),
        ("y}", 6),
    ]
    Table(spark, output, partition_by="site").append(make_df(spark, ROW_SCHEMA, rows))
    assert values(Table(spark, output, partition_by="site").read()) == rows
    assert Path(output, "site=007").is_dir()


def test_token_makes_append_idempotent_and_supports_time_travel(spark, output):
    table = Table(spark, output)
    for token, n in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(make_df(spark, ROW_SCHEMA, [("a", n)]), token)
    assert values(table.read(), "n") == [1, 2]
    assert values(table.read(before="second"), "n") == [1]
    with pytest.raises(ValueError, match="token"):
        table.append(table.read(), "../elsewhere")


def test_uncommitted_write_is_not_visible_to_readers(spark, output, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    table = Table(spark, output)
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", fail_write)
        table.replace(make_df(spark, ROW_SCHEMA, [("a", 2)]), "retry")
    assert values(table.read(), "n") == [1]
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 2)]), "retry")
    assert values(table.read(), "n") == [2]


def test_discard_own_loads_preserves_files_from_other_writers(spark, output):
    Table(spark, output).replace(make_df(spark, ROW_SCHEMA, [("a", 0)]))
    existing_files = list_data_files(output)
    table = Table(spark, output)
    for n in (1, 2, 3):
        table.replace(make_df(spark, ROW_SCHEMA, [("a", n)]))
    table.discard_own_loads(keep=0)
    assert len(list_data_files(output)) == 2 and existing_files[0].exists()
    assert values(table.read(), "n") == [3]


def test_empty_load_preserves_schema(spark, output):
    table = Table(spark, output, partition_by="site")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, ROW_SCHEMA, []))
    assert (table.read().columns, table.read().count()) == (["site", "n"], 0)


def test_merge_writes_only_changes_and_compaction_preserves_rows(spark, output):
    table = KeyedTable(spark, output, ["site"])

    def upsert(*rows):
        table.merge(
            make_df(spark, ROW_SCHEMA, rows),
            lambda df: latest_by_key(df, ["site"], ["n"]),
        )

    upsert(("a", 5), (None, 1), ("a", 4))
    upsert(("a", 3), (None, 2), ("b", 1))
    files_before = list_data_files(output)
    upsert(("a", 5), (None, 1))
    assert list_data_files(output) == files_before
    table.compact()
    assert len(table.loads()) == 1
    assert values(table.read()) == [(None, 2), ("a", 5), ("b", 1)]


def test_scoped_merge_deletes_replaced_rows(spark, output):
    table = KeyedTable(spark, output, ["site", "n"])
    for rows in ([("a", 1), ("b", 1)], [("a", 2), ("c", 7)]):
        table.merge(
            make_df(spark, ROW_SCHEMA, rows),
            lambda df: summarize(df, ["site"], n="sum(n)"),
            scope=["site"],
        )
    assert values(table.read()) == [("a", 3), ("b", 1), ("c", 7)]


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    configured_session = make_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/rackwatt-app/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session(), "x")


def test_concurrent_task_failure_propagates(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)


def test_merge_prunes_loads_by_time_range(spark, output):
    table = KeyedTable(spark, output, ["site", "n"], time_column="n")
    for n in (0, -10, 20):
        table.merge(
            make_df(spark, ROW_SCHEMA, [("a", n)]),
            lambda df: df.select("site", "n").distinct(),
        )
    matched_df = table.matching(make_df(spark, ROW_SCHEMA, [("a", -10)]), table.keys)
    assert values(matched_df) == [("a", -10)]
    assert len(matched_df.inputFiles()) == 1


def test_limit_loads_preserves_rows_and_rarely_rewrites_oldest_load(
    spark, output, monkeypatch
):
    monkeypatch.setattr("rackwatt.sinks.tables.MANY_LOADS", 4)
    monkeypatch.setattr("rackwatt.sinks.tables._MARKERS_PER_FOLDER", 3)
    table = Table(spark, output, sort_by="n")
    oldest_loads = set()
    for n in range(12):
        table.limit_loads()
        table.append(
            make_df(spark, ROW_SCHEMA, [("a", n)]), f"batch-{n}", ValueRange(n, n)
        )
        assert len(table.loads()) <= 4
        oldest_loads.add(table.loads()[0])
    assert len(oldest_loads) <= 3
    assert values(table.read(), "n") == list(range(12))
    assert values(table.read("batch-11", ValueRange(9, 20)), "n") == [9, 10]


def test_table_without_time_column_auto_compacts(spark, output, monkeypatch):
    monkeypatch.setattr("rackwatt.sinks.tables.MANY_LOADS", 2)
    table = KeyedTable(spark, output, ["site"])
    for token in ("a", "b", "c", "b"):
        table.merge(
            make_df(spark, ROW_SCHEMA, [("a", 1)]),
            lambda df: summarize(df, ["site"], n="sum(n)"),
            token=token,
        )
    assert (values(table.read()), len(table.loads())) == ([("a", 3)], 2)
