"""Tests that historical data is replayed in order without being buffered in memory."""

from unittest.mock import Mock

import pytest

from rackwatt.sources.line_files import read_line_files
from rackwatt.streaming.replay import replay, replay_as_text
from tests.rows import land, values
from tests.usage import stages_run


@pytest.mark.parametrize("table", ["host_points", "exporter_samples"])
def test_replay_preserves_arrival_order_without_sorting(spark, tmp_path, table):
    history_path = land(
        tmp_path / "history.parquet",
        table,
        [{"seq": seq} for seq in range(1000, 0, -1)],
    )
    snapshots = []

    def start_stream(**input_dirs):
        snapshots.append(
            values(
                spark.read.parquet(input_dirs[table], recursiveFileLookup=True), "seq"
            )
        )
        return Mock()

    with stages_run(spark) as stages:
        replay(spark, start_stream, {table: history_path}, batches=3)
    assert all(seqs == list(range(1, len(seqs) + 1)) for seqs in snapshots)
    assert [len(seqs) for seqs in snapshots] == [
        pytest.approx(333, abs=20),
        pytest.approx(667, abs=20),
        1000,
    ]
    assert {stage.memory for stage in stages if stage.written_rows} == {0}


def test_replay_as_text_shuffles_lines_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rackwatt.sources.tables._SMALL_BYTES_PER_CORE", 0)
    rows = [(seq, "ab"[seq % 2], f" line {seq}\n", None) for seq in range(4000, 0, -1)]
    invalid_rows = [
        (-1, "a", None, None),
        (-2, "a", "two\nlines", None),
        (-3, "b", "two\rlines", None),
    ]
    lines = spark.read.parquet(
        land(
            tmp_path / "lines.parquet", "metric_lines", rows + rows[::99] + invalid_rows
        )
    )
    start_stream = Mock()
    with stages_run(spark) as stages:
        replay_as_text(lines, ["a", "b"], start_stream)
    for first_seq, input_dir in zip((2, 1), start_stream.call_args.args, strict=True):
        written_lines = [
            line for _, line in values(read_line_files(spark, input_dir), "seq", "line")
        ]
        assert written_lines == [f"line {seq}" for seq in range(first_seq, 4001, 2)]
    assert sum(stage.shuffled_rows for stage in stages) < 1.1 * len(rows)
