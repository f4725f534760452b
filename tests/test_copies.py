"""Tests that deduplication does not shuffle rows that have no duplicates."""

import random

import pytest

from rackwatt.operators import ordered
from rackwatt.queries import decoding, jobs, points
from tests.rows import make_df, land, values
from tests.usage import stages_run

POINTS, TAG_BYTES = 2000, 400


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write points with a long, incompressible tag, including ten duplicates."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("wide")
    point = {
        "facility_id": "f",
        "measurement": "cpu",
        "fields": {"usage_active": 50.0},
        "ts_ns": 0,
    }
    rows = [
        point | {"seq": seq, "tags": {"id": rng.randbytes(TAG_BYTES // 2).hex()}}
        for seq in range(POINTS)
    ]
    land(input_dir / "host_points.parquet", "host_points", rows + rows[:10])
    return str(input_dir)


def collect_without_shuffling_points(spark, query, input_dir: str, column: str) -> list:
    with stages_run(spark) as stages:
        result = values(query(spark, input_dir), column)
    assert sum(stage.shuffled_bytes for stage in stages) < POINTS * TAG_BYTES / 10
    return result


@pytest.mark.parametrize("words", [1, 1024])
def test_dedup_keeps_one_row_per_seq_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(ordered, "_BITMAP_WORDS", words)
    rows = [(str(seq), seq) for seq in [None, *range(-100, 200)]]
    deduped_df = ordered.dedup_stored_arrivals(
        make_df(spark, "name STRING, seq BIGINT", rows + rows[::7] * 2)
    )
    assert values(deduped_df) == sorted(rows)


def test_write_line_protocol_does_not_shuffle_points(spark, wide_dir):
    assert collect_without_shuffling_points(
        spark, decoding.write_line_protocol, wide_dir, "seq"
    ) == list(range(POINTS))


def test_add_tags_does_not_shuffle_points(spark, wide_dir):
    assert collect_without_shuffling_points(
        spark, points.add_tags, wide_dir, "seq"
    ) == list(range(POINTS))


def test_write_buckets_does_not_shuffle_points(spark, wide_dir):
    assert collect_without_shuffling_points(
        spark, decoding.write_buckets, wide_dir, "points"
    ) == [POINTS]


def test_host_gauge_metrics_does_not_shuffle_points(spark, wide_dir):
    assert collect_without_shuffling_points(
        spark, jobs.host_gauge_metrics, wide_dir, "seq"
    ) == list(range(POINTS))
