import json

import pyarrow.parquet as pq
import pytest
from rackwatt.frames import summarize
from rackwatt.queries import decoding, jobs
from rackwatt.sinks.tables import Table
from tests import site
from tests.rows import make_df, land, values

LINES = [
    (bucket, f"m v=1 {index}")
    for index, bucket in enumerate(["big"] * 500 + ["", "small"] * 3)
]


@pytest.fixture
def lines(spark):
    return make_df(spark, "facility_id STRING, line STRING", LINES).coalesce(2)


def test_write_buckets_delivers_all_gauges(spark, data_dir):
    delivered = values(decoding.write_buckets(spark, data_dir))
    expected_df = summarize(
        jobs.host_gauge_metrics(spark, data_dir),
        ["facility_id"],
        n="count(*)",
        a="min(ts_ns)",
        z="max(ts_ns)",
    )
    assert [row[:4] for row in delivered] == values(expected_df)
    assert all(
        max_batch_size <= 1000 and batch_count * max_batch_size >= point_count
        for _, point_count, _, _, batch_count, max_batch_size in delivered
    )
