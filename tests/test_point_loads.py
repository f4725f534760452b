"""Tests that upserts avoid unnecessary shuffles of a load."""

import pytest
from rackwatt.sinks.tables import KeyedTable, Table
from tests.rows import SECOND, make_df, from_epoch_seconds, settings, values


def points(spark, *writes: tuple[int, int, dict]):
    rows = [
        {
            "seq": seq,
            "measurement": "m",
            "tags": {},
            "fields": fields,
            "ts_ns": second * SECOND,
        }
        for seq, second, fields in writes
    ]
    return make_df(spark, "host_points", rows)


@pytest.mark.parametrize("daily", [False, True])
@pytest.mark.parametrize(
    ("kind", "time"),
    [("BIGINT", int), ("TIMESTAMP", lambda second: from_epoch_seconds(second + 0.5))],
)
def test_load_span_ignores_nulls_and_duplicates_and_is_empty_without_timestamps(
    spark, output, kind, time, daily
):
    table = Table(spark, output, sort_by="t", daily=daily)
    for seconds in ([9, None, -3, 9], [None], []):
        table.append(
            make_df(
                spark,
                f"t {kind}",
                [(None if second is None else time(second),) for second in seconds],
            )
        )
    # This load is only known to be empty at execution time.
    table.append(table.read().groupBy("t").count().where("count > 9").drop("count"))
    assert [load.span for load in table.loads()] == [(-3, 9), (1, 0), (1, 0), (1, 0)]
    assert table.read().count() == 5


@pytest.mark.parametrize(
    ("kind", "time"),
    [("BIGINT", int), ("TIMESTAMP", lambda second: from_epoch_seconds(second + 0.5))],
)
def test_upsert_keeps_latest_version_regardless_of_load_span_overlap(
    spark, output, kind, time
):
    table = KeyedTable(spark, output, ["t"], time_column="t")
    expected = {}
    for version, seconds in enumerate(
        [[-3, 2, 7, 9, None], [2], [], [7, 12], [12, 13], [20, None]]
    ):
        rows = [
            (None if second is None else time(second), str(second), version)
            for second in seconds
        ]
        table.upsert(make_df(spark, f"t {kind}, second STRING, version INT", rows))
        expected |= {str(second): version for second in seconds}
    assert values(table.read(), "second", "version") == sorted(expected.items())
