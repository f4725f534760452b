"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from rackwatt.frames import summarize
from rackwatt.operators import dedup
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import (
    dedup_arrivals,
    detect_skewed_series,
    with_previous,
    with_previous_arrival,
)
from rackwatt.queries import decoding, jobs, reports, series
from tests.rows import settings, values

NUM_ROWS = 360_000


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_samples_df(spark, key_expr: str, ts_ns: str = "id * 1000000000"):
    return spark.range(NUM_ROWS).selectExpr(
        f"{key_expr} AS k", f"{ts_ns} AS ts_ns", "id AS seq"
    )


def test_evenly_distributed_series_need_one_shuffle(spark):
    df = make_samples_df(spark, "id % 1000")
    assert detect_skewed_series(df, ["k"]) is None
    assert (
        get_final_plan(with_previous(df, ["k"]).where("prev_ts_ns IS NULL")).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("pair", [with_previous, with_previous_arrival])
def test_skewed_series_is_distributed_across_partitions(spark, pair):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        # All samples fall within one millisecond, so fixed-width time buckets could not split them.
        df = make_samples_df(spark, "IF(id % 3 = 0, -1, id % 1000)", ts_ns="id")
        paired = pair(df, ["k"]).selectExpr("*", "spark_partition_id() AS task")
        partition_stats = values(
            summarize(
                paired,
                ["task"],
                hot="count_if(k = -1)",
                firsts="count_if(prev_ts_ns IS NULL)",
            ),
            "hot",
            "firsts",
        )
    assert (
        max(hot_key_count for hot_key_count, _ in partition_stats) < NUM_ROWS / 3 / 2.5
    )
    assert sum(first_row_count for _, first_row_count in partition_stats) == 1001


def test_only_skewed_series_is_split(spark):
    df = make_samples_df(spark, "IF(id % 3 = 0, -1, id % 1000)")
    split_keys = values(
        df.where(detect_skewed_series(df, ["k"])).select("k").distinct(), "k"
    )
    assert split_keys[0] == -1 and len(split_keys) < 25
    # All other series go through one plan branch that runs directly from a scan to the final shuffle.
    plan = get_final_plan(with_previous(df, ["k"]).where("prev_ts_ns IS NULL"))
    assert plan[: plan.index("Filter NOT")].count("Exchange") == 1


@pytest.mark.parametrize("step_ns", [10**7, 30 * 10**9], ids=["dense", "long"])
def test_skewed_constant_series_is_deduplicated_in_small_chunks(
    spark, monkeypatch, step_ns
):
    chunk_dfs, build_chunks = [], dedup._pieces
    monkeypatch.setattr(
        dedup,
        "_pieces",
        lambda *args: chunk_dfs.append(build_chunks(*args)) or chunk_dfs[-1],
    )
    df = make_samples_df(
        spark, "IF(id % 3 = 0, -1, id % 1000)", f"id DIV 3 * {step_ns}"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduplicated = dedup.dedup_values(
            df.selectExpr("*", "IF(k = -1, 0, seq) AS value"), ["k"], ["value"]
        )
        assert values(deduplicated.where("k = -1"), "ts_ns") == list(
            range(0, NUM_ROWS // 3 * step_ns, 600 * 10**9)
        )
        chunks = chunk_dfs[-1].selectExpr(
            "size(_times) AS size", "spark_partition_id() AS task"
        )
        partition_stats = values(
            summarize(chunks, ["task"], rows="sum(size)", largest="max(size)"),
            "rows",
            "largest",
        )
    assert all(
        row_count < NUM_ROWS / 3 / 3 and max_chunk_size <= 1024
        for row_count, max_chunk_size in partition_stats
    )


def test_resends_and_duplicates_are_combined_before_shuffle(spark):
    paired = with_previous(make_samples_df(spark, "0", "id % 3"), ["k"])
    assert "partial_min_by" in get_final_plan(paired)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_final_plan(dedup_arrivals(make_samples_df(spark, "id % 3"), "k")),
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    df = make_samples_df(spark, "IF(id % 3 = 0, -1, id % 1000)")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = null_safe_join(df, summarize(df, ["k"], last="max(seq)"), ["k"])
        assert "skew=true" in get_final_plan(joined.selectExpr("sum(last - seq)"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = re.findall(
            "FileScan.*", get_final_plan(series.energy_kwh(spark, data_dir))
        )
    assert "EqualTo(measurement,ipmi_dcmi_power_consumption_watts)" in scan
    assert "received_at" not in scan and "device" not in scan


def test_json_body_is_parsed_once_despite_multiple_filters(spark, odd_dir):
    assert (
        get_final_plan(decoding.read_series_export(spark, odd_dir)).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        decoding.read_line_protocol,
        jobs.container_cpu_metrics,
        reports.server_energy_with_pue,
        reports.resample_power,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_final_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize("query", [jobs.energy_metrics, series.dedup_values])
def test_results_do_not_depend_on_data_cached_on_executors(spark, odd_dir, query):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert not re.search(
        "InMemoryTableScan|ExistingRDD", get_final_plan(query(spark, odd_dir))
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count
