"""Tests that task size stays bounded and task count scales with the input."""

from rackwatt.sources.tables import read_table
from tests.rows import settings
from tests.usage import stages_run

MEGABYTE = 1 << 20


def make_incompressible_lines(spark):
    """Return a DataFrame with about 50 MB of incompressible lines."""
    return spark.range(400_000, numPartitions=16).selectExpr(
        "id AS seq", "sha2(string(id), 512) AS line"
    )


def test_input_partition_size_is_bounded_on_single_core(spark, output):
    make_incompressible_lines(spark).write.parquet(output)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        lines_df = read_table(spark, "metric_lines", output)
        sizes_df = (
            lines_df.selectExpr("spark_partition_id() AS task", "length(line) AS size")
            .groupBy("task")
            .sum("size")
        )
        assert max(size for _, size in sizes_df.collect()) < 10 * MEGABYTE


def test_coalesced_shuffle_partition_size_is_bounded(spark):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        with stages_run(spark) as stages:
            make_incompressible_lines(spark).hint("rebalance", "seq").write.format(
                "noop"
            ).mode("append").save()
    assert stages[0].shuffled_bytes / stages[-1].tasks < 20 * MEGABYTE
