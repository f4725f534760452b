"""SparkSession creation and default tuning for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_NEW_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_RUNTIME_DEFAULTS = {
    # Telemetry compresses to about ten bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "131072",
    # Rows expand about 30x when read, and each task sorts its entire input split to aggregate or write them.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Shuffled rows expand about 10x when decompressed because their serialized tags are long and repetitive.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM does not JIT-compile methods above this size, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's tuning defaults to a session without overriding user settings."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make ``parse_json`` keep the last value of a duplicate key. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rackwatt").config(
        map={**_NEW_SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark
