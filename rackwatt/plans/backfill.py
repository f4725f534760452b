"""A table of energy per interval that supports upserts of late-arriving power readings."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import MAX_GAP_SECONDS
from rackwatt.frames import with_columns
from rackwatt.functions.times import window_start
from rackwatt.operators.energy import energy_kwh
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import earliest_by_key
from rackwatt.scratch import cached
from rackwatt.sinks.tables import KeyedTable, get_value_range
from rackwatt.sources.exporter_samples import power_series
from rackwatt.sources.tables import read_table

_KEYS = ["instance", "ts_ns"]


def energy_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the energy table under ``output``: ``instance``, ``ts_ns``, ``seconds``, ``watts`` and ``kwh``."""
    return KeyedTable(spark, f"{output}/energy", _KEYS, time_column="ts_ns")


def _compute_energy_intervals(readings: DataFrame) -> DataFrame:
    return energy_kwh(readings, ["instance"]).select(*_KEYS, "seconds", "watts", "kwh")


def upsert_energy(samples: DataFrame, output: str, token: str | None = None) -> None:
    """Upsert a batch of power samples into the energy table. Batches may be replayed or arrive out of order.

    A late reading adds its own interval and shortens the next. Intervals last less than a day, so only the batch's
    days and the adjacent ones are recomputed from the stored readings. Only new or changed rows are written.
    """
    spark = samples.sparkSession
    energy = energy_table(spark, output)
    readings = KeyedTable(
        spark, f"{output}/readings", [*_KEYS, "day"], time_column="day"
    )
    with cached(
        with_columns(power_series(samples), day=window_start(MAX_GAP_SECONDS))
    ) as batch:
        readings.merge(
            batch, lambda df: earliest_by_key(df, readings.keys), token=token
        )
        if not energy.loads():
            energy.upsert(_compute_energy_intervals(readings.read()), token)
            return
        day_offsets = (
            batch.select("instance", "day")
            .distinct()
            .selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        )
        affected_days = with_columns(
            day_offsets,
            day=f"timestamp_seconds(unix_seconds(day) + shift * {MAX_GAP_SECONDS})",
        )
        with cached(
            _compute_energy_intervals(
                readings.matching(affected_days, ["instance", "day"])
            )
        ) as recomputed:
            time_range = get_value_range(recomputed, "ts_ns")
            existing = energy.matching(recomputed, _KEYS, time_range)
            energy.upsert(
                null_safe_join(recomputed, existing, recomputed.columns, "left_anti"),
                token,
                time_range,
            )


def read_upsert_outcomes(spark: SparkSession, output: str, token: str) -> DataFrame:
    """Read the energy table, marking rows ``inserted``, ``updated`` or ``unchanged`` from batch ``token`` onward."""
    energy = energy_table(spark, output)
    previous = energy.read(before=token).selectExpr(
        *_KEYS, "struct(seconds, watts) AS was"
    )
    outcome_expr = "IF(was IS NULL, 'inserted', IF(was = struct(seconds, watts), 'unchanged', 'updated'))"
    return with_columns(
        energy.read().join(previous, _KEYS, "left"), outcome=outcome_expr
    ).drop("was")


def run_backfill(spark: SparkSession, exporter_samples: str, output: str) -> DataFrame:
    """Upsert power readings into the energy table, regardless of how late they arrive."""
    upsert_energy(read_table(spark, "exporter_samples", exporter_samples), output)
    return energy_table(spark, output).read()
