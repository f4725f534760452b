"""Streaming queries over the keyed exporter samples."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.catalogue import DEVICE_COUNTERS, GRID_GRAMS, POWER_GAUGE
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.text import is_in
from rackwatt.functions.times import HOUR, is_on_the_hour, window_start
from rackwatt.operators.energy import energy_kwh
from rackwatt.operators.transforms import union_points
from rackwatt.plans.intervals import (
    INTERVAL_FIELDS,
    get_latest_samples,
    extract_device_counters,
    compute_device_increases,
    build_interval_metrics,
)
from rackwatt.sinks.tables import KeyedTable
from rackwatt.sources.exporter_samples import SERIES_KEYS, numeric_samples, power_series
from rackwatt.sources.grid_polls import read_grid_history
from rackwatt.sources.tables import read_stream
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
    stream_to_table,
)
from rackwatt.streaming.operators import pairing, sum_interval_deltas

_INSTANCE_KEYS = ("instance", "field")


def read_sample_stream(
    spark: SparkSession,
    exporter_samples: str,
    measurements: Collection[str],
    pace: TriggerConfig,
) -> DataFrame:
    """Read a stream of the given measurements, filtering before the micro-batch to allow predicate pushdown."""
    samples = read_stream(spark, "exporter_samples", exporter_samples, pace.max_files)
    return samples.where(is_in("measurement", measurements))


def start_intervals(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit kilowatt-hours and network and disk counter increases as samples arrive."""
    samples = read_stream(spark, "exporter_samples", exporter_samples, pace.max_files)
    numeric_df = numeric_samples(samples, list(INTERVAL_FIELDS))
    return stream_to_table(
        numeric_df,
        lambda batch: build_interval_metrics(batch.rows, pairing(batch)),
        output,
        pace,
    )


def latest_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table holding the latest row for each series key."""
    return KeyedTable(spark, f"{output}/latest", SERIES_KEYS)


def start_latest(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest row of each series, using Spark's aggregation state to detect changed keys."""

    def process_batch(batch: MicroBatch) -> None:
        table = latest_table(batch.spark, output)
        if table.has(batch.token):
            # Spark commits a batch's state only if the batch is consumed, even on a retry.
            batch.rows.count()
        table.upsert(batch.rows, batch.token)

    updates = get_latest_samples(
        read_stream(spark, "exporter_samples", exporter_samples, pace.max_files)
    )
    return start_stream(updates, process_batch, output, pace)


def device_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of network and disk traffic per instance and window, summed across devices."""
    return KeyedTable(
        spark,
        f"{output}/device_totals",
        ["instance", "field", "window_start"],
        time_column="window_start",
    )


def start_device_totals(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    width_s: int = 300,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update traffic totals. Windows never close, so lagging series are still included."""

    def process_batch(batch: MicroBatch) -> None:
        totals_table = device_totals_table(batch.spark, output)
        increases = compute_device_increases(batch.rows, pairing(batch)).selectExpr(
            "instance",
            "field",
            f"{window_start(width_s)} AS window_start",
            "total",
            "devices AS intervals",
        )
        totals_table.merge(
            increases,
            lambda rows: summarize(
                rows, totals_table.keys, total="sum(total)", intervals="sum(intervals)"
            ),
            token=batch.token,
        )

    counters = read_sample_stream(spark, exporter_samples, DEVICE_COUNTERS, pace).drop(
        "tags"
    )
    return start_stream(counters, process_batch, output, pace)


def interval_totals_table(
    spark: SparkSession, output: str, group_by: Sequence[str] = _INSTANCE_KEYS
) -> KeyedTable:
    """Return the table of network or disk increases: sum (``total``) and count (``parts``) per group and interval."""
    return KeyedTable(
        spark,
        f"{output}/interval_totals",
        [*group_by, "prev_ts_ns", "ts_ns"],
        time_column="ts_ns",
    )


def start_interval_totals(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    keys: Sequence[str] = (*_INSTANCE_KEYS, "device"),
    group_by: Sequence[str] = _INSTANCE_KEYS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update totals per sampling interval and ``group_by``, a subset of the series ``keys``."""

    def process_batch(batch: MicroBatch) -> None:
        sum_interval_deltas(
            batch,
            batch.rows,
            keys,
            "value",
            interval_totals_table(batch.spark, output, group_by),
        )

    series = extract_device_counters(
        read_stream(spark, "exporter_samples", exporter_samples, pace.max_files)
    )
    return start_stream(series, process_batch, output, pace)


def carbon_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of hourly server energy and emissions per facility. ``kwh`` is null until energy data arrives."""
    return KeyedTable(
        spark,
        f"{output}/carbon",
        ["facility_id", "hour_start"],
        time_column="hour_start",
    )


def _compute_hourly_emissions(rows: DataFrame) -> DataFrame:
    hourly_df = summarize(
        rows,
        ["facility_id", "hour_start"],
        kwh="sum(kwh)",
        grams_per_kwh="max_by(grams_per_kwh, revision)",
        revision="max(revision)",
    )
    return with_columns(hourly_df, grams="kwh * grams_per_kwh")


def start_carbon(
    spark: SparkSession,
    exporter_samples: str,
    grid_polls: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update hourly server emissions, recomputing an hour whenever its grid emission factor arrives or is revised.

    Energy and emission factors are merged into the same row, so either stream may arrive first.
    """
    power = power_series(
        read_sample_stream(spark, exporter_samples, [POWER_GAUGE], pace),
        ["facility_id"],
    )
    grid_history = read_grid_history(
        read_stream(spark, "grid_polls", grid_polls, pace.max_files)
    )
    emission_factors = grid_history.where(
        f"field = '{GRID_GRAMS}' AND {is_on_the_hour()}"
    ).selectExpr(
        "facility_id",
        "ts_ns",
        "value AS grams_per_kwh",
        "struct(poll_id, pos) AS revision",
    )

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.keep(batch.rows)
        energy = energy_kwh(
            rows.where("revision IS NULL").select(*power.columns),
            ["instance"],
            pair=pairing(batch),
        )
        combined_df = union_points(
            energy.where("facility_id IS NOT NULL"), rows.where("revision IS NOT NULL")
        )
        hourly_df = with_columns(combined_df, hour_start=window_start(HOUR))
        carbon_table(batch.spark, output).merge(
            hourly_df, _compute_hourly_emissions, token=batch.token
        )

    return start_stream(
        union_points(power, emission_factors), process_batch, output, pace
    )
