"""Streaming monitoring jobs: rack power, power alerts and agent reporting sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.catalogue import POWER_GAUGE
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.tags import tag
from rackwatt.functions.times import NS_PER_SECOND, arrived_within, event_time
from rackwatt.operators.ordered import earliest_by_key
from rackwatt.operators.sessions import merge_spans, points_to_spans
from rackwatt.sinks.quarantine import quarantine, to_quarantine_records
from rackwatt.sinks.tables import KeyedTable, ValueRange, get_value_range
from rackwatt.sources.exporter_samples import numeric_samples, power_series
from rackwatt.sources.tables import read_stream
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
)
from rackwatt.streaming.operators import find_runs_above_limit

_WINDOW_KEYS = ("facility_id", "rack_id", "window_start")


def power_windows_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of power statistics per rack and sliding window."""
    return KeyedTable(
        spark, f"{output}/power_windows", _WINDOW_KEYS, time_column="window_start"
    )


def _aggregate_windows(rows: DataFrame) -> DataFrame:
    return summarize(
        rows,
        _WINDOW_KEYS,
        readings="sum(readings)",
        mean_watts="sum(sum_watts) / sum(readings)",
        max_watts="max(max_watts)",
        sum_watts="sum(sum_watts)",
    )


def start_power_windows(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    width_s: int = 900,
    slide_s: int = 300,
    lateness_s: int = 600,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update sliding-window power statistics per rack, and quarantine readings that exceed the allowed lateness.

    Lateness is based on each reading's own delay rather than a watermark, so results do not depend on batch boundaries.
    """
    samples = numeric_samples(
        read_stream(spark, "exporter_samples", exporter_samples, pace.max_files),
        [POWER_GAUGE],
    )
    readings = samples.selectExpr(
        "seq",
        "instance",
        f"{tag('facility_id')} AS facility_id",
        f"{tag('rack_id')} AS rack_id",
        "ts_ns",
        "value",
        f"IF({arrived_within(lateness_s)}, NULL, 'too_late') AS error",
    )

    def process_batch(batch: MicroBatch) -> None:
        late_records = to_quarantine_records(
            batch.rows,
            "exporter_samples",
            "seq",
            "to_json(struct(instance, facility_id, rack_id, ts_ns, value))",
        )
        batch.submit(quarantine, output, late_records.distinct(), token=batch.token)
        dedup_keys = ["ts_ns", "instance"]
        new_readings = batch.unseen(
            earliest_by_key(batch.rows.where("error IS NULL"), dedup_keys), dedup_keys
        )
        windowed_df = with_columns(new_readings, time=event_time()).selectExpr(
            "facility_id",
            "rack_id",
            f"window(time, '{width_s} seconds', '{slide_s} seconds').start AS window_start",
            "1L AS readings",
            "value AS sum_watts",
            "value AS max_watts",
        )
        power_windows_table(batch.spark, output).merge(
            windowed_df, _aggregate_windows, token=batch.token
        )

    return start_stream(readings, process_batch, output, pace)


def alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of open and cleared power alerts."""
    return KeyedTable(spark, f"{output}/alerts", ["instance", "start_ts_ns"])


def start_power_alerts(
    spark: SparkSession,
    exporter_samples: str,
    output: str,
    limit_watts: float = 300.0,
    min_readings: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Raise an alert once ``min_readings`` consecutive readings exceed the limit; clear it on the first that does not."""

    def process_batch(batch: MicroBatch) -> None:
        runs = find_runs_above_limit(batch, batch.rows, ["instance"], limit_watts)
        alerts_table(batch.spark, output).upsert(
            runs.where(f"readings >= {min_readings}"), batch.token
        )

    readings = power_series(
        read_stream(spark, "exporter_samples", exporter_samples, pace.max_files)
    )
    return start_stream(readings, process_batch, output, pace)


def sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of sessions during which each server's agent was reporting."""
    return KeyedTable(
        spark,
        f"{output}/sessions",
        ["server_id", "last_ts_ns"],
        time_column="last_ts_ns",
    )


def start_sessions(
    spark: SparkSession,
    host_points: str,
    output: str,
    gap_s: int = 300,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally sessionize host points. A point can extend a session or merge two, however late it arrives."""

    def process_batch(batch: MicroBatch) -> None:
        spans = batch.keep(
            points_to_spans(
                batch.unseen(batch.rows.distinct(), ["seq"]), ["server_id"]
            ),
            now=False,
        )
        # Skip sessions that ended more than gap_s before the earliest new point, since they cannot be affected.
        start_range = get_value_range(spans, "first_ts_ns")
        merge_range = start_range and ValueRange(
            max(start_range.low - gap_s * NS_PER_SECOND, ValueRange().low)
        )
        sessions_table(batch.spark, output).merge(
            spans,
            lambda rows: merge_spans(rows, ["server_id"], gap_s),
            ["server_id"],
            batch.token,
            merge_range,
        )

    points = read_stream(spark, "host_points", host_points, pace.max_files).select(
        "seq", "server_id", "ts_ns"
    )
    return start_stream(points, process_batch, output, pace)
