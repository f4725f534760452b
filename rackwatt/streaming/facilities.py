"""Streaming jobs for facility meters and grid feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.operators.ordered import latest_by_key
from rackwatt.plans import facility
from rackwatt.scratch import materialize
from rackwatt.sinks.buckets import Delivery, deliver, live_buckets
from rackwatt.sinks.line_protocol import render_metrics
from rackwatt.sinks.quarantine import quarantine
from rackwatt.sources.tables import read_stream, read_table
from rackwatt.streaming import operators
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
)


def _deliver(
    batch: MicroBatch, readings: DataFrame, facilities_df: DataFrame, delivery: Delivery
) -> None:
    points = facility.to_facility_points(readings.drop("country_code"), facilities_df)
    deliver(render_metrics(points, "measurement"), delivery, batch.output, batch.token)


def start_items(
    spark: SparkSession,
    item_polls: str,
    monitor_hosts: str,
    facilities: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    delivery: Delivery | None = None,
) -> StreamingQuery:
    """Emit a meter reading whenever its timestamp differs from the last one emitted by its poller.

    The facility and host tables are read once at startup.
    """
    facilities_df = materialize(
        read_table(spark, "facilities", facilities), "facilities"
    )
    hosts_df = materialize(
        read_table(spark, "monitor_hosts", monitor_hosts), "monitor-hosts"
    )

    def process_batch(batch: MicroBatch) -> None:
        decoded_polls = batch.keep(
            facility.decode_meter_polls(batch.rows, facilities_df, hosts_df)
        )
        batch.submit(
            quarantine,
            output,
            facility.get_rejected_items(decoded_polls),
            token=batch.token,
        )
        readings = facility.filter_valid_meter_readings(
            facility.extract_meter_items(decoded_polls)
        )
        new_readings = operators.drop_repeated_clock(
            batch, readings, facility.POLLER_KEYS, ["poll_id"]
        )
        buckets = live_buckets(batch.spark, output)
        buckets.append(new_readings.drop("poller"), batch.token)
        if delivery:
            _deliver(
                batch,
                latest_by_key(buckets.last_load(), facility.READING_KEYS, ["poll_id"]),
                facilities_df,
                delivery,
            )

    return start_stream(
        read_stream(spark, "item_polls", item_polls, pace.max_files),
        process_batch,
        output,
        pace,
    )


def start_grid(
    spark: SparkSession,
    grid_polls: str,
    facilities: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    delivery: Delivery | None = None,
) -> StreamingQuery:
    """Upsert grid histories as they are resent. Revisions may arrive arbitrarily late and in any order.

    Only rows changed by a batch are delivered, so a late estimate never overwrites its revision in a bucket.
    """
    facilities_df = materialize(
        read_table(spark, "facilities", facilities), "facilities"
    )

    def process_batch(batch: MicroBatch) -> None:
        facility.upsert_grid_values(batch.rows, facilities_df, output, batch.token)
        if delivery:
            _deliver(
                batch,
                facility.grid_table(batch.spark, output).last_load(),
                facilities_df,
                delivery,
            )

    return start_stream(
        read_stream(spark, "grid_polls", grid_polls, pace.max_files),
        process_batch,
        output,
        pace,
    )
