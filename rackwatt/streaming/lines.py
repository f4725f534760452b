"""Streaming line-protocol jobs: ingestion, energy and pod labelling.

Each job reads its own feed of ``metric_lines`` or, if ``text`` is set, a directory of line-protocol files at that path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.catalogue import KEY_TAGS
from rackwatt.frames import with_columns
from rackwatt.functions.text import is_in
from rackwatt.functions.times import timestamp_to_ns
from rackwatt.operators.enrich import unresolved_pods, with_pod_id
from rackwatt.operators.joins import asof_join, null_safe_join
from rackwatt.operators.ordered import dedup_arrivals, latest_by_key
from rackwatt.operators.transforms import union_points
from rackwatt.plans import energy
from rackwatt.plans.ingest import KeySpec, rejected_lines, write_by_measurement
from rackwatt.plans.pods import publish_labelled
from rackwatt.sinks.quarantine import quarantine, report_table
from rackwatt.sinks.tables import ValueRange, Table, get_value_range
from rackwatt.sources.inventory import pod_sightings
from rackwatt.sources.line_files import read_line_stream
from rackwatt.sources.line_protocol import parse_lines
from rackwatt.sources.tables import read_stream
from rackwatt.streaming import operators
from rackwatt.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_stream,
)

# Earlier than any timestamp representable as 64-bit epoch nanoseconds.
_MIN_EPOCH_SECONDS = -(10**10)


def _read_feed_stream(
    spark: SparkSession, metric_lines: str, feed: str, pace: TriggerConfig, text: bool
) -> DataFrame:
    if text:
        return read_line_stream(spark, metric_lines, pace.max_files)
    return (
        read_stream(spark, "metric_lines", metric_lines, pace.max_files)
        .where(is_in("feed", [feed]))
        .drop("feed")
    )


def _deduplicate_lines(batch: MicroBatch, lines: DataFrame, text: bool) -> DataFrame:
    """Deduplicate lines by ``seq`` across batches. Text files are read only once, so their lines are just numbered."""
    return (
        batch.numbered(lines) if text else batch.unseen(dedup_arrivals(lines), ["seq"])
    )


def start_ingest(
    spark: SparkSession,
    metric_lines: str,
    output: str,
    key_spec: KeySpec = KEY_TAGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    text: bool = False,
) -> StreamingQuery:
    """Append each exporter line to its measurement's table exactly once, even with late or duplicate arrivals."""

    def process_batch(batch: MicroBatch) -> None:
        write_by_measurement(
            parse_lines(_deduplicate_lines(batch, batch.rows, text)),
            output,
            key_spec,
            batch.token,
        )

    return start_stream(
        _read_feed_stream(spark, metric_lines, "exporter", pace, text),
        process_batch,
        output,
        pace,
    )


def start_energy(
    spark: SparkSession,
    metric_lines: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    text: bool = False,
) -> StreamingQuery:
    """Compute server, CPU and GPU joules from sensor lines, closing each interval when a later timestamp arrives."""

    def process_batch(batch: MicroBatch) -> None:
        raw_lines = batch.numbered(batch.rows) if text else dedup_arrivals(batch.rows)
        parsed_lines = batch.keep(energy.extract_sensor_power(parse_lines(raw_lines)))
        batch.submit(
            quarantine, output, rejected_lines(parsed_lines), token=batch.token
        )
        readings = energy.filter_valid_power_readings(parsed_lines)
        joules = operators.energy_joules(
            batch,
            readings,
            energy.OUTPUT_KEYS,
            energy.POWER_COMPONENTS,
            energy.UNIT_KEYS,
        )
        energy.publish_joules(joules, output, batch.token)

    return start_stream(
        _read_feed_stream(spark, metric_lines, "sensor", pace, text),
        process_batch,
        output,
        pace,
    )


def match_pods_as_of_arrival(points: DataFrame, observations: DataFrame) -> DataFrame:
    """Like ``match_pods``, but use an as-of join so each point only matches listings up to its ``received_at``."""
    points = with_columns(with_pod_id(points), known_ns=timestamp_to_ns("received_at"))
    relevant_df = null_safe_join(
        observations, points.select("pod_id").distinct(), ["pod_id"], "left_semi"
    )
    history = with_columns(
        relevant_df, known_ns=timestamp_to_ns("listed_at"), labels="map_entries(labels)"
    )
    matched_df = asof_join(
        points,
        history,
        ["pod_id"],
        ["listing_id", "labels"],
        time="known_ns",
        version=["listing_id"],
    )
    return with_columns(matched_df, labels="map_from_entries(labels)").drop("known_ns")


def _update_pod_observations(
    batch: MicroBatch, new_observations: DataFrame, received_range: ValueRange
) -> DataFrame:
    """Log ``new_observations`` and return all observations in ``received_range``, plus each pod's latest earlier one.

    Each pod's latest earlier observation is saved as state, so the log is only read from the newest of those onwards.
    Lines received at or before that cutoff require reading the log from the beginning.
    """
    log_table = Table(batch.spark, f"{batch.output}/pod_sightings", sort_by="listed_at")
    if not log_table.has(batch.token):
        log_table.limit_loads()
        log_table.append(new_observations, batch.token)
    observations = batch.resume(
        "last_sightings", with_columns(log_table.last_load(), settled="false")
    )
    state_range = get_value_range(observations.where("settled"), "listed_at")
    cutoff_s = state_range.high if state_range else _MIN_EPOCH_SECONDS
    if received_range:
        start_s = cutoff_s if received_range.low > cutoff_s else _MIN_EPOCH_SECONDS
        observations = union_points(
            observations, log_table.read(span=ValueRange(start_s, received_range.high))
        )
        cutoff_s = max(cutoff_s, received_range.low - 1)
    latest_per_pod = latest_by_key(
        observations.where(f"bigint(listed_at) <= {cutoff_s}"),
        ["pod_id"],
        ["listing_id"],
    )
    batch.carry_over("last_sightings", with_columns(latest_per_pod, settled="true"))
    return observations.drop("settled")


def start_pod_labels(
    spark: SparkSession,
    metric_lines: str,
    container_listings: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    text: bool = False,
) -> StreamingQuery:
    """Enrich container lines with labels from a pod table that is updated as listings arrive.

    Listings are not rate-limited by ``pace``, so a line can match any listing that arrived no later than it did.
    """
    lines = _read_feed_stream(spark, metric_lines, "container", pace, text)
    listings = read_stream(spark, "container_listings", container_listings)

    def process_batch(batch: MicroBatch) -> None:
        new_listings = batch.rows.where("listing_id IS NOT NULL").select(
            *listings.columns
        )
        new_lines = _deduplicate_lines(
            batch, batch.rows.where("listing_id IS NULL").select(*lines.columns), text
        )
        parsed_lines = batch.keep(parse_lines(new_lines).drop("fields"))
        batch.submit(
            quarantine, output, rejected_lines(parsed_lines), token=batch.token
        )
        observations = _update_pod_observations(
            batch,
            pod_sightings(new_listings),
            get_value_range(parsed_lines, "received_at"),
        )
        matched_df = batch.keep(
            match_pods_as_of_arrival(parsed_lines.drop("line", "error"), observations)
        )
        batch.submit(
            report_table(batch.spark, output, "unresolved_pods").append,
            unresolved_pods(matched_df),
            batch.token,
        )
        publish_labelled(matched_df, output, batch.token)

    return start_stream(union_points(lines, listings), process_batch, output, pace)
