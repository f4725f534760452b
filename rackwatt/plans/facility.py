"""The facility job: convert power meter readings and the grid's carbon mix to standard ``facility`` points."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import METER_FIELDS
from rackwatt.concurrency import side_by_side
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.tags import serialize_tag_columns
from rackwatt.functions.text import quote
from rackwatt.operators.dedup import drop_repeated_clock
from rackwatt.operators.enrich import (
    filter_host_items,
    map_facility_items,
    resolve_meter_hosts,
)
from rackwatt.operators.ordered import compute_skew_boundaries, latest_by_key
from rackwatt.operators.transforms import union_points
from rackwatt.scratch import staged
from rackwatt.sinks.buckets import Delivery, bucket_table, store_points
from rackwatt.sinks.quarantine import (
    quarantine,
    to_quarantine_records,
    report_table,
    clear_valid_payloads,
)
from rackwatt.sinks.tables import KeyedTable, results_table
from rackwatt.sources.grid_polls import (
    decode_grid_polls,
    history_entries,
    read_grid_history,
    usable_entries,
)
from rackwatt.sources.item_polls import decode_item_polls, parse_item_entries
from rackwatt.sources.tables import read_table

READING_KEYS = ("facility_id", "field", "ts_ns")
POLLER_KEYS = ("facility_id", "poller", "field")
ITEM_COLUMNS = ("poll_id", "facility_id", "country_code", "field", "ts_ns", "value")


def decode_meter_polls(
    polls: DataFrame, facilities: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Decode the polls of each facility's meter host, filtering out other hosts before decoding."""
    return clear_valid_payloads(
        decode_item_polls(filter_host_items(polls, facilities, hosts))
    )


def extract_meter_items(decoded: DataFrame) -> DataFrame:
    """Return one typed row per successful poll and expected meter, including meters missing from the poll."""
    return parse_item_entries(
        map_facility_items(decoded.where("error IS NULL").drop("body", "error"))
    )


def filter_valid_meter_readings(items: DataFrame) -> DataFrame:
    """Return the valid rows from ``extract_meter_items``."""
    return items.where("valid").select(*ITEM_COLUMNS, "poller")


def filter_new_readings(items: DataFrame, polls: DataFrame) -> DataFrame:
    """Deduplicate valid ``items`` against each poller's previous poll; meters are polled faster than they refresh."""
    # A series has at most one reading per poll, so counting ``polls`` is enough to detect hot keys.
    skew_boundaries = compute_skew_boundaries(
        polls, ["facility_id", "poller"], "poll_id"
    )
    return drop_repeated_clock(
        filter_valid_meter_readings(items), POLLER_KEYS, ["poll_id"], skew_boundaries
    ).drop("poller")


def build_item_metrics(
    polls: DataFrame, facilities: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return each poller's new meter readings with standard field names."""
    return filter_new_readings(
        extract_meter_items(decode_meter_polls(polls, facilities, hosts)), polls
    )


def missing_items(items: DataFrame, meter_hosts: DataFrame) -> DataFrame:
    """Count the successful polls in which each meter was missing or invalid, per resolved facility."""
    count_exprs = {
        "polls": "count(*)",
        "missing_polls": "count_if(entry IS NULL)",
        "invalid_polls": "count_if(entry IS NOT NULL AND NOT valid)",
    }
    fields = ", ".join(map(quote, METER_FIELDS.values()))
    expected = meter_hosts.where("hosts = 1").selectExpr(
        "facility_id", f"explode(array({fields})) AS field"
    )
    counts = expected.join(
        summarize(items, expected.columns, **count_exprs), expected.columns, "left"
    )
    return counts.fillna(0, list(count_exprs))


def get_rejected_items(decoded: DataFrame) -> DataFrame:
    """Return quarantine records for failed meter polls and items without a numeric value or timestamp."""
    validated = with_columns(
        extract_meter_items(decoded),
        error="IF(entry IS NOT NULL AND NOT valid, 'invalid_item', NULL)",
    )
    return union_points(
        to_quarantine_records(decoded, "item_polls", "poll_id"),
        to_quarantine_records(
            validated, "item_polls", "poll_id", "to_json(entry)", "field"
        ),
    )


def get_rejected_history(decoded: DataFrame) -> DataFrame:
    """Return quarantine records for invalid grid polls and history entries without a numeric value or timestamp."""
    return union_points(
        to_quarantine_records(decoded, "grid_polls", "poll_id"),
        to_quarantine_records(
            history_entries(decoded), "grid_polls", "poll_id", "to_json(entry)", "pos"
        ),
    )


def latest_revisions(entries: DataFrame) -> DataFrame:
    """Keep the latest revision of each grid value. The most recent hours are estimates that later polls revise."""
    return latest_by_key(entries, READING_KEYS, ["poll_id", "pos"])


def get_latest_grid_values(polls: DataFrame) -> DataFrame:
    """Return the latest revision of every grid value in ``polls``."""
    return latest_revisions(read_grid_history(polls))


def merge_readings(meter_readings: DataFrame, grid_entries: DataFrame) -> DataFrame:
    """Union meter readings and grid entries, keeping the latest poll's row per facility, field and timestamp."""
    columns = [*READING_KEYS, "value", "poll_id"]
    return latest_revisions(
        union_points(
            meter_readings.select(*columns), grid_entries.select(*columns, "pos")
        )
    ).drop("pos")


def with_country(df: DataFrame, facilities: DataFrame, *columns: str) -> DataFrame:
    """Left join to ``facilities`` and select ``facility_id``, ``country_code`` and ``columns``."""
    countries = facilities.select("facility_id", "country_code")
    return df.join(countries, "facility_id", "left").select(
        "facility_id", "country_code", *columns
    )


def to_facility_points(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Convert the output of ``merge_readings`` to standard points with no server or rack."""
    return with_columns(
        with_country(readings, facilities, "field", "ts_ns", "value", "poll_id"),
        measurement="'facility'",
        server_id="CAST(NULL AS STRING)",
        tags=serialize_tag_columns(["country_code", "facility_id"]),
        seq="poll_id",
    )


def grid_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of grid values under ``output``."""
    return KeyedTable(spark, f"{output}/grid", READING_KEYS, time_column="ts_ns")


def upsert_grid_values(
    polls: DataFrame, facilities: DataFrame, output: str, token: str | None = None
) -> None:
    """Upsert a batch of grid polls. Batches may be replayed or arrive out of order."""
    spark = polls.sparkSession
    with (
        staged(clear_valid_payloads(decode_grid_polls(polls))) as decoded,
        side_by_side(spark) as submit,
    ):
        submit(quarantine, output, get_rejected_history(decoded), token=token)
        entries = usable_entries(history_entries(decoded))
        enriched = with_country(
            entries, facilities, "field", "ts_ns", "value", "poll_id", "pos"
        )
        grid_table(spark, output).merge(enriched, latest_revisions, token=token)


def run_grid(
    spark: SparkSession, grid_polls: str, facilities: str, output: str
) -> DataFrame:
    """Upsert overlapping grid histories, keeping the latest revision for each hour."""
    upsert_grid_values(
        read_table(spark, "grid_polls", grid_polls),
        read_table(spark, "facilities", facilities),
        output,
    )
    return grid_table(spark, output).read().drop("pos")


@contextmanager
def meter_job(
    spark: SparkSession,
    item_polls: str,
    monitor_hosts: str,
    facilities: str,
    output: str,
) -> Iterator[DataFrame]:
    """Yield new meter readings to store, concurrently writing unresolved hosts, missing meters and rejected records."""
    facilities_df = read_table(spark, "facilities", facilities)
    hosts = read_table(spark, "monitor_hosts", monitor_hosts)
    meter_hosts = resolve_meter_hosts(facilities_df, hosts)
    unresolved = meter_hosts.where("hosts != 1").select(
        "facility_id", "monitor_host", "hosts"
    )
    polls = read_table(spark, "item_polls", item_polls)
    with (
        staged(decode_meter_polls(polls, facilities_df, hosts)) as decoded,
        side_by_side(spark) as submit,
    ):
        items = extract_meter_items(decoded)
        submit(report_table(spark, output, "unresolved_hosts").replace, unresolved)
        submit(quarantine, output, get_rejected_items(decoded))
        submit(
            report_table(spark, output, "missing_items").replace,
            missing_items(items, meter_hosts),
        )
        yield filter_new_readings(items, decoded)


def run_items(
    spark: SparkSession,
    item_polls: str,
    monitor_hosts: str,
    facilities: str,
    output: str,
) -> DataFrame:
    """Store every poller's new meter readings, and report unresolved meter hosts and missing meters."""
    results = results_table(spark, output)
    with meter_job(spark, item_polls, monitor_hosts, facilities, output) as readings:
        results.replace(readings)
    return results.read()


@contextmanager
def facility_job(
    spark: SparkSession,
    item_polls: str,
    monitor_hosts: str,
    grid_polls: str,
    facilities: str,
    output: str,
) -> Iterator[DataFrame]:
    """Yield standard facility points to store, concurrently writing rejected payloads and meter reports."""
    with (
        meter_job(
            spark, item_polls, monitor_hosts, facilities, output
        ) as meter_readings,
        staged(
            clear_valid_payloads(
                decode_grid_polls(read_table(spark, "grid_polls", grid_polls))
            )
        ) as decoded,
        side_by_side(spark) as submit,
    ):
        submit(quarantine, output, get_rejected_history(decoded))
        readings = merge_readings(
            meter_readings, usable_entries(history_entries(decoded))
        )
        yield to_facility_points(readings, read_table(spark, "facilities", facilities))


def run_facility(
    spark: SparkSession,
    item_polls: str,
    monitor_hosts: str,
    grid_polls: str,
    facilities: str,
    output: str,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Store meter readings and both grid feeds as facility points in one bucket per facility."""
    with facility_job(
        spark, item_polls, monitor_hosts, grid_polls, facilities, output
    ) as points:
        store_points(points, output, delivery)
    stored_points = bucket_table(spark, output).read().where("measurement = 'facility'")
    enriched = with_country(
        stored_points,
        read_table(spark, "facilities", facilities),
        "field",
        "ts_ns",
        "value",
    )
    return enriched.selectExpr("'facility' AS measurement", "*")
