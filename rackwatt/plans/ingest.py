"""Route exporter lines into one keyed table per measurement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import KEY_TAGS
from rackwatt.concurrency import side_by_side
from rackwatt.frames import with_columns
from rackwatt.functions.tags import tag, serialize_tags
from rackwatt.functions.text import any_of, is_in
from rackwatt.functions.times import event_time
from rackwatt.operators.ordered import dedup_arrivals
from rackwatt.scratch import staged
from rackwatt.sinks.quarantine import (
    quarantine,
    to_quarantine_records,
    clear_valid_payloads,
)
from rackwatt.sinks.tables import Table
from rackwatt.sources.line_files import read_line_files
from rackwatt.sources.line_protocol import parse_lines
from rackwatt.sources.tables import read_table, repartition_if_small

KeySpec = Mapping[str, Sequence[str]]


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Deduplicate and parse the lines of one feed."""
    return parse_lines(
        repartition_if_small(
            dedup_arrivals(lines.where(is_in("feed", [feed])).drop("feed"))
        )
    )


def read_feed(
    spark: SparkSession, metric_lines: str, feed: str, text: bool = False
) -> DataFrame:
    """Read a feed from the table at ``metric_lines`` with ``parse_feed``, or parse text files if ``text`` is set."""
    if text:
        return parse_lines(read_line_files(spark, metric_lines))
    return parse_feed(read_table(spark, "metric_lines", metric_lines), feed)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return quarantine records for lines that have an error."""
    return to_quarantine_records(parsed, "metric_lines", "seq", "line")


def route_lines(parsed: DataFrame, key_spec: KeySpec = KEY_TAGS) -> DataFrame:
    """Add ``value`` and one column per key tag, which is null if the tag is not a key of the line's measurement.

    Also set ``error`` if the measurement is not in ``key_spec`` or the line is missing a required key.
    """
    key_tags = dict.fromkeys(name for keys in key_spec.values() for name in keys)
    key_conditions = {
        name: is_in("measurement", [m for m, keys in key_spec.items() if name in keys])
        for name in key_tags
    }
    keyed = with_columns(
        parsed,
        **{
            name: f"IF({is_key}, {tag(name)}, NULL)"
            for name, is_key in key_conditions.items()
        },
    )
    error_expr = f"""CASE WHEN error IS NOT NULL THEN error
        WHEN NOT {is_in("measurement", key_spec)} THEN 'unknown_measurement'
        WHEN {any_of(f"{is_key} AND {name} IS NULL" for name, is_key in key_conditions.items())} THEN 'missing_key' END"""
    routed = keyed.selectExpr(
        "seq",
        "measurement",
        *key_tags,
        "tags",
        "raw_fields",
        "fields['value'] AS value",
        "ts_ns",
        f"{event_time()} AS event_time",
        "line",
        f"{error_expr} AS error",
    )
    return clear_valid_payloads(routed, "line")


def filter_accepted_lines(routed: DataFrame) -> DataFrame:
    """Return the routed lines that have no error."""
    return routed.where("error IS NULL").drop("line", "error")


def keyed_tables(spark: SparkSession, output: str) -> Table:
    """Return the keyed tables under ``output``, stored as one partition per measurement."""
    return Table(spark, f"{output}/tables", partition_by="measurement")


def read_keyed_tables(spark: SparkSession, output: str) -> DataFrame:
    """Read the keyed tables with a flat schema, serializing ``tags`` and dropping ``raw_fields``."""
    return with_columns(keyed_tables(spark, output).read(), tags=serialize_tags()).drop(
        "raw_fields"
    )


def write_by_measurement(
    parsed: DataFrame,
    output: str,
    key_spec: KeySpec = KEY_TAGS,
    token: str | None = None,
) -> None:
    """Write valid lines to their measurement's table and quarantine the rest.

    Append if a ``token`` identifies the lines as a streaming micro-batch; otherwise overwrite the tables.
    """
    write = Table.append if token else Table.replace
    with staged(route_lines(parsed, key_spec)) as routed, side_by_side(
        parsed.sparkSession
    ) as submit:
        submit(quarantine, output, rejected_lines(routed), token=token)
        write(
            keyed_tables(parsed.sparkSession, output),
            filter_accepted_lines(routed),
            token,
        )


def run_ingest(
    spark: SparkSession,
    metric_lines: str,
    output: str,
    key_spec: KeySpec = KEY_TAGS,
    text: bool = False,
) -> DataFrame:
    """Route the exporter lines into one keyed table per measurement. A rerun overwrites the tables."""
    write_by_measurement(
        read_feed(spark, metric_lines, "exporter", text), output, key_spec
    )
    return read_keyed_tables(spark, output)
