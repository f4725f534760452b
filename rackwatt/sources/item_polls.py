"""Parse responses from a facility's monitoring system, which hold the latest value and timestamp of each item."""

from pyspark.sql import DataFrame

from rackwatt.frames import evaluate_once, with_columns
from rackwatt.functions.arrays import map_from_arrays_keep_last
from rackwatt.functions.numbers import parse_number
from rackwatt.functions.text import full_match
from rackwatt.functions.times import NS_PER_SECOND, seconds_to_ns
from rackwatt.sources.json_bodies import decode_bodies

ITEM_KEYS = ("facility_id", "poller", "hostid", "item_key")

_RESPONSE_SCHEMA = "STRUCT<result: ARRAY<STRUCT<key_: STRING, lastclock: STRING, lastvalue: STRING>>, error: STRING>"


def decode_item_polls(polls: DataFrame) -> DataFrame:
    """Decode each poll, adding ``items`` (a map from item key to its last entry) and ``error``."""
    responses = decode_bodies(
        polls,
        _RESPONSE_SCHEMA,
        {"error": "doc.error IS NOT NULL", "incomplete": "doc.result IS NULL"},
    )
    responses = with_columns(
        responses, _entries="filter(doc.result, _entry -> _entry.key_ IS NOT NULL)"
    )
    return evaluate_once(
        responses, items=map_from_arrays_keep_last("_entries.key_", "_entries")
    ).drop("doc", "_entries")


def parse_item_entries(entries: DataFrame) -> DataFrame:
    """Parse the ``entry`` column into ``value`` and ``ts_ns``, and set ``valid`` when both are non-null."""
    clock_expr = f"IF({full_match('entry.lastclock', '[0-9]+')}, try_cast(entry.lastclock AS BIGINT), NULL)"
    parsed = evaluate_once(
        entries, value=parse_number("entry.lastvalue"), ts_ns=seconds_to_ns(clock_expr)
    )
    return with_columns(parsed, valid="value IS NOT NULL AND ts_ns IS NOT NULL")


def read_item_snapshots(polls: DataFrame) -> DataFrame:
    """Return ``value``, ``clock`` (epoch seconds), ``ts_ns`` and ``valid`` per successful poll and ``item_key``."""
    metadata_cols = [name for name in polls.columns if name != "body"]
    successful_polls = decode_item_polls(polls).where("error IS NULL")
    items = parse_item_entries(
        successful_polls.selectExpr(
            *metadata_cols, "explode(items) AS (item_key, entry)"
        )
    )
    return with_columns(items, clock=f"ts_ns DIV {NS_PER_SECOND}").drop("entry")


def item_series(polls: DataFrame) -> DataFrame:
    """Return the valid item readings from each poller, with ``poll_id`` as the arrival sequence number."""
    return (
        read_item_snapshots(polls)
        .where("valid")
        .select("poll_id", *ITEM_KEYS, "ts_ns", "value")
    )
