"""Data quality reports on telemetry completeness, timeliness and consistency."""

from pyspark.sql import DataFrame

from rackwatt.catalogue import POLL_SECONDS
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.numbers import finite, floor_div, parse_number
from rackwatt.functions.tags import serialize_tags
from rackwatt.functions.times import DAY, utc_day, whole_seconds
from rackwatt.operators.ordered import (
    SeriesOrder,
    dedup_arrivals,
    compute_skew_boundaries,
    with_running_aggregate,
    with_previous,
)
from rackwatt.operators.transforms import round_time
from rackwatt.sources.exporter_samples import SERIES_KEYS


def conflicting_samples(samples_df: DataFrame) -> DataFrame:
    """Find timestamps with multiple arrivals for the same series, which indicate resends or a non-unique key."""
    keys = [*SERIES_KEYS, "ts_ns"]
    arrivals_df = samples_df.selectExpr(
        *keys, "seq", f"{parse_number('fields.value')} AS value"
    ).distinct()
    per_value_df = summarize(
        arrivals_df, [*keys, "value"], arrivals="count(*)", first_seq="min(seq)"
    )
    per_timestamp_df = summarize(
        per_value_df,
        keys,
        arrivals="sum(arrivals)",
        first_seq="min(first_seq)",
        distinct_values="count(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return per_timestamp_df.where("arrivals > 1")


def reporting_gaps(points_df: DataFrame, poll_s: int = POLL_SECONDS) -> DataFrame:
    """Find gaps of at least one missed poll per server and measurement, rounded to the nearest poll interval."""
    keys = ["server_id", "measurement"]
    polls_df = round_time(points_df.select(*keys, "ts_ns")).distinct()
    pairs_df = with_previous(
        polls_df, keys, arrival=(), cuts=compute_skew_boundaries(points_df, keys)
    )
    gaps_df = with_columns(pairs_df, seconds=whole_seconds()).selectExpr(
        *keys,
        "prev_ts_ns AS from_ts_ns",
        "ts_ns AS to_ts_ns",
        f"(2 * seconds + {poll_s}) DIV {2 * poll_s} - 1 AS missed_polls",
        f"seconds >= {DAY} AS over_a_day",
    )
    return gaps_df.where("missed_polls > 0")


def arrival_lag(points_df: DataFrame) -> DataFrame:
    """Compute daily ingestion lag per server, and count points that arrive out of order within their series."""
    keys = ["server_id", "measurement", "tags"]
    order = SeriesOrder(
        keys,
        ["seq"],
        compute_skew_boundaries(points_df, ["server_id", "measurement"], "seq"),
    )
    arrivals_df = with_running_aggregate(
        with_columns(dedup_arrivals(points_df), tags=serialize_tags()),
        order,
        name="newest",
        value="ts_ns",
    )
    lag_expr = f"(unix_micros(received_at) - {floor_div('ts_ns', 1000)}) / 1000000"
    return summarize(
        arrivals_df,
        ["server_id", f"{utc_day('received_at')} AS utc_day"],
        points="count(*)",
        out_of_order="count_if(newest > ts_ns)",
        mean_lag_s=f"avg({lag_expr})",
        max_lag_s=f"max({lag_expr})",
    )


def metric_catalogue(points_df: DataFrame) -> DataFrame:
    """Profile each measurement's tags and fields: total and usable counts, tag cardinality and field value range."""
    deduped_df = dedup_arrivals(points_df)
    tags_df = deduped_df.selectExpr(
        "measurement", "'tag' AS kind", "explode_outer(tags) AS (name, text)"
    )
    fields_df = deduped_df.selectExpr(
        "measurement", "'field' AS kind", "explode_outer(fields) AS (name, value)"
    )
    keys = ["measurement", "kind", "name"]
    tags_df = summarize(
        summarize(tags_df, [*keys, "text"], points="count(*)"),
        keys,
        points="sum(points)",
        usable="sum(IF(text != '', points, 0))",
        distinct_values="count_if(text != '')",
    )
    finite_value_expr = finite("value")
    fields_df = summarize(
        fields_df,
        keys,
        points="count(*)",
        usable=f"count({finite_value_expr})",
        min_value=f"min({finite_value_expr})",
        max_value=f"max({finite_value_expr})",
    )
    return tags_df.unionByName(fields_df, allowMissingColumns=True).where(
        "name IS NOT NULL"
    )
