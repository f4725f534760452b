"""CPU time and energy per tenant namespace. Unattributed usage is grouped under a null namespace."""

from pyspark.sql import DataFrame

from rackwatt.analytics.servers import MINUTE_KEYS, SERVER_KEYS, WATT_MINUTES_PER_KWH
from rackwatt.catalogue import GRID_GRAMS, GRID_RENEWABLE
from rackwatt.frames import evaluate_once, summarize, with_columns
from rackwatt.functions.times import (
    HOUR,
    MINUTE,
    event_time,
    timestamp_to_ns,
    utc_day,
    window_start,
)
from rackwatt.operators.enrich import pod_id
from rackwatt.operators.joins import asof_join, null_safe_join


def _filter_pod_rows(cpu_fractions: DataFrame) -> DataFrame:
    return evaluate_once(cpu_fractions, pod_id=pod_id("cgroup")).where(
        "pod_id IS NOT NULL"
    )


def _with_namespace(usage: DataFrame, pods: DataFrame) -> DataFrame:
    return null_safe_join(usage, pods.select("pod_id", "namespace"), ["pod_id"])


def namespace_cpu_daily(cpu_fractions: DataFrame, pods: DataFrame) -> DataFrame:
    """Aggregate container busy fractions into CPU seconds and pod counts per facility, namespace and day."""
    per_pod = summarize(
        _filter_pod_rows(cpu_fractions.where("value >= 0")),
        ["facility_id", "pod_id", f"{utc_day(event_time())} AS utc_day"],
        cpu_seconds="sum(value * seconds)",
    )
    keys = ["facility_id", "namespace", "utc_day"]
    return summarize(
        _with_namespace(per_pod, pods),
        keys,
        cpu_seconds="sum(cpu_seconds)",
        pods="count(*)",
    )


def _allocate_pod_energy(
    server_minutes: DataFrame, cpu_fractions: DataFrame
) -> DataFrame:
    """Allocate each metered minute's ``kwh`` to the server's pods by CPU usage, or to a null pod if none was busy."""
    usage = summarize(
        _filter_pod_rows(cpu_fractions.where("value > 0")),
        [*SERVER_KEYS, f"{window_start(MINUTE)} AS minute_start", "pod_id"],
        busy="sum(value)",
    )
    shares = with_columns(
        null_safe_join(
            usage, summarize(usage, MINUTE_KEYS, total="sum(busy)"), MINUTE_KEYS
        ),
        share="busy / total",
    )
    joined = null_safe_join(
        server_minutes.where("server_watts IS NOT NULL"), shares, MINUTE_KEYS
    )
    return with_columns(
        joined, kwh=f"server_watts / {WATT_MINUTES_PER_KWH} * coalesce(share, 1)"
    )


def pod_energy_hourly(
    server_minutes: DataFrame, cpu_fractions: DataFrame, pods: DataFrame
) -> DataFrame:
    """Return each pod's allocated energy per hour, with its namespace. Allocations sum to the server's metered total."""
    hour_expr = f"{window_start(HOUR, timestamp_to_ns('minute_start'))} AS hour_start"
    hourly = summarize(
        _allocate_pod_energy(server_minutes, cpu_fractions),
        [*SERVER_KEYS, "pod_id", hour_expr],
        kwh="sum(kwh)",
    )
    return _with_namespace(hourly, pods).select(
        *SERVER_KEYS, "pod_id", "hour_start", "namespace", "kwh"
    )


def namespace_energy_daily(
    server_minutes: DataFrame, cpu_fractions: DataFrame, pods: DataFrame
) -> DataFrame:
    """Return daily energy per facility and namespace, allocating each metered minute in proportion to CPU usage."""
    keys = ["facility_id", "namespace", f"{utc_day('hour_start')} AS utc_day"]
    return summarize(
        pod_energy_hourly(server_minutes, cpu_fractions, pods), keys, kwh="sum(kwh)"
    )


def with_carbon_footprint(energy: DataFrame, facility_hours: DataFrame) -> DataFrame:
    """Add ``gross_kwh``, ``grams`` and ``renewable_kwh`` to hourly ``kwh``. Missing factors propagate as nulls.

    Overhead uses the facility's latest non-null PUE as of each hour. The grid mix is joined on the exact hour.
    """
    join_keys = ["facility_id", "hour_start"]
    start_ns = timestamp_to_ns("hour_start")
    pue_ratios = with_columns(
        facility_hours.where("pue_1_ratio IS NOT NULL"), ts_ns=start_ns
    )
    hours = with_columns(energy.select(*join_keys).distinct(), ts_ns=start_ns)
    grid_mix = facility_hours.select(*join_keys, GRID_GRAMS, GRID_RENEWABLE)
    factors = null_safe_join(
        asof_join(hours, pue_ratios, ["facility_id"], ["pue_1_ratio"]),
        grid_mix,
        join_keys,
    )
    return with_columns(
        null_safe_join(energy, factors, join_keys), gross_kwh="kwh * pue_1_ratio"
    ).selectExpr(
        *energy.columns,
        "gross_kwh",
        f"gross_kwh * {GRID_GRAMS} AS grams",
        f"gross_kwh * {GRID_RENEWABLE} / 100 AS renewable_kwh",
    )
