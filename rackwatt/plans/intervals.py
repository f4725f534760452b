"""The interval job: compute kilowatt-hours and network and disk increases between consecutive exporter samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import CPU_SECONDS, DEVICE_COUNTERS, POWER_GAUGE, SERVER_KWH
from rackwatt.concurrency import side_by_side
from rackwatt.frames import with_columns
from rackwatt.functions.tags import serialize_tags
from rackwatt.functions.text import is_in, translate
from rackwatt.operators.counters import (
    filter_valid_intervals,
    increase_expr,
    sum_interval_deltas,
)
from rackwatt.operators.energy import energy_kwh, kwh_expr
from rackwatt.operators.ordered import PairingFunction, latest_by_key, with_previous
from rackwatt.plans.ingest import (
    filter_accepted_lines,
    read_feed,
    rejected_lines,
    route_lines,
)
from rackwatt.scratch import staged
from rackwatt.sinks.line_protocol import write_rendered_lines, render_metrics
from rackwatt.sinks.quarantine import quarantine
from rackwatt.sources.exporter_samples import (
    SERIES_KEYS,
    device_series,
    power_series,
    sample_pairing,
)

INTERVAL_FIELDS = {POWER_GAUGE: SERVER_KWH, **DEVICE_COUNTERS}
CPU_NOT_IDLE = "cpu_not_idle_fraction"


def compute_power_intervals(samples: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Apply ``energy_kwh`` to each instance's power samples, taking ``tags`` from the end of each interval."""
    return energy_kwh(
        power_series(samples, tags),
        ["instance"],
        pair=sample_pairing(samples, [POWER_GAUGE]),
    )


def compute_server_energy(samples: DataFrame) -> DataFrame:
    """Compute energy per instance and sampling interval, with the facility, rack and server IDs."""
    site_tags = ["facility_id", "rack_id", "server_id"]
    return compute_power_intervals(samples, site_tags).select(
        "instance", *site_tags, "ts_ns", "seconds", "watts", "kwh"
    )


def build_interval_metrics(
    samples: DataFrame,
    pair_fn: PairingFunction = with_previous,
    cpu_modes: bool = False,
) -> DataFrame:
    """Compute all nine interval metrics from keyed samples with a numeric ``value``.

    The field is part of the series key, so all metrics are computed in a single pass. Nothing is summed across devices.
    ``cpu_modes`` adds the fraction of each interval that each core spent in each non-idle mode.
    """
    field_mapping = INTERVAL_FIELDS | ({CPU_SECONDS: CPU_NOT_IDLE} if cpu_modes else {})
    keys = ["instance", "device", "field", *(["cpu", "mode"] if cpu_modes else [])]
    metric_filter = f"{is_in('measurement', field_mapping)} AND (measurement != '{CPU_SECONDS}' OR mode != 'idle')"
    series = with_columns(
        samples.where(f"value IS NOT NULL AND {metric_filter}"),
        device=f"IF({is_in('measurement', DEVICE_COUNTERS)}, device, NULL)",
        field=translate("measurement", field_mapping),
        tags=serialize_tags(),
    )
    pairs = filter_valid_intervals(
        pair_fn(series.select(*keys, "tags", "ts_ns", "seq", "value"), keys, ["value"])
    )
    value_expr = f"""CASE field WHEN '{SERVER_KWH}' THEN {kwh_expr("value")}
        WHEN '{CPU_NOT_IDLE}' THEN try_divide({increase_expr("value")}, seconds) ELSE {increase_expr("value")} END"""
    return pairs.selectExpr(
        "instance",
        "device",
        "tags",
        "field",
        "ts_ns",
        "seconds",
        f"{value_expr} AS value",
    )


def extract_device_counters(samples: DataFrame) -> DataFrame:
    """Extract network and disk counters as series keyed by ``instance``, standard ``field`` and ``device``."""
    return device_series(samples).selectExpr(
        "instance",
        f"{translate('measurement', DEVICE_COUNTERS)} AS field",
        "device",
        "ts_ns",
        "seq",
        "value",
    )


def compute_device_increases(
    samples: DataFrame, pair_fn: PairingFunction | None = None
) -> DataFrame:
    """Sum network and disk increases per instance and interval into ``total``, with the device count in ``devices``."""
    series = extract_device_counters(samples)
    pair_fn = pair_fn or sample_pairing(samples, list(DEVICE_COUNTERS))
    totals = sum_interval_deltas(
        series, ["instance", "field", "device"], "value", ["instance", "field"], pair_fn
    )
    return totals.drop("seconds").withColumnRenamed("parts", "devices")


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample per series key, regardless of value. A late arrival never replaces a newer sample."""
    projected = samples.selectExpr(
        *SERIES_KEYS, "seq", "ts_ns", "tags", "fields['value'] AS raw_value"
    )
    return with_columns(latest_by_key(projected, SERIES_KEYS), tags=serialize_tags())


def run_intervals(
    spark: SparkSession,
    metric_lines: str,
    output: str,
    cpu_modes: bool = False,
    text: bool = False,
) -> DataFrame:
    """Compute kilowatt-hours and network and disk increases from exporter lines and write them as ``server`` lines."""
    lines = read_feed(spark, metric_lines, "exporter", text)
    with staged(
        route_lines(lines).drop("raw_fields", "event_time")
    ) as routed, side_by_side(spark) as submit:
        submit(quarantine, output, rejected_lines(routed))
        metrics = build_interval_metrics(
            filter_accepted_lines(routed), cpu_modes=cpu_modes
        )
        return write_rendered_lines(render_metrics(metrics), output).drop("error")
