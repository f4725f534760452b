"""Queries that apply each filter, rename and lookup operator to the raw points in a typical use case."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import (
    CPU_SECONDS,
    DRAM_POWER,
    PACKAGE_POWER,
    POWER_GAUGE,
    POWER_SENSOR,
    SITE_TAGS,
)
from rackwatt.frames import with_columns
from rackwatt.functions.numbers import parse_number
from rackwatt.functions.tags import serialize_tags
from rackwatt.operators import enrich, joins, rules, selectors, transforms
from rackwatt.operators.ordered import dedup_stored_arrivals
from rackwatt.operators.selectors import Scope, Selector
from rackwatt.plans import facility, intervals
from rackwatt.queries.decoding import read_series_export
from rackwatt.queries.inputs import load
from rackwatt.sources import inventory, series_exports
from rackwatt.sources.item_polls import read_item_snapshots
from rackwatt.sources.line_protocol import read_line_protocol

SELECTORS = (
    Selector(POWER_GAUGE),
    Selector(CPU_SECONDS, not_equal={"mode": "idle"}, equal={"job": "node"}),
    Selector("node_network_receive_bytes_total", matching={"device": "xge[0-9]"}),
)
CLEAN_UP_RULES = (
    {"step": "filter_tag_drop", "tags": {"interface": ["all", "lo*"]}},
    {"step": "exclude_fields", "globs": ["status", "thermal_*"]},
    {"step": "exclude_tags", "globs": "pstate"},
    {
        "step": "scale_fields",
        "globs": "usage_*",
        "factor": 0.01,
        "where": {"measurement": "cpu"},
    },
    {
        "step": "rename_metric",
        "measurement": "server",
        "fields": {"value": "server_fan_speed_rpm"},
        "tags": {"name": "fan"},
        "where": {"measurement": "ipmi_sensor", "tags": {"name": "fan*"}},
    },
    {
        "step": "rename_tags",
        "mapping": {"name": "device"},
        "where": {"measurement": "diskio"},
    },
    {"step": "include_fields", "globs": "*_bytes", "where": {"measurement": "diskio"}},
)


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "host_points")


def _load_deduplicated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_stored_arrivals(_load_points(spark, data_dir))


def _select_point_metadata(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "seq", "measurement", f"{serialize_tags()} AS tags", "ts_ns"
    )


def _select_point_fields(points: DataFrame) -> DataFrame:
    return transforms.flatten_points(points).select(
        "seq", "measurement", "tags", "field", "value", "ts_ns"
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exporter samples that match any of ``SELECTORS``."""
    samples = dedup_stored_arrivals(
        selectors.select_series(load(spark, data_dir, "exporter_samples"), SELECTORS)
    )
    return samples.selectExpr(
        "seq",
        "measurement",
        f"{serialize_tags()} AS tags",
        "ts_ns",
        "fields['value'] AS raw_value",
    )


def apply_point_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``CLEAN_UP_RULES`` to the host points and return one row per field."""
    return _select_point_fields(
        rules.apply_point_rules(
            _load_deduplicated_points(spark, data_dir), CLEAN_UP_RULES
        )
    )


def filter_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep points from the probes that measure power."""
    filtered = selectors.filter_measurement(
        _load_points(spark, data_dir), ["powerstat_*", "nvidia_smi"]
    )
    return _select_point_metadata(dedup_stored_arrivals(filtered))


def filter_tag_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep points from the power and fan sensors."""
    filtered = selectors.filter_tag_pass(
        _load_points(spark, data_dir), {"name": [POWER_SENSOR, "fan*"]}
    )
    return _select_point_metadata(dedup_stored_arrivals(filtered))


def filter_tag_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the network probe's aggregate points, tagged ``interface=all``."""
    return _select_point_metadata(
        dedup_stored_arrivals(
            selectors.filter_tag_drop(
                _load_points(spark, data_dir), {"interface": "all"}
            )
        )
    )


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep points that have a ``package`` tag and a CPU or DRAM power field."""
    return _select_point_metadata(
        dedup_stored_arrivals(
            selectors.filter_present(
                _load_points(spark, data_dir), ["package"], [PACKAGE_POWER, DRAM_POWER]
            )
        )
    )


def include_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the byte and packet counter fields."""
    return _select_point_fields(
        dedup_stored_arrivals(
            transforms.include_fields(
                _load_points(spark, data_dir), ["bytes_*", "packets_*"]
            )
        )
    )


def exclude_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sensor status and thermal design power fields."""
    return _select_point_fields(
        transforms.exclude_fields(
            _load_deduplicated_points(spark, data_dir), ["status", "thermal_*"]
        )
    )


def include_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the site tags on the exporter samples."""
    return _select_point_metadata(
        transforms.include_tags(
            dedup_stored_arrivals(load(spark, data_dir, "exporter_samples")), SITE_TAGS
        )
    )


def exclude_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the GPU performance state tag, which would otherwise split one series into several."""
    return _select_point_metadata(
        transforms.exclude_tags(_load_deduplicated_points(spark, data_dir), "pstate")
    )


def add_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing site tags from the collecting agent's site columns."""
    return _select_point_metadata(
        transforms.add_tags(
            _load_deduplicated_points(spark, data_dir), columns=SITE_TAGS
        )
    )


def rename_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ``interface`` tag to ``device`` on network points."""
    return _select_point_metadata(
        transforms.rename_tags(
            _load_deduplicated_points(spark, data_dir),
            {"interface": "device"},
            Scope("net"),
        )
    )


def rename_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the power sensor's measurement and field names and return one row per field."""
    field_mapping = {"value": "server_energy_consumption_watts"}
    scope = Scope("ipmi_sensor", {"name": POWER_SENSOR})
    return _select_point_fields(
        transforms.rename_metric(
            _load_deduplicated_points(spark, data_dir),
            "server",
            field_mapping,
            where=scope,
        )
    )


def scale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CPU and GPU utilisation from percentages to fractions and return one row per field."""
    percent_fields = ["usage_active", "utilization_gpu"]
    scope = Scope(["cpu", "nvidia_smi"])
    return _select_point_fields(
        transforms.scale_fields(
            _load_deduplicated_points(spark, data_dir), percent_fields, 0.01, scope
        )
    )


def round_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round point timestamps to the nearest second."""
    return _select_point_metadata(
        transforms.round_time(_load_deduplicated_points(spark, data_dir))
    )


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each exporter sample's facility, rack and value into top-level columns."""
    series = transforms.to_series(
        load(spark, data_dir, "exporter_samples"), ["facility_id", "rack_id"], ["value"]
    )
    return series.select(
        "seq", "measurement", "facility_id", "rack_id", "ts_ns", "event_time", "value"
    ).distinct()


def to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert per-interval energy to ``server`` points and return one row per field."""
    energy = intervals.compute_server_energy(
        load(spark, data_dir, "exporter_samples")
    ).drop("seconds")
    points = transforms.to_points(
        energy,
        "server",
        ["instance", "facility_id", "rack_id", "server_id"],
        ["watts", "kwh"],
    )
    return transforms.flatten_points(points).select(
        "measurement", "tags", "field", "value", "ts_ns"
    )


def union_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union exporter samples with line protocol points and return one row per field, including duplicates."""
    samples = load(spark, data_dir, "exporter_samples")
    samples = with_columns(
        samples,
        fields=f"transform_values(fields, (_key, _text) -> {parse_number('_text')})",
    )
    return _select_point_fields(
        transforms.union_points(
            samples, read_line_protocol(load(spark, data_dir, "metric_lines"))
        )
    )


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's distinct exported timestamps with their UTC equivalents."""
    timestamps = (
        read_series_export(spark, data_dir).select("facility_id", "raw_ms").distinct()
    )
    with_timezone = timestamps.join(
        load(spark, data_dir, "facilities").select("facility_id", "export_zone"),
        "facility_id",
        "left",
    )
    return transforms.local_to_utc(with_timezone, "raw_ms", "export_zone")


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep exported samples within a one-hour lookback window of their poll time."""
    samples = series_exports.read_series_export(
        load(spark, data_dir, "series_exports"), load(spark, data_dir, "facilities")
    )
    return selectors.filter_lookback(samples, "polled_at").select(
        "export_id", "pos", "measurement", "ts_ns", "value"
    )


def first_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid sample of each export."""
    return selectors.first_sample(read_series_export(spark, data_dir))


def attach_server_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the server ID for each valid export."""
    blocks = series_exports.valid_blocks(
        series_exports.decode_exports(load(spark, data_dir, "series_exports"))
    )
    enriched = enrich.attach_server_id(
        blocks, inventory.read_server_map(load(spark, data_dir, "server_maps"))
    )
    return enriched.select(
        "export_id", "facility_id", "measurement", "instance", "server_id"
    )


def filter_host_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep items from each facility's meter hosts."""
    polls = enrich.filter_host_items(
        *(
            load(spark, data_dir, name)
            for name in ("item_polls", "facilities", "monitor_hosts")
        )
    )
    items = read_item_snapshots(polls)
    return items.select(
        "poll_id", "facility_id", "hostid", "item_key", "value", "clock"
    )


def map_facility_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid meter item to its standard field name, without deduplicating."""
    polls = facility.decode_meter_polls(
        *(
            load(spark, data_dir, name)
            for name in ("item_polls", "facilities", "monitor_hosts")
        )
    )
    return facility.filter_valid_meter_readings(facility.extract_meter_items(polls))


def find_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each requested pod ID that has no match in the container listings."""
    requests = inventory.decode_label_requests(load(spark, data_dir, "label_requests"))
    requested_pods = requests.selectExpr("explode(pod_ids) AS pod_id")
    return joins.find_unmatched(
        requested_pods,
        inventory.read_pod_labels(load(spark, data_dir, "container_listings")),
        ["pod_id"],
    )
