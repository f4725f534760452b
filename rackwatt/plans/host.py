"""The host job: convert the metrics collected by each server's agent to standard ``server`` points."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rackwatt import catalogue
from rackwatt.catalogue import CPU_BUSY, SITE_TAGS
from rackwatt.concurrency import side_by_side
from rackwatt.frames import with_columns
from rackwatt.functions.tags import filling, tag, serialize_tags
from rackwatt.functions.text import quote
from rackwatt.functions.times import timestamp_to_ns, whole_seconds
from rackwatt.operators.counters import rate_per_second_expr, compute_point_deltas
from rackwatt.operators.dedup import dedup_values
from rackwatt.operators.ordered import (
    Cuts,
    PairingFunction,
    dedup_stored_arrivals,
    compute_skew_boundaries,
    with_previous,
)
from rackwatt.operators.selectors import Scope, filter_measurement, filter_present
from rackwatt.operators.transforms import (
    Probe,
    explode_fields,
    filter_probes,
    round_time,
    standardize,
    union_points,
    with_tag_text,
)
from rackwatt.sinks.buckets import Delivery, bucket_table, store_points
from rackwatt.sinks.quarantine import quarantine, to_quarantine_records
from rackwatt.sources.scrape_pages import malformed_lines, read_scrape_pages
from rackwatt.sources.tables import read_table, repartition_if_small

# Mappings from each probe's field and tag names to the standard schema.
GAUGE_PROBES = (
    Probe(
        Scope("ipmi_sensor", {"name": catalogue.POWER_SENSOR}),
        {"value": catalogue.SERVER_WATTS},
    ),
    Probe(
        Scope("ipmi_sensor", {"name": "fan*"}),
        {"value": catalogue.SERVER_FAN_RPM},
        rename_tags={"name": "fan"},
    ),
    Probe(
        Scope("powerstat_package"),
        {
            catalogue.PACKAGE_POWER: catalogue.CPU_WATTS,
            catalogue.DRAM_POWER: catalogue.DRAM_WATTS,
        },
        rename_tags={"package": "cpu"},
    ),
    Probe(
        Scope("nvidia_smi"),
        {
            "power_draw": catalogue.GPU_WATTS,
            "fan_speed": "gpu_fan_speed_rpm",
            "utilization_gpu": "gpu_busy_fraction",
        },
        percent=["utilization_gpu"],
        drop_tags=["pstate"],
    ),
    Probe(Scope("cpu"), {"usage_active": CPU_BUSY}, percent=["usage_active"]),
)
COUNTER_PROBES = (
    Probe(
        Scope("net"),
        {
            "bytes_sent": "network_transmit_bytes",
            "bytes_recv": "network_received_bytes",
            "packets_sent": "network_transmit_packets",
            "packets_recv": "network_received_packets",
        },
        rename_tags={"interface": "device"},
    ),
    Probe(
        Scope("diskio"),
        {
            "reads": "io_reads",
            "writes": "io_writes",
            "read_bytes": "io_bytes_read",
            "write_bytes": "io_bytes_written",
        },
        rename_tags={"name": "device"},
    ),
)

CONTAINER_CPU = "container_cpu_usage_seconds_total"
CONTAINER_KEYS = ("server_id", "cgroup", "cpu")
LABEL_KEYS = (*CONTAINER_KEYS, "labels")
PAGE_ARRIVAL = ("scrape_id", "line_no")
# Approximate minimum size of a scraped line, used to estimate the line count of a page.
_LINE_BYTES = 100


@dataclass(frozen=True)
class DeviceAllowlists:
    """Glob patterns for the network interfaces and disks whose counters a facility keeps."""

    interfaces: Sequence[str] = ("eno*",)
    disks: Sequence[str] = ("sda", "sdb")

    @property
    def condition(self) -> str:
        """SQL predicate for allowlisted devices. Always excludes the ``all`` interface, which sums the others."""
        interface_scope = Scope("net", {"interface": self.interfaces})
        disk_scope = Scope("diskio", {"name": self.disks})
        return f"({interface_scope.condition} AND tags['interface'] != 'all' OR {disk_scope.condition})"


def _to_metric_rows(points: DataFrame) -> DataFrame:
    return explode_fields(points).select(
        "seq", "facility_id", "server_id", "tags", "field", "ts_ns", "value"
    )


def standardize_gauge_points(
    points: DataFrame, key_tags: Sequence[str] = ()
) -> DataFrame:
    """Standardize the tag and field names of power, fan, GPU and CPU points, and round timestamps to seconds."""
    return standardize(round_time(points), GAUGE_PROBES, SITE_TAGS, key_tags)


def build_gauge_metrics(points: DataFrame, has_copies: bool = True) -> DataFrame:
    """Return one row per gauge point and standard field. ``has_copies=False`` skips deduplication and its shuffle."""
    return _to_metric_rows(
        standardize_gauge_points(
            dedup_stored_arrivals(filter_probes(points, GAUGE_PROBES))
            if has_copies
            else points
        )
    )


def build_counter_metrics(
    points: DataFrame,
    pair_fn: PairingFunction | None = None,
    probe_lists: Mapping[str, DeviceAllowlists] | None = None,
) -> DataFrame:
    """Return one row per network or disk point and standard field, with the increase since the device's previous poll.

    ``probe_lists`` overrides the default device allowlists per facility.
    """
    counter_points = filter_measurement(
        points, [probe.scope.measurement for probe in COUNTER_PROBES]
    )
    if pair_fn is None:
        # A device can only be a hot key if its probe is, so skew can be detected without reading the map columns.
        pair_fn = partial(
            with_previous,
            cuts=compute_skew_boundaries(counter_points, ["server_id", "measurement"]),
        )
    facility_cases = "".join(
        f"WHEN {quote(facility_id)} THEN {allowlists.condition} "
        for facility_id, allowlists in (probe_lists or {}).items()
    )
    is_allowed = (
        f"CASE facility_id {facility_cases} ELSE {DeviceAllowlists().condition} END"
        if facility_cases
        else DeviceAllowlists().condition
    )
    counters = standardize(
        round_time(counter_points.where(is_allowed)),
        COUNTER_PROBES,
        SITE_TAGS,
        ["device"],
    )
    projected = counters.select(
        "seq",
        "facility_id",
        "server_id",
        "measurement",
        "device",
        "tags",
        "fields",
        "ts_ns",
    )
    return _to_metric_rows(
        compute_point_deltas(projected, ["server_id", "device"], pair_fn)
    )


def extract_container_samples(pages: DataFrame) -> DataFrame:
    """Extract CPU seconds per cgroup and ``cpu`` from scraped pages, rounding timestamps to seconds."""
    samples = read_scrape_pages(pages, CONTAINER_CPU).where("field = 'counter'")
    samples = round_time(filter_present(samples, tags=["id", "cpu"]))
    samples = with_columns(
        samples, cgroup=tag("id"), cpu=tag("cpu"), labels=serialize_tags()
    )
    samples = with_tag_text(samples, filling(SITE_TAGS))
    return samples.select(
        *PAGE_ARRIVAL, "facility_id", *LABEL_KEYS, "tags", "ts_ns", "value"
    )


def compute_container_utilization(
    samples: DataFrame, emit: str = "true", cuts: Cuts | None = None
) -> DataFrame:
    """Compute CPU utilization for the intervals ending at deduplicated samples that match the ``emit`` predicate.

    Utilization can exceed 1 when multiple cores are busy.
    """
    pairs = with_previous(
        samples.drop("labels"), CONTAINER_KEYS, ["value"], arrival=(), cuts=cuts
    )
    return pairs.where(f"prev_ts_ns IS NOT NULL AND {emit}").selectExpr(
        "scrape_id",
        "facility_id",
        *CONTAINER_KEYS,
        "tags",
        f"'{CPU_BUSY}' AS field",
        "ts_ns",
        f"{whole_seconds()} AS seconds",
        f"{rate_per_second_expr('value')} AS value",
    )


def container_cpu_metrics(pages: DataFrame) -> DataFrame:
    """Compute CPU utilization per container. Scrapes often repeat a counter value, so values are deduplicated first."""
    # A series can only be a hot key if its server is, so skew can be detected without decoding the pages.
    cuts = compute_skew_boundaries(
        pages,
        ["server_id"],
        timestamp_to_ns("scraped_at"),
        f"octet_length(body) DIV {_LINE_BYTES}",
    )
    samples = with_previous(
        extract_container_samples(pages), CONTAINER_KEYS, (), PAGE_ARRIVAL, cuts
    ).drop("prev_ts_ns")
    return compute_container_utilization(
        dedup_values(samples, LABEL_KEYS, ["value"], arrival=(), cuts=cuts), cuts=cuts
    )


def get_rejected_page_lines(pages: DataFrame) -> DataFrame:
    """Return quarantine records for malformed lines in the scraped pages."""
    lines = with_columns(malformed_lines(pages), error="'malformed'")
    return to_quarantine_records(lines, "scrape_pages", "scrape_id", "line", "line_no")


def server_points(
    points: DataFrame,
    pages: DataFrame,
    probe_lists: Mapping[str, DeviceAllowlists] | None = None,
) -> DataFrame:
    """Union gauge, counter and container metrics as standard points. Gauge deduplication is left to the sink."""
    with side_by_side(points.sparkSession) as submit:
        container_future = submit(container_cpu_metrics, pages)
        counters = build_counter_metrics(points, probe_lists=probe_lists)
        probe_metrics = union_points(
            build_gauge_metrics(repartition_if_small(points), has_copies=False),
            counters,
        )
    metrics = union_points(
        probe_metrics, container_future.result().withColumnRenamed("scrape_id", "seq")
    )
    return with_columns(metrics, measurement="'server'")


@contextmanager
def host_job(
    spark: SparkSession,
    host_points: str,
    scrape_pages: str,
    output: str,
    probe_lists: Mapping[str, DeviceAllowlists] | None = None,
) -> Iterator[DataFrame]:
    """Yield standard server points to store, concurrently quarantining malformed page lines."""
    pages = read_table(spark, "scrape_pages", scrape_pages)
    with side_by_side(spark) as submit:
        submit(quarantine, output, get_rejected_page_lines(pages))
        yield server_points(
            read_table(spark, "host_points", host_points), pages, probe_lists
        )


def run_host(
    spark: SparkSession,
    host_points: str,
    scrape_pages: str,
    output: str,
    probe_lists: Mapping[str, DeviceAllowlists] | None = None,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Store probe points and scraped container metrics as server points in one bucket per facility."""
    with host_job(spark, host_points, scrape_pages, output, probe_lists) as points:
        store_points(points, output, delivery)
    return bucket_table(spark, output).read().drop("seq")
