"""Shared DuckDB expressions for the reference queries. They are independent of the Spark code they validate."""

SITE_COLUMNS = ("country_code", "facility_id", "rack_id", "server_id")
POWER_MEASUREMENT = "'ipmi_dcmi_power_consumption_watts'"
DEVICE_FIELD = """CASE measurement
    WHEN 'node_network_transmit_bytes_total' THEN 'network_transmit_bytes'
    WHEN 'node_network_receive_bytes_total' THEN 'network_receive_bytes'
    WHEN 'node_network_transmit_packets_total' THEN 'network_transmit_packets'
    WHEN 'node_network_receive_packets_total' THEN 'network_receive_packets'
    WHEN 'node_disk_read_bytes_total' THEN 'io_bytes_read'
    WHEN 'node_disk_written_bytes_total' THEN 'io_bytes_written'
    WHEN 'node_disk_reads_completed_total' THEN 'io_reads'
    WHEN 'node_disk_writes_completed_total' THEN 'io_writes' END"""


def number(text: str) -> str:
    """Parse ``text`` as a double, returning null if it is invalid or not finite."""
    decimal_pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {decimal_pattern}) AND isfinite({value}) THEN {value} END"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity."""
    return (
        f"((({value}) - (({value}) % {divisor} + {divisor}) % {divisor}) // {divisor})"
    )


def floor_to_second(ts_ns: str = "ts_ns") -> str:
    """Convert nanoseconds to whole seconds, rounding down."""
    return floor_div(ts_ns, 10**9)


def round_to_second(ts_ns: str = "ts_ns") -> str:
    """Round a timestamp half up to the nearest second, keeping it in nanoseconds."""
    return f"({floor_to_second(f'{ts_ns} + 500000000')} * 1000000000)"


def window_start(width_s: int, ts_ns: str = "ts_ns") -> str:
    """Return the start timestamp of the tumbling window containing ``ts_ns``."""
    return f"make_timestamp({floor_div(ts_ns, width_s * 10**9)} * {width_s * 10**6})"


def utc_date(ts_ns: str = "ts_ns") -> str:
    """Return the UTC date of a nanosecond timestamp."""
    return f"CAST({window_start(86400, ts_ns)} AS DATE)"


def tag(name: str, tags: str = "tags") -> str:
    """Return a tag's value, or null if it is missing or empty."""
    return f"nullif({tags}['{name}'], '')"


def escape(text: str) -> str:
    """Escape ``text`` for line protocol."""
    return rf"regexp_replace({text}, '([\\, =])', '\\\1', 'g')"


def tag_text(tags: str = "tags") -> str:
    """Serialize non-empty tags as sorted, escaped, comma-separated ``key=value`` pairs."""
    entries = f"list_sort(list_filter(map_entries({tags}), lambda e: e.value <> ''))"
    pairs = f"list_transform({entries}, lambda e: {escape('e.key')} || '=' || {escape('e.value')})"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def set_tags(values: dict[str, str], tags: str = "tags") -> str:
    """Set tags in a map to the given SQL expressions; a null value removes the tag."""
    entries = ", ".join(
        f"'{name}': CAST({value} AS VARCHAR)" for name, value in values.items()
    )
    return f"map_concat({tags}, MAP {{{entries}}})"


def rename_tag(source: str, target: str, tags: str = "tags") -> str:
    """Rename the ``source`` tag to ``target`` in a tag map."""
    return set_tags(
        {source: "NULL", target: f"coalesce({tag(source, tags)}, {tag(target, tags)})"},
        tags,
    )


def with_site_tags(tags: str = "tags") -> str:
    """Fill missing site tags from the site columns."""
    return set_tags(
        {name: f"coalesce({tag(name, tags)}, {name})" for name in SITE_COLUMNS}, tags
    )


def first(keys: str, order_by: str = "seq") -> str:
    """Build a QUALIFY clause that keeps the first row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def first_per_time(rows: str, keys: str, arrival: str = "seq") -> str:
    """Deduplicate by series and timestamp, keeping the first row to arrive."""
    return f"SELECT * FROM ({rows}) {first(f'{keys}, ts_ns', arrival)}"


def newer_arrivals(rows: str, keys: str, arrival: str = "seq") -> str:
    """Drop duplicate and out-of-order rows so each series has strictly increasing timestamps in arrival order."""
    window_spec = f"PARTITION BY {keys} ORDER BY {arrival} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"SELECT * FROM ({rows}) QUALIFY coalesce(ts_ns > max(ts_ns) OVER ({window_spec}), true)"


def with_previous_sample(rows: str, keys: str, value_col: str = "value") -> str:
    """Add the previous timestamp and value per series, and the interval as ``seconds`` (whole) and ``elapsed`` (fractional)."""
    return f"""
    SELECT *, {floor_to_second()} - {floor_to_second("prev_ts_ns")} AS seconds, (ts_ns - prev_ts_ns) / 1e9 AS elapsed
    FROM (SELECT *, lag(ts_ns) OVER series AS prev_ts_ns, lag({value_col}) OVER series AS prev_{value_col}
          FROM ({rows}) WINDOW series AS (PARTITION BY {keys} ORDER BY ts_ns))"""


def pod_id(cgroup: str) -> str:
    """Extract the first pod id from a cgroup path."""
    return f"regexp_extract_all({cgroup}, 'cri-containerd-([^.]*).scope', 1)[1]"
