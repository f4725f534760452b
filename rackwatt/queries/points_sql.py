"""DuckDB reference SQL for the point queries."""

from rackwatt.queries.common_sql import (
    POWER_MEASUREMENT,
    SITE_COLUMNS,
    first,
    rename_tag,
    round_to_second,
    set_tags,
    tag,
    tag_text,
    with_site_tags,
)
from rackwatt.queries.decoding_sql import (
    EXPORTED_BLOCKS,
    EXPORTED_SAMPLES,
    LINE_FIELDS,
    READ_ITEM_SNAPSHOTS,
    READ_SERIES_EXPORT,
    READ_SERVER_MAP,
)
from rackwatt.queries.jobs_sql import LOOKUP_POD_LABELS, METER_HOSTS, METER_READINGS
from rackwatt.queries.series_sql import ENERGY_KWH, NUMERIC_SAMPLES

_NUMERIC_FIELDS = """
SELECT * FROM (SELECT *, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value FROM host_points)
WHERE isfinite(value)"""
_POWER_SENSOR = (
    "measurement = 'ipmi_sensor' AND tags['name'] = 'instantaneous_power_reading'"
)
_FAN_SENSOR = "measurement = 'ipmi_sensor' AND tags['name'] GLOB 'fan*'"


def _select_point_metadata(
    where: str = "true",
    tags: str = "tags",
    ts_ns: str = "ts_ns",
    table: str = "host_points",
) -> str:
    return f"SELECT DISTINCT seq, measurement, {tag_text(tags)} AS tags, {ts_ns} AS ts_ns FROM {table} WHERE {where}"


def _select_point_fields(
    where: str = "true",
    measurement: str = "measurement",
    tags: str = "tags",
    field: str = "field",
    value: str = "value",
) -> str:
    return f"""
    SELECT DISTINCT seq, {measurement} AS measurement, {tag_text(tags)} AS tags, {field} AS field, {value} AS value,
        ts_ns
    FROM ({_NUMERIC_FIELDS}) WHERE {where}"""


SELECT_SERIES = f"""
SELECT DISTINCT seq, measurement, {tag_text()} AS tags, ts_ns, fields['value'] AS raw_value FROM exporter_samples
WHERE measurement = {POWER_MEASUREMENT}
    OR measurement = 'node_cpu_seconds_total' AND tags['mode'] IS DISTINCT FROM 'idle' AND tags['job'] = 'node'
    OR measurement = 'node_network_receive_bytes_total' AND regexp_full_match(tags['device'], 'xge[0-9]')"""

APPLY_POINT_RULES = _select_point_fields(
    where="""NOT coalesce(tags['interface'] = 'all' OR tags['interface'] GLOB 'lo*', false)
        AND NOT (field = 'status' OR field GLOB 'thermal_*') AND (measurement <> 'diskio' OR field GLOB '*_bytes')""",
    measurement=f"CASE WHEN {_FAN_SENSOR} THEN 'server' ELSE measurement END",
    tags=set_tags(
        {"pstate": "NULL"},
        f"""CASE WHEN {_FAN_SENSOR} THEN {rename_tag("name", "fan")}
            WHEN measurement = 'diskio' THEN {rename_tag("name", "device")} ELSE tags END""",
    ),
    field=f"CASE WHEN {_FAN_SENSOR} AND field = 'value' THEN 'server_fan_speed_rpm' ELSE field END",
    value="CASE WHEN measurement = 'cpu' AND field GLOB 'usage_*' THEN value * 1e-2 ELSE value END",
)

FILTER_MEASUREMENT = _select_point_metadata(
    "measurement GLOB 'powerstat_*' OR measurement = 'nvidia_smi'"
)
FILTER_TAG_PASS = _select_point_metadata(
    "tags['name'] = 'instantaneous_power_reading' OR tags['name'] GLOB 'fan*'"
)
FILTER_TAG_DROP = _select_point_metadata("tags['interface'] IS DISTINCT FROM 'all'")
FILTER_PRESENT = _select_point_metadata("""tags['package'] <> ''
    AND coalesce(fields['current_power_consumption_watts'], fields['current_dram_power_consumption_watts'])
        IS NOT NULL""")
INCLUDE_FIELDS = _select_point_fields("field GLOB 'bytes_*' OR field GLOB 'packets_*'")
EXCLUDE_FIELDS = _select_point_fields(
    "NOT (field = 'status' OR field GLOB 'thermal_*')"
)
INCLUDE_TAGS = _select_point_metadata(
    tags=f"map_from_entries(list_filter(map_entries(tags), lambda t: t.key IN {SITE_COLUMNS}))",
    table="exporter_samples",
)
EXCLUDE_TAGS = _select_point_metadata(tags=set_tags({"pstate": "NULL"}))
ADD_TAGS = _select_point_metadata(tags=with_site_tags())
RENAME_TAGS = _select_point_metadata(
    tags=f"CASE WHEN measurement = 'net' THEN {rename_tag('interface', 'device')} ELSE tags END"
)
RENAME_METRIC = _select_point_fields(
    measurement=f"CASE WHEN {_POWER_SENSOR} THEN 'server' ELSE measurement END",
    field=f"CASE WHEN {_POWER_SENSOR} AND field = 'value' THEN 'server_energy_consumption_watts' ELSE field END",
)
SCALE_FIELDS = _select_point_fields(
    value="""CASE WHEN measurement IN ('cpu', 'nvidia_smi') AND field IN ('usage_active', 'utilization_gpu')
        THEN value * 1e-2 ELSE value END"""
)
ROUND_TIME = _select_point_metadata(ts_ns=round_to_second())

TO_SERIES = f"""
SELECT DISTINCT seq, measurement, {tag("facility_id")} AS facility_id, {tag("rack_id")} AS rack_id, ts_ns,
    make_timestamp(ts_ns // 1000) AS event_time, value
FROM exporter_samples LEFT JOIN (SELECT DISTINCT seq, value FROM ({NUMERIC_SAMPLES})) USING (seq)"""

_ENERGY_TAGS = "MAP {'instance': instance, 'facility_id': facility_id, 'rack_id': rack_id, 'server_id': server_id}"

TO_POINTS = f"""
SELECT 'server' AS measurement, {tag_text(_ENERGY_TAGS)} AS tags, unnest(['watts', 'kwh']) AS field,
    unnest([watts, kwh]) AS value, ts_ns
FROM ({ENERGY_KWH})"""

UNION_POINTS = f"""
SELECT seq, measurement, {tag_text()} AS tags, 'value' AS field, value, ts_ns FROM ({NUMERIC_SAMPLES})
UNION ALL
SELECT seq, measurement, {tag_text()}, field, value, ts_ns
FROM ({LINE_FIELDS}) JOIN (SELECT seq FROM metric_lines) USING (seq) WHERE value IS NOT NULL"""

LOCAL_TO_UTC = f"""
SELECT DISTINCT facility_id, raw_ms, export_zone, ts_ns
FROM ({EXPORTED_SAMPLES}) LEFT JOIN facilities USING (facility_id)"""

FILTER_LOOKBACK = f"""
SELECT export_id, pos, measurement, ts_ns, value FROM ({EXPORTED_SAMPLES})
WHERE epoch_us(polled_at) * 1000 - ts_ns BETWEEN 0 AND 3600000000000"""

FIRST_SAMPLE = f"SELECT * FROM ({READ_SERIES_EXPORT}) {first('export_id', 'pos')}"

ATTACH_SERVER_ID = f"""
SELECT export_id, facility_id, measurement, instance, coalesce(server_id, 'unknown_server') AS server_id
FROM ({EXPORTED_BLOCKS}) LEFT JOIN ({READ_SERVER_MAP}) USING (facility_id, instance)"""

FILTER_HOST_ITEMS = f"""
SELECT poll_id, facility_id, hostid, item_key, value, clock
FROM ({READ_ITEM_SNAPSHOTS}) SEMI JOIN ({METER_HOSTS}) USING (facility_id, hostid)"""

MAP_FACILITY_ITEMS = METER_READINGS

FIND_UNMATCHED = f"""
SELECT pod_id, count(*) AS row_count FROM ({LOOKUP_POD_LABELS}) WHERE pos IS NOT NULL AND labels IS NULL
GROUP BY pod_id"""
