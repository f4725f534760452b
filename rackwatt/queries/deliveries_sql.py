"""DuckDB reference SQL for the points sent to each bucket by a completed delivery."""

from rackwatt.queries import jobs_sql
from rackwatt.queries.common_sql import (
    SITE_COLUMNS,
    first_per_time,
    newer_arrivals,
    tag_text,
)
from rackwatt.queries.decoding_sql import CURRENT_PODS
from rackwatt.queries.streams_sql import STREAM_ENERGY_METRICS


def _tag_text_from_columns(*columns: str) -> str:
    return tag_text("MAP {" + ", ".join(f"'{name}': {name}" for name in columns) + "}")


def _select_delivered_points(points: str) -> str:
    return rf"""
    SELECT bucket, measurement, tags, field, ts_ns, max(value) AS value FROM ({points})
    WHERE bucket IS NOT NULL AND isfinite(coalesce(value, 0)) AND NOT starts_with(tags, '=')
        AND NOT regexp_matches(measurement || tags || field, '^#|\p{{Cc}}')
    GROUP BY ALL"""


_SITE_INTERFACES = """CASE facility_id WHEN 'fac-alder' THEN tags['interface'] IN ('eno1', 'lo')
    WHEN 'fac-birch' THEN tags['interface'] NOT IN ('', 'all') ELSE starts_with(tags['interface'], 'eno') END"""
_SITE_DISKS = """CASE facility_id WHEN 'fac-alder' THEN regexp_matches(tags['name'], '^(sd|nvme)')
    WHEN 'fac-birch' THEN tags['name'] = 'sdb' ELSE tags['name'] IN ('sda', 'sdb') END"""

DELIVER_SITE_METRICS = _select_delivered_points(f"""
SELECT facility_id AS bucket, measurement, tags, field, ts_ns, value
FROM ({jobs_sql.build_host_metrics_sql(jobs_sql.build_host_counters_sql(first_per_time, _SITE_INTERFACES, _SITE_DISKS))})
UNION ALL
SELECT facility_id, 'server', tags, field, ts_ns, value FROM ({jobs_sql.FLEET_METRICS})
UNION ALL
SELECT facility_id, measurement, {_tag_text_from_columns("country_code", "facility_id")}, field, ts_ns, value
FROM ({jobs_sql.FACILITY_METRICS})""")

STREAM_LINE_DELIVERY = _select_delivered_points(
    rf"""
SELECT *, regexp_replace(
    substr(list_filter(regexp_extract_all(tags, '(?s)(?:[^\\,]|\\.)+'), lambda t: starts_with(t, 'facility_id='))[1],
        13), '\\(.)', '\1', 'g') AS bucket
FROM (
    SELECT 'server' AS measurement, {_tag_text_from_columns(*SITE_COLUMNS)} AS tags, field, ts_ns, joules AS value
    FROM ({STREAM_ENERGY_METRICS})
    UNION ALL
    SELECT 'server', tags, field, ts_ns, value FROM ({jobs_sql.build_interval_metrics_sql(jobs_sql.INGEST_KEYED_TABLES, newer_arrivals)})
    UNION ALL
    SELECT measurement, {tag_text("map_concat(tags, labels)")}, field, ts_ns, value
    FROM ({jobs_sql.CONTAINER_FIELDS}) JOIN ({CURRENT_PODS}) USING (pod_id)
    QUALIFY NOT bool_or(regexp_matches(field || raw_value, '\p{{Cc}}')) OVER (PARTITION BY seq))"""
)
