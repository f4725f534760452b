"""DuckDB reference SQL for the output of the streaming queries after all input has been processed."""

from rackwatt.queries import jobs_sql, points_sql, series_sql
from rackwatt.queries.common_sql import (
    first,
    first_per_time,
    floor_div,
    newer_arrivals,
    with_previous_sample,
    tag_text,
    window_start,
)
from rackwatt.queries.decoding_sql import POD_OBSERVATIONS
from rackwatt.queries.reports_sql import GRID_HOURS
from rackwatt.queries.series_sql import (
    DEVICE_SAMPLES,
    DEVICE_SERIES,
    NUMERIC_SAMPLES,
    POWER_SAMPLES,
)


def _stream_joules_sql(readings_sql: str, keys: str) -> str:
    on_time_sql = f"SELECT * FROM ({readings_sql}) QUALIFY ts_ns = max(ts_ns) OVER (PARTITION BY {keys} ORDER BY seq)"
    return series_sql.energy_joules_sql(on_time_sql, keys)


STREAM_INGEST = jobs_sql.INGEST_KEYED_TABLES
STREAM_LATEST_BY_KEY = series_sql.LATEST_BY_KEY
STREAM_FACILITY_ITEMS = jobs_sql.FACILITY_ITEM_METRICS
STREAM_GRID_METRICS = jobs_sql.GRID_METRICS
STREAM_NEW_SAMPLES = series_sql.DROP_REPEATED_CLOCK
STREAM_ENRICH = points_sql.ATTACH_SERVER_ID

STREAM_CONTAINER_CPU = jobs_sql.build_container_cpu_sql(newer_arrivals)
STREAM_FLEET_METRICS = jobs_sql.build_fleet_metrics_sql(newer_arrivals)
STREAM_INTERVAL_METRICS = jobs_sql.build_interval_metrics_sql(
    f"SELECT * REPLACE ({tag_text()} AS tags) FROM ({NUMERIC_SAMPLES})", newer_arrivals
)

STREAM_ENERGY_METRICS = _stream_joules_sql(jobs_sql.SENSOR_POWER, jobs_sql.SENSOR_KEYS)
STREAM_SERVER_ENERGY = _stream_joules_sql(series_sql.CHASSIS_POWER, "server_id")
STREAM_CPU_ENERGY = _stream_joules_sql(series_sql.PACKAGE_POWER, "server_id")
STREAM_GPU_ENERGY = _stream_joules_sql(series_sql.GPU_POWER, "server_id")

STREAM_HOST_METRICS = f"""
SELECT * FROM ({jobs_sql.HOST_GAUGE_METRICS}) UNION ALL SELECT * FROM ({jobs_sql.build_host_counters_sql(newer_arrivals)})"""

STREAM_POD_LABELS = f"""
SELECT seq, pod_id, measurement, {tag_text("map_concat(tags, labels)")} AS tags, field, raw_value, ts_ns, listing_id
FROM ({jobs_sql.CONTAINER_FIELDS}) JOIN ({POD_OBSERVATIONS}) USING (pod_id)
WHERE listed_at <= received_at {first("seq, field", "listing_id DESC")}"""

STREAM_DEVICE_TOTALS = f"""
SELECT instance, field, {window_start(300)} AS window_start, sum(value) AS total, count(*) AS intervals
FROM ({STREAM_INTERVAL_METRICS}) WHERE field <> 'server_energy_consumption_kwh' GROUP BY ALL"""

_STREAM_DEVICE_PAIRS = with_previous_sample(
    newer_arrivals(DEVICE_SAMPLES, DEVICE_SERIES), DEVICE_SERIES
)

STREAM_INTERVAL_DELTAS = f"""
SELECT {DEVICE_SERIES}, prev_ts_ns, ts_ns, seconds, value - prev_value AS total
FROM ({_STREAM_DEVICE_PAIRS}) WHERE seconds < 86400"""

STREAM_INTERVAL_TOTALS = f"""
SELECT instance, field, prev_ts_ns, ts_ns, sum(value - prev_value) AS total, count(*) AS devices
FROM ({_STREAM_DEVICE_PAIRS}) WHERE seconds < 86400 GROUP BY ALL"""

STREAM_COUNTER_DIFF = f"""
SELECT {DEVICE_SERIES}, ts_ns, seq, (value - prev_value) / elapsed AS value, prev_ts_ns
FROM ({_STREAM_DEVICE_PAIRS}) WHERE elapsed > 0"""

_STREAM_POWER = newer_arrivals(POWER_SAMPLES, "instance")

_STREAM_ENERGY = f"""
SELECT *, seconds / 3600 * watts / 1000 AS kwh FROM ({with_previous_sample(_STREAM_POWER, "instance", "watts")})
WHERE seconds < 86400"""

STREAM_ENERGY_KWH = f"SELECT instance, ts_ns, seq, watts, prev_ts_ns, seconds, kwh FROM ({_STREAM_ENERGY})"

STREAM_DEDUP_VALUES = f"""
SELECT instance, ts_ns, seq, watts FROM ({series_sql.dedup_values_sql(_STREAM_POWER, "instance", "watts")})"""

STREAM_CARBON_HOURLY = f"""
SELECT facility_id, hour_start, kwh, factor AS grams_per_kwh, kwh * factor AS grams
FROM (SELECT facility_id, {window_start(3600)} AS hour_start, sum(kwh) AS kwh FROM ({_STREAM_ENERGY})
      WHERE facility_id IS NOT NULL GROUP BY ALL)
LEFT JOIN ({GRID_HOURS}) USING (facility_id, hour_start)"""

_ON_TIME_POWER = f"SELECT * FROM ({POWER_SAMPLES}) WHERE epoch_us(received_at) * 1000 - ts_ns <= 600000000000"

STREAM_POWER_WINDOWS = f"""
SELECT facility_id, rack_id, make_timestamp(step * 300000000) AS window_start, count(*) AS readings,
    avg(watts) AS mean_watts, max(watts) AS max_watts
FROM (SELECT *, {floor_div("ts_ns", 300 * 10**9)} - unnest([0, 1, 2]) AS step
FROM ({first_per_time(_ON_TIME_POWER, "instance")}))
GROUP BY ALL"""

STREAM_POWER_ALERTS = f"""
WITH readings AS (
    SELECT *, count(*) FILTER (WHERE watts <= 300) OVER series AS run, lead(ts_ns) OVER series AS next_ts_ns
    FROM ({_STREAM_POWER}) WINDOW series AS (PARTITION BY instance ORDER BY ts_ns))
SELECT instance, min(ts_ns) AS start_ts_ns, last(next_ts_ns ORDER BY ts_ns) AS cleared_ts_ns, count(*) AS readings,
    max(watts) AS peak_watts
FROM readings WHERE watts > 300 GROUP BY instance, run HAVING count(*) >= 3"""

STREAM_REPORTING_SESSIONS = """
WITH points AS (
    SELECT *, ts_ns - lag(ts_ns) OVER (PARTITION BY server_id ORDER BY ts_ns, seq) > 300000000000 AS opens
    FROM (SELECT DISTINCT seq, server_id, ts_ns FROM host_points))
SELECT server_id, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, count(*) AS points
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY server_id ORDER BY ts_ns, seq) AS period FROM points)
GROUP BY server_id, period"""
