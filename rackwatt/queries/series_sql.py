"""DuckDB reference SQL for the series queries."""

from rackwatt.queries.common_sql import (
    DEVICE_FIELD,
    POWER_MEASUREMENT,
    first,
    first_per_time,
    newer_arrivals,
    number,
    with_previous_sample,
    round_to_second,
    tag,
    tag_text,
)
from rackwatt.queries.decoding_sql import READ_ITEM_SNAPSHOTS, READ_SERIES_EXPORT

SERIES = "measurement, instance, device, cpu, mode"
DEVICE_SERIES = "measurement, instance, device"


def dedup_values_sql(
    source_sql: str, keys: str, value_expr: str, order_by: str = "ts_ns"
) -> str:
    """Build SQL that keeps a row if it differs from its series' last retained row or is at least 600 seconds later."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {keys}, {order_by}) AS place,
            lag({value_expr}) OVER (PARTITION BY {keys} ORDER BY {order_by}) IS DISTINCT FROM {value_expr} AS changed
        FROM ({source_sql})),
    runs AS MATERIALIZED (SELECT place, ts_ns, changed, count_if(changed) OVER (ORDER BY place) AS run FROM numbered),
    kept AS (
        SELECT run, place, ts_ns FROM runs WHERE changed
        UNION ALL
        SELECT run, min(later.place), min(later.ts_ns) FROM kept JOIN runs AS later USING (run)
        WHERE later.ts_ns - kept.ts_ns >= 600000000000 GROUP BY run)
    SELECT * EXCLUDE (place, changed) FROM numbered WHERE place IN (SELECT place FROM kept)"""


def energy_joules_sql(readings_sql: str, keys: str) -> str:
    """Build SQL that computes joules from ``watts`` per ``unit`` and ``part``, using only units with all ``parts``."""
    total_power_sql = f"""
    SELECT {keys}, ts_ns, sum(watts) AS watts
    FROM (SELECT {keys}, unit, ts_ns, sum(watts) AS watts FROM ({first_per_time(readings_sql, f"{keys}, unit, part")})
          GROUP BY ALL HAVING count(*) = max(parts))
    GROUP BY ALL"""
    return f"""
    SELECT {keys}, prev_ts_ns AS ts_ns, prev_watts * (elapsed / 3600) * 3600000 AS joules,
        prev_watts * elapsed AS si_joules
    FROM ({with_previous_sample(total_power_sql, keys, "watts")}) WHERE prev_ts_ns IS NOT NULL"""


def _sensor_power_sql(condition: str, unit_expr: str, *power_fields: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT server_id, {unit_expr} AS unit, '{field}' AS part, {len(power_fields)} AS parts, {round_to_second()} AS ts_ns, seq,
            fields['{field}'] AS watts FROM host_points WHERE {condition} AND isfinite(fields['{field}'])"""
        for field in power_fields
    )


NUMERIC_SAMPLES = f"""
SELECT * FROM (SELECT * EXCLUDE (fields), {number("fields['value']")} AS value FROM exporter_samples)
WHERE value IS NOT NULL"""

POWER_SAMPLES = f"""
SELECT instance, {tag("facility_id")} AS facility_id, {tag("rack_id")} AS rack_id, {tag("server_id")} AS server_id,
    ts_ns, seq, received_at, value AS watts
FROM ({NUMERIC_SAMPLES}) WHERE measurement = {POWER_MEASUREMENT}"""

POWER_READINGS = first_per_time(POWER_SAMPLES, "instance")
POWER_PAIRS = with_previous_sample(POWER_READINGS, "instance", "watts")

ENERGY_KWH = f"""
SELECT instance, facility_id, rack_id, server_id, ts_ns, seconds, watts, seconds / 3600 * watts / 1000 AS kwh
FROM ({POWER_PAIRS}) WHERE seconds < 86400"""

WITH_PREVIOUS = (
    f"SELECT instance, ts_ns, seq, watts, prev_ts_ns, prev_watts FROM ({POWER_PAIRS})"
)

FILTER_VALID_INTERVALS = f"""
SELECT instance, ts_ns, seq, watts, prev_ts_ns, prev_watts, seconds FROM ({POWER_PAIRS}) WHERE seconds < 86400"""

DEVICE_SAMPLES = f"SELECT *, {DEVICE_FIELD} AS field FROM ({NUMERIC_SAMPLES}) WHERE field IS NOT NULL"
DEVICE_PAIRS = with_previous_sample(
    first_per_time(DEVICE_SAMPLES, DEVICE_SERIES), DEVICE_SERIES
)

COUNTER_DELTA = f"""
SELECT {DEVICE_SERIES}, ts_ns, seq, value - prev_value AS value, prev_ts_ns FROM ({DEVICE_PAIRS}) WHERE elapsed > 0"""

SUM_INTERVAL_DELTAS = f"""
SELECT instance, field, prev_ts_ns, ts_ns, sum(value - prev_value) AS total, count(*) AS devices
FROM ({DEVICE_PAIRS}) WHERE seconds < 86400 GROUP BY ALL"""

_CPU_SAMPLES = (
    f"SELECT * FROM ({NUMERIC_SAMPLES}) WHERE measurement = 'node_cpu_seconds_total'"
)
_CPU_PAIRS = with_previous_sample(
    first_per_time(_CPU_SAMPLES, "instance, cpu, mode"), "instance, cpu, mode"
)

COUNTER_RATE = f"""
SELECT instance, cpu, mode, ts_ns, seq, (value - prev_value) / elapsed AS value, prev_ts_ns
FROM ({_CPU_PAIRS}) WHERE elapsed > 0"""

BUSY_FRACTION = f"""
SELECT instance, cpu, ts_ns, seq, 1 - value AS value, prev_ts_ns FROM ({COUNTER_RATE}) WHERE mode = 'idle'"""

NON_IDLE_FRACTION = f"""
SELECT instance, cpu, prev_ts_ns, ts_ns, seconds, count(*) AS modes,
    sum(value - prev_value) / nullif(seconds, 0) AS fraction
FROM ({_CPU_PAIRS}) WHERE mode <> 'idle' AND seconds < 86400 GROUP BY instance, cpu, prev_ts_ns, ts_ns, seconds"""

_COUNTER_SAMPLES = (
    f"SELECT * FROM ({NUMERIC_SAMPLES}) WHERE ends_with(measurement, '_total')"
)

COUNTER_RATES = f"""
SELECT {SERIES}, ts_ns, prev_ts_ns, value, value - prev_value AS delta, delta / elapsed AS rate
FROM ({with_previous_sample(first_per_time(_COUNTER_SAMPLES, SERIES), SERIES)}) WHERE elapsed > 0"""

_ITEM_READINGS = f"""
SELECT poll_id, facility_id, poller, hostid, item_key, clock * 1000000000 AS ts_ns, value
FROM ({READ_ITEM_SNAPSHOTS}) WHERE valid"""

_METER_KEYS = "facility_id, hostid, item_key"
_METER_READINGS = (
    f"SELECT * FROM ({_ITEM_READINGS}) WHERE ends_with(item_key, '_Energy_Meter_Wh')"
)

HOURLY_RATE = f"""
SELECT {_METER_KEYS}, ts_ns // 1000000000 AS clock, value - prev_value AS delta_wh, delta_wh / (seconds / 3600) AS avg_watts
FROM ({with_previous_sample(first_per_time(_METER_READINGS, _METER_KEYS, "poll_id"), _METER_KEYS)}) WHERE elapsed > 0"""

DROP_REPEATED_CLOCK = f"""
SELECT * FROM ({_ITEM_READINGS})
QUALIFY ts_ns IS DISTINCT FROM lag(ts_ns) OVER (PARTITION BY poller, {_METER_KEYS} ORDER BY poll_id)"""

CHASSIS_POWER = _sensor_power_sql(
    "measurement = 'ipmi_sensor' AND tags['name'] = 'instantaneous_power_reading'",
    "''",
    "value",
)
PACKAGE_POWER = _sensor_power_sql(
    "measurement = 'powerstat_package'",
    tag("package"),
    "current_power_consumption_watts",
    "current_dram_power_consumption_watts",
)
GPU_POWER = _sensor_power_sql("measurement = 'nvidia_smi'", tag("index"), "power_draw")

PAIR_FIELDS = f"""
WITH readings AS ({first_per_time(PACKAGE_POWER, "server_id, unit, part")})
SELECT server_id, cpu.unit AS package, ts_ns, cpu.watts AS cpu_watts, dram.watts AS dram_watts,
    cpu.watts + dram.watts AS watts
FROM readings AS cpu JOIN readings AS dram USING (server_id, ts_ns)
WHERE cpu.unit IS NOT DISTINCT FROM dram.unit AND cpu.part NOT LIKE '%dram%' AND dram.part LIKE '%dram%'"""

SUM_BY_TIME = f"""
SELECT server_id, ts_ns, sum(watts) AS watts FROM ({first_per_time(GPU_POWER, "server_id, unit")}) GROUP BY ALL"""

SERVER_ENERGY_JOULES = energy_joules_sql(CHASSIS_POWER, "server_id")
CPU_ENERGY_JOULES = energy_joules_sql(PACKAGE_POWER, "server_id")
GPU_ENERGY_JOULES = energy_joules_sql(GPU_POWER, "server_id")

LATEST_BY_KEY = f"""
SELECT {SERIES}, seq, ts_ns, {tag_text()} AS tags, fields['value'] AS raw_value
FROM exporter_samples {first(SERIES, "ts_ns DESC, seq DESC")}"""

_POINT_VALUES = f"""
SELECT DISTINCT seq, server_id, measurement, {tag_text()} AS tags, ts_ns,
    list_sort(list_filter(map_entries(fields), lambda e: isfinite(e.value))) AS numbers
FROM host_points WHERE len(numbers) > 0"""

DEDUP_VALUES = f"""
SELECT * EXCLUDE (numbers) FROM ({dedup_values_sql(_POINT_VALUES, "server_id, measurement, tags", "numbers", "ts_ns, seq")})"""

DROP_STALE = f"""
SELECT export_id, pos, facility_id, measurement, tags, ts_ns, value
FROM ({newer_arrivals(READ_SERIES_EXPORT, "facility_id, measurement, tags", "export_id, pos")})"""

APPLY_PER_SERIES = f"""
WITH RECURSIVE readings AS MATERIALIZED (
    SELECT instance, ts_ns, watts, row_number() OVER (PARTITION BY instance ORDER BY ts_ns) AS place
    FROM ({POWER_READINGS})),
emitted AS (
    SELECT *, CAST(0 AS BIGINT) AS skipped FROM readings WHERE place = 1
    UNION ALL
    SELECT instance, min(later.ts_ns), arg_min(later.watts, later.place), min(later.place),
        min(later.place - emitted.place - 1)
    FROM emitted JOIN readings AS later USING (instance)
    WHERE later.place > emitted.place AND abs(later.watts - emitted.watts) >= 25 GROUP BY instance)
SELECT instance, ts_ns, watts, skipped FROM emitted"""
