"""DuckDB reference SQL for the reports with exact results."""

from rackwatt.queries.common_sql import (
    utc_date,
    first,
    first_per_time,
    floor_div,
    number,
    with_previous_sample,
    pod_id,
    round_to_second,
    floor_to_second,
    tag,
    tag_text,
    window_start,
    with_site_tags,
)
from rackwatt.queries.decoding_sql import READ_POD_LABELS
from rackwatt.queries.jobs_sql import (
    CONTAINER_CPU_METRICS,
    FACILITY_ITEM_METRICS,
    FACILITY_METRICS,
    GRID_METRICS,
    HOST_GAUGE_METRICS,
    HOST_METRICS,
)
from rackwatt.queries.series_sql import (
    COUNTER_RATES,
    DEVICE_PAIRS,
    ENERGY_KWH,
    POWER_READINGS,
    SERIES,
)

SERVER_ENERGY_HOURLY = f"""
WITH spans AS (SELECT *, {floor_to_second()} AS stop, stop - seconds AS start FROM ({ENERGY_KWH})),
slices AS (
    SELECT *, least(stop, hour + 3600) - greatest(start, hour) AS covered
    FROM (SELECT *, unnest(range({floor_div("start", 3600)} * 3600, stop, 3600)) AS hour FROM spans))
SELECT facility_id, rack_id, instance, make_timestamp(hour * 1000000) AS hour_start,
    CAST(sum(covered) AS BIGINT) AS covered_seconds, sum(watts * covered) / 3600000 AS kwh
FROM slices WHERE covered > 0 GROUP BY ALL"""

_HOURLY_ENERGY = (
    f"SELECT *, CAST(hour_start AS DATE) AS utc_day FROM ({SERVER_ENERGY_HOURLY})"
)

ENERGY_ROLLUP = f"""
SELECT utc_day, CASE grouping(facility_id, rack_id, instance)
        WHEN 0 THEN 'instance' WHEN 1 THEN 'rack' WHEN 3 THEN 'facility' ELSE 'total' END AS rollup_level,
    facility_id, rack_id, instance, sum(kwh) AS kwh, count(DISTINCT instance) AS instances
FROM ({_HOURLY_ENERGY}) GROUP BY utc_day, ROLLUP (facility_id, rack_id, instance)"""

TOP_ENERGY_SERVERS = f"""
SELECT facility_id, utc_day,
    CAST(row_number() OVER (PARTITION BY facility_id, utc_day ORDER BY round(kwh, 10) DESC,
        instance) AS INTEGER) AS place,
    instance, kwh, kwh / nullif(sum(kwh) OVER (PARTITION BY facility_id, utc_day), 0) AS share
FROM (SELECT facility_id, utc_day, instance, sum(kwh) AS kwh FROM ({_HOURLY_ENERGY}) GROUP BY ALL) QUALIFY place <= 10"""

GRID_HOURS = f"""
SELECT facility_id, {window_start(3600)} AS hour_start,
    max(value) FILTER (WHERE field = 'grid_emission_factor_grams') AS factor,
    max(value) FILTER (WHERE field = 'grid_renewable_percentage') AS percentage
FROM ({GRID_METRICS}) WHERE ts_ns % 3600000000000 = 0 GROUP BY ALL"""

SERVER_CARBON_DAILY = f"""
SELECT facility_id, instance, utc_day, sum(kwh) AS kwh, sum(kwh * factor) AS grams,
    sum(kwh * percentage / 100) AS renewable_kwh, coalesce(sum(kwh) FILTER (WHERE factor IS NULL), 0) AS unrated_kwh
FROM ({_HOURLY_ENERGY}) LEFT JOIN ({GRID_HOURS}) USING (facility_id, hour_start) GROUP BY ALL"""

SERVER_ENERGY_WITH_PUE = f"""
WITH ratios AS (
    SELECT facility_id AS site, ts_ns AS since, value AS pue FROM ({FACILITY_ITEM_METRICS})
    WHERE field = 'pue_1_ratio' {first("facility_id, ts_ns", "poll_id DESC")})
SELECT facility_id, instance, {utc_date()} AS utc_day, sum(kwh) AS kwh, sum(kwh * pue) AS gross_kwh,
    coalesce(sum(kwh) FILTER (WHERE pue IS NULL), 0) AS unrated_kwh
FROM ({ENERGY_KWH}) ASOF LEFT JOIN ratios ON facility_id = site AND ts_ns >= since GROUP BY ALL"""

COUNTER_INCREASE_DAILY = f"""
SELECT {SERIES}, {utc_date()} AS utc_day, sum(CASE WHEN delta < 0 THEN value ELSE delta END) AS increase,
    count(*) AS intervals, count(*) FILTER (WHERE delta < 0) AS resets
FROM ({COUNTER_RATES}) GROUP BY ALL"""

RESAMPLE_POWER = f"""
SELECT instance, make_timestamp(step * 300000000) AS grid_time, facility_id, rack_id, watts, ts_ns AS reading_ts_ns
FROM (SELECT *, {floor_div("ts_ns", 300 * 10**9)} + unnest(range(7)) AS step FROM ({POWER_READINGS}))
WHERE step * 300000000000 - ts_ns BETWEEN 0 AND 1799999999999 {first("instance, step", "ts_ns DESC")}"""

RACK_PEAK_POWER = f"""
WITH moments AS (
    SELECT facility_id, rack_id, CAST(grid_time AS DATE) AS utc_day, grid_time, sum(watts ORDER BY watts) AS watts,
        count(*) AS instances
    FROM ({RESAMPLE_POWER}) WHERE facility_id IS NOT NULL AND rack_id IS NOT NULL GROUP BY ALL)
SELECT facility_id, rack_id, utc_day, watts AS peak_watts, grid_time AS peak_time, instances,
    avg(watts) OVER (PARTITION BY facility_id, rack_id, utc_day) AS mean_watts
FROM moments {first("facility_id, rack_id, utc_day", "watts DESC, grid_time")}"""

NETWORK_P95 = f"""
SELECT instance, device, direction, count(*) AS intervals, list_sort(list(bps))[(95 * count(*) + 99) // 100] AS p95_bps,
    max(bps) AS peak_bps
FROM (SELECT *, split_part(field, '_', 2) AS direction, 8 * (value - prev_value) / elapsed AS bps FROM ({DEVICE_PAIRS})
      WHERE field IN ('network_transmit_bytes', 'network_receive_bytes') AND value >= prev_value AND seconds < 86400)
GROUP BY instance, device, direction"""

DOWNSAMPLE_METRICS = f"WITH stored AS MATERIALIZED ({HOST_METRICS})" + " UNION ALL ".join(
    f"""
    SELECT {width} AS width_s, facility_id, server_id, tags, field, {window_start(width)} AS window_start, count(*) AS points,
        min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, avg(value) AS mean_value,
        arg_max(value, ts_ns) AS last_value
    FROM stored GROUP BY ALL""" for width in (300, 3600)
)

_FACILITY_FIELDS = (
    "heatpump_avg_watts",
    "office_avg_watts",
    "total_generator_avg_watts",
    "grid_transformers_avg_watts",
    "onsite_renewable_energy_avg_watts",
    "it_power_usage_level1_avg_watts",
    "it_power_usage_level2_avg_watts",
    "pue_1_ratio",
    "pue_2_ratio",
    "grid_emission_factor_grams",
    "grid_renewable_percentage",
)

FACILITY_POWER_HOURLY = f"""
SELECT *, grid_transformers_avg_watts + coalesce(total_generator_avg_watts, 0)
        + coalesce(onsite_renewable_energy_avg_watts, 0) AS supply_watts,
    supply_watts / nullif(it_power_usage_level1_avg_watts, 0) AS metered_pue
FROM (SELECT facility_id, {window_start(3600)} AS hour_start,
          {", ".join(f"avg(value) FILTER (WHERE field = '{name}') AS {name}" for name in _FACILITY_FIELDS)}
      FROM ({FACILITY_METRICS}) GROUP BY ALL)"""

FACILITY_CARBON_DAILY = f"""
SELECT facility_id, CAST(hour_start AS DATE) AS utc_day, count(*) AS hour_count, sum(supply_watts / 1000) AS supply_kwh,
    sum(kwh) AS grid_kwh, sum(kwh * grid_emission_factor_grams) AS grams,
    sum(kwh * grid_renewable_percentage / 100 + coalesce(onsite_renewable_energy_avg_watts, 0) / 1000)
        / nullif(sum(supply_watts / 1000), 0) AS renewable_share
FROM (SELECT *, grid_transformers_avg_watts / 1000 AS kwh FROM ({FACILITY_POWER_HOURLY}))
WHERE kwh + grid_emission_factor_grams + grid_renewable_percentage IS NOT NULL GROUP BY ALL"""

GREENEST_WINDOWS = f"""
WITH hours AS MATERIALIZED (SELECT * FROM ({GRID_HOURS}) WHERE factor IS NOT NULL),
windows AS (
    SELECT a.facility_id, CAST(a.hour_start AS DATE) AS utc_day, a.hour_start, a.factor + b.factor + c.factor AS total
    FROM hours AS a
    JOIN hours AS b ON b.facility_id = a.facility_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
    JOIN hours AS c ON c.facility_id = a.facility_id AND c.hour_start = a.hour_start + INTERVAL 2 HOUR)
SELECT facility_id, utc_day, first(hour_start ORDER BY total, hour_start) AS window_start,
    min(total) / 3 AS best_grams, max(total) / 3 AS worst_grams
FROM windows GROUP BY ALL"""

SERVER_POWER_MINUTES = rf"""
WITH readings AS (
    SELECT *, CASE WHEN field = 'server_energy_consumption_watts' THEN '' ELSE
        list_filter(regexp_extract_all(tags, '(?s)(?:[^\\,]|\\.)+'),
            lambda pair: starts_with(pair, CASE WHEN starts_with(field, 'gpu') THEN 'index='
                ELSE 'cpu=' END))[1] END AS unit
    FROM ({HOST_GAUGE_METRICS}) WHERE ends_with(field, '_watts') OR field = 'cpu_busy_fraction'),
units AS (
    SELECT facility_id, server_id, {window_start(60)} AS minute_start, field, unit, avg(value) AS mean
    FROM readings WHERE unit IS NOT NULL GROUP BY ALL)
SELECT facility_id, server_id, minute_start,
    sum(mean) FILTER (WHERE field = 'server_energy_consumption_watts') AS server_watts,
    sum(mean) FILTER (WHERE field = 'cpu_energy_consumption_watts') AS cpu_watts,
    sum(mean) FILTER (WHERE field = 'dram_energy_consumption_watts') AS dram_watts,
    sum(mean) FILTER (WHERE field = 'gpu_energy_consumption_watts') AS gpu_watts,
    sum(mean) FILTER (WHERE field = 'cpu_busy_fraction') AS busy_cores,
    nullif(count(*) FILTER (WHERE field = 'cpu_busy_fraction'), 0) AS cores
FROM units GROUP BY ALL"""

COMPONENT_ENERGY_DAILY = f"""
SELECT *, server_kwh - cpu_kwh - dram_kwh - gpu_kwh AS other_kwh
FROM (SELECT facility_id, server_id, CAST(minute_start AS DATE) AS utc_day, count(*) AS minute_count,
          sum(server_watts) / 60000 AS server_kwh, coalesce(sum(cpu_watts), 0) / 60000 AS cpu_kwh,
          coalesce(sum(dram_watts), 0) / 60000 AS dram_kwh, coalesce(sum(gpu_watts), 0) / 60000 AS gpu_kwh
      FROM ({SERVER_POWER_MINUTES}) WHERE server_watts IS NOT NULL GROUP BY ALL)"""

IDLE_SERVERS = f"""
SELECT facility_id, server_id, count(*) AS minute_count, count(*) FILTER (WHERE idle) AS idle_minutes,
    avg(server_watts) FILTER (WHERE idle) AS idle_watts
FROM (SELECT *, round(busy_cores / cores, 9) < 0.05 AS idle FROM ({SERVER_POWER_MINUTES}) WHERE busy_cores IS NOT NULL)
GROUP BY facility_id, server_id HAVING idle_minutes * 100 >= minute_count * 95"""

_GPU_SAMPLES = f"""
SELECT server_id, {tag("index")} AS gpu, {round_to_second()} AS ts_ns, seq, fields['power_draw'] AS watts,
    fields['utilization_gpu'] AS used
FROM host_points WHERE measurement = 'nvidia_smi' AND gpu IS NOT NULL AND isfinite(watts) AND isfinite(used)"""

GPU_USAGE_DAILY = f"""
SELECT server_id, gpu, {utc_date()} AS utc_day, count(*) AS samples, count(*) FILTER (WHERE used = 0) AS idle_samples,
    avg(used) * 1e-2 AS busy_fraction, avg(watts) AS mean_watts, avg(watts) FILTER (WHERE used = 0) AS idle_watts
FROM ({first_per_time(_GPU_SAMPLES, "server_id, gpu")}) GROUP BY ALL"""

_POD_USAGE = f"""
SELECT usage.*, namespace
FROM (SELECT *, {pod_id("cgroup")} AS pod_id FROM ({CONTAINER_CPU_METRICS})) AS usage
LEFT JOIN ({READ_POD_LABELS}) USING (pod_id) WHERE pod_id IS NOT NULL"""

NAMESPACE_CPU_DAILY = f"""
SELECT facility_id, namespace, {utc_date()} AS utc_day, sum(value * seconds) AS cpu_seconds, count(DISTINCT pod_id) AS pods
FROM ({_POD_USAGE}) WHERE value >= 0 GROUP BY ALL"""

NAMESPACE_ENERGY_DAILY = f"""
WITH shares AS (
    SELECT facility_id, server_id, {window_start(60)} AS minute_start, namespace,
        value / sum(value) OVER (PARTITION BY facility_id, server_id, minute_start) AS share
    FROM ({_POD_USAGE}) WHERE value > 0)
SELECT facility_id, namespace, CAST(minute_start AS DATE) AS utc_day,
    sum(server_watts / 60000 * coalesce(share, 1)) AS kwh
FROM ({SERVER_POWER_MINUTES}) LEFT JOIN shares USING (facility_id, server_id, minute_start)
WHERE server_watts IS NOT NULL GROUP BY ALL"""

WORKLOAD_FOOTPRINT = f"""
WITH shares AS (
    SELECT facility_id, server_id, {window_start(60)} AS minute_start, pod_id, namespace,
        value / sum(value) OVER (PARTITION BY facility_id, server_id, minute_start) AS share
    FROM ({_POD_USAGE}) WHERE value > 0),
energy AS (
    SELECT facility_id, server_id, pod_id, date_trunc('hour', minute_start) AS hour_start, namespace,
        sum(server_watts / 60000 * coalesce(share, 1)) AS kwh
    FROM ({SERVER_POWER_MINUTES}) LEFT JOIN shares USING (facility_id, server_id, minute_start)
    WHERE server_watts IS NOT NULL GROUP BY ALL),
hours AS MATERIALIZED ({FACILITY_POWER_HOURLY})
SELECT energy.*, kwh * ratios.pue_1_ratio AS gross_kwh, gross_kwh * hours.grid_emission_factor_grams AS grams,
    gross_kwh * hours.grid_renewable_percentage / 100 AS renewable_kwh
FROM energy
ASOF LEFT JOIN (SELECT * FROM hours WHERE pue_1_ratio IS NOT NULL) AS ratios USING (facility_id, hour_start)
LEFT JOIN hours ON hours.facility_id = energy.facility_id AND hours.hour_start = energy.hour_start"""

CONFLICTING_SAMPLES = f"""
SELECT {SERIES}, ts_ns, count(DISTINCT seq) AS arrivals, min(seq) AS first_seq,
    count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, {number("fields['value']")} AS value FROM exporter_samples)
GROUP BY {SERIES}, ts_ns HAVING arrivals > 1"""

_POLL_TIMES = f"SELECT DISTINCT server_id, measurement, {round_to_second()} AS ts_ns, NULL AS value FROM host_points"

REPORTING_GAPS = f"""
SELECT server_id, measurement, prev_ts_ns AS from_ts_ns, ts_ns AS to_ts_ns, (seconds + 15) // 30 - 1 AS missed_polls,
    seconds >= 86400 AS over_a_day
FROM ({with_previous_sample(_POLL_TIMES, "server_id, measurement")}) WHERE seconds >= 45"""

ARRIVAL_LAG = f"""
WITH points AS (
    SELECT DISTINCT seq, server_id, measurement, {tag_text()} AS tags, ts_ns, epoch_us(received_at) AS received_us
    FROM host_points),
judged AS (
    SELECT *, (received_us - {floor_div("ts_ns", 1000)}) / 1e6 AS lag_s,
        max(ts_ns) OVER (PARTITION BY server_id, measurement, tags ORDER BY seq) > ts_ns AS overtaken
    FROM points)
SELECT server_id, {utc_date("received_us * 1000")} AS utc_day, count(*) AS points,
    count(*) FILTER (WHERE overtaken) AS out_of_order, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM judged GROUP BY ALL"""

METRIC_CATALOGUE = f"""
WITH points AS (SELECT * FROM host_points {first("seq")})
SELECT measurement, 'tag' AS kind, entry.key AS name, count(*) AS points, count(nullif(entry.value, '')) AS usable,
    count(DISTINCT nullif(entry.value, '')) AS distinct_values, NULL AS min_value, NULL AS max_value
FROM (SELECT measurement, unnest(map_entries(tags)) AS entry FROM points) GROUP BY ALL
UNION ALL
SELECT measurement, 'field', entry.key, count(*), count(*) FILTER (WHERE isfinite(entry.value)), NULL,
    min(entry.value) FILTER (WHERE isfinite(entry.value)), max(entry.value) FILTER (WHERE isfinite(entry.value))
FROM (SELECT measurement, unnest(map_entries(fields)) AS entry FROM points) GROUP BY ALL"""

APPROX_HEAVY_TAGS = f"""
SELECT entry.key AS tag_key, entry.value AS tag_value, count(*) AS points
FROM (SELECT unnest(map_entries({with_site_tags()})) AS entry FROM host_points) WHERE entry.value <> ''
GROUP BY entry.key, entry.value HAVING count(*) * 100 >= (SELECT count(*) FROM host_points)"""
