"""DuckDB reference SQL for the batch jobs. ``dedup_fn`` selects which samples of each series to keep."""

from collections.abc import Callable

from rackwatt.queries.common_sql import (
    DEVICE_FIELD,
    POWER_MEASUREMENT,
    SITE_COLUMNS,
    utc_date,
    first,
    first_per_time,
    with_previous_sample,
    pod_id,
    rename_tag,
    round_to_second,
    set_tags,
    tag,
    tag_text,
    with_site_tags,
)
from rackwatt.queries.decoding_sql import (
    CURRENT_PODS,
    EXPORTED_SAMPLES,
    GOOD_POLLS,
    LINE_FIELDS,
    PAGE_SAMPLES,
    PARSED_LINES,
    POD_OBSERVATIONS,
    READ_GRID_HISTORY,
    READ_ITEM_SNAPSHOTS,
    READ_POD_LABELS,
    READ_SERVER_MAP,
)
from rackwatt.queries.series_sql import (
    ENERGY_KWH,
    POWER_SAMPLES,
    energy_joules_sql,
    dedup_values_sql,
)

DedupFunction = Callable[..., str]

HOST_GAUGE_METRICS = f"""
WITH rules (measurement, sensor, source, field, factor) AS (VALUES
    ('ipmi_sensor', 'instantaneous_power_reading', 'value', 'server_energy_consumption_watts', 1e0),
    ('ipmi_sensor', 'fan*', 'value', 'server_fan_speed_rpm', 1e0),
    ('powerstat_package', '*', 'current_power_consumption_watts', 'cpu_energy_consumption_watts', 1e0),
    ('powerstat_package', '*', 'current_dram_power_consumption_watts', 'dram_energy_consumption_watts', 1e0),
    ('nvidia_smi', '*', 'power_draw', 'gpu_energy_consumption_watts', 1e0),
    ('nvidia_smi', '*', 'fan_speed', 'gpu_fan_speed_rpm', 1e0),
    ('nvidia_smi', '*', 'utilization_gpu', 'gpu_busy_fraction', 1e-2),
    ('cpu', '*', 'usage_active', 'cpu_busy_fraction', 1e-2)),
renamed AS (
    SELECT *, CASE WHEN sensor = 'fan*' THEN {rename_tag("name", "fan")}
        WHEN measurement = 'powerstat_package' THEN {rename_tag("package", "cpu")}
        WHEN measurement = 'nvidia_smi' THEN {set_tags({"pstate": "NULL"})} ELSE tags END AS own
    FROM host_points JOIN rules USING (measurement)
    WHERE coalesce(tags['name'], '') GLOB sensor AND isfinite(fields[source]))
SELECT DISTINCT seq, facility_id, server_id, {tag_text(with_site_tags("own"))} AS tags, field, {round_to_second()} AS ts_ns,
    fields[source] * factor AS value
FROM renamed"""


def build_host_counters_sql(
    dedup_fn: DedupFunction,
    interface_filter: str = "starts_with(tags['interface'], 'eno')",
    disk_filter: str = "tags['name'] IN ('sda', 'sdb')",
) -> str:
    """Build the SQL for the host job's network and disk counter deltas."""
    keys = "server_id, measurement, device, names"
    points = f"""
    WITH chosen AS (
        SELECT *, {rename_tag("interface", "device")} AS own,
            MAP {{'bytes_sent': 'network_transmit_bytes', 'bytes_recv': 'network_received_bytes',
                'packets_sent': 'network_transmit_packets', 'packets_recv': 'network_received_packets'}} AS standard
        FROM host_points WHERE measurement = 'net' AND {interface_filter}
        UNION ALL
        SELECT *, {rename_tag("name", "device")},
            MAP {{'reads': 'io_reads', 'writes': 'io_writes',
                'read_bytes': 'io_bytes_read', 'write_bytes': 'io_bytes_written'}}
        FROM host_points WHERE measurement = 'diskio' AND {disk_filter})
    SELECT seq, facility_id, server_id, measurement, own['device'] AS device, {tag_text(with_site_tags("own"))} AS tags,
        {round_to_second()} AS ts_ns, fields, standard,
            list_filter(map_keys(standard), lambda name: isfinite(fields[name])) AS names
    FROM chosen"""
    return f"""
    SELECT seq, facility_id, server_id, tags, standard[name] AS field, ts_ns, fields[name] - prev_fields[name] AS value
    FROM (SELECT *, unnest(names) AS name FROM ({with_previous_sample(dedup_fn(points, keys), keys, "fields")}) WHERE elapsed > 0)"""


def build_container_cpu_sql(dedup_fn: DedupFunction) -> str:
    """Build the SQL for CPU utilization per container, as a fraction."""
    keys = "server_id, cgroup, cpu"
    samples = f"""
    SELECT scrape_id, line_no, facility_id, server_id, {tag("id", "labels")} AS cgroup, {tag("cpu", "labels")} AS cpu,
        {tag_text("labels")} AS own, {tag_text(with_site_tags("labels"))} AS tags, {round_to_second()} AS ts_ns, value
    FROM ({PAGE_SAMPLES})
    WHERE measurement = 'container_cpu_usage_seconds_total' AND field = 'counter' AND cgroup IS NOT NULL AND cpu
        IS NOT NULL"""
    deduped_samples = dedup_values_sql(
        dedup_fn(samples, keys, "scrape_id, line_no"), "server_id, own", "value"
    )
    return f"""
    SELECT scrape_id, facility_id, {keys}, tags, 'cpu_busy_fraction' AS field, ts_ns, seconds,
        (value - prev_value) / seconds AS value
    FROM ({with_previous_sample(deduped_samples, keys)}) WHERE elapsed > 0"""


HOST_COUNTER_METRICS = build_host_counters_sql(first_per_time)
CONTAINER_CPU_METRICS = build_container_cpu_sql(first_per_time)


def build_host_metrics_sql(counters: str) -> str:
    """Build the SQL for the points stored by the host job, using the ``counters`` subquery."""
    return f"""
    SELECT 'server' AS measurement, facility_id, server_id, tags, field, ts_ns, value
    FROM (SELECT * FROM ({HOST_GAUGE_METRICS}) UNION ALL SELECT * FROM ({counters})
          UNION ALL SELECT scrape_id, facility_id, server_id, tags, field, ts_ns, value FROM ({CONTAINER_CPU_METRICS}))
    {first("facility_id, server_id, tags, field, ts_ns", "seq DESC, value DESC")}"""


HOST_METRICS = build_host_metrics_sql(HOST_COUNTER_METRICS)

_LABELS_WITH_SITE_OVERRIDES = set_tags(
    {name: f"coalesce({name}, labels['{name}'])" for name in SITE_COLUMNS}, "labels"
)

_FLEET_SAMPLES = f"""
WITH sited AS (
    SELECT samples.*, coalesce(server_id, 'unknown_server') AS server_id
    FROM ({EXPORTED_SAMPLES}) AS samples LEFT JOIN ({READ_SERVER_MAP}) USING (facility_id, instance))
SELECT *, {tag_text(_LABELS_WITH_SITE_OVERRIDES)} AS tags,
    CASE WHEN measurement = {POWER_MEASUREMENT} THEN 'server_energy_consumption_watts'
        WHEN measurement = 'ipmi_fan_speed_rpm' THEN 'server_fan_speed_rpm'
        WHEN measurement = 'node_cpu_seconds_total' AND labels['mode'] = 'idle' THEN 'cpu_busy_fraction'
        WHEN starts_with(measurement, 'node_disk') OR regexp_full_match(labels['device'], 'xge[0-9]')
            THEN {DEVICE_FIELD}
    END AS field
FROM sited WHERE field IS NOT NULL"""


def build_fleet_metrics_sql(dedup_fn: DedupFunction) -> str:
    """Build the SQL for the fleet job's gauges, counter deltas and CPU utilization."""
    keys = "facility_id, measurement, instance, unit"
    series = f"""
    SELECT *, starts_with(measurement, 'ipmi') AS gauge,
        CASE WHEN gauge THEN tags WHEN field = 'cpu_busy_fraction' THEN labels['cpu'] ELSE labels['device'] END AS unit
    FROM ({_FLEET_SAMPLES}) WHERE unit <> ''"""
    return f"""
    SELECT facility_id, server_id, tags, field, ts_ns,
        CASE WHEN gauge THEN value WHEN field = 'cpu_busy_fraction' THEN 1 - (value - prev_value) / elapsed
            ELSE value - prev_value END AS value
    FROM ({with_previous_sample(dedup_fn(series, keys, "export_id, pos"), keys)}) WHERE gauge OR elapsed > 0"""


FLEET_METRICS = build_fleet_metrics_sql(first_per_time)

FLEET_FIRST_SAMPLES = f"""
SELECT export_id, measurement, server_id, tags, ts_ns, value FROM ({_FLEET_SAMPLES})
WHERE epoch_us(polled_at) * 1000 - ts_ns BETWEEN 0 AND 3600000000000 {first("export_id", "pos")}"""

UNKNOWN_INSTANCES = f"""
SELECT facility_id, instance, count(DISTINCT export_id) AS blocks, count(*) AS samples,
    min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM ({EXPORTED_SAMPLES}) ANTI JOIN ({READ_SERVER_MAP}) USING (facility_id, instance) GROUP BY ALL"""

METER_HOSTS = """
SELECT facility_id, country_code, item_prefix, min(hostid) AS hostid
FROM facilities JOIN monitor_hosts USING (facility_id) WHERE host = monitor_host GROUP BY ALL HAVING count(*) = 1"""

_METERS = f"""
SELECT facility_id, country_code, hostid, item_prefix || '_' || meter[1] AS item_key, meter[2] AS field
FROM (SELECT *, unnest([
    ['Heat_Pump_Power', 'heatpump_avg_watts'],
    ['Office_Power', 'office_avg_watts'],
    ['Generators_Power', 'total_generator_avg_watts'],
    ['Total_Grid_Power', 'grid_transformers_avg_watts'],
    ['Power_PV', 'onsite_renewable_energy_avg_watts'],
    ['Total_IT_Power_Basic_Res', 'it_power_usage_level1_avg_watts'],
    ['Total_IT_Power_Intermediate_Res', 'it_power_usage_level2_avg_watts'],
    ['PUE_Basic_Res', 'pue_1_ratio'],
    ['PUE_Intermediate_Res', 'pue_2_ratio']]) AS meter FROM ({METER_HOSTS}))"""

METER_READINGS = f"""
SELECT poll_id, facility_id, country_code, field, clock * 1000000000 AS ts_ns, value, poller
FROM ({READ_ITEM_SNAPSHOTS}) JOIN ({_METERS}) USING (facility_id, hostid, item_key) WHERE valid"""

FACILITY_ITEM_METRICS = f"""
SELECT * EXCLUDE (poller) FROM ({METER_READINGS})
QUALIFY ts_ns IS DISTINCT FROM lag(ts_ns) OVER (PARTITION BY facility_id, poller, field ORDER BY poll_id)"""

MISSING_ITEMS = f"""
WITH items AS (SELECT poll_id, item_key, valid FROM ({READ_ITEM_SNAPSHOTS}))
SELECT facility_id, field, count(poll_id) AS polls, count(poll_id) FILTER (WHERE valid IS NULL) AS missing_polls,
    count(poll_id) FILTER (WHERE NOT valid) AS invalid_polls
FROM ({_METERS}) LEFT JOIN (SELECT facility_id, hostid, poll_id FROM ({GOOD_POLLS})) USING (facility_id, hostid)
LEFT JOIN items USING (poll_id, item_key)
GROUP BY ALL"""

GRID_METRICS = f"""
SELECT facility_id, country_code, field, ts_ns, value, poll_id
FROM ({READ_GRID_HISTORY}) LEFT JOIN facilities USING (facility_id)
{first("facility_id, field, ts_ns", "poll_id DESC, pos DESC")}"""

FACILITY_METRICS = f"""
SELECT 'facility' AS measurement, facility_id, country_code, field, ts_ns, value
FROM (SELECT * FROM ({FACILITY_ITEM_METRICS}) UNION ALL BY NAME SELECT * FROM ({GRID_METRICS}))
{first("facility_id, field, ts_ns", "poll_id DESC")}"""

LOAD_FACILITY_BUCKETS = f"""
WITH stored AS (
    SELECT facility_id, measurement, tags, field, ts_ns FROM ({HOST_METRICS})
    UNION SELECT facility_id, 'server', tags, field, ts_ns FROM ({FLEET_METRICS})
    UNION SELECT facility_id, measurement, concat(country_code, ',', facility_id), field, ts_ns
    FROM ({FACILITY_METRICS}))
SELECT facility_id, measurement, field, {utc_date()} AS utc_day, count(*) AS points, count(DISTINCT tags) AS series,
    min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM stored GROUP BY ALL"""

MERGE_POINTS = f"""
WITH writes AS (
    SELECT measurement, {tag_text(with_site_tags())} AS tags, {round_to_second()} AS ts_ns,
        unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value, seq
    FROM host_points)
SELECT *, CAST(count(*) OVER (PARTITION BY measurement, tags, ts_ns) AS INTEGER) AS field_count
FROM (SELECT * FROM writes WHERE isfinite(value) {first("measurement, tags, ts_ns, field", "seq DESC")})"""

INGEST_KEYED_TABLES = f"""
WITH lines AS (
    SELECT seq, measurement, ts_ns, any_value(tags) AS own, max(value) FILTER (WHERE field = 'value') AS value,
        {DEVICE_FIELD} IS NOT NULL AS per_device, measurement = 'node_cpu_seconds_total' AS per_core
    FROM ({LINE_FIELDS}) WHERE feed = 'exporter' GROUP BY seq, measurement, ts_ns)
SELECT seq, measurement, own['instance'] AS instance, CASE WHEN per_device THEN own['device'] END AS device,
    CASE WHEN per_core THEN own['cpu'] END AS cpu, CASE WHEN per_core THEN own['mode'] END AS mode,
    {tag_text("own")} AS tags, value, ts_ns, make_timestamp(ts_ns // 1000) AS event_time
FROM lines
WHERE instance IS NOT NULL AND (measurement = {POWER_MEASUREMENT} OR device IS NOT NULL OR cpu IS NOT NULL AND mode IS NOT NULL)"""


def build_interval_metrics_sql(samples: str, dedup_fn: DedupFunction) -> str:
    """Build the SQL for energy in kWh and device counter deltas from keyed samples with serialized tags and a value."""
    keys = "instance, device, field"
    series = f"""
    SELECT instance, CASE WHEN measurement <> {POWER_MEASUREMENT} THEN device END AS device, tags, ts_ns, seq, value,
        CASE WHEN measurement = {POWER_MEASUREMENT} THEN 'server_energy_consumption_kwh' ELSE {DEVICE_FIELD} END AS field
    FROM ({samples}) WHERE value IS NOT NULL AND field IS NOT NULL"""
    return f"""
    SELECT instance, device, tags, field, ts_ns, seconds,
        CASE WHEN ends_with(field, 'kwh') THEN seconds / 3600 * value / 1000 ELSE value - prev_value END AS value
    FROM ({with_previous_sample(dedup_fn(series, keys), keys)}) WHERE seconds < 86400"""


INTERVAL_METRICS = build_interval_metrics_sql(INGEST_KEYED_TABLES, first_per_time)

SENSOR_KEYS = "country_code, facility_id, rack_id, server_id, field"

SENSOR_POWER = f"""
SELECT {", ".join(f"{tag(name)} AS {name}" for name in SITE_COLUMNS)}, output AS field, tags[unit_tag] AS unit, part, parts,
    ts_ns, seq, value AS watts
FROM ({LINE_FIELDS}) AS lines JOIN (VALUES
    ('ipmi_sensor', 'value', 'name', 1, 'server_energy_consumption_joules'),
    ('nvidia_smi', 'power_draw', 'index', 1, 'gpu_energy_consumption_joules'),
    ('powerstat_package', 'current_power_consumption_watts', 'package', 2, 'cpu_energy_consumption_joules'),
    ('powerstat_package', 'current_dram_power_consumption_watts', 'package', 2, 'cpu_energy_consumption_joules')
) AS probes (probe, part, unit_tag, parts, output) ON measurement = probe AND lines.field = part
WHERE feed = 'sensor' AND value IS NOT NULL AND {" AND ".join(f"{tag(name)} IS NOT NULL" for name in SITE_COLUMNS)}
    AND (probe <> 'ipmi_sensor' OR tags['name'] = 'instantaneous_power_reading')"""

ENERGY_METRICS = energy_joules_sql(SENSOR_POWER, SENSOR_KEYS)

_ON_TIME_SAMPLES = f"SELECT * FROM ({POWER_SAMPLES}) WHERE epoch_us(received_at) * 1000 - ts_ns <= 60000000000"

BACKFILL_LATE_ENERGY = f"""
WITH early AS (SELECT * FROM ({with_previous_sample(first_per_time(_ON_TIME_SAMPLES, "instance"), "instance", "watts")})
WHERE seconds < 86400)
SELECT instance, ts_ns, final.seconds, final.watts, kwh,
    CASE WHEN early.watts IS NULL THEN 'inserted'
        WHEN early.watts = final.watts AND early.seconds = final.seconds THEN 'unchanged' ELSE 'updated' END AS outcome
FROM ({ENERGY_KWH}) AS final LEFT JOIN early USING (instance, ts_ns)"""

CONTAINER_FIELDS = f"SELECT *, {pod_id(tag('id'))} AS pod_id FROM ({LINE_FIELDS}) WHERE feed = 'container'"

ATTACH_POD_LABELS = f"""
SELECT seq, pod_id, measurement, {tag_text("map_concat(tags, labels)")} AS tags, field, raw_value, ts_ns
FROM ({CONTAINER_FIELDS}) JOIN ({CURRENT_PODS}) USING (pod_id)"""

UNRESOLVED_PODS = f"""
WITH pods AS ({CURRENT_PODS}),
lines AS (
    SELECT *, {tag("id")} AS cgroup, {pod_id(tag("id"))} AS pod_id FROM ({PARSED_LINES})
    WHERE feed = 'container' AND ts_ns IS NOT NULL AND cgroup IS NOT NULL)
SELECT cgroup, CASE WHEN pod_id IS NULL THEN 'no_scope' ELSE 'unknown_pod' END AS reason, pod_id,
    count(*) AS line_count, count(DISTINCT {tag("server_id")}) AS servers, max(ts_ns) AS last_ts_ns
FROM lines ANTI JOIN pods USING (pod_id) GROUP BY ALL"""

LOOKUP_POD_LABELS = f"""
WITH requests AS (
    SELECT request_id, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.pod_id') = 'ARRAY' THEN body ->> '$.pod_id[*]' END END AS ids
    FROM label_requests),
asked AS (SELECT request_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos, unnest(ids) AS pod_id
FROM requests)
SELECT request_id, pos, pod_id, labels, bool_and(labels IS NOT NULL) OVER (PARTITION BY request_id) AS ok
FROM asked LEFT JOIN ({READ_POD_LABELS}) USING (pod_id)
UNION ALL
SELECT request_id, NULL, NULL, NULL, ids IS NOT NULL FROM requests WHERE coalesce(len(ids), 0) = 0"""

POD_LABEL_HISTORY = f"""
WITH changes AS (
    SELECT * FROM (SELECT pod_id, listing_id, make_timestamp(epoch_us(listed_at)) AS listed_at,
                       {tag_text("labels")} AS labels FROM ({POD_OBSERVATIONS}))
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY pod_id ORDER BY listing_id))
SELECT pod_id, CAST(row_number() OVER pod AS INTEGER) AS version, labels, listed_at AS valid_from,
    lead(listed_at) OVER pod AS valid_to
FROM changes WINDOW pod AS (PARTITION BY pod_id ORDER BY listing_id)"""
