"""DuckDB reference SQL for the decoding queries."""

from rackwatt.queries.common_sql import first, number, tag, tag_text

_NAME_PATTERN = r"(?:[^\\, =]|\\.)+"
_VALUE_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|(?:[^\\, ="]|\\.)(?:[^\\, =]|\\.)*)'
_LINE_PATTERN = rf"(?s)^({_NAME_PATTERN})((?:,{_NAME_PATTERN}={_NAME_PATTERN})*) +({_NAME_PATTERN}={_VALUE_PATTERN}(?:,{_NAME_PATTERN}={_VALUE_PATTERN})*) +([+-]?[0-9]+)$"
_LABEL_PATTERN = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"'
_NONCAPTURING_LABEL_PATTERN = r'[A-Za-z_][A-Za-z0-9_]*="(?:[^"\\]|\\.)*"'
_SAMPLE_PATTERN = (
    rf"(?s)^([A-Za-z_:][A-Za-z0-9_:]*)(\{{(?:{_NONCAPTURING_LABEL_PATTERN}(?:,{_NONCAPTURING_LABEL_PATTERN})*,?)?\}})?"
    r"[ \t]+(\S+)(?:[ \t]+([+-]?[0-9]+))?$"
)
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"


def _strip(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, '(?s)\\(.)', '\1', 'g')"


def _build_deduplicated_map(keys: str, values: str) -> str:
    last_indices = f"list_filter(range(1, len({keys}) + 1), lambda i: NOT list_contains({keys}[i + 1:], {keys}[i]))"
    return f"map(list_select({keys}, {last_indices}), list_select({values}, {last_indices}))"


def _parse_json_bodies(table: str) -> str:
    parsed_body = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END"
    return f"SELECT *, {parsed_body} AS doc FROM {table}"


def _is_json_array(field: str) -> str:
    return f"coalesce(json_type(doc, '$.{field}') = 'ARRAY', false)"


def _explode_json_array(rows: str, field: str) -> str:
    return f"""
    SELECT * EXCLUDE (body, doc, elements), unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS pos
    FROM (SELECT *, json_extract(doc, '$.{field}[*]') AS elements FROM ({rows}) WHERE {_is_json_array(field)})"""


_HAS_ERROR = "coalesce(json_type(doc, '$.error') <> 'NULL', false)"
_IS_COMPLETE_BLOCK = f"""coalesce((doc ->> '$.metric.__name__') <> '' AND (doc ->> '$.metric.instance') <> ''
    AND {_is_json_array("values")} AND {_is_json_array("timestamps")}
    AND json_array_length(doc, '$.values') = json_array_length(doc, '$.timestamps'), false)"""

PARSED_LINES = f"""
WITH texts AS (SELECT DISTINCT seq, feed, received_at, {_strip("line")} AS text FROM metric_lines),
sections AS (
    SELECT *, regexp_extract(text, '{_LINE_PATTERN}', ['name', 'tags', 'fields', 'time']) AS part
    FROM texts WHERE text <> '' AND text NOT LIKE '#%'),
lists AS (
    SELECT *, try_cast(part.time AS BIGINT) AS ts_ns,
        list_transform(regexp_extract_all(part.tags, '(?s),({_NAME_PATTERN})=({_NAME_PATTERN})', 1), lambda t: {_unescape("t")}) AS tk,
        list_transform(regexp_extract_all(part.tags, '(?s),({_NAME_PATTERN})=({_NAME_PATTERN})', 2), lambda t: {_unescape("t")}) AS tv,
        list_transform(regexp_extract_all(part.fields, '(?s)({_NAME_PATTERN})=({_VALUE_PATTERN})', 1),
            lambda t: {_unescape("t")}) AS fk,
        regexp_extract_all(part.fields, '(?s)({_NAME_PATTERN})=({_VALUE_PATTERN})', 2) AS fv
    FROM sections)
SELECT seq, feed, received_at, {_unescape("part.name")} AS measurement, {_build_deduplicated_map("tk", "tv")} AS tags,
    {_build_deduplicated_map("fk", "fv")} AS literals, ts_ns
FROM lists"""

LINE_FIELDS = f"""
SELECT seq, feed, received_at, measurement, tags, field, ts_ns,
    {_unescape("CASE WHEN literal[1] = chr(34) THEN literal[2:-2] ELSE literal END")} AS raw_value,
    {number("CASE WHEN regexp_full_match(literal, '[+-]?[0-9]+[iu]') THEN literal[:-2] ELSE literal END")} AS value
FROM (SELECT *, unnest(map_keys(literals)) AS field, unnest(map_values(literals)) AS literal
      FROM ({PARSED_LINES}) WHERE ts_ns IS NOT NULL)"""

READ_LINE_PROTOCOL = f"""
SELECT seq, measurement, {tag_text()} AS tags, field, raw_value, value, ts_ns, false AS rejected FROM ({LINE_FIELDS})
UNION ALL
SELECT seq, NULL, NULL, NULL, NULL, NULL, NULL, true FROM ({PARSED_LINES}) WHERE ts_ns IS NULL"""

EXPORTED_BLOCKS = f"""
SELECT *, doc ->> '$.metric.__name__' AS measurement, doc ->> '$.metric.instance' AS instance,
    map_concat(try_cast(doc -> '$.metric' AS MAP(VARCHAR, VARCHAR)), MAP {{'__name__': ''}}) AS labels
FROM ({_parse_json_bodies("series_exports")}) WHERE {_IS_COMPLETE_BLOCK}"""

EXPORTED_SAMPLES = f"""
WITH listed AS (
    SELECT * EXCLUDE (body, doc), unnest(doc ->> '$.values[*]') AS value_text,
        unnest(doc ->> '$.timestamps[*]') AS time_text,
        unnest(range(CAST(json_array_length(doc, '$.values') AS BIGINT))) AS pos
    FROM ({EXPORTED_BLOCKS})),
typed AS (
    SELECT listed.*, country_code, {number("value_text")} AS value,
        CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+') THEN try_cast(time_text AS BIGINT) END AS raw_ms,
        CASE WHEN export_zone IN (SELECT name FROM pg_timezone_names()) THEN export_zone ELSE 'UTC' END AS time_zone
    FROM listed LEFT JOIN facilities USING (facility_id))
SELECT * REPLACE (CAST(pos AS INTEGER) AS pos),
    (2 * raw_ms - epoch_ms(timezone(time_zone, make_timestamptz(raw_ms * 1000)))) * 1000000 AS ts_ns
FROM typed WHERE value IS NOT NULL AND abs(raw_ms) < 9223372036854"""

READ_SERIES_EXPORT = f"""
SELECT export_id, pos, facility_id, measurement, {tag_text("labels")} AS tags, value, raw_ms, ts_ns
FROM ({EXPORTED_SAMPLES})"""

PAGE_SAMPLES = rf"""
WITH lines AS (
    SELECT * EXCLUDE (raw), {_strip("raw")} AS line
    FROM (SELECT * EXCLUDE (body), unnest(string_split(body, chr(10))) AS raw,
              CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no
          FROM scrape_pages)),
kinds AS (
    SELECT scrape_id, said.name AS measurement, arg_max(said.kind, line_no) AS kind
    FROM (SELECT *, regexp_extract(line, '^#[ \t]*TYPE[ \t]+(\S+)[ \t]+(\S+)$', ['name', 'kind']) AS said FROM lines)
    GROUP BY ALL),
samples AS (
    SELECT *, part.name AS measurement, {number("part.number")} AS value,
        regexp_extract_all(part.labels, '{_LABEL_PATTERN}', 1) AS names,
        list_transform(regexp_extract_all(part.labels, '{_LABEL_PATTERN}', 2), lambda text: array_to_string(list_transform(
            regexp_extract_all(text, '(?s)\\.|[^\\]+'),
            lambda piece: CASE piece WHEN '\\' THEN '\' WHEN '\"' THEN '"' WHEN '\n' THEN chr(10) ELSE piece END),
                '')) AS texts
    FROM (SELECT *, regexp_extract(line, '{_SAMPLE_PATTERN}', ['name', 'labels', 'number', 'millis']) AS part FROM lines))
SELECT scrape_id, line_no, server_id, facility_id, rack_id, country_code, measurement,
    {_build_deduplicated_map("names", "texts")} AS labels, CASE WHEN kind IN ('counter', 'gauge') THEN kind
        ELSE 'value' END AS field, value,
    coalesce(try_cast(try_cast(part.millis AS HUGEINT) * 1000000 AS BIGINT), epoch_us(scraped_at) * 1000) AS ts_ns
FROM samples LEFT JOIN kinds USING (scrape_id, measurement) WHERE value IS NOT NULL"""

READ_SCRAPE_PAGES = f"""
SELECT scrape_id, line_no, server_id, measurement, {tag_text("labels")} AS tags, field, value, ts_ns
FROM ({PAGE_SAMPLES})"""

GOOD_POLLS = f"SELECT * FROM ({_parse_json_bodies('item_polls')}) WHERE {_is_json_array('result')} AND NOT {_HAS_ERROR}"

READ_ITEM_SNAPSHOTS = f"""
WITH entries AS (
    SELECT *, element ->> 'key_' AS item_key, element ->> 'lastvalue' AS said, element ->> 'lastclock' AS stamp
    FROM ({_explode_json_array(GOOD_POLLS, "result")}) WHERE item_key IS NOT NULL {first("poll_id, item_key", "pos DESC")})
SELECT poll_id, facility_id, poller, hostid, item_key, {number("said")} AS value,
    CASE WHEN regexp_full_match(stamp, '[0-9]+') AND try_cast(stamp AS BIGINT) <= 9223372036
        THEN CAST(stamp AS BIGINT) END AS clock,
    value IS NOT NULL AND clock IS NOT NULL AS valid
FROM entries"""

READ_GRID_HISTORY = f"""
WITH entries AS (
    SELECT *, element ->> 'datetime' AS stamp,
        CASE feed WHEN 'carbon-intensity' THEN element ->> 'carbonIntensity'
            WHEN 'power-breakdown' THEN element ->> 'renewablePercentage' END AS said
    FROM ({_explode_json_array(_parse_json_bodies("grid_polls"), "history")})),
typed AS (
    SELECT *, {number("said")} AS value,
        try_cast(stamp || CASE WHEN regexp_extract(stamp, '{_ISO_TIME_PATTERN}', 3) = '' THEN 'Z' ELSE '' END
            AS TIMESTAMPTZ) AS instant
    FROM entries WHERE regexp_full_match(stamp, '{_ISO_TIME_PATTERN}'))
SELECT poll_id, CAST(pos AS INTEGER) AS pos, facility_id,
    CASE feed WHEN 'carbon-intensity' THEN 'grid_emission_factor_grams' ELSE 'grid_renewable_percentage' END AS field,
    value, CAST(floor(epoch_us(instant) / 1e6) AS BIGINT) * 1000000000 AS ts_ns
FROM typed WHERE value IS NOT NULL AND instant IS NOT NULL"""

POD_OBSERVATIONS = f"""
SELECT element ->> 'podSandboxId' AS pod_id, listing_id, server_id, listed_at,
    map_from_entries(list_filter(map_entries(try_cast(element -> 'labels' AS MAP(VARCHAR, VARCHAR))),
        lambda e: e.value <> '')) AS labels
FROM ({_explode_json_array(_parse_json_bodies("container_listings"), "containers")})
WHERE (element ->> 'podSandboxId') <> '' AND json_type(element, '$.labels') = 'OBJECT'
{first("listing_id, element ->> 'podSandboxId'", "pos DESC")}"""

CURRENT_PODS = (
    f"SELECT * FROM ({POD_OBSERVATIONS}) {first('pod_id', 'listing_id DESC')}"
)

READ_POD_LABELS = f"""
SELECT pod_id, listing_id, server_id, {tag_text("labels")} AS labels,
    {tag("io.kubernetes.pod.namespace", "labels")} AS namespace
FROM ({CURRENT_PODS})"""

READ_SERVER_MAP = f"""
WITH members AS (
    SELECT facility_id, member.key AS instance, member.value ->> '$' AS server_id, map_id
    FROM ({_parse_json_bodies("server_maps")}), json_each(doc) AS member {first("map_id, member.key", "member.id DESC")})
SELECT * FROM members WHERE server_id <> '' {first("facility_id, instance", "map_id DESC")}"""

_REJECTION_CASES = {
    ("series_exports", "export_id"): f"WHEN NOT {_IS_COMPLETE_BLOCK} THEN 'incomplete'",
    (
        "item_polls",
        "poll_id",
    ): f"WHEN {_HAS_ERROR} THEN 'error' WHEN NOT {_is_json_array('result')} THEN 'incomplete'",
    (
        "grid_polls",
        "poll_id",
    ): f"WHEN NOT {_is_json_array('history')} THEN 'incomplete'",
    (
        "container_listings",
        "listing_id",
    ): f"WHEN NOT {_is_json_array('containers')} THEN 'incomplete'",
    (
        "label_requests",
        "request_id",
    ): f"WHEN NOT {_is_json_array('pod_id')} THEN 'incomplete'",
    ("server_maps", "map_id"): "",
}

REJECTED_PAYLOADS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS source, {id_col} AS payload_id,
        CASE WHEN NOT coalesce(regexp_matches(body, '\S'), false) THEN 'empty' WHEN doc IS NULL THEN 'unreadable'
        {when_clauses} END AS reason
    FROM ({_parse_json_bodies(table)}) WHERE reason IS NOT NULL"""
    for (table, id_col), when_clauses in _REJECTION_CASES.items()
)
