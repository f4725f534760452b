"""Enrich metrics with inventory data. The ``attach_`` operators also support stream-static joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rackwatt.catalogue import METER_FIELDS, POD_SCOPE_PATTERN, UNKNOWN_SERVER
from rackwatt.frames import estimated_bytes, evaluate_once, summarize, with_columns
from rackwatt.functions.tags import merge_tags, tag
from rackwatt.functions.text import quote
from rackwatt.operators.joins import null_safe_join

_BROADCAST_THRESHOLD_BYTES = 1 << 20


def pod_id(cgroup: str) -> str:
    """Return a SQL expression that extracts the first pod ID from a cgroup path, or null if there is none."""
    return f"get(regexp_extract_all({cgroup}, {quote(POD_SCOPE_PATTERN)}, 1), 0)"


def attach_server_id(points: DataFrame, servers: DataFrame) -> DataFrame:
    """Extract the ``instance`` tag as a column and look up its ``server_id`` in the facility's inventory.

    Unmatched points are kept and assigned ``unknown_server``.
    """
    join_keys = ["facility_id", "instance"]
    joined = null_safe_join(
        with_columns(points, instance=tag("instance")),
        servers.select(*join_keys, "server_id"),
        join_keys,
    )
    return with_columns(
        joined, server_id=f"coalesce(server_id, {quote(UNKNOWN_SERVER)})"
    )


def with_pod_id(points: DataFrame) -> DataFrame:
    """Add ``cgroup`` from the ``id`` tag and extract its ``pod_id``. Points without the tag are dropped."""
    return evaluate_once(points, cgroup=tag("id"), pod_id=pod_id(tag("id"))).where(
        "cgroup IS NOT NULL"
    )


def match_pods(points: DataFrame, pods: DataFrame) -> DataFrame:
    """Apply ``with_pod_id`` and left join the pod's ``labels``, which are null for unmatched points."""
    return null_safe_join(
        with_pod_id(points), pods.select("pod_id", "labels"), ["pod_id"]
    )


def apply_labels(joined: DataFrame) -> DataFrame:
    """Keep points that matched a pod and merge its labels into their tags. Labels take precedence."""
    return with_columns(
        joined.where("labels IS NOT NULL"), tags=merge_tags("tags", "labels")
    ).drop("labels", "cgroup")


def attach_pod_labels(points: DataFrame, pods: DataFrame) -> DataFrame:
    """Add pod labels to container points as tags. Points without a known pod are dropped."""
    return apply_labels(match_pods(points, pods))


def unresolved_pods(joined: DataFrame) -> DataFrame:
    """Summarize unmatched points per cgroup with the reason, line and server counts, and latest timestamp."""
    return summarize(
        joined.where("labels IS NULL"),
        ["cgroup", "IF(pod_id IS NULL, 'no_scope', 'unknown_pod') AS reason", "pod_id"],
        line_count="count(*)",
        servers=f"count(DISTINCT {tag('server_id')})",
        last_ts_ns="max(ts_ns)",
    )


def lookup_pod_labels(
    requests: DataFrame, pods: DataFrame, strict: bool = True
) -> DataFrame:
    """Look up pod ``labels``, returning one row per ``request_id`` and position in ``pod_ids``.

    ``ok`` is false if ``pod_ids`` is null or, in ``strict`` mode, contains any unknown pod. A request with an empty
    or null list still produces one row.
    """
    exploded = requests.selectExpr(
        "request_id",
        "pod_ids IS NOT NULL AS ok",
        "posexplode_outer(pod_ids) AS (pos, pod_id)",
    )
    joined = null_safe_join(exploded, pods.select("pod_id", "labels"), ["pod_id"])
    if strict:
        all_matched = (
            "bool_and(pos IS NULL OR labels IS NOT NULL) OVER (PARTITION BY request_id)"
        )
        joined = with_columns(joined, ok=f"ok AND {all_matched}")
    return joined.select("request_id", "pos", "pod_id", "labels", "ok")


def resolve_meter_hosts(facilities: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the number of ``hosts`` matching each facility's ``monitor_host``, and ``hostid`` if the match is unique."""
    host_counts = summarize(
        hosts,
        ["facility_id", "host AS monitor_host"],
        hosts="count(*)",
        hostid="min(hostid)",
    )
    joined = facilities.join(host_counts, ["facility_id", "monitor_host"], "left")
    return with_columns(
        joined, hosts="coalesce(hosts, 0)", hostid="IF(hosts = 1, hostid, NULL)"
    )


def filter_host_items(
    polls: DataFrame, facilities: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Keep polls from each facility's meter host and add the facility's ``country_code`` and ``item_prefix``."""
    join_keys = ["facility_id", "hostid"]
    meters = resolve_meter_hosts(facilities, hosts).select(
        *join_keys, "country_code", "item_prefix"
    )
    # Base the broadcast hint on the size of facilities: Spark cannot infer that the host join has one row per facility.
    return polls.join(
        (
            meters.hint("broadcast")
            if estimated_bytes(facilities) <= _BROADCAST_THRESHOLD_BYTES
            else meters
        ),
        join_keys,
    )


def map_facility_items(
    polls: DataFrame, fields: Mapping[str, str] = METER_FIELDS
) -> DataFrame:
    """Unpivot each decoded poll into one row per expected meter, with its ``field`` and ``entry`` (null if missing).

    ``fields`` maps item key suffixes (after the facility's prefix) to field names. Other items are ignored.
    """
    stack_args = ", ".join(
        f"{quote(field)}, items[concat(item_prefix, {quote('_' + suffix)})]"
        for suffix, field in fields.items()
    )
    passthrough_cols = [
        name for name in polls.columns if name not in ("items", "item_prefix")
    ]
    return polls.selectExpr(
        *passthrough_cols, f"stack({len(fields)}, {stack_args}) AS (field, entry)"
    )
