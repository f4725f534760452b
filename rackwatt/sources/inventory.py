"""Inventory lookups: pod labels from container listings, and server IDs from saved inventory documents."""

from pyspark.sql import DataFrame

from rackwatt.catalogue import NAMESPACE_LABEL
from rackwatt.frames import with_columns
from rackwatt.functions.arrays import map_from_arrays_keep_last
from rackwatt.functions.tags import tag
from rackwatt.operators.ordered import latest_by_key
from rackwatt.sources.json_bodies import decode_bodies

_LISTING_SCHEMA = "STRUCT<containers: ARRAY<STRUCT<podSandboxId: STRING, labels: MAP<STRING, STRING>>>>"


def decode_listings(listings: DataFrame) -> DataFrame:
    """Decode container listings, adding ``doc.containers`` and ``error``."""
    return decode_bodies(
        listings, _LISTING_SCHEMA, {"incomplete": "doc.containers IS NULL"}
    )


def decode_label_requests(requests: DataFrame) -> DataFrame:
    """Decode label requests, adding the ``pod_ids`` array and ``error``."""
    decoded = decode_bodies(
        requests, "STRUCT<pod_id: ARRAY<STRING>>", {"incomplete": "doc.pod_id IS NULL"}
    )
    return with_columns(decoded, pod_ids="doc.pod_id").drop("doc")


def decode_server_maps(documents: DataFrame) -> DataFrame:
    """Decode inventory documents, adding ``doc`` (a map from instance to server ID) and ``error``."""
    return decode_bodies(documents, "MAP<STRING, STRING>")


def pod_sightings(listings: DataFrame) -> DataFrame:
    """Return one row per listing and ``pod_id``, with the ``labels`` of the pod's last container in that listing."""
    containers_expr = "filter(doc.containers, _container -> _container.podSandboxId != '' AND _container.labels IS NOT NULL)"
    decoded = with_columns(decode_listings(listings), _containers=containers_expr)
    pods_expr = f"explode({map_from_arrays_keep_last('_containers.podSandboxId', '_containers.labels')}) AS (pod_id, labels)"
    return decoded.selectExpr("listing_id", "server_id", "listed_at", pods_expr)


def read_pod_labels(listings: DataFrame) -> DataFrame:
    """Return each pod's ``labels`` and ``namespace`` from the latest listing containing it. Labels are never merged."""
    latest = latest_by_key(
        pod_sightings(listings).drop("listed_at"), ["pod_id"], ["listing_id"]
    )
    return with_columns(latest, namespace=tag(NAMESPACE_LABEL, "labels"))


def read_server_map(documents: DataFrame) -> DataFrame:
    """Return the ``server_id`` for each facility and instance from the latest document that maps it."""
    mappings = decode_server_maps(documents).selectExpr(
        "facility_id", "explode(doc) AS (instance, server_id)", "map_id"
    )
    return latest_by_key(
        mappings.where("server_id != ''"), ["facility_id", "instance"], ["map_id"]
    )
