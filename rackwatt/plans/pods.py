"""The pod jobs: enrich container lines with pod labels, run batched label lookups, and track pod label history."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.concurrency import side_by_side
from rackwatt.frames import summarize, with_columns
from rackwatt.functions.tags import serialize_tags
from rackwatt.operators.enrich import (
    apply_labels,
    lookup_pod_labels,
    match_pods,
    unresolved_pods,
)
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import build_series_order, with_running_aggregate
from rackwatt.plans.ingest import read_feed, rejected_lines
from rackwatt.scratch import cached, staged
from rackwatt.sinks.line_protocol import write_rendered_lines, render_points
from rackwatt.sinks.quarantine import quarantine, report_table, clear_valid_payloads
from rackwatt.sinks.tables import KeyedTable, Table, results_table
from rackwatt.sources.inventory import (
    decode_label_requests,
    pod_sightings,
    read_pod_labels,
)
from rackwatt.sources.line_protocol import field_text
from rackwatt.sources.tables import read_table

_LABELLED_COLUMNS = (
    "seq",
    "pod_id",
    "measurement",
    "tags",
    "raw_fields",
    "ts_ns",
    "listing_id",
    "line",
    "error",
)


def render_labelled(matched: DataFrame) -> DataFrame:
    """Render container points matched to a pod as line protocol, with pod labels and the original field literals."""
    return render_points(apply_labels(matched), literals="raw_fields")


def publish_labelled(matched: DataFrame, output: str, token: str | None = None) -> None:
    """Write the output of ``render_labelled`` as a table and as text."""
    rendered = render_labelled(matched)
    write_rendered_lines(
        rendered.select(
            *(name for name in _LABELLED_COLUMNS if name in rendered.columns)
        ),
        output,
        token,
    )


def read_labelled(spark: SparkSession, output: str) -> DataFrame:
    """Read the labelled points under ``output``, exploded to one row per field."""
    points = results_table(spark, output).read().drop("line", "error")
    exploded = points.selectExpr(
        *(
            (
                "explode(raw_fields) AS (field, raw_value)"
                if name == "raw_fields"
                else name
            )
            for name in points.columns
        )
    )
    return with_columns(exploded, raw_value=field_text("raw_value"))


def run_pod_labels(
    spark: SparkSession,
    metric_lines: str,
    container_listings: str,
    output: str,
    text: bool = False,
) -> DataFrame:
    """Enrich container lines with pod labels, and report cgroups with no matching pod."""
    pod_labels = read_pod_labels(
        read_table(spark, "container_listings", container_listings)
    )
    lines = clear_valid_payloads(
        read_feed(spark, metric_lines, "container", text), "line"
    )
    with staged(lines.drop("fields")) as parsed, side_by_side(spark) as submit:
        matched = match_pods(parsed, pod_labels)
        submit(quarantine, output, rejected_lines(parsed))
        submit(
            report_table(spark, output, "unresolved_pods").replace,
            unresolved_pods(matched),
        )
        publish_labelled(matched, output)
    return read_labelled(spark, output)


def build_label_responses(results: DataFrame) -> DataFrame:
    """Build the JSON ``response`` for each successful request, with the label objects in request order.

    Collecting a request's results into one row is safe because the request itself arrived as a single row.
    """
    grouped = summarize(
        results.where("ok"),
        ["request_id"],
        objects="sort_array(collect_list(struct(pos, to_json(labels) AS json))).json",
    )
    return grouped.selectExpr(
        """concat('{"request_id":', string(request_id), ',"result":[', concat_ws(',', objects), ']}') AS response"""
    )


def run_label_lookup(
    spark: SparkSession, label_requests: str, container_listings: str, output: str
) -> DataFrame:
    """Respond to batched label requests with one JSON line each. An unknown pod fails only its own request."""
    pod_labels = read_pod_labels(
        read_table(spark, "container_listings", container_listings)
    )
    results = results_table(spark, output)
    results.replace(
        lookup_pod_labels(
            decode_label_requests(read_table(spark, "label_requests", label_requests)),
            pod_labels,
        )
    )
    Table(spark, f"{output}/responses", file_format="text").replace(
        build_label_responses(results.read())
    )
    return with_columns(
        results.read(), labels=f"IF(labels IS NULL, NULL, {serialize_tags('labels')})"
    )


def history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the label history table under ``output``. ``last_listing_id`` records where each version was last seen."""
    return KeyedTable(spark, f"{output}/label_history", ["pod_id", "version"])


def _build_label_versions(observations: DataFrame) -> DataFrame:
    """Build each pod's label versions, numbered from its first observation's ``opens`` and incremented per change."""
    order = build_series_order(observations, ["pod_id"], ["listing_id"])
    df = with_running_aggregate(
        observations, order, name="before", value="struct(listing_id, labels)"
    )
    df = with_columns(
        df, step="IF(before IS NULL, opens, IF(before.labels = labels, 0, 1))"
    )
    df = with_running_aggregate(
        df, order, name="current", value="bigint(step)", combine="sum", inclusive=True
    )
    # Explode each change into two rows: one closes the previous version and one opens the new version.
    labels_changed = "before.labels != labels"
    df = df.selectExpr(
        "*",
        f"explode(sequence(int(current) - IF({labels_changed}, 1, 0), int(current))) AS version",
    )
    version_filter = "FILTER (WHERE version = current)"
    return summarize(
        df,
        ["pod_id", "version"],
        labels=f"min(labels) {version_filter}",
        valid_from=f"min_by(listed_at, listing_id) {version_filter}",
        valid_to="min(listed_at) FILTER (WHERE version < current)",
        last_listing_id=f"max(listing_id) {version_filter}",
    )


def upsert_label_history(listings: DataFrame, output: str) -> None:
    """Upsert a batch of listings into the label history, closing superseded versions.

    Batches may be replayed or arrive out of order. Usually only each pod's current version is read. If a pod appears
    in a late or replayed listing, its versions are rebuilt from the observation log stored alongside the history.
    A rebuild can only add versions, so no deletes are needed.
    """
    spark = listings.sparkSession
    history = history_table(spark, output)
    observation_log = Table(spark, f"{output}/label_sightings")
    decoded = pod_sightings(listings).selectExpr(
        "pod_id",
        "listing_id",
        "listed_at",
        f"{serialize_tags('labels')} AS labels",
        "1 AS opens",
    )
    observation_log.limit_loads()
    observation_log.append(decoded)
    batch = observation_log.last_load()
    if not history.loads():
        history.upsert(_build_label_versions(batch))
        return
    with cached(
        history.matching(batch, ["pod_id"]).where("valid_to IS NULL")
    ) as current_versions:
        seed_observations = current_versions.selectExpr(
            "pod_id",
            "last_listing_id AS listing_id",
            "valid_from AS listed_at",
            "labels",
            "version AS opens",
        )
        observations = seed_observations.unionByName(batch)
        matched = null_safe_join(
            batch,
            current_versions.select("pod_id", "last_listing_id"),
            ["pod_id"],
            "inner",
        )
        pods_to_rebuild = (
            matched.where("listing_id <= last_listing_id").select("pod_id").distinct()
        )
        if not pods_to_rebuild.isEmpty():
            replayed = null_safe_join(
                observation_log.read(), pods_to_rebuild, ["pod_id"], "left_semi"
            ).distinct()
            observations = null_safe_join(
                observations, pods_to_rebuild, ["pod_id"], "left_anti"
            ).unionByName(replayed)
        with staged(observations) as staged_observations:
            history.upsert(_build_label_versions(staged_observations))


def run_label_history(
    spark: SparkSession, container_listings: str, output: str
) -> DataFrame:
    """Maintain an SCD Type 2 history of each pod's labels, with a validity period per version."""
    upsert_label_history(
        read_table(spark, "container_listings", container_listings), output
    )
    return history_table(spark, output).read().drop("last_listing_id")
