import math

import pytest

from rackwatt.operators import enrich, selectors, transforms
from rackwatt.operators.merge import merge_points
from rackwatt.operators.rules import apply_point_rules
from rackwatt.operators.selectors import Scope, Selector
from tests.rows import SECOND, make_df, values

POINTS_SCHEMA = "seq BIGINT, measurement STRING, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>, ts_ns BIGINT"
PODS_SCHEMA = "pod_id STRING, labels MAP<STRING,STRING>"


@pytest.fixture
def points(spark):
    rows = [
        (0, "cpu", {"cpu": "0"}, {"usage_active": 50.0, "usage_iowait": 2.0}, 0),
        (
            1,
            "net",
            {"interface": "eno1", "device": "old"},
            {"sent": 7.0, "bytes": 1.0},
            SECOND,
        ),
        (
            2,
            "net",
            {"interface": "", "device": "kept"},
            {"sent": math.nan, "bytes": 2.0},
            3601 * SECOND,
        ),
    ]
    return make_df(spark, POINTS_SCHEMA, rows)


def test_missing_tag_is_rejected_by_pass_filter_and_kept_by_drop_filter(points):
    assert values(selectors.filter_tag_pass(points, {"interface": "*"}), "seq") == [1]
    assert values(
        selectors.filter_tag_pass(points, {"interface": "*"}, Scope("net")), "seq"
    ) == [0, 1]
    assert values(selectors.filter_tag_drop(points, {"interface": "*"}), "seq") == [
        0,
        2,
    ]


def test_selectors_require_full_match_and_treat_missing_labels_as_empty(points):
    def select_seqs(*series_selectors: Selector) -> list[int]:
        return values(selectors.select_series(points, series_selectors), "seq")

    assert select_seqs(Selector("net", matching={"interface": "eno"})) == []
    assert select_seqs(Selector("net", matching={"interface": "x|eno[0-9]"})) == [1]
    assert select_seqs(
        Selector("net", not_matching={"interface": ".+"}),
        Selector("cpu", not_equal={"mode": "idle"}),
    ) == [0, 2]
    assert select_seqs() == []


def test_lookback_bounds_are_inclusive(points):
    assert values(
        selectors.filter_lookback(points, "timestamp_seconds(3601)"), "seq"
    ) == [1, 2]


def test_rename_overwrites_target_unless_source_is_missing(points):
    renamed = transforms.rename_metric(
        points, "server", {"sent": "bytes"}, {"interface": "device"}, Scope("net")
    )
    assert values(renamed, "seq", "measurement", "tags", "fields") == [
        (0, "cpu", {"cpu": "0"}, {"usage_active": 50.0, "usage_iowait": 2.0}),
        (1, "server", {"device": "eno1"}, {"bytes": 7.0}),
        (2, "server", {"device": "kept"}, {"bytes": 2.0}),
    ]


def test_tags_can_swap_names(points):
    swapped = transforms.rename_tags(
        points.where("seq > 0"), {"interface": "device", "device": "interface"}
    )
    assert values(swapped, "tags") == [
        {"device": "eno1", "interface": "old"},
        {"interface": "kept"},
    ]


@pytest.mark.parametrize(
    ("overwrite", "expected"), [(False, ["eno1", "x", "x"]), (True, ["x", "x", "x"])]
)
def test_add_tags_fills_missing_or_overwrites(points, overwrite, expected):
    assert (
        values(
            transforms.add_tags(points, {"interface": "x"}, overwrite=overwrite),
            "tags.interface",
        )
        == expected
    )


def test_rules_apply_in_order_and_see_earlier_renames(points):
    rules = [
        {
            "step": "rename_metric",
            "measurement": "server",
            "fields": {"usage_active": "busy"},
            "where": {"measurement": "c*"},
        },
        {
            "step": "scale_fields",
            "globs": "busy",
            "factor": 0.01,
            "where": {"measurement": "server"},
        },
        {"step": "include_fields", "globs": ["busy"]},
    ]
    assert values(apply_point_rules(points, rules), "measurement", "fields") == [
        ("server", {"busy": 0.5})
    ]
    with pytest.raises(ValueError, match="Unknown step"):
        apply_point_rules(points, [{"step": "explode"}])


def test_to_series_and_to_points_round_trip(points):
    columns = (["cpu"], ["usage_active", "usage_iowait"])
    round_tripped = transforms.to_points(
        transforms.to_series(points.where("seq = 0"), *columns), "cpu", *columns
    )
    assert values(round_tripped, *points.columns) == values(points.where("seq = 0"))


def test_merge_points_unions_fields_and_ignores_later_nulls(spark):
    rows = [
        (1, "m", {"a": "1", "b": "2"}, {"x": 1.0, "y": 1.0}, 0),
        (3, "m", {"b": "2", "a": "1", "c": ""}, {"x": None, "z": 3.0}, 0),
        (2, "m", {"a": "1", "b": "2"}, {"y": 2.0}, 0),
        (4, "m", {}, {"x": None}, 0),
    ]
    merged = merge_points(make_df(spark, POINTS_SCHEMA, rows)).selectExpr(
        "tags", "inline(writes)"
    )
    assert values(merged) == [
        ("a=1,b=2", "x", 1, 1.0),
        ("a=1,b=2", "y", 2, 2.0),
        ("a=1,b=2", "z", 3, 3.0),
    ]


def test_pod_labels_override_tags_and_unmatched_points_are_dropped(spark):
    cgroups = [
        "/a/cri-containerd-abc.scope/cri-containerd-x.scope",
        "/a/cri-containerd-x.scope",
        "/",
        None,
    ]
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [
            (seq, "m", {"id": path, "app": "old", "k": "own"}, {}, 0)
            for seq, path in enumerate(cgroups)
        ],
    )
    labelled = enrich.attach_pod_labels(
        points, make_df(spark, PODS_SCHEMA, [("abc", {"app": "web", "k": ""})])
    )
    assert values(labelled, "tags") == [{"id": cgroups[0], "app": "web", "k": "own"}]


@pytest.mark.parametrize("strict", [True, False])
def test_unknown_pod_fails_lookup_only_in_strict_mode(spark, strict):
    requests = spark.sql(
        "VALUES (1, array('a', 'x', 'a')), (2, array('a')), (3, array()), (4, NULL) AS t(request_id, pod_ids)"
    )
    responses = enrich.lookup_pod_labels(
        requests, make_df(spark, PODS_SCHEMA, [("a", {})]), strict
    )
    lenient = not strict
    assert values(responses, "request_id", "pos", "labels", "ok") == [
        (1, 0, {}, lenient),
        (1, 1, None, lenient),
        (1, 2, {}, lenient),
        (2, 0, {}, True),
        (3, None, None, True),
        (4, None, None, False),
    ]


def test_every_rule_can_be_scoped(spark):
    schema = "measurement STRING, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>, ts_ns BIGINT"
    df = make_df(
        spark,
        schema,
        [("in", {"a": "1"}, {}, 14), ("in", {}, {}, 14), ("out", {}, {}, 14)],
    )
    steps = [
        {"step": "filter_present", "tags": ["a"]},
        {"step": "filter_measurement", "globs": "i*"},
        {"step": "add_tags", "tags": {"b": "2"}},
        {"step": "round_time", "precision_ns": 10},
    ]
    transformed = apply_point_rules(
        df, [step | {"where": {"measurement": "in"}} for step in steps]
    )
    assert values(transformed, "measurement", "tags.b", "ts_ns") == [
        ("in", "2", 10),
        ("out", None, 14),
    ]
