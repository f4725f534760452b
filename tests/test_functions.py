import bisect
import random
from datetime import datetime
from zoneinfo import ZoneInfo

from rackwatt.functions import numbers, tags, text, times
from rackwatt.functions.arrays import count_below
from tests.rows import SECOND, make_df, settings, values


def evaluate(spark, expression: str, data_type: str, inputs) -> list:
    df = make_df(spark, f"n INT, x {data_type}", list(enumerate(inputs)))
    return [result for _, result in values(df, "n", expression)]


def assert_evaluates_to(spark, expression: str, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, cases), strict=True))
        == cases
    )


def test_quoted_literals_preserve_special_characters(spark):
    edge_cases = [
        "it's",
        "back\\slash\\",
        "100\\% _",
        "line\nfeed\0",
        "${spark.master}",
        "点検",
        "",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(text.quote, edge_cases)).first())
        == edge_cases
    )


def test_globs_treat_sql_wildcards_as_literals(spark):
    cases = {
        "fan": True,
        "fan\n2": True,
        "FAN1": False,
        "a_b": True,
        "axb": False,
        "5%": True,
        "50": False,
        "sd1": True,
    }
    cases |= {"n_total": True, "ntotal": False, "x_%1": True, "xy%1": False}
    assert_evaluates_to(
        spark,
        text.matches_glob("x", ["fan*", "a_b", "5%", "sd?", "*_total", "x_%?"]),
        "STRING",
        cases,
    )


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    cases = {"5": 5.0, "-.5": -0.5, "+5.": 5.0, "5.0e0": 5.0, "1E-2": 0.01}
    cases |= dict.fromkeys(
        [
            None,
            "",
            " 5",
            "5\n",
            "1,5",
            "NaN",
            "Infinity",
            "1e999",
            "5d",
            "0x10",
            "٣",
            ".",
        ]
    )
    assert_evaluates_to(spark, numbers.parse_number("x"), "STRING", cases)


def test_timestamps_round_half_up_before_and_after_epoch(spark):
    half = SECOND // 2
    cases = {half - 1: 0, half: SECOND, -half: 0, -half - 1: -SECOND, 2**63 - 1: None}
    assert_evaluates_to(spark, times.round_to_precision("x"), "BIGINT", cases)
    assert_evaluates_to(
        spark,
        times.epoch_seconds("x"),
        "BIGINT",
        {-1: -1, 0: 0, SECOND - 1: 0, -SECOND: -1},
    )


def test_iso_timestamps_are_independent_of_session_time_zone(spark):
    noon_ns = 1711886400 * SECOND
    iso_strings = [
        "2024-03-31T12:00:00.999Z",
        "2024-03-31T12:00:00",
        "2024-03-31T17:30:00+05:30",
        "2024-03-31T11:00-01",
    ]
    cases = dict.fromkeys([*iso_strings, "20240331T140000+0200"], noon_ns)
    cases |= dict.fromkeys(
        [None, "pending", "2024-03-31", "2024-02-30T00:00:00Z", "9999-01-01T00:00:00Z"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert_evaluates_to(spark, times.iso_to_ns("x"), "STRING", cases)
        assert_evaluates_to(
            spark,
            f"string({times.utc_day(times.event_time('x'))})",
            "BIGINT",
            {0: "1970-01-01", -1: "1969-12-31"},
        )


def test_local_millis_to_ns_uses_utc_offset_at_uncorrected_timestamp(spark):
    dst_transitions = (1711846800, 1729990800)
    timestamps_ms = [
        (transition + step * 1800) * 1000 + delta_ms
        for transition in dst_transitions
        for step in range(-5, 6)
        for delta_ms in (-1, 0)
    ]
    offsets = [
        datetime.fromtimestamp(ms // 1000, ZoneInfo("Europe/Berlin"))
        .utcoffset()
        .seconds
        for ms in timestamps_ms
    ]
    cases = {
        ms: ms * 10**6 - offset * SECOND
        for ms, offset in zip(timestamps_ms, offsets, strict=True)
    }
    assert_evaluates_to(
        spark,
        times.local_millis_to_ns("x", "'Europe/Berlin'"),
        "BIGINT",
        cases | {2**62: None},
    )


def test_serialize_tags_matches_reference_implementation(spark):
    def reference_serialize(tag_map: dict) -> str:
        escapes = str.maketrans({char: "\\" + char for char in "\\, ="})
        return ",".join(
            f"{k.translate(escapes)}={v.translate(escapes)}"
            for k, v in sorted(tag_map.items())
            if v
        )

    rng = random.Random(0)
    tag_keys = [
        "a",
        "a_b",
        "ab",
        "b",
        "a1",
        "a.b",
        "a b",
        "A",
        "é",
        "😀",
        "ﬁ",
    ]
    tag_values = ["x", "y", "", None, "1,2", "\\", "ü"]
    tag_maps = [
        {rng.choice(tag_keys[:limit]): rng.choice(tag_values[:limit]) for _ in range(4)}
        for limit in [4, 11] * 150
    ]
    assert evaluate(
        spark, tags.serialize_tags("x"), "MAP<STRING,STRING>", [{}, *tag_maps]
    ) == ["", *map(reference_serialize, tag_maps)]
    override_expr = tags.serialize_tags("x", {"a": "NULL", "ab": "x['b']"})
    expected = [
        reference_serialize({**tag_map, "a": None, "ab": tag_map.get("b")})
        for tag_map in tag_maps
    ]
    assert evaluate(spark, override_expr, "MAP<STRING,STRING>", tag_maps) == expected


def test_binary_search_matches_bisect(spark):
    for size in (1, 2, 7, 8, 9):
        sorted_values = list(range(0, 2 * size, 2))
        cases = {
            value: bisect.bisect_left(sorted_values, value)
            for value in range(-1, 2 * size + 1)
        }
        assert_evaluates_to(
            spark,
            count_below(f"sequence(0, {sorted_values[-1]}, 2)", "x"),
            "INT",
            cases,
        )
