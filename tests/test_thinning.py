"""Tests that value deduplication shuffles and sorts non-skewed series only once, even when a hot key is present."""

import pytest

from rackwatt.operators import dedup
from rackwatt.operators.ordered import Cuts
from rackwatt.scratch import materialize
from tests.rows import SECOND, make_df, values
from tests.usage import stages_run

NUM_ROWS = 20_000
SERIES_SCHEMA = "k STRING, ts_ns BIGINT, seq BIGINT, value DOUBLE"
SKEW_SPLITS = Cuts(
    [seconds * SECOND for seconds in (25, 100, 170)], "(k <=> 'hot')", ["k"]
)


def make_changing_samples(spark):
    """Return samples with distinct values, 1% of which belong to the series that SKEW_SPLITS splits."""
    key_expr = "IF(id % 100 = 0, 'hot', string(id % 100))"
    return spark.range(NUM_ROWS).selectExpr(
        f"{key_expr} AS k",
        f"id DIV 100 * {SECOND} AS ts_ns",
        "id AS seq",
        "id AS value",
    )


def test_hot_key_adds_no_extra_pass_over_other_series(spark):
    with stages_run(spark) as stages:
        deduped_seqs = values(
            dedup.dedup_values(
                make_changing_samples(spark), ["k"], ["value"], cuts=SKEW_SPLITS
            ),
            "seq",
        )
    assert deduped_seqs == list(range(NUM_ROWS))
    assert sum(stage.shuffled_rows for stage in stages) < 1.1 * NUM_ROWS
    assert sum(stage.written_rows for stage in stages) < 1.1 * NUM_ROWS
    assert sum(stage.read_rows for stage in stages) < 3.1 * NUM_ROWS


def get_last_materialized_plan(spark, cuts: Cuts) -> str:
    plans = []

    def capture_plan_and_materialize(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    dedup.dedup_values(
        materialize(make_changing_samples(spark), "samples"),
        ["k"],
        ["value"],
        cuts=cuts,
        store=capture_plan_and_materialize,
    )
    return plans[-1]


def test_unsplit_series_are_shuffled_and_sorted_once(spark):
    plan = get_last_materialized_plan(spark, Cuts())
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_hot_key_is_filtered_out_before_shuffling_unsplit_series(spark):
    plan = get_last_materialized_plan(spark, SKEW_SPLITS)
    pre_shuffle_plan = plan[
        plan.index("Exchange hashpartitioning(k#") : plan.index("FileScan")
    ]
    assert "Filter NOT" in pre_shuffle_plan, plan


@pytest.mark.parametrize("cuts", [Cuts(), SKEW_SPLITS], ids=["whole", "mixed"])
def test_dedup_handles_long_runs_null_keys_null_values_and_duplicates(
    spark, monkeypatch, cuts
):
    monkeypatch.setattr(dedup, "_PIECE_ROWS", 16)
    keys = ["hot", "other", "", None]
    rows = [
        (key, second * SECOND, 1000 * key_index + second, 1.0 if second < 110 else None)
        for key_index, key in enumerate(keys)
        for second in range(0, 240, 2)
    ]
    deduped_df = dedup.dedup_values(
        make_df(spark, SERIES_SCHEMA, rows + rows[::5]), ["k"], ["value"], 30, cuts=cuts
    )
    expected_seconds = [0, 30, 60, 90, 110, 140, 170, 200, 230]
    assert values(deduped_df, "seq") == [
        1000 * key_index + second
        for key_index in range(len(keys))
        for second in expected_seconds
    ]


@pytest.mark.parametrize("cuts", [Cuts(), SKEW_SPLITS], ids=["whole", "mixed"])
def test_empty_input_returns_empty_result(spark, cuts):
    deduped_df = dedup.dedup_values(
        make_df(spark, SERIES_SCHEMA, []), ["k"], ["value"], cuts=cuts
    )
    assert (deduped_df.columns, deduped_df.count()) == (
        ["k", "ts_ns", "seq", "value"],
        0,
    )
