import random

import pytest

from rackwatt.operators import counters, dedup, energy, ordered, scripts
from rackwatt.operators.joins import asof_join
from rackwatt.operators.ranks import exact_percentile
from rackwatt.operators.scripts import apply_per_series, dead_band
from rackwatt.operators.sessions import merge_spans, points_to_spans
from tests.rows import (
    SECOND,
    make_df,
    collect_by_time,
    make_series_df,
    settings,
    values,
)

SERIES_SCHEMA = "k STRING, ts_ns BIGINT, seq BIGINT, value DOUBLE"
with_both_split_modes = pytest.mark.usefixtures("either_split")


def random_samples(
    seed: int, size: int, span_s: int, levels: list[float]
) -> list[tuple]:
    """Generate shuffled samples around the epoch, including a null key, tied timestamps and duplicate rows."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.randrange(-span_s, span_s) * SECOND,
            7 * seq - 50,
            rng.choice(levels),
        )
        for seq in range(size)
    ]
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def sort_distinct(rows: list[tuple], *column_indices: int) -> list[tuple]:
    return sorted(set(rows), key=lambda row: [row[index] for index in column_indices])


@with_both_split_modes
def test_previous_row_by_time_and_arrival_order_matches_reference(spark):
    rows = random_samples(1, 600, 400, [1.0, 2.0, 3.0])
    for operator, sort_indices in (
        (ordered.with_previous, (1, 2)),
        (ordered.with_previous_arrival, (2,)),
    ):
        latest_by_key, expected = {}, []
        for key, ts_ns, seq, value in sort_distinct(rows, *sort_indices):
            if key not in latest_by_key or ts_ns > latest_by_key[key][0]:
                expected.append((seq, *latest_by_key.get(key, (None, None))))
                latest_by_key[key] = (ts_ns, value)
        paired = operator(make_df(spark, SERIES_SCHEMA, rows), ["k"], ["value"])
        assert values(paired, "seq", "prev_ts_ns", "prev_value") == sorted(expected)


@with_both_split_modes
@pytest.mark.parametrize(
    "levels",
    [[5.0], [5.0] * 300 + [6.0], [5.0, 5.0, 6.0]],
    ids=["flat", "steady", "restless"],
)
def test_dedup_values_matches_reference(spark, levels, monkeypatch):
    monkeypatch.setattr(dedup, "_PIECE_ROWS", 64)
    resends = [("a", 90 * SECOND, 10**6 + i, levels[-(i % 3) // 2]) for i in range(300)]
    rows = random_samples(2, 3000, 2000, levels) + resends
    last_emitted, expected = {}, []
    for key, ts_ns, seq, value in sort_distinct(rows, 1, 2):
        if (
            key not in last_emitted
            or value != last_emitted[key][1]
            or ts_ns - last_emitted[key][0] >= 30 * SECOND
        ):
            last_emitted[key] = (ts_ns, value)
            expected.append(seq)
    assert values(
        dedup.dedup_values(make_df(spark, SERIES_SCHEMA, rows), ["k"], ["value"], 30),
        "seq",
    ) == sorted(expected)


def test_dedup_interval_starts_at_last_emitted_sample(spark):
    samples = make_series_df(
        spark, (0, 5), (400, 5), (700, 5), (1250, 5), (1300, 5), (1310, 6)
    )
    assert list(collect_by_time(dedup.dedup_values(samples, ["k"], ["value"]))) == [
        0,
        700,
        1300,
        1310,
    ]


@with_both_split_modes
def test_out_of_order_timestamp_is_stale_but_not_repeated(spark):
    samples = make_series_df(spark, (10, 1), (10, 2), (20, 3), (10, 4))
    assert values(dedup.drop_repeated_clock(samples, ["k"]), "seq") == [0, 2, 3]
    assert values(dedup.drop_stale(samples, ["k"]), "seq") == [0, 2]


def test_counters_convert_to_deltas_rates_and_fractions(spark):
    def apply(operator, *samples):
        return collect_by_time(
            operator(make_series_df(spark, *samples), ["k"], ["value"])
        )

    assert apply(counters.counter_delta, (0, 100), (60, 10), (30, 160)) == {
        30: 60,
        60: -150,
    }
    assert apply(counters.counter_rate, (0, 10), (30, 25), (30, 99), (60, 85)) == {
        30: 0.5,
        60: 2,
    }
    assert apply(counters.busy_fraction, (0, 100), (40, 130), (80, 180)) == {
        40: 0.25,
        80: -0.25,
    }


def test_integer_counters_beyond_double_precision_stay_exact(spark):
    samples = make_df(
        spark,
        "k STRING, ts_ns BIGINT, seq BIGINT, n BIGINT",
        [("a", 0, 0, 2**62), ("a", 1, 1, 2**62 + 1)],
    )
    assert values(counters.counter_delta(samples, ["k"], ["n"]), "n") == [1.0]


def test_hourly_rate_converts_meter_readings_to_mean_power(spark):
    readings = make_series_df(spark, (0, 1000), (1800, 1500))
    assert collect_by_time(
        counters.hourly_rate(readings, ["k"], "value"), "per_hour"
    ) == {1800: 1000}
    assert collect_by_time(
        counters.hourly_rate(readings, ["k"], "value", diff=False), "per_hour"
    ) == {1800: 3000}
    assert collect_by_time(
        counters.hourly_rate(readings, ["k"], "value", rate=False), "amount"
    ) == {1800: 500}


def test_non_idle_fraction_sums_modes_by_requested_keys(spark):
    seconds_by_mode = {"user": 10.0, "system": 5.0, "idle": 25.0, None: 9.0}
    rows = [
        ("n", "0", mode, seq * 40 * SECOND, seq, seconds * seq)
        for mode, seconds in seconds_by_mode.items()
        for seq in (0, 1)
    ]
    samples = make_df(
        spark,
        "instance STRING, cpu STRING, mode STRING, ts_ns BIGINT, seq BIGINT, value DOUBLE",
        rows,
    )
    assert values(counters.non_idle_fraction(samples), "fraction") == [0.375]
    assert values(
        counters.non_idle_fraction(samples, ["instance", "cpu", "mode"]), "fraction"
    ) == [0.125, 0.25]


def test_energy_kwh_uses_later_reading_whole_seconds_and_gaps_under_a_day(spark):
    readings = make_series_df(
        spark,
        (0.9, 100),
        (1800, 200),
        (88200, 300),
        (91800, 400),
        (91800.5, 9),
        value="watts",
    )
    assert collect_by_time(energy.energy_kwh(readings, ["k"]), "kwh") == {
        1800: 0.1,
        91800: 0.4,
        91800.5: 0,
    }


def test_server_energy_uses_earlier_reading_for_both_units(spark):
    joules = energy.server_energy_joules(
        make_series_df(spark, (0, 100), (36, 200), (72, 50), value="watts"), ["k"]
    )
    assert values(joules, "ts_ns", "joules", "si_joules") == [
        (0, 3_600_000, 3600),
        (36 * SECOND, 7_200_000, 7200),
    ]


def test_cpu_energy_skips_timestamps_with_incomplete_cpu_dram_pair(spark):
    readings = [
        (0, 80.0, None),
        (0, None, 20.0),
        (36, 90.0, None),
        (72, 70.0, 10.0),
        (0, 999.0, 999.0),
    ]
    rows = [
        ("a", None, seconds * SECOND, seq, cpu, dram)
        for seq, (seconds, cpu, dram) in enumerate(readings)
    ]
    packages = make_df(
        spark,
        "k STRING, package STRING, ts_ns BIGINT, seq BIGINT, cpu_watts DOUBLE, dram_watts DOUBLE",
        rows,
    )
    assert collect_by_time(energy.cpu_energy_joules(packages, ["k"]), "joules") == {
        0: 7_200_000
    }


def test_gpu_energy_sums_across_gpus(spark):
    gpus = make_series_df(
        spark, (0, 50), (0, 70), (36, 60), (36, 80), value="watts"
    ).selectExpr("*", "seq % 2 AS gpu")
    assert collect_by_time(energy.gpu_energy_joules(gpus, ["k"]), "joules") == {
        0: 4_320_000
    }


@with_both_split_modes
def test_asof_join_matches_reference(spark):
    rows = sort_distinct(random_samples(3, 300, 400, [0.0]), 2)
    changes = random_samples(4, 30, 300, [1.0, 2.0, 3.0])

    def get_value_as_of(key, ts_ns):
        candidates = [
            (seq, value)
            for change_key, valid_from, seq, value in changes
            if change_key == key and valid_from <= ts_ns
        ]
        return max(candidates)[1] if candidates else None

    joined = asof_join(
        make_df(spark, SERIES_SCHEMA, rows).drop("value"),
        make_df(spark, SERIES_SCHEMA, changes),
        ["k"],
        ["value"],
        version=["seq"],
    )
    assert values(joined, "seq", "value") == [
        (seq, get_value_as_of(key, ts_ns)) for key, ts_ns, seq, _ in rows
    ]


@pytest.mark.parametrize(
    ("percent", "accuracy"), [(95, 10000), (95, 20), (50, 10), (1, 10), (100, 50)]
)
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, percent, accuracy):
    rng = random.Random(5)
    groups = {
        None: [rng.random() for _ in range(4000)],
        "one": [7.0],
        "ties": rng.choices([1.0, 2.0, 3.0], k=999),
    }
    df = make_df(
        spark,
        "k STRING, value DOUBLE",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = {
        key: sorted(group)[-(-percent * len(group) // 100) - 1]
        for key, group in groups.items()
    }
    assert (
        dict(
            values(
                exact_percentile(df, ["k"], "value", percent, accuracy),
                "k",
                "percentile",
            )
        )
        == expected
    )


def test_session_gap_limit_is_inclusive(spark):
    points = make_series_df(
        spark, *((seconds, 0) for seconds in (-1, 299, 599, 899.001, 900, 2000))
    )
    sessions = merge_spans(points_to_spans(points, ["k"]), ["k"], 300)
    assert values(sessions, "first_ts_ns / 1e9", "last_ts_ns / 1e9", "points") == [
        (-1, 599, 3),
        (899.001, 900, 2),
        (2000, 2000, 1),
    ]


@with_both_split_modes
def test_cumulative_script_state_persists_across_batches_and_blocks(spark):
    def emit_every_nth_twice(row, state, n):
        state["seen"] = state.get("seen", 0) + 1
        return [row, row] if state["seen"] % n == 0 else None

    rows = sort_distinct(random_samples(6, 200, 400, [1.0]), 1, 2)
    expected = [
        row[2]
        for key in ("a", "b", None)
        for row in [row for row in rows if row[0] == key][2::3]
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        samples = make_df(spark, SERIES_SCHEMA, rows[::-1])
        emitted = apply_per_series(
            samples,
            ["k"],
            emit_every_nth_twice,
            "seq BIGINT",
            {"n": 3},
            may_start_cold=True,
        )
        assert values(emitted, "seq") == sorted(expected * 2)


@with_both_split_modes
def test_dead_band_matches_reference(spark):
    rows = sort_distinct(
        random_samples(7, 400, 400, [100.0, 110.0, 125.0, 140.0, 400.0]), 1, 2
    )
    state_by_key, expected = {}, []
    for key, _, seq, watts in rows:
        baseline, skipped = state_by_key.get(key, (None, 0))
        should_emit = baseline is None or abs(watts - baseline) >= 25
        state_by_key[key] = (watts, 0) if should_emit else (baseline, skipped + 1)
        expected += [(seq, skipped)] if should_emit else []
    readings = make_df(spark, SERIES_SCHEMA, rows).withColumnRenamed("value", "watts")
    schema = "seq BIGINT, skipped BIGINT"
    emitted = apply_per_series(
        readings, ["k"], dead_band, schema, {"band": 25}, may_start_cold=True
    )
    assert values(emitted) == sorted(expected)


@with_both_split_modes
def test_script_without_cold_start_always_begins_at_first_row(spark):
    def subtract_initial_value(row, state):
        if row["seq"] == 0:
            state["opening"] = row["value"]
        yield {"excess": row["value"] - state["opening"]}

    samples = make_series_df(spark, *((second, 7 + second) for second in range(400)))
    assert values(
        apply_per_series(samples, ["k"], subtract_initial_value, "excess DOUBLE"),
        "excess",
    ) == list(range(400))


def test_steady_skewed_series_takes_fixed_number_of_passes(spark, monkeypatch):
    passes, run_blocks = [], scripts.run_blocks
    monkeypatch.setattr(
        scripts,
        "run_blocks",
        lambda df, **kwargs: passes.append(df) or run_blocks(df, **kwargs),
    )
    readings = make_series_df(
        spark, *((second, 100) for second in range(400)), (400, 200), value="watts"
    )
    with settings(spark, {ordered.SPLIT_SETTING: "always"}):
        emitted = apply_per_series(
            readings,
            ["k"],
            dead_band,
            "skipped BIGINT",
            {"band": 25},
            may_start_cold=True,
        )
    assert values(emitted, "skipped") == [0, 399]
    assert len(passes) == 4


def test_rejects_split_boundaries_computed_for_different_keys(spark):
    with pytest.raises(ValueError, match="do not fit"):
        ordered.with_previous(
            make_series_df(spark), ["k"], cuts=ordered.Cuts([5], "seq = 1", ["seq"])
        )
