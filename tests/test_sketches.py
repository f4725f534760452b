"""Tests that compare the approximate reports with exact counts and ranks."""

import pytest

from rackwatt.analytics import sketches
from rackwatt.queries import jobs, reports
from rackwatt.queries.common_sql import utc_date, tag_text
from tests.comparison import run_sql
from tests.rows import values


def test_daily_and_total_cardinality_estimates_are_within_tolerance(spark, odd_dir):
    exact_counts = run_sql(
        f"""SELECT facility_id, utc_day, count(DISTINCT (server_id, measurement, text)) AS series
        FROM (SELECT *, {utc_date()} AS utc_day, {tag_text()} AS text FROM host_points)
        GROUP BY facility_id, ROLLUP (utc_day)""",
        odd_dir,
    )
    expected = {
        (row["facility_id"], row["utc_day"]): pytest.approx(row["series"], 0.02)
        for row in exact_counts.to_pylist()
    }
    assert {
        row[:2]: row[2]
        for row in values(reports.approx_series_cardinality(spark, odd_dir))
    } == expected


def test_series_in_overlapping_loads_are_counted_once(spark, output):
    for start in (0, 20_000):
        points = spark.range(start, start + 40_000).selectExpr(
            "'f' AS facility_id",
            "'s' AS server_id",
            "'m' AS measurement",
            "map('n', string(id)) AS tags",
            "0L AS ts_ns",
        )
        sketches.load_series_sketches(points, output)
    estimate = sketches.count_series(
        sketches.series_sketch_table(spark, output).read(), ["facility_id"]
    )
    assert values(estimate, "series") == [pytest.approx(60_000, 0.03)]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = (
        jobs.host_gauge_metrics(spark, data_dir)
        .toPandas()
        .groupby(["facility_id", "field"])
        .value
    )
    report_rows = values(reports.approx_metric_quantiles(spark, data_dir))
    assert len(report_rows) == len(groups)
    for facility_id, field, point_count, *quantiles in report_rows:
        group = groups.get_group((facility_id, field))
        assert point_count == len(group)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (group == value).any()
            assert (
                (group < value).mean() - 0.005
                <= probability
                <= (group <= value).mean() + 0.005
            )
