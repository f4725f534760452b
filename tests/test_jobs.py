"""Tests for batch job outputs (buckets, text files, quarantine tables and reports), including reruns."""

import json
from pathlib import Path

import pytest

from rackwatt import cli
from rackwatt.catalogue import POWER_GAUGE
from rackwatt.operators.transforms import flatten_points
from rackwatt.plans import backfill, facility, host, pods
from rackwatt.plans.energy import run_energy
from rackwatt.plans.ingest import run_ingest
from rackwatt.plans.intervals import run_intervals
from rackwatt.queries import jobs_sql, series_sql
from rackwatt.queries.inputs import load, get_table_paths
from rackwatt.sinks.line_protocol import lines_table
from rackwatt.sinks.quarantine import quarantine_table, report_table
from rackwatt.sinks.tables import Table
from rackwatt.streaming.replay import split_into_batches
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    SECOND,
    list_data_files,
    make_df,
    from_epoch_seconds,
    land,
    values,
)

SITE_TAGS = "country_code=NL,facility_id=f,rack_id=r,server_id=s"


def get_quarantine_reasons(spark, output):
    return values(quarantine_table(spark, output).read(), "payload_id", "reason")


def write_metric_lines(directory, feed, *lines):
    return land(
        directory / "lines.parquet",
        "metric_lines",
        [(seq, feed, line, None) for seq, line in enumerate(lines)],
    )


def test_host_job_rerun_leaves_buckets_unchanged(spark, odd_dir, output):
    table_paths = get_table_paths(odd_dir, "host_points", "scrape_pages")
    host.run_host(spark, **table_paths, output=output)
    files_before = list_data_files(f"{output}/buckets")
    assert_same_rows(
        host.run_host(spark, **table_paths, output=output),
        run_sql(jobs_sql.HOST_METRICS, odd_dir),
    )
    assert list_data_files(f"{output}/buckets") == files_before
    assert len(list(Path(output).glob("buckets/facility_id=*"))) == 3
    assert {reason for _, reason in get_quarantine_reasons(spark, output)} == {
        "malformed"
    }


def test_rerun_with_late_point_corrects_counter_increase(spark, tmp_path, output):
    def run_job(*readings):
        series_keys = {
            "server_id": "s",
            "facility_id": "f",
            "measurement": "net",
            "tags": {"interface": "eno1"},
        }
        rows = [
            {
                **series_keys,
                "seq": seq,
                "ts_ns": seconds * SECOND,
                "fields": {"bytes_sent": bytes_sent},
            }
            for seq, (seconds, bytes_sent) in enumerate(readings)
        ]
        points_path = land(tmp_path / f"{len(rows)}.parquet", "host_points", rows)
        return values(
            host.run_host(
                spark,
                points_path,
                land(tmp_path / "pages.parquet", "scrape_pages", []),
                output,
            ),
            "ts_ns / 1e9",
            "value",
        )

    assert run_job((0, 0.0), (60, 100.0)) == [(60, 100)]
    assert run_job((0, 0.0), (60, 100.0), (30, 70.0)) == [(30, 70), (60, 30)]


def test_ingest_quarantines_with_reasons_and_overwrites_tables_on_rerun(
    spark, tmp_path, output
):
    valid_line = f"{POWER_GAUGE},instance=n value=5i 1"
    lines_path = write_metric_lines(
        tmp_path,
        "exporter",
        valid_line,
        "cut off",
        "other,instance=n value=1 1",
        f"{POWER_GAUGE} value=1 1",
    )
    assert values(run_ingest(spark, lines_path, output), "seq", "value") == [(0, 5.0)]
    assert get_quarantine_reasons(spark, output) == [
        (1, "malformed"),
        (2, "unknown_measurement"),
        (3, "missing_key"),
    ]
    assert Path(output, "tables", f"measurement={POWER_GAUGE}").is_dir()
    assert values(
        run_ingest(spark, lines_path, output, {"other": ["instance"]}), "seq"
    ) == [2]


@pytest.mark.parametrize(
    ("cpu_modes", "expected"), [(False, []), (True, [("cpu_not_idle_fraction", 0.25)])]
)
def test_intervals_job_outputs_cpu_modes_only_when_enabled(
    spark, tmp_path, output, cpu_modes, expected
):
    series_keys = [
        f"node_cpu_seconds_total,instance=n,cpu=0,mode={mode}"
        for mode in ("user", "idle")
    ]
    lines = [
        f"{series_key} value={10 * step} {40 * step * SECOND}"
        for series_key in series_keys
        for step in (0, 1)
    ]
    result_df = run_intervals(
        spark, write_metric_lines(tmp_path, "exporter", *lines), output, cpu_modes
    )
    assert values(result_df, "field", "value") == expected


def test_energy_lines_include_only_site_tags(spark, tmp_path, output):
    sensor = "ipmi_sensor,name=instantaneous_power_reading"
    lines = [
        f"{sensor},{SITE_TAGS} value=100 0",
        f"{sensor},{SITE_TAGS} value=5 {36 * SECOND}",
        f"{sensor} value=1 5",
        "mem used=1 5",
    ]
    run_energy(spark, write_metric_lines(tmp_path, "sensor", *lines), output)
    assert values(lines_table(spark, output).read(), "line") == [
        f"server,{SITE_TAGS} server_energy_consumption_joules=3600000.0 0"
    ]
    assert get_quarantine_reasons(spark, output) == [(2, "missing_site_tag")]


def test_pod_jobs_write_escaped_lines_reports_and_ordered_responses(
    spark, tmp_path, output
):
    containers = [
        {"podSandboxId": "a", "labels": {"team": "x, y"}},
        {"podSandboxId": "b", "labels": {}},
    ]
    listings_path = land(
        tmp_path / "pods.parquet",
        "container_listings",
        [{"listing_id": 1, "body": json.dumps({"containers": containers})}],
    )
    lines_path = write_metric_lines(
        tmp_path,
        "container",
        'm,id=cri-containerd-a.scope n=1i,note="a b" 5',
        "m,id=/ n=1 5",
    )
    pods.run_pod_labels(spark, lines_path, listings_path, output)
    assert values(lines_table(spark, output).read(), "line") == [
        r'm,id=cri-containerd-a.scope,team=x\,\ y n=1i,note="a b" 5'
    ]
    assert values(
        report_table(spark, output, "unresolved_pods").read(), "cgroup", "reason"
    ) == [("/", "no_scope")]

    requests = [
        {"request_id": request_id, "body": json.dumps({"pod_id": pod_ids})}
        for request_id, pod_ids in enumerate([["b", "a", "b"], ["a", "z"], []])
    ]
    pods.run_label_lookup(
        spark,
        land(tmp_path / "asked.parquet", "label_requests", requests),
        listings_path,
        output,
    )
    responses = values(
        Table(spark, f"{output}/responses", file_format="text").read(), "response"
    )
    assert list(map(json.loads, responses)) == [
        {"request_id": 0, "result": [{}, {"team": "x, y"}, {}]},
        {"request_id": 2, "result": []},
    ]


def test_meter_job_reports_unresolved_hosts_and_missing_items(spark, odd_dir, output):
    facility.run_items(
        spark,
        **get_table_paths(odd_dir, "item_polls", "monitor_hosts", "facilities"),
        output=output,
    )
    assert values(report_table(spark, output, "unresolved_hosts").read()) == [
        ("twins", "meters", 2)
    ]
    assert_same_rows(
        report_table(spark, output, "missing_items").read(),
        run_sql(jobs_sql.MISSING_ITEMS, odd_dir),
    )
    assert {"error", "invalid_item", "unreadable"} <= {
        reason for _, reason in get_quarantine_reasons(spark, output)
    }


def test_grid_upsert_handles_out_of_order_and_replayed_batches(spark, odd_dir, output):
    first_batch, second_batch = split_into_batches(
        load(spark, odd_dir, "grid_polls"), "poll_id", 2
    )
    for polls_df in (second_batch, first_batch, first_batch):
        facility.upsert_grid_values(
            polls_df, load(spark, odd_dir, "facilities"), output
        )
    assert_same_rows(
        facility.grid_table(spark, output).read().drop("pos"),
        run_sql(jobs_sql.GRID_METRICS, odd_dir),
    )


def test_energy_upsert_handles_interleaved_batches_and_replay_is_noop(
    spark, odd_dir, output
):
    for remainder in (1, 0, 0):
        files_before = list_data_files(output)
        backfill.upsert_energy(
            load(spark, odd_dir, "exporter_samples").where(
                f"pmod(seq, 2) = {remainder}"
            ),
            output,
        )
    assert list_data_files(output) == files_before
    stored_df = backfill.energy_table(spark, output).read()
    assert_same_rows(
        stored_df, run_sql(series_sql.ENERGY_KWH, odd_dir).select(stored_df.columns)
    )


def test_label_history_upsert_is_idempotent(spark, odd_dir, output):
    first_batch, second_batch = split_into_batches(
        load(spark, odd_dir, "container_listings"), "listing_id", 2
    )
    for listings_df in (
        first_batch,
        first_batch.unionByName(second_batch),
        first_batch,
    ):
        pods.upsert_label_history(listings_df, output)
    history_df = pods.history_table(spark, output).read().drop("last_listing_id")
    assert_same_rows(history_df, run_sql(jobs_sql.POD_LABEL_HISTORY, odd_dir))


def test_late_listing_is_inserted_into_label_history_in_order(spark, output):
    for listing_id, team in [(1, "a"), (3, "a"), (2, "b")]:
        body = json.dumps(
            {"containers": [{"podSandboxId": "p", "labels": {"team": team}}]}
        )
        pods.upsert_label_history(
            make_df(
                spark,
                "container_listings",
                [(listing_id, "s", from_epoch_seconds(listing_id), body)],
            ),
            output,
        )
    history_df = pods.history_table(spark, output).read()
    assert values(
        history_df,
        "version",
        "labels",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    ) == [
        (1, "team=a", 1, 2),
        (2, "team=b", 2, 3),
        (3, "team=a", 3, None),
    ]


def test_text_output_can_be_ingested_and_unwritable_rows_are_quarantined(
    spark, tmp_path, output
):
    lines = [
        f"{POWER_GAUGE},instance={name} value=1000 {s * SECOND}"
        for name in ("n", "a\tb")
        for s in (0, 3600)
    ]
    run_intervals(spark, write_metric_lines(tmp_path, "exporter", *lines), output)
    assert [reason for _, reason in get_quarantine_reasons(spark, output)] == [
        "control_character"
    ]
    stored_df = run_ingest(
        spark, f"{output}/lines", f"{output}-next", {"server": ["instance"]}, text=True
    )
    assert values(stored_df, "measurement", "instance", "ts_ns") == [
        ("server", "n", 3600 * SECOND)
    ]


def test_cli_reports_missing_inputs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["host", "--host-points", "somewhere", "--output", "elsewhere"])
    assert "scrape_pages" in capsys.readouterr().err
