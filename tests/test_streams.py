"""Tests that streaming results are independent of micro-batch boundaries, restarts and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rackwatt import cli
from rackwatt.catalogue import POWER_GAUGE
from rackwatt.operators.counters import counter_diff
from rackwatt.operators.enrich import attach_pod_labels
from rackwatt.operators.rules import apply_point_rules
from rackwatt.operators.scripts import dead_band
from rackwatt.plans.ingest import read_keyed_tables
from rackwatt.plans.pods import read_labelled
from rackwatt.scratch import scratch_path
from rackwatt.sinks.files import Folder
from rackwatt.sinks.quarantine import quarantine_table
from rackwatt.sinks.tables import Table, results_table
from rackwatt.sources.exporter_samples import power_series
from rackwatt.sources.tables import read_stream
from rackwatt.streaming import exporters, lines, monitoring, operators
from rackwatt.streaming.batches import TriggerConfig, stream_to_table
from tests.rows import SECOND, LandingDir, from_epoch_seconds, collect_by_time, values

ONE_FILE_PER_BATCH = TriggerConfig(max_files=1)


def make_power_sample(seq: int, seconds: int, watts: float, delay_s: int = 0) -> dict:
    return {
        "seq": seq,
        "measurement": POWER_GAUGE,
        "instance": "n",
        "tags": {"facility_id": "f"},
        "fields": {"value": str(watts)},
        "ts_ns": seconds * SECOND,
        "received_at": from_epoch_seconds(seconds + delay_s),
    }


@pytest.fixture
def samples(tmp_path) -> LandingDir:
    return LandingDir(tmp_path, "exporter_samples")


@pytest.fixture
def run_step(spark, samples, output):
    def run(process_batch):
        readings = power_series(
            read_stream(spark, samples.table, samples.path, max_files=1)
        )
        stream_to_table(readings, process_batch, output).awaitTermination()
        return results_table(spark, output).read()

    return run


@pytest.fixture
def failing_once(monkeypatch):
    """Return a helper that simulates a job crash by failing the commit to one table, then reruns the job."""

    def fail_then_retry(table: str, run_job):
        original_write_text = Folder.write_text

        def fail_table_commit(folder, file, text):
            if folder.path.endswith(table):
                raise OSError("made-up failure")
            original_write_text(folder, file, text)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(Folder, "write_text", fail_table_commit)
            run_job()
        return run_job()

    return fail_then_retry


def deltas(batch):
    return counter_diff(
        batch.rows, ["instance"], ["watts"], pair=operators.pairing(batch)
    )


@pytest.mark.usefixtures("either_split")
def test_drops_late_and_duplicate_samples_and_discards_old_state(
    samples, run_step, output
):
    for row in [
        make_power_sample(1, 0, 100),
        make_power_sample(2, 60, 160),
        make_power_sample(3, 30, 999),
        make_power_sample(2, 60, 160),
        make_power_sample(4, 90, 10),
    ]:
        samples.land(row)
    assert collect_by_time(run_step(deltas), "watts") == {60: 60, 90: -150}
    assert len(list(Path(output).glob("_state/*/load=*"))) == 2


@pytest.mark.parametrize("table", ["results", "last_sample"])
def test_output_is_exactly_once_when_batch_fails_between_writes(
    samples, run_step, failing_once, table
):
    samples.land(make_power_sample(1, 0, 100))
    run_step(deltas)
    samples.land(make_power_sample(2, 30, 110))
    samples.land(make_power_sample(3, 60, 130))
    assert collect_by_time(failing_once(table, lambda: run_step(deltas)), "watts") == {
        30: 10,
        60: 20,
    }


def test_inactive_series_state_can_expire(samples, run_step):
    samples.land(
        make_power_sample(1, 0, 100),
        {**make_power_sample(2, 61, 1), "instance": "other"},
    )
    samples.land(
        make_power_sample(3, 90, 130),
        {**make_power_sample(4, 91, 3), "instance": "other"},
    )
    emitted = run_step(
        lambda batch: operators.pairing(batch, forget_after_s=60)(
            batch.rows, ["instance"], ["watts"]
        )
    )
    assert values(emitted, "seq", "prev_watts") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 1),
    ]


def test_incomplete_cpu_dram_pair_is_buffered_across_restarts(samples, run_step):
    def process_batch(batch):
        partial_readings = batch.rows.selectExpr(
            "*",
            "IF(seq % 2 = 0, watts, NULL) AS cpu",
            "IF(seq % 2 = 1, watts, NULL) AS dram",
        )
        return operators.energy_joules(
            batch, partial_readings.drop("watts"), ["instance"], ["cpu", "dram"]
        )

    samples.land(make_power_sample(0, 0, 80))
    samples.land(
        make_power_sample(1, 0, 20),
        make_power_sample(2, 36, 90),
        make_power_sample(4, 72, 70),
    )
    assert run_step(process_batch).isEmpty()
    samples.land(make_power_sample(5, 36, 1), make_power_sample(7, 72, 10))
    assert collect_by_time(run_step(process_batch), "si_joules") == {0: 7200}


def test_dedup_interval_spans_batches_and_scratch_dirs_are_cleaned_up(
    spark, samples, run_step
):
    scratch_root = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    initial_paths = set(scratch_root.glob("*"))
    for seq, seconds in enumerate([0, 400, 700]):
        samples.land(make_power_sample(seq, seconds, 5))
    deduplicated = run_step(
        lambda batch: operators.dedup_values(
            batch, batch.rows, ["instance"], ["watts"]
        ).where("fresh")
    )
    assert list(collect_by_time(deduplicated, "watts")) == [0, 700]
    assert set(scratch_root.iterdir()) == initial_paths


def test_alert_is_stored_while_open_and_cleared_later(spark, samples, output):
    def run_alerts_job(*rows):
        samples.land(*rows)
        cli.main(
            [
                "stream-power-alerts",
                "--exporter-samples",
                samples.path,
                "--output",
                output,
                "--limit-watts",
                "200",
            ]
        )
        alerts = monitoring.alerts_table(spark, output).read()
        return values(
            alerts, "start_ts_ns / 1e9", "cleared_ts_ns / 1e9", "readings", "peak_watts"
        )

    assert (
        run_alerts_job(
            make_power_sample(1, 0, 200),
            make_power_sample(2, 10, 350),
            make_power_sample(3, 20, 201),
        )
        == []
    )
    assert run_alerts_job(
        make_power_sample(4, 15, 0), make_power_sample(5, 30, 220)
    ) == [(10, None, 3, 350)]
    assert run_alerts_job(
        make_power_sample(6, 40, 210),
        make_power_sample(7, 50, 200),
        make_power_sample(8, 60, 900),
    ) == [(10, 50, 4, 350)]


def test_windows_count_replayed_batch_once_and_quarantine_late_rows(
    spark, samples, output, failing_once
):
    samples.land(
        make_power_sample(1, 10, 100), make_power_sample(2, 20, 999, delay_s=601)
    )
    samples.land(
        make_power_sample(3, 10, 777), make_power_sample(4, 20, 300, delay_s=600)
    )
    failing_once(
        "seen",
        lambda: monitoring.start_power_windows(
            spark, samples.path, output, pace=ONE_FILE_PER_BATCH
        ).awaitTermination(),
    )
    windows = monitoring.power_windows_table(spark, output).read()
    assert values(windows, "unix_seconds(window_start)", "readings", "mean_watts") == [
        (-600, 2, 200),
        (-300, 2, 200),
        (0, 2, 200),
    ]
    assert values(quarantine_table(spark, output).read(), "payload_id", "reason") == [
        (2, "too_late")
    ]


def test_latest_row_is_preserved_after_lost_checkpoint_commit_and_late_row(
    spark, samples, output
):
    samples.land(make_power_sample(1, 60, 100))
    exporters.start_latest(spark, samples.path, output).awaitTermination()
    for commit_file in Path(output, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    samples.land(make_power_sample(2, 30, 200))
    exporters.start_latest(spark, samples.path, output).awaitTermination()
    assert values(exporters.latest_table(spark, output).read(), "seq", "raw_value") == [
        (1, "100")
    ]


def test_stored_emissions_are_updated_for_late_and_revised_factors(
    spark, samples, tmp_path, output
):
    polls = LandingDir(tmp_path, "grid_polls")

    def run_carbon_job():
        exporters.start_carbon(
            spark, samples.path, polls.path, output
        ).awaitTermination()
        return values(exporters.carbon_table(spark, output).read(), "kwh", "grams")

    samples.land(make_power_sample(1, 0, 1), make_power_sample(2, 1800, 4000))
    assert run_carbon_job() == [(2, None)]
    for poll_id, factor, grams in [(5, 100, 200), (9, 150, 300), (7, 1, 300)]:
        body = f'{{"history":[{{"datetime":"1970-01-01T00:00:00Z","carbonIntensity":{factor}}}]}}'
        polls.land((poll_id, "f", "carbon-intensity", from_epoch_seconds(0), body))
        assert run_carbon_job() == [(2, grams)]


def test_late_point_merges_two_stored_sessions(spark, tmp_path, output):
    points = LandingDir(tmp_path, "host_points")
    for batch in ([(1, 0), (2, 600)], [(2, 600), (3, 300)]):
        points.land(
            *(
                {"seq": seq, "server_id": "s", "ts_ns": seconds * SECOND}
                for seq, seconds in batch
            )
        )
    monitoring.start_sessions(
        spark, points.path, output, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert values(monitoring.sessions_table(spark, output).read()) == [
        ("s", 0, 600 * SECOND, 3)
    ]


def test_ingest_deduplicates_and_accepts_out_of_order_sequence_numbers(
    spark, tmp_path, output
):
    metric_lines = LandingDir(tmp_path, "metric_lines")
    for seqs in ([5, 9], [1, 5]):
        metric_lines.land(
            *(
                (
                    seq,
                    "exporter",
                    f"{POWER_GAUGE},instance=n value=1 1",
                    from_epoch_seconds(0),
                )
                for seq in seqs
            )
        )
    lines.start_ingest(
        spark, metric_lines.path, output, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert values(read_keyed_tables(spark, output), "seq") == [1, 5, 9]


def test_running_stream_picks_up_new_listings(spark, tmp_path, output):
    metric_lines = LandingDir(tmp_path, "metric_lines")
    listings = LandingDir(tmp_path, "container_listings")
    line = "m,id=cri-containerd-p.scope v=1 1"
    metric_lines.land((1, "container", line, from_epoch_seconds(10)))
    query = lines.start_pod_labels(
        spark,
        metric_lines.path,
        listings.path,
        output,
        TriggerConfig("100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        listings.land(
            (
                7,
                "s",
                from_epoch_seconds(20),
                '{"containers":[{"podSandboxId":"p","labels":{"app":"web"}}]}',
            )
        )
        query.processAllAvailable()
        metric_lines.land(
            (2, "container", line, from_epoch_seconds(19)),
            (3, "container", line, from_epoch_seconds(20)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(read_labelled(spark, output), "seq", "listing_id") == [(3, 7)]


@pytest.fixture
def loads_read(monkeypatch) -> dict[str, list[int]]:
    """Record the number of loads opened by each read, keyed by table name."""
    counts, open_loads = {}, Table._files

    def count_and_open_loads(table, ids, schema):
        counts.setdefault(Path(table.path).name, []).append(len(ids))
        return open_loads(table, ids, schema)

    monkeypatch.setattr(Table, "_files", count_and_open_loads)
    return counts


def test_load_count_stays_bounded_in_long_running_stream(
    spark, samples, output, monkeypatch, loads_read
):
    monkeypatch.setattr("rackwatt.sinks.tables.MANY_LOADS", 3)
    for seq in range(7):
        samples.land({**make_power_sample(seq, seq, seq), "instance": f"n{seq % 4}"})
    exporters.start_latest(
        spark, samples.path, output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert values(exporters.latest_table(spark, output).read(), "seq") == [3, 4, 5, 6]
    assert max(loads_read["latest"]) == 3


def test_batch_reads_only_sessions_within_gap_limit(
    spark, tmp_path, output, loads_read
):
    points = LandingDir(tmp_path, "host_points")
    for seq, seconds in enumerate([0, 1000, 2000, 2300]):
        points.land({"seq": seq, "server_id": "s", "ts_ns": seconds * SECOND})
    monitoring.start_sessions(
        spark, points.path, output, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert max(loads_read["sessions"] + loads_read["seen"]) == 1
    assert values(monitoring.sessions_table(spark, output).read(), "points") == [
        1,
        1,
        2,
    ]


def test_batch_reads_only_recent_pod_observations_unless_line_is_late(
    spark, tmp_path, output, loads_read
):
    metric_lines = LandingDir(tmp_path, "metric_lines")
    listings = LandingDir(tmp_path, "container_listings")

    def run_pod_labels_job(
        seq: int, listed_pod_id: str, listed_s: int, lookup_pod_id: str, received_s: int
    ) -> None:
        listings.land(
            (
                seq,
                "s",
                from_epoch_seconds(listed_s),
                f'{{"containers":[{{"podSandboxId":"{listed_pod_id}","labels":{{}}}}]}}',
            )
        )
        metric_lines.land(
            (
                seq,
                "container",
                f"m,id=cri-containerd-{lookup_pod_id}.scope v=1 1",
                from_epoch_seconds(received_s),
            )
        )
        lines.start_pod_labels(
            spark, metric_lines.path, listings.path, output
        ).awaitTermination()

    for seq, listed_pod_id in enumerate("pqqq"):
        run_pod_labels_job(seq, listed_pod_id, 100 * seq, "p", 100 * seq + 50)
    assert max(loads_read["pod_sightings"]) == 2
    run_pod_labels_job(4, "q", 400, "q", 150)
    assert values(read_labelled(spark, output), "seq", "listing_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_interval_totals_aggregate_devices_across_batches(spark, samples, output):
    def make_transmit_sample(
        seq: int, device: str, seconds: int, total_bytes: int
    ) -> dict:
        return {
            **make_power_sample(seq, seconds, total_bytes),
            "measurement": "node_network_transmit_bytes_total",
            "device": device,
        }

    samples.land(
        make_transmit_sample(1, "a", 0, 0),
        make_transmit_sample(2, "b", 0, 0),
        make_transmit_sample(3, "a", 30, 5),
        make_transmit_sample(4, "a", 9000, 4),
    )
    samples.land(
        make_transmit_sample(5, "b", 30, 7), make_transmit_sample(6, "a", 30, 99)
    )
    exporters.start_interval_totals(
        spark, samples.path, output, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    totals = exporters.interval_totals_table(spark, output).read()
    assert values(totals, "ts_ns / 1e9", "total", "parts") == [
        (30, 12, 2),
        (9000, -1, 1),
    ]


def collect_stream(spark, stream, output):
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{output}/rows").awaitTermination()
    return spark.read.parquet(f"{output}/rows")


def test_streaming_script_state_persists_across_restarts(samples, run_step):
    def process_batch(batch):
        schema = "ts_ns BIGINT, skipped BIGINT"
        return operators.apply_per_series(
            batch, batch.rows, ["instance"], dead_band, schema, {"band": 25}
        )

    samples.land(make_power_sample(2, 10, 110), make_power_sample(1, 0, 100))
    run_step(process_batch)
    samples.land({**make_power_sample(3, 7, 1), "instance": "other"})
    samples.land(
        make_power_sample(4, 5, 900),
        make_power_sample(5, 20, 124),
        make_power_sample(6, 30, 75),
    )
    assert collect_by_time(run_step(process_batch), "skipped") == {0: 0, 7: 0, 30: 2}
