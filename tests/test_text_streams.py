import os
from pathlib import Path

import pytest

from rackwatt import cli
from rackwatt.catalogue import POWER_GAUGE, POWER_SENSOR
from rackwatt.plans.ingest import read_keyed_tables
from rackwatt.plans.pods import read_labelled
from rackwatt.sinks.quarantine import quarantine_table
from rackwatt.sinks.tables import results_table
from tests import site
from tests.rows import SECOND, LandingDir, values


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "text").mkdir()
    return tmp_path / "text"


def write_lines(input_dir: Path, mtime: int, *lines: str) -> None:
    file = input_dir / f"{mtime:03}.txt"
    file.write_text("".join(f"{line}\n" for line in lines))
    os.utime(file, (mtime, mtime))


def run_available_now(job: str, input_dir: Path, output: str, *options: str) -> None:
    cli.main(
        [job, "--text", "--metric-lines", str(input_dir), "--output", output, *options]
    )


def test_lines_are_ingested_exactly_once_across_restart(spark, inbox, output):
    line_template = f"{POWER_GAUGE},instance=n value={{}} 1"
    write_lines(inbox, 1, line_template.format(5), "cut off", line_template.format(5))
    run_available_now("stream-ingest", inbox, output)
    write_lines(inbox, 2, line_template.format(3))
    run_available_now("stream-ingest", inbox, output)
    assert [
        value for _, value in values(read_keyed_tables(spark, output), "seq", "value")
    ] == [5, 5, 3]
    assert values(quarantine_table(spark, output).read(), "reason") == ["malformed"]


def test_interval_is_closed_by_sample_in_later_file(spark, inbox, output):
    series_key = f"ipmi_sensor,name={POWER_SENSOR},country_code=NL,facility_id=f,rack_id=r,server_id=s"
    write_lines(inbox, 1, f"{series_key} value=100 0", f"{series_key} value=999 0")
    run_available_now("stream-energy", inbox, output)
    write_lines(inbox, 2, f"{series_key} value=200 {30 * SECOND}")
    run_available_now("stream-energy", inbox, output)
    assert values(results_table(spark, output).read(), "ts_ns", "si_joules") == [
        (0, pytest.approx(3000))
    ]


def test_lines_join_listings_as_of_file_mtime(spark, tmp_path, inbox, output):
    listings = LandingDir(tmp_path, "container_listings")
    listings.land(
        site.make_pod_listing(20, p={"app": "web"}),
        site.make_pod_listing(40, p={"app": "shop"}),
    )
    for seconds in (10, 30, 50):
        write_lines(inbox, seconds, f"m,id=cri-containerd-p.scope v=1 {seconds}")
    run_available_now(
        "stream-pod-labels", inbox, output, "--container-listings", listings.path
    )
    assert values(read_labelled(spark, output), "ts_ns", "listing_id") == [
        (30, 20),
        (50, 40),
    ]
