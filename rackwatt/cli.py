"""Command-line interface: ``python -m rackwatt JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from rackwatt.operators.selectors import Selector
from rackwatt.plans import (
    backfill,
    energy,
    facility,
    fleet,
    host,
    ingest,
    intervals,
    pods,
    store,
    validation,
)
from rackwatt.plans.footprint import run_footprint
from rackwatt.queries.inputs import get_table_paths
from rackwatt.session import build_session
from rackwatt.sinks.buckets import Delivery
from rackwatt.sources.tables import SCHEMAS
from rackwatt.streaming import exporters, facilities, lines, monitoring, servers
from rackwatt.streaming.batches import TriggerConfig
from rackwatt.streaming.delivery import start_line_delivery

JOBS = {
    "host": host.run_host,
    "fleet": fleet.run_fleet,
    "first-samples": fleet.run_first_samples,
    "meters": facility.run_items,
    "grid": facility.run_grid,
    "facility": facility.run_facility,
    "buckets": store.run_buckets,
    "merge-points": store.run_merge_points,
    "ingest": ingest.run_ingest,
    "intervals": intervals.run_intervals,
    "backfill": backfill.run_backfill,
    "energy": energy.run_energy,
    "pod-labels": pods.run_pod_labels,
    "label-lookup": pods.run_label_lookup,
    "label-history": pods.run_label_history,
    "footprint": run_footprint,
    "validate": validation.run_validation,
    "stream-host": servers.start_host,
    "stream-container-cpu": servers.start_container_cpu,
    "stream-fleet": servers.start_fleet,
    "stream-meters": facilities.start_items,
    "stream-grid": facilities.start_grid,
    "stream-ingest": lines.start_ingest,
    "stream-energy": lines.start_energy,
    "stream-pod-labels": lines.start_pod_labels,
    "stream-lines": start_line_delivery,
    "stream-intervals": exporters.start_intervals,
    "stream-latest": exporters.start_latest,
    "stream-device-totals": exporters.start_device_totals,
    "stream-interval-totals": exporters.start_interval_totals,
    "stream-carbon": exporters.start_carbon,
    "stream-power-windows": monitoring.start_power_windows,
    "stream-power-alerts": monitoring.start_power_alerts,
    "stream-sessions": monitoring.start_sessions,
}


def _read_selectors(path: str) -> list[Selector]:
    return [
        Selector(**entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _read_probe_lists(path: str) -> dict[str, host.DeviceAllowlists]:
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        facility_id: host.DeviceAllowlists(**allowlists)
        for facility_id, allowlists in entries.items()
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of its inputs and settings."""
    parser = argparse.ArgumentParser(
        prog="rackwatt", description="Data-centre telemetry, energy and carbon jobs."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--input",
            metavar="FOLDER",
            help="folder that holds the input tables as TABLE.parquet",
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="folder for everything the job writes",
        )
        command.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if parameter.name in SCHEMAS:
                command.add_argument(
                    option,
                    metavar="PATH",
                    help="location of this table, if not under --input",
                )
            elif parameter.name == "selectors":
                command.add_argument(
                    option,
                    type=_read_selectors,
                    default=default,
                    metavar="FILE",
                    help="JSON list",
                )
            elif parameter.name == "probe_lists":
                command.add_argument(
                    option,
                    type=_read_probe_lists,
                    metavar="FILE",
                    help="JSON object by facility",
                )
            elif parameter.name == "delivery":
                required = default is parameter.empty
                command.add_argument(
                    "--sender",
                    type=pkgutil.resolve_name,
                    required=required,
                    metavar="MODULE:NAME",
                )
                command.add_argument(
                    "--batch-size",
                    type=int,
                    default=1000,
                    help="most lines per call of the sender",
                )
            elif parameter.name.endswith("_text"):
                command.add_argument(
                    option,
                    metavar="FOLDER",
                    required=True,
                    help="folder of line-protocol files",
                )
            elif type(default) is tuple:
                command.add_argument(
                    option, nargs="+", default=default, metavar="COLUMN"
                )
            elif parameter.name == "pace":
                command.add_argument(
                    "--every",
                    help="keep running with a batch this often, such as '30 seconds'",
                )
                command.add_argument(
                    "--max-files", type=int, help="most files to take in one batch"
                )
            elif default is False:
                command.add_argument(option, action="store_true")
            elif type(default) in (int, float):
                command.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help=f"default {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Streaming jobs stop after processing the available input, or run indefinitely with ``--every``."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    input_dir = options.pop("input")
    master = options.pop("master")
    missing = [
        table for table in SCHEMAS if table in options and options[table] is None
    ]
    if missing and input_dir is None:
        parser.error(f"give --input, or the location of {' and '.join(missing)}")
    options |= get_table_paths(input_dir, *missing)
    if "sender" in options:
        sender = options.pop("sender")
        batch_size = options.pop("batch_size")
        options["delivery"] = sender and Delivery(sender, batch_size)
    if "every" in options:
        trigger = TriggerConfig(options.pop("every"), options.pop("max_files"))
        job(build_session(master), pace=trigger, **options).awaitTermination()
    else:
        print(
            f"{job(build_session(master), **options).count()} rows under {options['output']}"
        )
