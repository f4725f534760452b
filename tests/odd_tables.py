"""Small synthetic input tables in which nearly every row is an edge case. The malformed payloads are synthetic too.

Rows share a few servers and timestamps, so duplicates, ties and late arrivals are common. Arrival sequence numbers
do not follow the received timestamp.
"""

import json
import math
import random
from pathlib import Path

from rackwatt.catalogue import (
    DRAM_POWER,
    KEY_TAGS,
    METER_FIELDS,
    PACKAGE_POWER,
    POWER_GAUGE,
    POWER_SENSOR,
)
from rackwatt.sources.tables import arrival_column
from tests.rows import SECOND, from_epoch_seconds, land

# Two hours before midnight UTC on the night of a European DST transition.
_START_EPOCH_SECONDS = 1711836000
_FACILITIES = ["east", "west wing,=1", "007"]
_PODS = ["aa", "bb", "cc", "AA"]
_CGROUPS = [
    "/",
    "/pods/cri-containerd-zz.scope",
    *(f"/pods/cri-containerd-{pod}.scope" for pod in _PODS[:2]),
]
_SENSOR_SPECS = {
    "ipmi_sensor": (
        {"name": [POWER_SENSOR, POWER_SENSOR, "fan1", "FAN2"], "fan": ["old"]},
        ["value", "status"],
    ),
    "net": (
        {"interface": ["eno1", "eno1", "lo", "all"]},
        ["bytes_sent", "bytes_recv", "err_in"],
    ),
    "diskio": ({"name": ["sda", "sda1"], "device": ["bay 0"]}, ["reads", "read_bytes"]),
    "powerstat_package": (
        {"package": ["0", "1"], "cpu": ["9"]},
        [PACKAGE_POWER, DRAM_POWER, "thermal_design"],
    ),
    "nvidia_smi": (
        {"index": ["0", "1"], "pstate": ["P0", "P8"]},
        ["power_draw", "utilization_gpu"],
    ),
    "cpu": ({"cpu": ["cpu0", "cpu1"], "cpu-group": ["x\\y"]}, ["usage_active"]),
}


class _RowGenerator(random.Random):
    def maybe(self, value, otherwise=None, chance=0.85):
        return value if self.random() < chance else otherwise

    def poll(self) -> int:
        return (
            _START_EPOCH_SECONDS
            + self.choice([0, 0, 0, 6900, 10500, 97500])
            + self.choice([30, 30, 150]) * self.randrange(12)
        )

    def time_ns(self) -> int:
        return self.poll() * SECOND + self.maybe(
            0, self.choice([499_999_999, 500_000_000, 1]), 0.7
        )

    def number(self) -> float:
        return self.choice([0, 1.5, 100, 100, 301, 320, 450, -3])

    def number_text(self) -> str | None:
        return self.maybe(
            str(self.number()),
            self.choice([None, "", "NaN", "+Inf", "1e2", " 5", "1,5", "1e999", "5d"]),
        )

    def site(self, server: int) -> dict:
        return {
            "server_id": f"s{server}",
            "facility_id": _FACILITIES[server % 3],
            "rack_id": self.maybe("r1", self.choice([None, "r 2"])),
            "country_code": self.maybe("NL", chance=0.95),
        }

    def received(self, ts_ns: int):
        return from_epoch_seconds(
            ts_ns // SECOND + self.choice([2, 2, 60, 61, 600, 601, -5])
        )

    def body(self, payload) -> str | None:
        text = json.dumps(payload, ensure_ascii=False, indent=self.maybe(None, 1))
        return self.maybe(
            text,
            self.choice(
                [None, " \n", text[:-1], text + " x", f"[{text}]", "{}", "null"]
            ),
        )

    def probe(self) -> tuple[str, dict, dict]:
        measurement = self.choice(list(_SENSOR_SPECS))
        tag_choices, field_names = _SENSOR_SPECS[measurement]
        tags = [
            (key, self.maybe(self.choice(options), self.choice([None, ""])))
            for key, options in tag_choices.items()
        ]
        tags = tags[: self.maybe(1, 2)] + self.maybe(
            [], [self.choice([("rack_id", "own"), ("note", "lüfter, 点検=1")])]
        )
        invalid_value = self.choice([None, math.nan, math.inf])
        fields = [
            (name, self.maybe(self.number(), invalid_value, 0.92))
            for name in field_names
            if self.maybe(True)
        ]
        self.shuffle(tags)
        self.shuffle(fields)
        return (
            self.maybe(measurement, measurement.upper(), 0.97),
            dict(tags),
            dict(fields),
        )

    def exported(self, server: int) -> tuple[str, dict]:
        other_metric = self.choice([*KEY_TAGS, "ipmi_fan_speed_rpm", "node_load1"])
        measurement = self.choice(
            [
                POWER_GAUGE,
                "node_cpu_seconds_total",
                "node_network_receive_bytes_total",
                other_metric,
            ]
        )
        label_choices = {
            "device": ["xge0", "xge1", "xge10"],
            "cpu": ["0"],
            "mode": ["idle", "user", "system"],
        }
        keys = [key for key in KEY_TAGS.get(measurement, ())[1:] if self.maybe(True)]
        return measurement, {
            "instance": f"n{server}",
            "job": "node",
            **{key: self.choice(label_choices[key]) for key in keys},
        }

    def host_points(self) -> dict:
        (measurement, tags, fields), ts_ns = self.probe(), self.time_ns()
        point = {
            "measurement": measurement,
            "tags": tags,
            "fields": fields,
            "ts_ns": ts_ns,
        }
        return {
            **self.site(self.randrange(3)),
            **point,
            "received_at": self.received(ts_ns),
        }

    def exporter_samples(self) -> dict:
        server, ts_ns = self.randrange(4), self.time_ns()
        measurement, labels = self.exported(server)
        tags = labels | self.maybe(self.site(server), {"facility_id": ""}, 0.95)
        sample = {
            "measurement": measurement,
            "tags": tags,
            "fields": self.maybe({"value": self.number_text()}, {}, 0.97),
        }
        return {**labels, **sample, "ts_ns": ts_ns, "received_at": self.received(ts_ns)}

    def metric_lines(self) -> dict:
        feed = self.choice(["sensor", "exporter", "container"])
        server = self.randrange(2)
        ts_ns = self.time_ns()
        if feed == "sensor":
            measurement, tags, fields = self.probe()
        elif feed == "exporter":
            (measurement, tags), fields = self.exported(server), {
                "value": self.maybe(self.number(), "7i")
            }
        else:
            measurement, tags = "usage", {
                "id": self.maybe(self.choice(_CGROUPS)),
                "app": "own",
            }
            fields = {
                "counter": self.number(),
                "note": self.choice(['"a \\"b\\", c=d"', "true", '"5"']),
            }
        escapes = str.maketrans({char: "\\" + char for char in "\\, ="})
        tag_set = "".join(
            f",{key}={text.translate(escapes)}"
            for key, text in (self.site(server) | tags).items()
            if text
        )
        line = f"{measurement}{tag_set} {','.join(f'{key}={value}' for key, value in fields.items())} {ts_ns}"
        corrupted_line = self.choice(
            [
                None,
                "",
                f"# {line}",
                f" {line}\r",
                line + "0",
                line[: self.randrange(len(line) - 20)],
            ]
        )
        return {
            "feed": feed,
            "line": self.maybe(line, corrupted_line),
            "received_at": self.received(ts_ns),
        }

    def series_exports(self) -> dict:
        server, polled_s = self.randrange(4), self.poll()
        measurement, labels = self.exported(server)
        timestamps_ms = [
            (polled_s + self.choice([0, 3600]) - 30 * self.randrange(8)) * 1000
            for _ in range(self.randrange(6))
        ]
        payload = {
            "metric": {
                "__name__": self.maybe(measurement, "", 0.95),
                **labels,
                **self.maybe({}, {"rack_id": "own"}),
            },
            "values": self.maybe(
                [
                    self.maybe(self.number(), self.choice([None, "7", True]))
                    for _ in timestamps_ms
                ],
                "[]",
                0.95,
            ),
            "timestamps": self.maybe(timestamps_ms, timestamps_ms[1:], 0.95),
        }
        site = self.site(server) | ({"facility_id": "unlisted"} if server == 3 else {})
        return {
            **site,
            "polled_at": from_epoch_seconds(polled_s),
            "body": self.body(payload),
        }

    def scrape_pages(self) -> dict:
        name = "container_cpu_usage_seconds_total"
        scraped_s = self.poll()
        lines = [
            "# HELP something",
            f"# TYPE {name} {self.maybe('counter', 'gauge', 0.95)}",
            "",
            f"{name}_x 4",
        ]
        for cgroup in self.choices(_CGROUPS, k=4):
            image = self.maybe("web", self.choice(["", 'a\\"}, b\\\\n']))
            ts_suffix = self.maybe(
                f" {scraped_s * 1000 + self.choice([0, 500])}",
                self.choice(["", " " + "9" * 19, " x"]),
            )
            value = self.maybe(self.maybe("5", "7.5"), "NaN", 0.95)
            lines.append(
                f'{name}{{id="{cgroup}",cpu="total",image="{image}"{self.maybe("", ",")}}} {value}{ts_suffix}'
            )
        return {
            **self.site(self.randrange(2)),
            "scraped_at": from_epoch_seconds(scraped_s),
            "body": self.maybe("\n".join(lines)),
        }

    def container_listings(self) -> dict:
        def make_container() -> dict:
            labels = {
                "io.kubernetes.pod.namespace": self.maybe("shop", ""),
                "app": self.maybe("web", "a b"),
            }
            return {
                "podSandboxId": self.maybe(self.choice(_PODS), ""),
                "labels": self.maybe(labels, self.maybe({}, [])),
            }

        containers = [self.maybe(make_container(), 5) for _ in range(self.randrange(4))]
        return {
            "server_id": "s0",
            "listed_at": from_epoch_seconds(self.poll()),
            "body": self.body({"containers": containers}),
        }

    def label_requests(self) -> dict:
        pod_ids = [
            self.maybe(self.choice(_PODS), self.choice([None, "zz"]))
            for _ in range(self.randrange(4))
        ]
        return {
            "requested_at": from_epoch_seconds(self.poll()),
            "body": self.body({"pod_id": self.maybe(pod_ids, "aa")}),
        }

    def server_maps(self) -> dict:
        server_by_instance = {
            self.choice(["n0", "n1", "N2"]): self.choice(["s0", "s 1", "", None])
            for _ in range(2)
        }
        return {
            "facility_id": self.choice(_FACILITIES),
            "saved_at": from_epoch_seconds(self.poll()),
            "body": self.body(server_by_instance),
        }

    def item_polls(self) -> dict:
        clock = _START_EPOCH_SECONDS + 1800 * self.randrange(4)
        items = [
            {
                "key_": self.maybe(
                    f"P.1_{suffix}", self.choice([None, f"Px1_{suffix}"])
                ),
                "lastclock": self.maybe(str(clock), self.choice(["", "-5", "9" * 12])),
                "lastvalue": self.number_text(),
            }
            for suffix in self.choices(
                [*METER_FIELDS, "Energy_Meter_Wh"], k=self.maybe(14, 0)
            )
        ]
        response = {"result": items, "error": self.maybe(None, {"code": 1})}
        poll_keys = {
            "facility_id": self.choice(_FACILITIES),
            "poller": self.choice("pq"),
            "hostid": self.maybe(1, 2),
        }
        return {
            **poll_keys,
            "polled_at": from_epoch_seconds(clock),
            "body": self.body(response),
        }

    def grid_polls(self) -> dict:
        def make_entry(hour: int) -> dict:
            alt_format = self.choice(
                [
                    "%Y-%m-%dT%H:00:00.5Z",
                    "%Y-%m-%dT%H:00:00+01:00",
                    "%Y-%m-%dT%H:30:00",
                    "%Y-%m-%d",
                ]
            )
            timestamp = from_epoch_seconds(_START_EPOCH_SECONDS + 3600 * hour).strftime(
                self.maybe("%Y-%m-%dT%H:00:00.000Z", alt_format)
            )
            return {
                "datetime": timestamp,
                "carbonIntensity": self.maybe(self.number()),
                "renewablePercentage": 40,
            }

        feed = self.maybe(
            self.choice(["carbon-intensity", "power-breakdown"]), "prices"
        )
        body = self.body(
            {"history": [make_entry(hour) for hour in self.choices(range(6), k=4)]}
        )
        return {
            "facility_id": self.choice([*_FACILITIES, "unlisted"]),
            "feed": feed,
            "polled_at": from_epoch_seconds(0),
            "body": body,
        }


_ROW_COUNTS = {
    "host_points": 1500,
    "exporter_samples": 1200,
    "metric_lines": 1500,
    "series_exports": 400,
    "scrape_pages": 150,
    "container_listings": 40,
    "label_requests": 40,
    "server_maps": 15,
    "item_polls": 120,
    "grid_polls": 60,
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table to ``output_dir``."""
    generator = _RowGenerator(seed)
    for table, row_count in _ROW_COUNTS.items():
        rows = [getattr(generator, table)() for _ in range(row_count)]
        rows.sort(
            key=lambda row: row.get("ts_ns", 0) + generator.maybe(0, 200 * SECOND)
        )
        rows = [
            {**row, arrival_column(table): 3 * index - 7}
            for index, row in enumerate(rows)
        ]
        rows += (
            generator.sample(rows, row_count // 10)
            if arrival_column(table) == "seq"
            else []
        )
        generator.shuffle(rows)
        land(output_dir / f"{table}.parquet", table, rows)
    east, west, numeric_id = _FACILITIES
    facilities = [
        (east, "NL", None, "P.1", "meters", "Europe/Amsterdam"),
        (west, None, "DE", "P.1", "meters", "Mars/Olympus"),
        (numeric_id, "DE", "DE", None, "meters", None),
        ("twins", "DE", "DE", "P.1", "meters", None),
    ]
    land(output_dir / "facilities.parquet", "facilities", facilities)
    hosts = [(1, name, "meters") for name in [*_FACILITIES, "twins"]] + [
        (2, "twins", "meters"),
        (2, east, "meters "),
    ]
    land(output_dir / "monitor_hosts.parquet", "monitor_hosts", hosts)
