"""Test reports and streams against hand-computed results. Each example covers a tie, a null or a boundary."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from rackwatt.catalogue import (
    DRAM_POWER,
    NAMESPACE_LABEL,
    PACKAGE_POWER,
    POWER_GAUGE,
    POWER_SENSOR,
)
from rackwatt.queries import jobs, learning, reports, streams
from tests import site
from tests.rows import from_epoch_seconds, values
from tests.site import (
    make_series_export,
    make_grid_poll,
    make_pod_listing,
    meters,
    page,
    make_host_point,
    make_power_sample,
    sample,
)

HOUR = "unix_seconds(hour_start) / 3600"
DAY = "unix_date(utc_day)"
TRANSMIT_BYTES_METRIC = "node_network_transmit_bytes_total"


class Example(NamedTuple):
    query: Callable
    tables: dict[str, list[dict]]
    columns: list[str]
    rows: list[tuple]


def make_chassis_point(seconds: float, watts: float, server: str = "s") -> dict:
    return make_host_point(
        "ipmi_sensor", seconds, {"name": POWER_SENSOR}, server, value=watts
    )


def make_cpu_point(
    seconds: float, usage_pct: float, server: str = "s", cpu: str = "0"
) -> dict:
    return make_host_point("cpu", seconds, {"cpu": cpu}, server, usage_active=usage_pct)


def make_gpu_point(seconds: float, watts: float, usage_pct: float, **tags: str) -> dict:
    return make_host_point(
        "nvidia_smi",
        seconds,
        {"index": "0", **tags},
        power_draw=watts,
        utilization_gpu=usage_pct,
    )


# Instance n uses 1 kWh in each of hours 0 and 1 in rack r, then 2 kWh with a null rack. Its last gap is a full day.
ENERGY_INPUTS = {
    "exporter_samples": [
        make_power_sample(1800.9, 9),
        make_power_sample(5400, 2000),
        make_power_sample(5400, 9),
        make_power_sample(7200, 4000, rack=None),
        make_power_sample(93600, 9),
    ],
    "grid_polls": [
        make_grid_poll("carbon-intensity", {1: 999, 0.5: 999}),
        make_grid_poll("carbon-intensity", {1: 100}),
    ],
    "item_polls": [
        meters(7200, PUE_Basic_Res=9),
        meters(7201, PUE_Basic_Res=9),
        meters(7200, PUE_Basic_Res=1.5),
    ],
}
RACK_INPUTS = {
    "exporter_samples": [
        make_power_sample(0, 100),
        make_power_sample(299, 50, "m"),
        make_power_sample(900.5, 0, "m"),
        make_power_sample(0, 9, "o", rack=None),
    ]
}
FACILITY_INPUTS = {
    "item_polls": [
        meters(0, Total_Grid_Power=1000, Power_PV=1000, Total_IT_Power_Basic_Res=2000),
        meters(3599, Total_Grid_Power=3000),
        meters(3600, Total_Grid_Power=500, Total_IT_Power_Basic_Res=0),
        meters(7200, Power_PV=9),
    ],
    "grid_polls": [
        make_grid_poll("carbon-intensity", {0: 100, 1: 9, 2: 9}),
        make_grid_poll("power-breakdown", {0: 25, 2: 9}),
    ],
}
SERVER_INPUTS = {
    "host_points": [
        make_chassis_point(0, 500),
        make_chassis_point(59.4, 700),
        make_host_point(
            "powerstat_package",
            0,
            {"package": "0"},
            **{PACKAGE_POWER: 300, DRAM_POWER: 60},
        ),
        make_host_point(
            "powerstat_package", 0, {"package": "1"}, **{PACKAGE_POWER: 300}
        ),
        make_host_point("powerstat_package", 0, **{PACKAGE_POWER: 999}),
        make_cpu_point(59.5, 50),
        make_cpu_point(60, 20, cpu="1"),
    ]
}
# The 4 kWh in minute 0 is split 3:1 between pods p and q; z is idle. In hour 2, 1 kWh is unallocated because p restarted.
TENANT_INPUTS = {
    "host_points": [make_chassis_point(0, 240_000), make_chassis_point(7200, 60_000)],
    "scrape_pages": [
        page(0, p=0, q=0, z=5),
        page(40, p=30, q=10, z=5),
        page(7200, p=1, z=5),
    ],
    "container_listings": [
        make_pod_listing(listing_id, p={NAMESPACE_LABEL: "a"}, z={NAMESPACE_LABEL: "a"})
        for listing_id in (1, 2)
    ],
    "item_polls": [meters(3599, PUE_Basic_Res=2), meters(10800, PUE_Basic_Res=9)],
    "grid_polls": [
        make_grid_poll("carbon-intensity", {0: 100}),
        make_grid_poll("power-breakdown", {2: 50}),
    ]
    * 2,
}

EXAMPLES = [
    Example(
        reports.server_energy_hourly,
        ENERGY_INPUTS,
        ["rack_id", HOUR, "covered_seconds", "kwh"],
        [(None, 1, 1800, 2), ("r", 0, 1800, 1), ("r", 1, 1800, 1)],
    ),
    Example(
        reports.energy_rollup,
        ENERGY_INPUTS,
        ["rollup_level", "facility_id", "rack_id", "kwh", "instances"],
        [
            ("facility", "f", None, 4, 1),
            ("instance", "f", None, 2, 1),
            ("instance", "f", "r", 2, 1),
            ("rack", "f", None, 2, 1),
            ("rack", "f", "r", 2, 1),
            ("total", None, None, 4, 1),
        ],
    ),
    Example(
        reports.top_energy_servers,
        {
            "exporter_samples": [
                make_power_sample(seconds, 1000 + 9000 * (instance == "k"), instance)
                for instance in "kjihgfedcba"
                for seconds in (0, 3600)
            ]
        },
        ["place", "instance", "share"],
        [
            (1, "k", 0.5),
            *((rank, instance, 0.05) for rank, instance in enumerate("abcdefghi", 2)),
        ],
    ),
    Example(
        reports.server_carbon_daily,
        ENERGY_INPUTS,
        ["kwh", "grams", "renewable_kwh", "unrated_kwh"],
        [(4, 300, None, 1)],
    ),
    Example(
        reports.server_energy_with_pue,
        ENERGY_INPUTS,
        ["kwh", "gross_kwh", "unrated_kwh"],
        [(4, 3, 2)],
    ),
    Example(
        reports.resample_power,
        {
            "exporter_samples": [
                make_power_sample(0.5, 1),
                make_power_sample(600, 2),
                make_power_sample(2700, "NaN"),
            ]
        },
        ["unix_seconds(grid_time)", "watts"],
        [(300, 1), *((seconds, 2) for seconds in range(600, 2400, 300))],
    ),
    Example(
        reports.rack_peak_power,
        RACK_INPUTS,
        ["peak_watts", "unix_seconds(peak_time)", "instances", "mean_watts"],
        [(150, 300, 2, (6 * 100 + 3 * 50) / 10)],
    ),
    Example(
        reports.counter_increase_daily,
        {
            "exporter_samples": [
                sample(TRANSMIT_BYTES_METRIC, *reading)
                for reading in [(0, 10), (86399, 15), (86400, 4), (400_000, 4)]
            ]
        },
        [DAY, "increase", "intervals", "resets"],
        [(0, 5, 1, 0), (1, 4, 1, 1), (4, 0, 1, 0)],
    ),
    Example(
        reports.network_p95,
        {
            "exporter_samples": [
                *(
                    sample(TRANSMIT_BYTES_METRIC, 8 * n, n * (n + 1) // 2)
                    for n in range(22)
                ),
                sample(TRANSMIT_BYTES_METRIC, 999, 0),
            ]
        },
        ["device", "intervals", "p95_bps", "peak_bps"],
        [(None, 21, 20, 21)],
    ),
    Example(
        reports.downsample_metrics,
        {
            "host_points": [
                make_chassis_point(299, 1),
                make_chassis_point(0, 3),
                make_chassis_point(299.5, 8),
            ]
        },
        [
            "width_s",
            "unix_seconds(window_start)",
            "points",
            "min_value",
            "mean_value",
            "last_value",
        ],
        [(300, 0, 2, 1, 2, 1), (300, 300, 1, 8, 8, 8), (3600, 0, 3, 1, 4, 8)],
    ),
    Example(
        reports.facility_power_hourly,
        FACILITY_INPUTS,
        [HOUR, "grid_transformers_avg_watts", "supply_watts", "metered_pue"],
        [(0, 2000, 3000, 1.5), (1, 500, 500, None), (2, None, None, None)],
    ),
    Example(
        reports.facility_carbon_daily,
        FACILITY_INPUTS,
        ["hour_count", "supply_kwh", "grid_kwh", "grams", "renewable_share"],
        [(1, 3, 2, 200, 0.5)],
    ),
    Example(
        reports.greenest_windows,
        {
            "grid_polls": [
                make_grid_poll(
                    "carbon-intensity",
                    {0: 0, 1: 0, 20: 0.1, 21: 0.2, 22: 0.3, 23: 0.1, 24: 2.6},
                )
            ]
        },
        [DAY, "unix_seconds(window_start) / 3600", "best_grams", "worst_grams"],
        [(0, 20, 0.2, 1)],
    ),
    Example(
        reports.server_power_minutes,
        SERVER_INPUTS,
        [
            "unix_seconds(minute_start)",
            "server_watts",
            "cpu_watts",
            "dram_watts",
            "busy_cores",
            "cores",
        ],
        [(0, 600, 600, 60, None, None), (60, None, None, None, 0.7, 2)],
    ),
    Example(
        reports.component_energy_daily,
        SERVER_INPUTS,
        ["minute_count", "server_kwh", "cpu_kwh", "gpu_kwh", "other_kwh"],
        [(1, 0.01, 0.01, 0, -0.001)],
    ),
    Example(
        reports.idle_servers,
        {
            "host_points": [
                make_cpu_point(
                    60 * n, 5 if n < busy_minutes else 4.9, f"s{busy_minutes}"
                )
                for busy_minutes in (1, 2)
                for n in range(20)
            ]
        },
        ["server_id", "minute_count", "idle_minutes", "idle_watts"],
        [("s1", 20, 19, None)],
    ),
    Example(
        reports.gpu_usage_daily,
        {
            "host_points": [
                make_gpu_point(0, 20, 0, pstate="P8"),
                make_gpu_point(0.4, 9, 9),
                make_gpu_point(30, 200, 80),
                make_gpu_point(60, 9, math.nan),
            ]
        },
        ["samples", "idle_samples", "busy_fraction", "mean_watts", "idle_watts"],
        [(2, 1, 0.4, 110, 20)],
    ),
    Example(
        reports.namespace_cpu_daily,
        TENANT_INPUTS,
        ["namespace", "cpu_seconds", "pods"],
        [(None, 10, 1), ("a", 30, 2)],
    ),
    Example(
        reports.namespace_energy_daily,
        TENANT_INPUTS,
        ["namespace", "kwh"],
        [(None, 2), ("a", 3)],
    ),
    Example(
        reports.workload_footprint,
        TENANT_INPUTS,
        ["pod_id", HOUR, "namespace", "kwh", "gross_kwh", "grams", "renewable_kwh"],
        [
            (None, 2, None, 1, 2, None, 1),
            ("p", 0, "a", 3, 6, 600, None),
            ("q", 0, None, 1, 2, 200, None),
        ],
    ),
    Example(
        reports.conflicting_samples,
        {
            "exporter_samples": [
                make_power_sample(0, 5),
                make_power_sample(0, "5.0e0"),
                make_power_sample(0, None),
                *[make_power_sample(1, 7) | {"seq": 9}] * 2,
            ]
        },
        ["ts_ns", "arrivals", "first_seq", "distinct_values", "max_value"],
        [(0, 3, 0, 1, 5)],
    ),
    Example(
        reports.reporting_gaps,
        {
            "host_points": [
                make_host_point("mem", seconds) for seconds in (0, 88.5, 86489, 44)
            ]
        },
        ["from_ts_ns / 1e9", "missed_polls", "over_a_day"],
        [(44, 1, False), (89, 2879, True)],
    ),
    Example(
        reports.arrival_lag,
        {
            "host_points": [
                make_host_point("mem", 86400 + event_offset)
                | {"received_at": from_epoch_seconds(86400 + arrival_offset)}
                for event_offset, arrival_offset in [(1, -1), (1, 2), (0, 5)]
            ]
        },
        [DAY, "points", "out_of_order", "mean_lag_s", "max_lag_s"],
        [(0, 1, 0, -2, -2), (1, 2, 1, 3, 5)],
    ),
    Example(
        reports.metric_catalogue,
        {
            "host_points": [
                make_host_point("m", 0, {"a": a}, v=v)
                for a, v in [("x", 2), ("X", -1), ("", math.inf), (None, None)]
            ]
        },
        ["kind", "points", "usable", "distinct_values", "min_value", "max_value"],
        [("field", 4, 2, None, -1, 2), ("tag", 4, 2, 2, None, None)],
    ),
    Example(
        reports.approx_heavy_tags,
        {
            "host_points": [
                make_host_point("m", 0, {"server_id": server_tag})
                for server_tag in ["three"] * 3 + ["one"] + [""] * 296
            ]
        },
        ["tag_key", "tag_value", "points"],
        [("facility_id", "f", 300), ("server_id", "s", 296), ("server_id", "three", 3)],
    ),
    Example(
        learning.fit_power_curves,
        {
            "host_points": [
                *(
                    make_cpu_point(60 * n, usage_pct, server)
                    for n in range(3)
                    for server, usage_pct in [("s", 50 * n), ("flat", 7)]
                ),
                *(
                    make_chassis_point(60 * n, watts, server)
                    for n, watts in enumerate([151, 148, 201])
                    for server in ("s", "flat")
                ),
                make_gpu_point(0, 50, 0),
            ]
        },
        ["server_id", "minute_count", "idle_watts", "load_watts", "rmse"],
        [("flat", 3, None, None, None), ("s", 3, 100, 100, math.sqrt(2))],
    ),
    Example(
        jobs.fleet_first_samples,
        {
            "series_exports": [
                make_series_export(POWER_GAUGE, {3601: 1, 3600: 2, 5: 3}, 3600),
                make_series_export(POWER_GAUGE, {-1: 4, 0: 5}, 3600),
                make_series_export(TRANSMIT_BYTES_METRIC, {5: 6}, 3600, device="xge10"),
            ]
        },
        ["export_id", "server_id", "value"],
        [(0, "unknown_server", 2), (1, "unknown_server", 5)],
    ),
    Example(
        streams.stream_host_metrics,
        {
            "host_points": [
                make_chassis_point(60, 200),
                *(
                    make_host_point(
                        "net", seconds, {"interface": "eno1"}, bytes_sent=total
                    )
                    for seconds, total in [(0, 0), (60, 8), (30, 5), (90, 9)]
                ),
                make_chassis_point(0, 100),
            ]
        },
        ["ts_ns / 1e9", "value"],
        [(0, 100), (60, 8), (60, 200), (90, 1)],
    ),
    Example(
        streams.stream_container_cpu,
        {
            "scrape_pages": [
                page(0, p=5),
                page(599, p=5),
                page(300, p=99),
                page(600, p=5),
                page(620, p=15),
            ]
        },
        ["ts_ns / 1e9", "seconds", "value"],
        [(600, 600, 0), (620, 20, 0.5)],
    ),
    Example(
        streams.stream_fleet_metrics,
        {
            "series_exports": [
                make_series_export(TRANSMIT_BYTES_METRIC, samples, device="xge0")
                for samples in ({0: 1, 30: 3}, {30: 9, 90: 10, 60: 5})
            ]
        },
        ["ts_ns / 1e9", "value"],
        [(30, 2), (90, 7)],
    ),
    Example(
        streams.stream_facility_items,
        {
            "item_polls": [
                meters(seconds, Power_PV=watts)
                for seconds, watts in [(10, 1), (20, "n/a"), (10, 2), (20, 3), (10, 4)]
            ]
        },
        ["poll_id", "value"],
        [(0, 1), (3, 3), (4, 4)],
    ),
    Example(
        streams.stream_device_totals,
        {
            "exporter_samples": [
                sample(TRANSMIT_BYTES_METRIC, seconds, total, device=device)
                for device, seconds, total in [
                    ("a", 0, 0),
                    ("a", 299, 5),
                    ("a", 300, 1),
                    ("b", 0, 0),
                    ("b", 9, 2),
                ]
            ]
        },
        ["unix_seconds(window_start)", "total", "intervals"],
        [(0, 7, 2), (300, -4, 1)],
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[Callable, Future]]:
    """Run the selected examples in a thread pool and yield their futures, keyed by query."""

    def run_example(example: Example, data_dir) -> list[tuple]:
        return values(
            example.query(spark, site.write(data_dir, **example.tables)),
            *example.columns,
        )

    selected_examples = [
        item.callspec.params["example"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            example.query: pool.submit(
                run_example, example, tmp_path_factory.mktemp("site")
            )
            for example in selected_examples
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_rows(results, example):
    assert results[example.query].result() == [
        pytest.approx(row) for row in example.rows
    ]
