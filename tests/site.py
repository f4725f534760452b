"""Row builders for a small synthetic facility, ``f``, for tests with hand-computed results. Times are in seconds."""

import json
from pathlib import Path

from rackwatt.catalogue import GRID_FEEDS, POWER_GAUGE
from rackwatt.plans.host import CONTAINER_CPU
from rackwatt.sources.tables import SCHEMAS, arrival_column
from tests.rows import SECOND, from_epoch_seconds, land


def sample(
    name: str,
    seconds: float,
    value: object,
    instance: str = "n",
    rack: str | None = "r",
    **overrides,
) -> dict:
    keys = {
        "measurement": name,
        "instance": instance,
        "tags": {"facility_id": "f", "rack_id": rack},
    }
    return {
        **keys,
        "fields": {"value": str(value)},
        "ts_ns": round(seconds * SECOND),
        **overrides,
    }


def make_power_sample(
    seconds: float, watts: object, instance: str = "n", rack: str | None = "r"
) -> dict:
    return sample(POWER_GAUGE, seconds, watts, instance, rack)


def make_host_point(
    measurement: str,
    seconds: float,
    tags: dict | None = None,
    server: str = "s",
    **fields: float,
) -> dict:
    keys = {
        "server_id": server,
        "facility_id": "f",
        "measurement": measurement,
        "tags": tags or {},
    }
    return {
        **keys,
        "fields": fields,
        "ts_ns": round(seconds * SECOND),
        "received_at": from_epoch_seconds(seconds),
    }


def page(seconds: float, **cpu_seconds_by_pod: float) -> dict:
    series = (
        f'{{id="cri-containerd-{pod}.scope",cpu="total"}} {usage}'
        for pod, usage in cpu_seconds_by_pod.items()
    )
    body = f"\n{CONTAINER_CPU}".join([f"# TYPE {CONTAINER_CPU} counter", *series])
    return {
        "server_id": "s",
        "facility_id": "f",
        "scraped_at": from_epoch_seconds(seconds),
        "body": body,
    }


def make_pod_listing(seconds: int, **labels_by_pod: dict) -> dict:
    containers = [
        {"podSandboxId": pod, "labels": labels} for pod, labels in labels_by_pod.items()
    ]
    return {
        "listing_id": seconds,
        "listed_at": from_epoch_seconds(seconds),
        "body": json.dumps({"containers": containers}),
    }


def make_series_export(
    name: str, samples: dict[int, float], polled_s: int = 0, **labels: str
) -> dict:
    body = {
        "metric": {"__name__": name, "instance": "n", **labels},
        "values": list(samples.values()),
        "timestamps": [1000 * seconds for seconds in samples],
    }
    return {
        "facility_id": "f",
        "polled_at": from_epoch_seconds(polled_s),
        "body": json.dumps(body),
    }


def meters(clock: int, **items: object) -> dict:
    result = [
        {"key_": f"P_{key}", "lastclock": str(clock), "lastvalue": str(value)}
        for key, value in items.items()
    ]
    return {
        "facility_id": "f",
        "poller": "one",
        "hostid": 1,
        "body": json.dumps({"result": result}),
    }


def make_grid_poll(feed: str, values_by_hour: dict[float, float]) -> dict:
    field_name = GRID_FEEDS[feed][0]
    history = [
        {"datetime": from_epoch_seconds(3600 * hour).isoformat(), field_name: value}
        for hour, value in values_by_hour.items()
    ]
    return {"facility_id": "f", "feed": feed, "body": json.dumps({"history": history})}


def write(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Rows without an explicit arrival sequence number are numbered in list order."""
    tables["facilities"] = [
        {
            "facility_id": "f",
            "country_code": "NL",
            "item_prefix": "P",
            "monitor_host": "h",
        }
    ]
    tables["monitor_hosts"] = [{"hostid": 1, "facility_id": "f", "host": "h"}]
    for table in SCHEMAS:
        rows = [
            {arrival_column(table): seq, **row}
            for seq, row in enumerate(tables.get(table, []))
        ]
        land(output_dir / f"{table}.parquet" / "rows.parquet", table, rows)
    return str(output_dir)
