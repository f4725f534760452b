"""Extract power series from the points reported by each server's host agent."""

from pyspark.sql import DataFrame

from rackwatt.catalogue import DRAM_POWER, PACKAGE_POWER, POWER_SENSOR
from rackwatt.operators.selectors import filter_measurement, filter_tag_pass
from rackwatt.operators.transforms import round_time, to_series


def chassis_power(points: DataFrame) -> DataFrame:
    """Return total server power as ``watts``, with timestamps rounded to seconds."""
    sensors = filter_tag_pass(
        filter_measurement(points, "ipmi_sensor"), {"name": POWER_SENSOR}
    )
    series = to_series(round_time(sensors), [], ["value"])
    return series.selectExpr("server_id", "ts_ns", "seq", "value AS watts").dropna()


def package_power(points: DataFrame) -> DataFrame:
    """Return ``cpu_watts`` and/or ``dram_watts`` per CPU package, with timestamps rounded to seconds."""
    series = to_series(
        round_time(filter_measurement(points, "powerstat_package")),
        ["package"],
        [PACKAGE_POWER, DRAM_POWER],
    )
    return series.dropna(how="all", subset=[PACKAGE_POWER, DRAM_POWER]).selectExpr(
        "server_id",
        "package",
        "ts_ns",
        "seq",
        f"{PACKAGE_POWER} AS cpu_watts",
        f"{DRAM_POWER} AS dram_watts",
    )


def gpu_power(points: DataFrame) -> DataFrame:
    """Return ``watts`` per GPU, with timestamps rounded to seconds."""
    series = to_series(
        round_time(filter_measurement(points, "nvidia_smi")), ["index"], ["power_draw"]
    )
    return series.selectExpr(
        "server_id", "index AS gpu", "ts_ns", "seq", "power_draw AS watts"
    ).dropna(subset="watts")
