"""Extract numeric series from keyed exporter samples, which store the ``value`` field as a string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatt.catalogue import DEVICE_COUNTERS, POWER_GAUGE
from rackwatt.frames import evaluate_once
from rackwatt.functions.numbers import parse_number
from rackwatt.functions.tags import tag
from rackwatt.functions.text import matches_glob
from rackwatt.operators.ordered import (
    PairingFunction,
    earliest_by_key,
    compute_skew_boundaries,
    with_previous,
)

SERIES_KEYS = ("measurement", "instance", "device", "cpu", "mode")
DEVICE_KEYS = ("measurement", "instance", "device")
ALL_COUNTERS = ("*_total",)


def numeric_samples(samples: DataFrame, measurements: Sequence[str]) -> DataFrame:
    """Parse ``value`` for samples matching the ``measurements`` globs, dropping non-numeric samples."""
    filtered = samples.where(matches_glob("measurement", measurements))
    return (
        evaluate_once(filtered, value=parse_number("fields['value']"))
        .where("value IS NOT NULL")
        .drop("fields")
    )


def sample_pairing(samples: DataFrame, measurements: Sequence[str]) -> PairingFunction:
    """Wrap ``with_previous`` for series from these samples, detecting skewed keys without reading the map columns."""
    filtered = samples.where(matches_glob("measurement", measurements))

    def pair_with_previous(
        series: DataFrame, keys: Sequence[str], values: Sequence[str] = ()
    ) -> DataFrame:
        stored_keys = [name for name in SERIES_KEYS if name in keys]
        return with_previous(
            series, keys, values, cuts=compute_skew_boundaries(filtered, stored_keys)
        )

    return pair_with_previous


def counter_series(
    samples: DataFrame, measurements: Sequence[str] = ALL_COUNTERS
) -> DataFrame:
    """Return the series keys, ``ts_ns``, ``seq`` and ``value`` of counter samples."""
    return numeric_samples(samples, measurements).select(
        *SERIES_KEYS, "ts_ns", "seq", "value"
    )


def device_series(samples: DataFrame) -> DataFrame:
    """Return ``counter_series`` for the network and disk counters."""
    return counter_series(samples, list(DEVICE_COUNTERS)).drop("cpu", "mode")


def power_series(samples: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Return power samples with ``instance``, one column per tag in ``tags``, ``ts_ns``, ``seq`` and ``watts``."""
    return numeric_samples(samples, [POWER_GAUGE]).selectExpr(
        "instance",
        *(f"{tag(name)} AS {name}" for name in tags),
        "ts_ns",
        "seq",
        "value AS watts",
    )


def power_readings(samples: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``power_series`` by instance and timestamp, keeping the first row to arrive."""
    return earliest_by_key(power_series(samples, tags), ["instance", "ts_ns"]).drop(
        "seq"
    )
