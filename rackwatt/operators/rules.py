"""Declarative filter, scale and rename steps that can be configured in JSON or YAML."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from rackwatt.operators import selectors, transforms

_STEPS = {
    step.__name__: step
    for step in (
        selectors.filter_measurement,
        selectors.filter_tag_pass,
        selectors.filter_tag_drop,
        selectors.filter_present,
        transforms.include_fields,
        transforms.exclude_fields,
        transforms.include_tags,
        transforms.exclude_tags,
        transforms.add_tags,
        transforms.rename_tags,
        transforms.rename_metric,
        transforms.scale_fields,
        transforms.round_time,
    )
}


def apply_point_rules(
    points: DataFrame, rules: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Apply ``rules`` in order. Each rule specifies an operator in ``step`` along with its arguments, for example::

    {"step": "scale_fields", "globs": "usage_*", "factor": 0.01, "where": {"measurement": "cpu"}}
    """
    for rule in rules:
        kwargs = dict(rule)
        step = kwargs.pop("step", None)
        if step not in _STEPS:
            raise ValueError(f"Unknown step {step!r}; choose from {', '.join(_STEPS)}.")
        if "where" in kwargs:
            kwargs["where"] = selectors.Scope(**kwargs["where"])
        points = _STEPS[step](points, **kwargs)
    return points
