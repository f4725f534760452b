"""Strict decoding of the JSON payloads written by the pollers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rackwatt.frames import evaluate_once, with_columns
from rackwatt.session import allow_duplicate_json_keys

_END_SENTINEL = "~end of body~"


def decode_bodies(
    payloads: DataFrame, schema: str, error_conditions: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the ``body`` column into ``doc`` using ``schema`` (a struct or map type), and add an ``error`` column.

    A field of the wrong type becomes null without affecting other fields, and duplicate keys keep the last value.
    ``error`` is ``empty``, ``unreadable`` (anything other than one complete object), the key of the first matching
    entry in ``error_conditions``, or null.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    # The parser ignores anything after the first value, so append a sentinel to detect trailing content.
    parsed = evaluate_once(
        payloads, _json=f"""try_parse_json(concat('[', body, ',"{_END_SENTINEL}"]'))"""
    )
    decoded = evaluate_once(
        parsed,
        doc=f"IF(try_variant_get(_json, '$[1]', 'STRING') = '{_END_SENTINEL}', try_variant_get(_json, '$[0]', '{schema}'), NULL)",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in (error_conditions or {}).items()
    )
    error_expr = rf"CASE WHEN doc IS NULL THEN IF(body RLIKE r'\S', 'unreadable', 'empty') {when_clauses} END"
    return with_columns(decoded, error=error_expr).drop("_json")
