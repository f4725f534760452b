"""Serialization of points to valid, escaped, key-sorted line protocol."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatt.concurrency import side_by_side
from rackwatt.frames import evaluate_once, with_columns
from rackwatt.functions.numbers import is_finite
from rackwatt.functions.tags import escape, filling
from rackwatt.functions.text import contains_only
from rackwatt.operators.transforms import with_tag_text
from rackwatt.scratch import materialize
from rackwatt.sinks.quarantine import quarantine, to_quarantine_records
from rackwatt.sinks.tables import Table, results_table

_PRINTABLE = contains_only("line", r"\P{Cc}")
_LINE_ERROR = f"CASE WHEN startswith(line, '#') THEN 'comment' WHEN NOT {_PRINTABLE} THEN 'control_character' END"


def _series_key_expr(measurement_expr: str) -> str:
    return f"concat({escape(measurement_expr)}, IF(tags = '', '', ','), tags)"


def render_points(
    points: DataFrame,
    tag_updates: Mapping[str, str] | None = None,
    literals: str | None = None,
) -> DataFrame:
    """Add ``head``, ``line``, ``field_count`` and ``error`` columns, dropping points with no writable fields.

    Numeric ``fields`` are serialized so that they round-trip to the same double. If ``literals`` names a map column,
    its raw field values are written instead. ``tags`` is serialized to a string, and ``error`` gives the reason a
    point cannot be represented in line protocol.
    """
    finite_entries = (
        f"filter(map_entries(fields), _field -> {is_finite('_field.value')})"
    )
    entries = f"map_entries({literals})" if literals else finite_entries
    rows = with_columns(
        with_tag_text(points, tag_updates),
        head=_series_key_expr("measurement"),
        _fields=f"sort_array({entries})",
    )
    fields_expr = f"concat_ws(',', transform(_fields, _field -> concat({escape('_field.key')}, '=', string(_field.value))))"
    rows = evaluate_once(
        rows,
        line=f"concat_ws(' ', head, {fields_expr}, string(ts_ns))",
        field_count="size(_fields)",
        _unnamed="measurement = '' OR startswith(tags, '=') OR get(_fields, 0).key = ''",
    )
    validated = with_columns(
        rows.where("field_count > 0"),
        error=f"IF(_unnamed, 'empty_name', {_LINE_ERROR})",
    )
    return validated.drop("_fields", "_unnamed")


def render_metrics(
    metrics: DataFrame, measurement_expr: str = "'server'", value: str = "value"
) -> DataFrame:
    """Add ``line`` and ``error`` columns to rows with serialized ``tags``, ``field``, a numeric value and ``ts_ns``."""
    field_expr = f"concat({escape('field')}, '=', string({value}))"
    rows = evaluate_once(
        metrics,
        line=f"concat_ws(' ', {_series_key_expr(measurement_expr)}, {field_expr}, string(ts_ns))",
    )
    return with_columns(
        rows, error=f"IF({is_finite(value)}, {_LINE_ERROR}, 'no_number')"
    )


def lines_table(spark: SparkSession, output: str) -> Table:
    """Return the table of UTF-8 text files that ``write_rendered_lines`` writes under ``output``."""
    return Table(spark, f"{output}/lines", file_format="text")


def quarantine_unwritable(
    rendered: DataFrame, source: str, output: str, token: str | None = None
) -> None:
    """Quarantine the rendered rows that have an ``error``, keyed by a hash of their line."""
    rejected = to_quarantine_records(
        rendered, source, "xxhash64(line)", "line"
    ).distinct()
    quarantine(output, rejected, token=token and f"{token}-{source}")


def write_rendered_lines(
    rendered: DataFrame, output: str, token: str | None = None
) -> DataFrame:
    """Write rendered rows to the results table and text files under ``output``, and return the stored rows.

    Rows that cannot be represented in line protocol stay in the table with their ``error`` and are also quarantined.
    Existing data is overwritten unless ``token`` is given, in which case the rows are appended as a micro-batch.
    """
    results = results_table(rendered.sparkSession, output)
    lines = lines_table(rendered.sparkSession, output)
    write = Table.append if token else Table.replace
    write(results, rendered, token)
    stored = results.last_load()
    with side_by_side(rendered.sparkSession) as submit:
        submit(quarantine_unwritable, stored, "results", output, token)
        write(lines, stored.where("error IS NULL").select("line"), token)
    return stored.drop("line")


def write_line_protocol(
    points: DataFrame,
    output: str,
    default_tag_columns: Sequence[str] = (),
    source: str = "points",
) -> DataFrame:
    """Write ``points`` under ``output`` and return the lines, filling missing tags from ``default_tag_columns``.

    Points that cannot be represented in line protocol are quarantined, keyed by ``source`` and their ``seq``.
    """
    rendered = render_points(points, filling(default_tag_columns))
    rendered = materialize(
        rendered.select("seq", "head", "line", "field_count", "ts_ns", "error"), "lines"
    )
    valid_lines = rendered.where("error IS NULL").drop("error")
    with side_by_side(points.sparkSession) as submit:
        submit(
            quarantine, output, to_quarantine_records(rendered, source, "seq", "line")
        )
        lines_table(points.sparkSession, output).replace(valid_lines.select("line"))
    return valid_lines
