"""Row-level point transforms for batch and streaming. Points outside a step's ``where`` pass through unchanged."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from rackwatt.frames import evaluate_once, with_columns
from rackwatt.functions.numbers import (
    double,
    finite,
    is_finite,
    numeric_fields,
    parse_number,
)
from rackwatt.functions.tags import (
    update_tags,
    filling,
    overriding,
    build_tag_renames,
    tag,
    serialize_tags,
)
from rackwatt.functions.text import any_of, matches_glob, quote, translate
from rackwatt.functions.times import (
    NS_PER_SECOND,
    event_time,
    time_zone_or_utc,
    local_millis_to_ns,
    round_to_precision,
)
from rackwatt.operators.selectors import GLOBAL_SCOPE, Globs, Scope


def _update_columns_where(points: DataFrame, where: Scope, **columns: str) -> DataFrame:
    scoped_exprs = {
        name: f"IF({where.condition}, {value}, {name})"
        for name, value in columns.items()
    }
    return evaluate_once(points, **scoped_exprs).select(*points.columns)


def _map_filter_expr(map_expr: str, condition: str) -> str:
    return f"map_filter({map_expr}, (_key, _held) -> {condition})"


def include_fields(
    points: DataFrame, globs: Globs, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Keep only the fields matching ``globs``. Points with no remaining fields are dropped."""
    filtered_fields = _map_filter_expr("fields", matches_glob("_key", globs))
    return _update_columns_where(points, where, fields=filtered_fields).where(
        "size(fields) > 0"
    )


def exclude_fields(
    points: DataFrame, globs: Globs, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Remove the fields matching ``globs``. Points with no remaining fields are dropped."""
    filtered_fields = _map_filter_expr("fields", f"NOT {matches_glob('_key', globs)}")
    return _update_columns_where(points, where, fields=filtered_fields).where(
        "size(fields) > 0"
    )


def include_tags(
    points: DataFrame, globs: Globs, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Keep only the tags matching ``globs``."""
    return _update_columns_where(
        points, where, tags=_map_filter_expr("tags", matches_glob("_key", globs))
    )


def exclude_tags(
    points: DataFrame, globs: Globs, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Remove the tags matching ``globs``, such as a volatile tag that would split a series."""
    return _update_columns_where(
        points,
        where,
        tags=_map_filter_expr("tags", f"NOT {matches_glob('_key', globs)}"),
    )


def add_tags(
    points: DataFrame,
    tags: Mapping[str, str] | None = None,
    columns: Sequence[str] = (),
    overwrite: bool = False,
    where: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Add constant ``tags`` and a tag for each of ``columns``.

    Existing tags are preserved unless ``overwrite`` is set. A null column value never overwrites a tag.
    """
    changes = (overriding if overwrite else filling)(columns)
    for name, value in (tags or {}).items():
        changes[name] = (
            quote(value) if overwrite else f"coalesce({tag(name)}, {quote(value)})"
        )
    return with_columns(
        points, tags=f"IF({where.condition}, {update_tags(changes)}, tags)"
    )


def rename_tags(
    points: DataFrame, mapping: Mapping[str, str], where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Rename tags, overwriting any existing tag with the target name. Missing source tags are ignored."""
    return _update_columns_where(
        points, where, tags=update_tags(build_tag_renames(mapping))
    )


def _rename_fields_expr(mapping: Mapping[str, str]) -> str:
    if len(set(mapping.values())) < len(mapping):
        raise ValueError(
            f"Several fields are renamed to the same name: {dict(mapping)}"
        )
    is_overwritten = any_of(
        f"_key = {quote(target)} AND {finite(f'fields[{quote(source)}]')} IS NOT NULL"
        for source, target in mapping.items()
        if target not in mapping
    )
    filtered_fields = _map_filter_expr(
        "fields", f"{is_finite('_held')} AND NOT {is_overwritten}"
    )
    return f"transform_keys({filtered_fields}, (_key, _held) -> {translate('_key', mapping, default='_key')})"


def rename_metric(
    points: DataFrame,
    measurement: str | None = None,
    fields: Mapping[str, str] | None = None,
    tags: Mapping[str, str] | None = None,
    where: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Rename the measurement, fields and tags in one step, evaluating ``where`` against the original point.

    A renamed field or tag overwrites its target, unless the field has no finite value or the tag is missing.
    """
    return _update_columns_where(
        points,
        where,
        measurement=quote(measurement) if measurement else "measurement",
        fields=_rename_fields_expr(fields) if fields else "fields",
        tags=update_tags(build_tag_renames(tags or {})),
    )


def scale_fields(
    points: DataFrame, globs: Globs, factor: float, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Multiply the fields matching ``globs`` by ``factor``."""
    scaled = f"IF({matches_glob('_key', globs)}, _held * {double(factor)}, _held)"
    return _update_columns_where(
        points, where, fields=f"transform_values(fields, (_key, _held) -> {scaled})"
    )


def round_time(
    points: DataFrame, precision_ns: int = NS_PER_SECOND, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Round ``ts_ns`` to the nearest multiple of ``precision_ns`` so that readings from one poll share a timestamp."""
    rounded = (
        f"IF({where.condition}, {round_to_precision('ts_ns', precision_ns)}, ts_ns)"
    )
    return with_columns(points, ts_ns=rounded).where("ts_ns IS NOT NULL")


def local_to_utc(df: DataFrame, millis: str, zone: str) -> DataFrame:
    """Convert local epoch milliseconds in ``zone`` to UTC ``ts_ns``. Unknown time zones fall back to UTC."""
    return with_columns(df, ts_ns=local_millis_to_ns(millis, time_zone_or_utc(zone)))


def union_points(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def to_series(
    points: DataFrame, key_tags: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Replace the map columns with one column per selected tag and numeric field, and add ``event_time``."""
    to_number = (
        parse_number
        if dict(points.dtypes)["fields"] == "map<string,string>"
        else finite
    )
    key_exprs = {name: tag(name) for name in key_tags}
    value_exprs = {name: to_number(f"fields[{quote(name)}]") for name in fields}
    return with_columns(
        points, **key_exprs, **value_exprs, event_time=event_time()
    ).drop("tags", "fields")


def to_points(
    series: DataFrame, measurement: str, tags: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pack the given columns into the ``tags`` and ``fields`` maps, omitting missing tags and non-numeric fields."""

    def to_map_expr(columns: Sequence[str], value_type: str) -> str:
        entries = ", ".join(
            f"{quote(name)}, CAST(`{name}` AS {value_type})" for name in columns
        )
        return f"CAST(map({entries}) AS MAP<STRING, {value_type}>)"

    return with_columns(
        series,
        measurement=quote(measurement),
        tags=_map_filter_expr(to_map_expr(tags, "STRING"), "_held != ''"),
        fields=numeric_fields(to_map_expr(fields, "DOUBLE")),
    ).drop(*tags, *fields)


def with_tag_text(
    points: DataFrame, changes: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``changes`` to the ``tags`` map and serialize it to a string. Each change is evaluated only once."""
    temp_cols = {name: f"_tag_{index}" for index, name in enumerate(changes or {})}
    df = (
        with_columns(
            points, **{column: changes[name] for name, column in temp_cols.items()}
        )
        if changes
        else points
    )
    return with_columns(df, tags=serialize_tags(changes=temp_cols)).drop(
        *temp_cols.values()
    )


def explode_fields(points: DataFrame) -> DataFrame:
    """Explode ``fields`` into (``field``, ``value``) rows, keeping only finite values."""
    return (
        points.selectExpr("*", "explode_outer(fields) AS (field, value)")
        .where(is_finite("value"))
        .drop("fields")
    )


def flatten_points(points: DataFrame) -> DataFrame:
    """Serialize ``tags`` and apply ``explode_fields``, leaving no map columns."""
    return explode_fields(with_tag_text(points))


@dataclass(frozen=True)
class Probe:
    """Rules for standardizing the points from one probe.

    ``fields`` maps the fields to keep to their new names. Those listed in ``percent`` are also converted to fractions.
    """

    scope: Scope
    fields: Mapping[str, str]
    percent: Sequence[str] = ()
    rename_tags: Mapping[str, str] = field(default_factory=dict)
    drop_tags: Sequence[str] = ()

    @property
    def tag_changes(self) -> dict[str, str]:
        """SQL expressions, keyed by tag name, that apply the probe's tag renames and drops."""
        return build_tag_renames(self.rename_tags) | dict.fromkeys(
            self.drop_tags, "NULL"
        )

    @property
    def field_map(self) -> str:
        """SQL expression for the standardized ``fields`` map."""
        entries = (
            f"{quote(target)}, fields[{quote(source)}]"
            + (" * 0.01D" if source in self.percent else "")
            for source, target in self.fields.items()
        )
        return f"map({', '.join(entries)})"


def filter_probes(points: DataFrame, probes: Sequence[Probe]) -> DataFrame:
    """Keep the points that match the scope of any of ``probes``."""
    return points.where(any_of(probe.scope.condition for probe in probes))


def standardize(
    points: DataFrame,
    probes: Sequence[Probe],
    site_columns: Sequence[str] = (),
    key_tags: Sequence[str] = (),
) -> DataFrame:
    """Standardize each point using the first matching probe and drop unmatched points.

    ``tags`` is serialized, with ``site_columns`` filling in missing tags, and each of ``key_tags`` (by its new name)
    becomes a column. All probes are applied in a single projection to avoid rebuilding the maps at every step.
    """
    probe_cases = " ".join(
        f"WHEN {probe.scope.condition} THEN {index}"
        for index, probe in enumerate(probes)
    )
    df = with_columns(filter_probes(points, probes), _probe=f"CASE {probe_cases} END")

    def case_by_probe(expressions: Iterable[str | None], default: str = "NULL") -> str:
        cases = " ".join(
            f"WHEN {index} THEN {expr}"
            for index, expr in enumerate(expressions)
            if expr
        )
        return f"CASE _probe {cases} ELSE {default} END" if cases else default

    tag_names = dict.fromkeys(
        [*(name for probe in probes for name in probe.tag_changes), *key_tags]
    )
    tag_exprs = {
        name: case_by_probe(
            (probe.tag_changes.get(name) for probe in probes), tag(name)
        )
        for name in tag_names
    }
    df = with_columns(
        df,
        fields=case_by_probe(probe.field_map for probe in probes),
        **{name: tag_exprs[name] for name in key_tags},
    )
    return with_tag_text(df, filling(site_columns) | tag_exprs).drop("_probe")
