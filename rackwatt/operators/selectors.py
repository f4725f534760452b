"""Filter points by measurement, tags and time. All operators except ``first_sample`` also support streaming."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rackwatt.functions.tags import tag
from rackwatt.functions.text import all_of, any_of, matches_glob, full_match, quote
from rackwatt.functions.times import HOUR, NS_PER_SECOND, timestamp_to_ns
from rackwatt.operators.ordered import earliest_by_key

Globs = str | Sequence[str]


def _any_tag_matches(tags: Mapping[str, Globs]) -> str:
    return f"({any_of(matches_glob(tag(name), globs) for name, globs in tags.items())} IS TRUE)"


@dataclass(frozen=True)
class Scope:
    """Restricts a step to points that match ``measurement`` and, if ``tags`` are given, at least one of them."""

    measurement: Globs | None = None
    tags: Mapping[str, Globs] = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """The scope as a SQL predicate."""
        conditions = (
            []
            if self.measurement is None
            else [matches_glob("measurement", self.measurement)]
        )
        return all_of(
            [*conditions, _any_tag_matches(self.tags)] if self.tags else conditions
        )


GLOBAL_SCOPE = Scope()


@dataclass(frozen=True)
class Selector:
    """A metric name with label matchers that must all match. A missing label is treated as an empty string."""

    measurement: str
    equal: Mapping[str, str] = field(default_factory=dict)
    not_equal: Mapping[str, str] = field(default_factory=dict)
    matching: Mapping[str, str] = field(default_factory=dict)
    not_matching: Mapping[str, str] = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """The selector as a SQL predicate. Regular expressions must match the entire value."""

        def label_expr(name: str) -> str:
            return f"coalesce(tags[{quote(name)}], '')"

        return all_of(
            [
                f"measurement = {quote(self.measurement)}",
                *(
                    f"{label_expr(name)} = {quote(value)}"
                    for name, value in self.equal.items()
                ),
                *(
                    f"{label_expr(name)} != {quote(value)}"
                    for name, value in self.not_equal.items()
                ),
                *(
                    full_match(label_expr(name), pattern)
                    for name, pattern in self.matching.items()
                ),
                *(
                    f"NOT {full_match(label_expr(name), pattern)}"
                    for name, pattern in self.not_matching.items()
                ),
            ]
        )


def select_series(points: DataFrame, selectors: Iterable[Selector]) -> DataFrame:
    """Keep the points that match any of the selectors."""
    return points.where(any_of(selector.condition for selector in selectors))


def filter_measurement(
    points: DataFrame, globs: Globs, where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Keep the points whose measurement matches one of ``globs``."""
    return points.where(
        f"NOT {where.condition} OR {matches_glob('measurement', globs)}"
    )


def filter_tag_pass(
    points: DataFrame, tags: Mapping[str, Globs], where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Keep the points that match any of ``tags``. Points without those tags are dropped."""
    return points.where(f"NOT {where.condition} OR {_any_tag_matches(tags)}")


def filter_tag_drop(
    points: DataFrame, tags: Mapping[str, Globs], where: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Drop the points that match any of ``tags``. Points without those tags are kept."""
    return points.where(f"NOT ({where.condition} AND {_any_tag_matches(tags)})")


def filter_present(
    points: DataFrame,
    tags: Sequence[str] = (),
    any_field: Sequence[str] = (),
    where: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Keep the points that have all of ``tags`` and, if ``any_field`` is given, a non-null value in any of them."""
    conditions = [f"{tag(name)} IS NOT NULL" for name in tags]
    if any_field:
        conditions.append(
            any_of(f"fields[{quote(name)}] IS NOT NULL" for name in any_field)
        )
    return points.where(f"NOT {where.condition} OR {all_of(conditions)}")


def filter_lookback(points: DataFrame, as_of: str, seconds: int = HOUR) -> DataFrame:
    """Keep the points in an inclusive lookback window of ``seconds`` ending at the timestamp expression ``as_of``."""
    return points.where(
        f"try_subtract({timestamp_to_ns(as_of)}, ts_ns) BETWEEN 0 AND {seconds * NS_PER_SECOND}"
    )


def first_sample(samples: DataFrame, block_col: str = "export_id") -> DataFrame:
    """Keep the first sample by position in each exported block, which is not necessarily the oldest."""
    return earliest_by_key(samples, [block_col], ["pos"])
