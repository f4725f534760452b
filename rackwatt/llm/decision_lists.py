"""Decision lists learned by sequential covering, with all counts computed by Spark aggregations.

A rule is grown on two thirds of the examples, one threshold at a time by information gain, and pruned on the other
third (Cohen, "Fast Effective Rule Induction", 1995). Covered examples are removed and the next rule is learned from
the rest. Only fixed-size histograms are collected to the driver, so training can use all labelled rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

# Histogram bins are log-spaced from 2**-20 to 2**40.
_BINS_PER_DOUBLING = 8
_LOWEST_BIN = -20 * _BINS_PER_DOUBLING
_HIGHEST_BIN = 40 * _BINS_PER_DOUBLING


@dataclass(frozen=True)
class Condition:
    """A threshold test (``>=`` or ``<``) on a feature column. Null values never match."""

    statistic: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold}"

    def column(self) -> Column:
        """Return the condition as a boolean column."""
        value = col(self.statistic)
        return coalesce(
            value >= self.threshold if self.at_least else value < self.threshold,
            lit(False),
        )


Rule = tuple[Condition, ...]


class _CoverageCounts(NamedTuple):
    """Counts of positive (hits) and negative (misses) examples in the growing and pruning sets."""

    hits: int
    misses: int
    pruning_hits: int
    pruning_misses: int


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a single ``CASE WHEN`` that returns the text of the first matching rule, or null if none matches."""
    initial = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(_rule_predicate(rule), " AND ".join(map(str, rule))),
        rules,
        initial,
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    key: Column,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn ordered rules on the non-negative ``features`` columns that match examples whose ``label`` is true.

    Examples are split into growing and pruning sets by a hash of ``key``. Training stops at the first rule that covers
    fewer than ``min_support`` positives or falls below ``min_precision``. Ties favour the earlier feature and the
    shorter rule. Examples with a null label are ignored, and empty input produces no rules.
    """
    rows = examples.where(label.isNotNull()).select(
        *features,
        struct(
            label.alias("positive"), (xxhash64(key) % 3 == 0).alias("pruning")
        ).alias("_example"),
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidates = list(
            _grow_rule(
                rows.where(first_match(rules).isNull()), features, max_conditions
            )
        )
        if not candidates:
            break
        # Covered examples increase the score only if their precision exceeds ``min_precision``.
        rule, counts = max(
            candidates,
            key=lambda candidate: _pruning_score(candidate[1], min_precision),
        )
        hits = counts.hits + counts.pruning_hits
        misses = counts.misses + counts.pruning_misses
        if (
            hits < max(min_support, min_precision * (hits + misses))
            or counts.pruning_misses > counts.pruning_hits
        ):
            break
        rules.append(rule)
    return rules


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule), lit(True))


def _pruning_score(counts: _CoverageCounts, min_precision: float) -> tuple[bool, float]:
    meets_precision = counts.hits >= min_precision * (counts.hits + counts.misses)
    return (
        meets_precision,
        (1 - min_precision) * counts.pruning_hits
        - min_precision * counts.pruning_misses,
    )


def _grow_rule(
    rows: DataFrame, features: Sequence[str], max_conditions: int
) -> Iterator[tuple[Rule, _CoverageCounts]]:
    """Yield successively longer rules with their coverage, until no negatives remain or no condition adds gain."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        candidates = _candidate_conditions(rows.where(_rule_predicate(rule)), features)
        gain, condition, counts = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if gain <= 0:
            return
        rule += (condition,)
        yield rule, counts
        if not counts.misses:
            return


def _candidate_conditions(
    rows: DataFrame, features: Sequence[str]
) -> Iterator[tuple[float, Condition, _CoverageCounts]]:
    """Yield the information gain, condition and coverage for both sides of each split between non-empty bins."""
    histograms = _histograms(rows, features)
    for feature in features:
        bins = histograms[feature]
        cumulative = list(
            accumulate(
                bins.values(),
                lambda a, b: _CoverageCounts(*map(sum, zip(a, b, strict=True))),
            )
        )
        for (lower, upper), below in zip(pairwise(bins), cumulative, strict=False):
            total = cumulative[-1]
            above = _CoverageCounts(
                *(
                    num_total - num_below
                    for num_total, num_below in zip(total, below, strict=True)
                )
            )
            midpoint = (
                2 ** ((lower + 1) / _BINS_PER_DOUBLING)
                + 2 ** (upper / _BINS_PER_DOUBLING)
            ) / 2
            for at_least, counts in ((True, above), (False, below)):
                if counts.hits:
                    lift = (
                        counts.hits
                        / (counts.hits + counts.misses)
                        * (total.hits + total.misses)
                        / total.hits
                    )
                    yield counts.hits * math.log2(lift), Condition(
                        feature, at_least, float(f"{midpoint:.4g}")
                    ), counts


def _histograms(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, _CoverageCounts]]:
    values = rows.select(
        "_example.*",
        posexplode(array(*(col(name).cast("double") for name in features))),
    )
    bin_expr = f"least(greatest(floor(log2(col) * {_BINS_PER_DOUBLING}), {_LOWEST_BIN}), {_HIGHEST_BIN})"
    count_exprs = (
        f"count_if({a} AND {b})"
        for a in ("NOT pruning", "pruning")
        for b in ("positive", "NOT positive")
    )
    bin_counts = (
        values.where("col IS NOT NULL")
        .groupBy("pos", expr(bin_expr))
        .agg(*map(expr, count_exprs))
    )
    histograms: dict[str, dict[int, _CoverageCounts]] = defaultdict(dict)
    for feature_index, bin_index, *counts in sorted(bin_counts.collect()):
        histograms[features[feature_index]][bin_index] = _CoverageCounts(*counts)
    return histograms
