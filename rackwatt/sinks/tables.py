"""Output tables that let a restarted job retry its writes without losing or duplicating rows.

Every write is a plain Spark append into a new ``load=<id>`` partition, followed by a commit marker in ``_loads``.
Readers only select committed partitions, so partial writes are invisible and nothing has to be overwritten.
A table supports one writing application at a time, and a lock serializes writes from its threads.
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple, Self
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType, TimestampType

from rackwatt.frames import with_columns
from rackwatt.functions.text import any_of
from rackwatt.functions.times import event_time, utc_day
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import latest_by_key
from rackwatt.scratch import cached
from rackwatt.sinks.files import Folder

# Compaction threshold: the maximum number of active commits in a table that is read back on every write.
MANY_LOADS = 32
# Commit markers are grouped into folders of this size, so a writer lists only recent ones as the log grows.
_MARKERS_PER_FOLDER = 32
_COMMIT_MARKER_PATTERN = re.compile(
    r"((\d+)-[0-9a-f]+)-(\d+)(?:_(-?\d+)_(-?\d+))?(?:\.(.+))?"
)
_WRITE_LOCKS: WeakValueDictionary = WeakValueDictionary()
_WRITE_LOCKS_GUARD = threading.Lock()

CombineFn = Callable[[DataFrame], DataFrame]


class ValueRange(NamedTuple):
    """An inclusive range over an integer column, or over a timestamp column in whole seconds."""

    low: int = -(2**63)
    high: int = 2**63 - 1

    def __bool__(self) -> bool:
        return self.low <= self.high

    def overlaps(self, other: Self) -> bool:
        """Return whether the two ranges intersect."""
        return max(self.low, other.low) <= min(self.high, other.high)


def _range_bounds(column: str) -> tuple[Column, Column]:
    return expr(f"nvl(bigint(min({column})), 1) AS low"), expr(
        f"nvl(bigint(max({column})), 0) AS high"
    )


def get_value_range(df: DataFrame, column: str) -> ValueRange:
    """Compute the min/max range of a column. An empty DataFrame yields an empty, falsy range."""
    return ValueRange(*df.select(*_range_bounds(column)).first())


def _find_overlaps(spans: Sequence[ValueRange]) -> list[ValueRange]:
    """Return ranges covering exactly the values that fall in two or more of ``spans``."""
    sorted_spans = sorted(filter(None, spans))
    max_ends = accumulate((span.high for span in sorted_spans[:-1]), max)
    overlaps = (
        ValueRange(span.low, min(span.high, end))
        for span, end in zip(sorted_spans[1:], max_ends, strict=True)
    )
    return list(filter(None, overlaps))


class Commit(NamedTuple):
    """A single write to a table. It supersedes the commits from position ``since`` up to its own position."""

    id: str
    position: int
    since: int
    span: ValueRange
    token: str | None
    marker: str

    @classmethod
    def parse(cls, folder: str, name: str) -> Self:
        """Parse a commit from its marker file name."""
        commit_id, position, since, low, high, token = _COMMIT_MARKER_PATTERN.fullmatch(
            name
        ).groups()
        span = ValueRange() if low is None else ValueRange(int(low), int(high))
        return cls(
            commit_id, int(position), int(since), span, token, f"{folder}/{name}"
        )


class Table:
    """A table that supports appends and full overwrites, optionally partitioned by ``partition_by``.

    ``sort_by`` names an integer or timestamp column to sort files by. Each commit records its min/max range, so
    range reads can skip other commits and row groups. ``daily`` also partitions by the UTC date of that column.
    ``group_rows`` caps the rows per row group, which limits how many a reader holds in memory at once.

    Writes accept an optional idempotency ``token``, such as a micro-batch ID. A write is skipped if one of the last
    32 commits has the same token.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sort_by: str | None = None,
        daily: bool = False,
        group_rows: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.file_format = file_format
        self.sort_by, self.daily = sort_by, daily
        self._options = (
            {"parquet.block.row.count.limit": group_rows} if group_rows else {}
        )
        self._folder = Folder(spark, path)
        self._written: list[Commit] = []
        with _WRITE_LOCKS_GUARD:
            self._turn = _WRITE_LOCKS.setdefault(path, threading.RLock())

    def loads(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, optionally as of just before the commit with the token ``before``."""
        folders = self._folder.names("_loads")
        active_commits = []
        commits = self._marked(folders[-2:])
        cutoff = next(
            (
                commit.position
                for commit in commits
                if before and commit.token == before
            ),
            2**63,
        )
        older_folders = folders[:-2]
        while commits:
            for commit in reversed(commits):
                if commit.position < cutoff:
                    active_commits.append(commit)
                    cutoff = commit.since
            older_folders = [
                name
                for name in older_folders
                if int(name) * _MARKERS_PER_FOLDER < cutoff
            ]
            commits, older_folders = (
                self._marked(older_folders[-1:]),
                older_folders[:-1],
            )
        return active_commits[::-1]

    def has(self, token: str | None) -> bool:
        """Return whether a recent commit has this token."""
        return token is not None and any(
            commit.token == token for commit in self._recent()
        )

    def read(
        self, before: str | None = None, span: ValueRange | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a commit and filtered to a ``span`` of ``sort_by``."""
        return self._combined(self.loads(before), span)

    def last_load(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._combined(self._recent()[-1:], None)

    def append(
        self, df: DataFrame, token: str | None = None, span: ValueRange | None = None
    ) -> None:
        """Append ``df``. Pass a ``span`` that covers its rows to avoid computing the range."""
        self._write(df, None, token, span)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write is committed."""
        self._write(df, 0, token, None)

    def compact(self) -> None:
        """Compact the table into a single commit, after which the earlier folders can be expired."""
        with self._turn:
            if len(self.loads()) > 1:
                self.replace(self._in_few_files(self.read()))

    def limit_loads(self) -> None:
        """Compact the latest commits into one once the table has ``MANY_LOADS`` active commits.

        Commits that cover more writes than all later ones combined are skipped, so each row is rewritten roughly
        log(n) times over n writes.
        """
        with self._turn:
            commits = self.loads()
            if len(commits) < MANY_LOADS:
                return
            while (
                len(commits) > 2
                and commits[0].position - commits[0].since
                > commits[-1].position - commits[0].position
            ):
                commits.pop(0)
            self._write(
                self._in_few_files(self._combined(commits, None)),
                commits[0].since,
                None,
                None,
            )

    def discard_own_loads(self, keep: int) -> None:
        """Delete superseded commits written by this instance, always retaining its latest ``keep`` commits."""
        while len(self._written) > keep and self._written[0] not in self.loads():
            commit = self._written.pop(0)
            self._folder.remove(commit.marker)
            self._folder.remove(self._folders_of([commit.id]))

    def _marked(self, folders: Sequence[str]) -> list[Commit]:
        paths = (f"_loads/{folder}" for folder in folders)
        return [
            Commit.parse(path, name)
            for path in paths
            for name in self._folder.names(path)
        ]

    def _recent(self) -> list[Commit]:
        return self._marked(self._folder.names("_loads")[-2:])

    def _folders_of(self, commit_ids: Sequence[str]) -> str:
        return (
            ("*/" if self.partition_by else "") + "load={" + ",".join(commit_ids) + "}"
        )

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        if self.sort_by and not self.daily:
            return df.repartitionByRange(self.sort_by)
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def _write(
        self,
        df: DataFrame,
        since: int | None,
        token: str | None,
        span: ValueRange | None,
    ) -> None:
        if token is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", token):
            raise ValueError(
                f"A token consists of letters, digits, hyphens and underscores, unlike {token!r}."
            )
        with self._turn:
            recent_commits = self._recent()
            if token and any(commit.token == token for commit in recent_commits):
                return
            position = recent_commits[-1].position + 1 if recent_commits else 0
            commit_id = f"{position:010d}-{uuid.uuid4().hex[:8]}"
            range_observation = Observation() if self.sort_by and span is None else None
            self._save(df, commit_id, range_observation)
            name = f"{commit_id}-{position if since is None else since}"
            if self.sort_by:
                low, high = (
                    ValueRange(**range_observation.get) if span is None else span
                )
                name += f"_{low}_{high}"
            commit = Commit.parse(
                f"_loads/{position // _MARKERS_PER_FOLDER:08d}",
                f"{name}.{token}" if token else name,
            )
            self._folder.write_text(commit.marker, df.schema.json())
            self._written.append(commit)

    def _save(
        self, df: DataFrame, commit_id: str, range_observation: Observation | None
    ) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        day_cols = ["_day"] if self.daily else []
        if self.daily:
            time_expr = (
                self.sort_by
                if self._by_timestamp(df.schema)
                else event_time(self.sort_by)
            )
            # Rebalancing splits large daily partitions across tasks and coalesces small ones.
            df = with_columns(df, _day=utc_day(time_expr)).hint(
                "rebalance", *partition_cols, "_day"
            )
        if range_observation is not None:
            # Observe after the shuffle, because Spark prunes an empty shuffle along with any upstream observations.
            df = df.observe(range_observation, *_range_bounds(self.sort_by))
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *day_cols, self.sort_by)
        if self.partition_by:
            writer = with_columns(df, load=f"'{commit_id}'").write.partitionBy(
                *partition_cols, "load", *day_cols
            )
            writer.save(self.path, self.file_format, mode="append", **self._options)
        else:
            df.write.save(
                f"{self.path}/load={commit_id}",
                self.file_format,
                partitionBy=day_cols,
                **self._options,
            )

    def _by_timestamp(self, schema: StructType) -> bool:
        return schema[self.sort_by].dataType == TimestampType()

    def _files(self, commit_ids: Sequence[str], schema: StructType) -> DataFrame:
        schema = StructType(list(schema)).add("load", "string")
        schema = schema.add("_day", "date") if self.daily else schema
        folders = self._folder.find(self._folders_of(commit_ids))
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            folders, self.file_format, schema, basePath=self.path
        )

    def _within(self, span: ValueRange, schema: StructType) -> str:
        if self._by_timestamp(schema):
            start = f"timestamp_seconds({span.low})"
            end = f"timestamp_micros({span.high * 10**6 + 999_999})"
            condition = f"{self.sort_by} BETWEEN {start} AND {end}"
        else:
            start, end = (event_time(f"{bound}L") for bound in span)
            condition = f"{self.sort_by} BETWEEN {span.low}L AND {span.high}L"
        return (
            f"{condition} AND _day BETWEEN {utc_day(start)} AND {utc_day(end)}"
            if self.daily
            else condition
        )

    def _scan(self, commits: Sequence[Commit], span: ValueRange | None) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(commits[-1].marker))
        )
        df = self._files(
            [
                commit.id
                for commit in commits
                if span is None or commit.span.overlaps(span)
            ],
            schema,
        )
        # Spark writes an empty partition value as null.
        columns = (
            (
                f"coalesce({name}, '') AS {name}"
                if name == self.partition_by
                else f"`{name}`"
            )
            for name in schema.names
        )
        return (
            df if span is None else df.where(self._within(span, schema))
        ).selectExpr(*columns, "load")

    def _combined(
        self, commits: Sequence[Commit], span: ValueRange | None
    ) -> DataFrame:
        return self._scan(commits, span).drop("load")


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Commits hold only changed rows, and reads use the latest version.

    ``time_column`` names a key column (nanoseconds or timestamp) used to partition the table by day. A merge then
    reads only its own time range, and keys are deduplicated only where commit ranges overlap. Upserts and merges
    compact the table as needed to limit the number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        time_column: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            partition_by,
            sort_by=time_column,
            daily=time_column is not None,
        )
        self.keys = list(keys)

    def read(
        self, before: str | None = None, span: ValueRange | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally as it was before a commit and filtered to a time ``span``."""
        return _drop_tombstones(super().read(before, span))

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], span: ValueRange | None = None
    ) -> DataFrame:
        """Return the current rows that match any row of ``df`` on the key columns ``join_keys``."""
        commits = self.loads()
        versions = self._scan(
            commits, self._span(df, join_keys) if span is None else span
        )
        df = df.where(self._during([commit.span for commit in commits], join_keys))
        lookup_keys = (
            df.select(*join_keys)
            if set(join_keys) == set(self.keys)
            else df.select(*join_keys).distinct()
        )
        return _drop_tombstones(
            self._newest(
                null_safe_join(versions, lookup_keys, join_keys, "left_semi"), commits
            )
        )

    def upsert(
        self, df: DataFrame, token: str | None = None, span: ValueRange | None = None
    ) -> None:
        """Insert or update rows by key. ``df`` must be unique by key."""
        self.limit_loads()
        self.append(df, token, span)

    def merge(
        self,
        df: DataFrame,
        combine: CombineFn,
        scope: Sequence[str] | None = None,
        token: str | None = None,
        within: ValueRange | None = None,
        reduced: bool = False,
    ) -> None:
        """Merge ``df`` into the table, writing only changed rows.

        ``combine`` reduces incoming and existing rows to one row per key. It receives the existing rows with matching
        keys or, with ``scope``, all that match on those key columns and fall in the time range ``within``. Existing
        rows that it does not return are deleted. The ``_incoming`` column flags the incoming rows. Set ``reduced`` if
        ``df`` is already reduced to one row per key, to avoid a shuffle.
        """
        if self.has(token):
            return
        incoming = (
            df
            if reduced
            else combine(with_columns(df, _incoming="true")).drop("_incoming")
        )
        if not self.loads():
            self.append(incoming, token)
            return
        join_keys = scope or self.keys
        with cached(incoming):
            span = self._span(incoming, join_keys)
            with cached(
                self.matching(incoming, join_keys, span if within is None else within)
            ) as existing:
                changes = (
                    self._changes(existing, incoming, combine, join_keys)
                    if existing.count()
                    else incoming
                )
                self.upsert(changes, token, span)

    def _changes(
        self,
        existing: DataFrame,
        incoming: DataFrame,
        combine: CombineFn,
        join_keys: Sequence[str],
    ) -> DataFrame:
        # Most incoming rows are inserts, which do not need to be combined again.
        in_stored_range = self._during(
            [commit.span for commit in self.loads()], join_keys
        )
        candidates = incoming.where(in_stored_range)
        inserts, matched = (
            null_safe_join(candidates, existing.select(*join_keys), join_keys, how)
            for how in ("left_anti", "left_semi")
        )
        inserts = inserts.unionByName(incoming.where(f"NOT {in_stored_range}"))
        versions = with_columns(existing, _incoming="false").unionByName(
            with_columns(matched, _incoming="true")
        )
        merged = combine(versions).drop("_incoming")
        changes = with_columns(
            inserts.unionByName(
                null_safe_join(merged, existing, merged.columns, "left_anti")
            ),
            _deleted="false",
        )
        if join_keys == self.keys:
            return changes
        deletes = null_safe_join(
            existing, merged.select(*self.keys), self.keys, "left_anti"
        )
        return changes.unionByName(with_columns(deletes, _deleted="true"))

    def _during(self, spans: Sequence[ValueRange], columns: Sequence[str]) -> str:
        """Build a non-null predicate that excludes times outside all ``spans``, if the time column is in ``columns``."""
        if self.sort_by not in columns:
            return "true"
        range_conditions = (
            f"bigint({self.sort_by}) BETWEEN {low}L AND {high}L" for low, high in spans
        )
        return any_of([f"{self.sort_by} IS NULL", *range_conditions])

    def _span(self, df: DataFrame, columns: Sequence[str]) -> ValueRange | None:
        return get_value_range(df, self.sort_by) if self.sort_by in columns else None

    def _write(
        self,
        df: DataFrame,
        since: int | None,
        token: str | None,
        span: ValueRange | None,
    ) -> None:
        super()._write(
            df if "_deleted" in df.columns else with_columns(df, _deleted="false"),
            since,
            token,
            span,
        )

    def _newest(self, versions: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < 2:
            return versions.drop("load")
        in_overlap = self._during(
            _find_overlaps([commit.span for commit in commits]), self.keys
        )
        latest = latest_by_key(versions.where(in_overlap), self.keys, ["load"])
        return latest.unionByName(versions.where(f"NOT {in_overlap}")).drop("load")

    def _combined(
        self, commits: Sequence[Commit], span: ValueRange | None
    ) -> DataFrame:
        return self._newest(self._scan(commits, span), commits)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("NOT _deleted").drop("_deleted")


def results_table(spark: SparkSession, output: str) -> Table:
    """Return the results table of the job that writes to ``output``."""
    return Table(spark, f"{output}/results")
