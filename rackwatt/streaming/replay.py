"""Replay historical data through a streaming job in arrival order, to rebuild its output or test a change."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackwatt.concurrency import side_by_side
from rackwatt.frames import evaluate_once
from rackwatt.functions.text import is_in, strip
from rackwatt.operators.ordered import (
    dedup_arrivals,
    compute_quantile_boundaries,
    get_task_count,
)
from rackwatt.scratch import scratch_path
from rackwatt.sinks.files import Folder
from rackwatt.sources.tables import arrival_column, read_table, repartition_if_small


def _split_arrival_ranges(
    df: DataFrame, arrival_col: str, num_ranges: int
) -> list[str]:
    boundaries = compute_quantile_boundaries(df, arrival_col, num_ranges)
    lower_predicates = [
        "true",
        *(f"{arrival_col} > {boundary}" for boundary in boundaries),
    ]
    upper_predicates = [
        *(f"{arrival_col} <= {boundary}" for boundary in boundaries),
        "true",
    ]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates, strict=True)
    ]


def split_into_batches(
    df: DataFrame, arrival_col: str, max_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``max_batches`` ordered, roughly equal-sized batches by ranges of ``arrival_col``."""
    return [
        repartition_if_small(df.where(predicate))
        for predicate in _split_arrival_ranges(df, arrival_col, max_batches)
    ]


def replay(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    history: Mapping[str, str],
    batches: int = 2,
    ahead: Sequence[str] = (),
) -> None:
    """Run a streaming job over the stored tables in ``history`` (a mapping of table name to path).

    Tables are staged in a scratch directory in ``batches`` parts; those in ``ahead`` are loaded in full with the first
    batch. After each part, ``start(table=folder, ...)`` resumes the job from its checkpoint to process the new data.
    """
    root = scratch_path(spark, "replay")
    folder = Folder(spark, root)

    def stage_table(table: str) -> None:
        df = read_table(spark, table, history[table])
        arrival_col = arrival_column(table)
        # Write each batch separately, since a partitioned write would sort all of a task's rows in memory.
        # An empty history still produces one batch, so the job creates its empty output tables.
        for batch_index, predicate in enumerate(
            _split_arrival_ranges(df, arrival_col, 1 if table in ahead else batches)
        ):
            batch_df = df.where(
                predicate if batch_index else f"{predicate} OR {arrival_col} IS NULL"
            )
            repartition_if_small(batch_df).write.parquet(
                f"{root}/waiting/{table}/part={batch_index}"
            )

    with side_by_side(spark) as submit:
        for table in history:
            submit(stage_table, table)
    for batch_index in range(batches):
        for table in history:
            if folder.exists(f"waiting/{table}/part={batch_index}"):
                folder.move(
                    f"waiting/{table}/part={batch_index}",
                    f"landed/{table}/{batch_index}",
                )
        start(
            **{table: f"{root}/landed/{table}" for table in history}
        ).awaitTermination()


def replay_as_text(
    lines: DataFrame,
    feeds: Sequence[str],
    start: Callable[..., StreamingQuery],
    batches: int = 2,
) -> None:
    """Like ``replay``, for a job that reads one directory of text files per feed, passed in the order of ``feeds``.

    The stored ``lines`` are trimmed, then written deduplicated and sorted by ``seq``. Lines with embedded line
    breaks are dropped.
    """
    root = scratch_path(lines.sparkSession, "replay")

    def write_feed_batch(df: DataFrame, feed: str, batch_index: int) -> None:
        # Duplicates fall in the same range partition, so one shuffle serves both sorting and deduplication.
        deduped_df = dedup_arrivals(
            df.where(is_in("feed", [feed])).repartitionByRange(
                get_task_count(df), "seq"
            )
        )
        text_df = evaluate_once(
            deduped_df.sortWithinPartitions("seq"), line=strip("line")
        ).select("line")
        text_df.where(
            r"NOT contains(line, '\r') AND NOT contains(line, '\n')"
        ).write.text(f"{root}/{feed}/{batch_index:05d}")

    for batch_index, batch_df in enumerate(split_into_batches(lines, "seq", batches)):
        with side_by_side(lines.sparkSession) as submit:
            for feed in feeds:
                submit(write_feed_batch, batch_df, feed, batch_index)
        start(*(f"{root}/{feed}" for feed in feeds)).awaitTermination()
