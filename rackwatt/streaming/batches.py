"""Apply batch operators to each micro-batch of a stream with exactly-once semantics.

Spark's stateful operators send all rows for a key to one task, so a skewed series would bottleneck the whole query.
Instead, the ordered operators are applied to each micro-batch, where they split skewed series just as in batch
mode. The few rows they need from earlier batches are stored in a small state table.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rackwatt.concurrency import Submit, side_by_side
from rackwatt.frames import with_columns
from rackwatt.operators.joins import null_safe_join
from rackwatt.scratch import cached, staged
from rackwatt.sinks.tables import Table, results_table, get_value_range
from rackwatt.sources.line_files import number_lines

# Sequence number for rows carried over from earlier batches, so they sort before all new rows.
CARRYOVER_SEQ = f"{-(2**63)}L"

# Each batch numbers its lines from its own multiple of this, keeping sequence numbers unique across batches.
_LINES_PER_BATCH = 1 << 35


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: a processing-time ``interval`` (available-now if unset) and a ``max_files`` limit per batch."""

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


class MicroBatch:
    """A single micro-batch of a stream.

    Writes that use its ``token`` are idempotent if the batch is retried. ``submit`` runs a write concurrently with
    the others, and the batch completes only when all of them have succeeded.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_id: int,
        output: str,
        state_tables: dict[str, Table],
        cleanup: ExitStack,
        submit: Submit,
    ):
        self.rows = rows
        self.number = batch_id
        self.output = output
        self.spark = rows.sparkSession
        self.submit = submit
        self.token = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')[:8]}-{batch_id}"
        self._states = state_tables
        self._cleanup = cleanup

    def keep(self, rows: DataFrame, now: bool = True) -> DataFrame:
        """Cache ``rows`` for the duration of the batch."""
        return self._cleanup.enter_context(cached(rows, now))

    def store(self, rows: DataFrame, _name: str) -> DataFrame:
        """Materialize ``rows`` for the duration of the batch, so scratch folders do not accumulate."""
        return self._cleanup.enter_context(staged(rows))

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Add ``seq`` to ``lines`` from ``read_line_stream``, with values above those of all earlier batches."""
        return number_lines(lines, self.number * _LINES_PER_BATCH, self.store)

    def resume(
        self, name: str, rows: DataFrame, seq_column: str | None = None
    ) -> DataFrame:
        """Union ``rows`` with the previous batch's state ``name``, giving state rows the lowest ``seq_column`` value."""
        state = self._state(name)
        if state.loads(before=self.token):
            carryover = state.read(before=self.token)
            carryover = (
                with_columns(carryover, **{seq_column: CARRYOVER_SEQ})
                if seq_column
                else carryover
            )
            rows = rows.unionByName(carryover, allowMissingColumns=True)
        return self.keep(rows, now=False)

    def carry_over(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` as the state ``name`` for the next batch."""
        state = self._state(name)
        state.discard_own_loads(keep=1)
        self.submit(state.replace, rows, self.token)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate ``rows`` against all earlier batches. ``rows`` must already be unique by ``keys``.

        Seen keys are stored in Parquet rather than in memory, and only the batch's range of the first key is read.
        """
        seen_keys = Table(self.spark, f"{self.output}/_state/seen", sort_by=keys[0])
        seen_keys.limit_loads()
        new_rows = self.keep(rows, now=False)
        span = get_value_range(new_rows, keys[0])
        if seen_keys.loads(before=self.token):
            new_rows = null_safe_join(
                new_rows, seen_keys.read(self.token, span), keys, "left_anti"
            )
        self.submit(seen_keys.append, new_rows.select(*keys), self.token, span)
        return new_rows

    def _state(self, name: str) -> Table:
        if name not in self._states:
            self._states[name] = Table(self.spark, f"{self.output}/_state/{name}")
        return self._states[name]


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call ``process_batch`` for every micro-batch of ``stream``, storing the checkpoint and state under ``output``."""
    state_tables: dict[str, Table] = {}

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup, side_by_side(rows.sparkSession) as submit:
            process_batch(
                MicroBatch(rows, batch_id, output, state_tables, cleanup, submit)
            )

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return writer.outputMode("update").trigger(**trigger_options).start()


def stream_to_table(
    stream: DataFrame,
    transform: Callable[[MicroBatch], DataFrame],
    output: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply ``transform`` to every micro-batch and append the result to the results table under ``output``."""
    return start_stream(
        stream,
        lambda batch: results_table(batch.spark, output).append(
            transform(batch), batch.token
        ),
        output,
        trigger,
    )
