"""Pack documents into training windows that each match the target mixture of sources.

Each source is a queue of token ids, scheduled by deficit round-robin. In every round, a queue is credited its share of
one window, emits as many whole tokens as its credit covers and carries over the remainder. The output stream is split
into windows. Credit grows linearly until a queue is exhausted, so a small table gives each queue's deficit at any
round. Tasks can therefore position their documents independently, with the same result as a single global scheduler.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rackwatt.llm.arrays import (
    run_start_mask,
    pack_binary,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from rackwatt.llm.corpus import select_docs_with_id, stored
from rackwatt.llm.tokenizer import SharedTokenizer

# Credit is fixed-point, in units of 1/65,536 of a token, so all tasks compute identical values.
CREDIT_BITS = 16

_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A deficit round-robin schedule, split into phases that each end when a queue is exhausted.

    ``credit`` and ``quanta`` have one row per queue and one column per phase. ``credit`` is the cumulative credit at
    the start of the phase, and ``quanta`` is the credit added per round.
    """

    sizes: np.ndarray
    first_rounds: np.ndarray
    credit: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(cls, sizes: Sequence[int], weights: Sequence[float], window: int) -> Self:
        """Allocate each round's ``window`` tokens among the non-empty queues in proportion to ``weights``."""
        sizes = np.array(sizes, np.int64)
        weights = np.array(weights, float)
        required_credit = sizes << CREDIT_BITS
        first_rounds = [0]
        credit = [np.zeros_like(sizes)]
        quanta = []
        while (is_active := credit[-1] < required_credit).any():
            shares = np.where(is_active, weights, 0) / weights[is_active].sum()
            quanta.append(np.ceil(shares * (window << CREDIT_BITS)).astype(np.int64))
            n_rounds = (
                (required_credit - credit[-1] - 1)[is_active] // quanta[-1][is_active]
            ).min() + 1
            first_rounds.append(first_rounds[-1] + n_rounds)
            credit.append(credit[-1] + n_rounds * quanta[-1])
        quanta.append(np.zeros_like(sizes))
        return cls(
            sizes,
            np.array(first_rounds),
            np.stack(credit, axis=1),
            np.stack(quanta, axis=1),
        )

    def positions(self, queue: int, queue_offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within a queue to positions in the global output stream."""
        credit_thresholds = ((queue_offsets + 1) << CREDIT_BITS) - 1
        phases = np.searchsorted(self.credit[queue], credit_thresholds, "right") - 1
        phase_rounds = (credit_thresholds - self.credit[queue][phases]) // self.quanta[
            queue
        ][phases]
        round_starts = np.flatnonzero(
            run_start_mask(self.first_rounds[phases] + phase_rounds)
        )
        phases = phases[round_starts]
        phase_rounds = phase_rounds[round_starts]
        other_queue_tokens = np.zeros(len(round_starts), np.int64)
        for other, size in enumerate(self.sizes):
            if other != queue:
                credit = (
                    self.credit[other][phases]
                    + (phase_rounds + (other < queue)) * self.quanta[other][phases]
                )
                other_queue_tokens += np.minimum(credit >> CREDIT_BITS, size)
        return queue_offsets + np.repeat(
            other_queue_tokens, np.diff(round_starts, append=len(queue_offsets))
        )


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    own_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill windows with the target mix.

    ``shares`` maps sources to their fraction of each window. Unlisted sources split the remainder in proportion to
    their size, so by default each window matches the corpus distribution. The largest ``own_queues`` of them get
    dedicated queues; the rest, including null sources, share one. Every token is packed exactly once: when a source
    is exhausted, its share is redistributed. All windows except the last are full. Documents within a queue are
    ordered pseudorandomly using ``seed``.

    Returns ``doc_id``, ``source``, ``start`` (within the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (within the window) and ``ids`` (little-endian 32-bit). The result is independent of partitioning.

    Null or empty texts produce only ``end_id``, and long texts span as many windows as needed. Rows with duplicate ids
    are all packed, and rows with a null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or any(share <= 0 for share in shares.values())
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "The window and the shares must be positive, and the shares add up to at most 1."
        )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, end_id)
    encoded = stored(
        _tokenize_documents(
            select_docs_with_id(docs, col("source").cast("string").alias("source")),
            tokenizer,
        ),
        "encoded",
    )
    sources, sizes = _plan_queues(encoded, list(shares), own_queues)
    schedule = RoundRobinSchedule.plan(
        sizes, _queue_weights([*sources, None], sizes, shares), window
    )
    dtype = tokenizer.dtype

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(batch["queue"].to_numpy())), len(batch)]
            ):
                yield _pieces(batch[start:end], dtype, schedule, window)

    return _assign_queue_positions(encoded, sources, seed).mapInArrow(
        split_into_pieces, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with ``sequence_id``, ``length``, piece ``offsets`` and padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return windows.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "source": batch["source"]}
            yield pa.record_batch(
                {
                    **columns,
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )

    return docs.mapInArrow(
        encode, "doc_id long, source string, doc_tokens long, ids binary"
    )


def _plan_queues(
    encoded: DataFrame, listed_sources: list[str], own_queues: int
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue and each queue's token count, with the shared queue last."""
    totals = (
        encoded.where("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    ranked = totals.orderBy(
        col("source").isin(listed_sources).desc(), desc("size"), "source"
    )
    dedicated_sizes = dict(ranked.take(len(listed_sources) + own_queues))
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    return list(dedicated_sizes), [
        *dedicated_sizes.values(),
        total_tokens - sum(dedicated_sizes.values()),
    ]


def _queue_weights(
    sources: list[str | None], sizes: list[int], shares: dict[str, float]
) -> list[float]:
    unlisted_tokens = sum(
        size
        for source, size in zip(sources, sizes, strict=True)
        if source not in shares
    )
    # If the shares sum to 1, unlisted sources are deferred until the listed ones are exhausted.
    weight_per_token = max(1 - sum(shares.values()), 1e-12) / max(unlisted_tokens, 1)
    return [
        shares.get(source, weight_per_token * size)
        for source, size in zip(sources, sizes, strict=True)
    ]


def _assign_queue_positions(
    encoded: DataFrame, sources: list[str], seed: int
) -> DataFrame:
    """Add each document's ``queue`` and ``place`` (its token offset within that queue).

    The prefix sum is computed over range buckets of the pseudorandom order, which spreads a large source across tasks.
    """
    bucket_bits = (
        4 * int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    source_pos = array_position(lit(sources).cast("array<string>"), col("source"))
    df = encoded.withColumns(
        {
            "queue": when(source_pos > 0, source_pos - 1).otherwise(len(sources)),
            "order": xxhash64(lit(seed), "doc_id"),
        }
    ).withColumn("stretch", shiftright("order", 64 - bucket_bits))
    bucket_sizes = df.groupBy("queue", "stretch").agg(F.sum("doc_tokens").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - col("size")
    df = df.join(
        bucket_sizes.select("queue", "stretch", bucket_offset.alias("ahead")),
        ["queue", "stretch"],
    )
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "order", "doc_id", "source", "ids"
    )
    running_total = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    queue_offset = col("ahead") + running_total - col("doc_tokens")
    return df.select("doc_id", "source", "ids", "queue", queue_offset.alias("place"))


def _pieces(
    docs: pa.RecordBatch, dtype: np.dtype, schedule: RoundRobinSchedule, window: int
) -> pa.RecordBatch:
    """Split documents from a single queue into pieces, each contiguous within one window."""
    ids, offsets = unpack_binary(docs["ids"], dtype)
    lengths = np.diff(offsets)
    positions = schedule.positions(
        docs["queue"][0].as_py(), concat_ranges(docs["place"].to_numpy(), lengths)
    )
    is_piece_start = run_start_mask(positions - np.arange(len(ids))) | run_start_mask(
        positions // window
    )
    is_piece_start[offsets[:-1]] = True
    piece_starts = np.flatnonzero(is_piece_start)
    boundaries = np.append(piece_starts, len(ids))
    doc_indices = np.searchsorted(offsets, piece_starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": piece_starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": positions[piece_starts] // window,
            "offset": positions[piece_starts] % window,
            "ids": pack_binary(ids.astype("<u4"), boundaries),
        }
    )
