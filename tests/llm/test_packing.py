from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackwatt.llm.packing import (
    CREDIT_BITS,
    RoundRobinSchedule,
    assemble_sequences,
    pack_mixture,
)
from rackwatt.llm.queries import TRAINING_VOCABULARY
from rackwatt.llm.tokenizer import vocabulary_file
from tests import rows as sessions
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose


def reference_round_robin(
    sizes: list[int], weights: list[float], window: int
) -> list[int]:
    """Return the queue index of each token emitted by a sequential deficit round-robin scheduler."""
    remaining = np.array(sizes)
    weights = np.array(weights)
    deficits = np.zeros(len(sizes), int)
    queue_order = []
    while remaining.any():
        shares = np.where(remaining > 0, weights, 0) / weights[remaining > 0].sum()
        deficits += np.ceil(shares * (window << CREDIT_BITS)).astype(int)
        token_counts = np.minimum(deficits >> CREDIT_BITS, remaining)
        queue_order += np.repeat(np.arange(len(sizes)), token_counts).tolist()
        remaining = remaining - token_counts
        deficits = deficits - (token_counts << CREDIT_BITS)
    return queue_order


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.floats(0.001, 1)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
)
def test_schedule_matches_sequential_round_robin(queues, window):
    sizes, weights = zip(*queues, strict=True)
    schedule = RoundRobinSchedule.plan(sizes, weights, window)
    expected = np.array(reference_round_robin(sizes, weights, window))
    for queue, size in enumerate(sizes):
        assert (
            schedule.positions(queue, np.arange(size)).tolist()
            == np.flatnonzero(expected == queue).tolist()
        )


def pack(spark, rows, **options):
    return pack_mixture(
        make_documents_df(spark, rows),
        vocabulary_file(TRAINING_VOCABULARY),
        1,
        window=256,
        **options,
    )


def test_packs_every_token_exactly_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 20_000),
        *(prose(seed, seed) for seed in range(100)),
    ]
    rows = [
        (doc_id, text, [None, "a", "b", "c", "a"][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    packed = pack(spark, [*rows, (None, "no id", "a")], own_queues=2)
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    segments = packed.collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (
            4 * segment.start == len(by_document[segment.doc_id])
            and len(segment.ids) == 4 * segment.length > 0
        )
        by_document[segment.doc_id] += segment.ids
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert 4 * segment.offset == len(by_sequence[segment.sequence_id])
        assert 4 * segment.doc_tokens == len(by_document[segment.doc_id])
        by_sequence[segment.sequence_id] += segment.ids
    hf_tokenizer = Tokenizer.from_file(vocabulary_file(TRAINING_VOCABULARY))
    expected = {
        doc_id: np.array([*hf_tokenizer.encode(text or "").ids, 1], "<u4").tobytes()
        for doc_id, text, _ in rows
    }
    assert by_document == expected
    assert {
        len(by_sequence[sequence_id]) for sequence_id in range(len(by_sequence) - 1)
    } == {4 * 256}
    padded = {
        sequence_id: (ids + b"\x07\0\0\0" * 256)[: 4 * 256]
        for sequence_id, ids in by_sequence.items()
    }
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed, 256, pad_id=7).collect()
    } == padded


def test_sequences_match_target_mixture_regardless_of_partitioning(spark):
    rows = [
        (doc_id, prose(doc_id, 60), ["web", "web", "books", "code"][doc_id % 4])
        for doc_id in range(200)
    ]
    shares = {"books": 0.5, "code": 0.1}
    segments = pack(spark, rows, shares=shares).collect()
    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    sequences_with_books = range(
        max(segment.sequence_id for segment in segments if segment.source == "books")
        - 1
    )
    for source, share in (shares | {"web": 0.4}).items():
        counts = [
            token_counts[sequence_id, source] for sequence_id in sequences_with_books
        ]
        assert len(counts) > 30 and all(
            abs(count - 256 * share) <= 3 for count in counts
        )
        assert abs(sum(counts) - 256 * share * len(counts)) <= 3
    with sessions.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(pack(spark, rows[::-1], shares=shares).collect()) == sorted(
            segments
        )


def test_handles_duplicate_rows_empty_input_and_invalid_shares(spark):
    segments = pack(spark, [(1, "word", None)] * 3).collect()
    assert sorted(
        (segment.start, segment.length, segment.offset) for segment in segments
    ) == [(0, 2, 0), (0, 2, 2), (0, 2, 4)]
    assert pack(spark, []).count() == 0
    with pytest.raises(ValueError, match="at most 1"):
        pack(spark, [], shares={"a": 0.7, "b": 0.7})
