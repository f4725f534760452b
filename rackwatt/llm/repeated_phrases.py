"""Remove every long word sequence that occurs more than once in the corpus (exact substring deduplication).

1. Each window of words has an *anchor* (minimizer): its n-gram with the lowest hash. Identical windows have the same
   anchor and adjacent windows usually share one, so counting about one hash per fourteen words rules out most text.
2. The *contexts* of repeated anchors are grouped and their windows compared byte for byte. The spans verified as
   duplicates are the *phrases*.
3. Each shard of documents receives its candidate phrases, compiles them into Aho-Corasick automata and scans all its
   documents to find every occurrence.

Automaton size is independent of corpus size, and word positions are never shuffled.
"""

from collections import Counter
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from rackwatt.llm.arrays import (
    run_start_mask,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    find_consecutive_runs,
    slice_batches,
)
from rackwatt.llm.corpus import (
    SHARD_BYTES,
    select_docs_with_id,
    shard_count,
    stored,
    with_shard,
)
from rackwatt.llm.words import WordSpans, span_hashes

_ANCHOR_WORD_COUNT = 8
_PHRASES_PER_AUTOMATON = 10_000

_ANCHORS_SCHEMA = "anchor long, variant int, shard int"
_CONTEXTS_SCHEMA = "key long, context_id long, context binary, copies long, shard int"
_PHRASES_SCHEMA = "context_id long, phrase binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_phrases(
    docs: DataFrame,
    window: int = 35,
    keep_layout: bool = True,
    crowd: int = 1000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, even in the same document.

    Words are split on ASCII whitespace. Duplicates are detected on the original input, and all occurrences are removed.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word index ranges, and the remaining ``text``, where
    each word except the last is followed by its original whitespace, or by one space if ``keep_layout`` is false.
    ``crowd`` and ``shard_bytes`` only affect partitioning. ``crowd`` is the skew threshold: if an anchor occurs more
    often than that, in differing contexts, its windows are keyed individually and spread across all tasks.

    A null text has no words, and texts shorter than a window lose no words. Long texts are not truncated. Each row is
    a separate document, so duplicate rows count as repeats. Rows with a null id are dropped, other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = select_docs_with_id(docs)
    num_shards = shard_count(texts, octet_length("text"), shard_bytes)
    texts = with_shard(texts, num_shards)

    def cogroup_by_shard(other: DataFrame, func, schema: str) -> DataFrame:
        return (
            texts.groupBy("shard")
            .cogroup(other.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    anchors = stored(_find_repeated_anchors(texts, window, crowd), "recurring-anchors")
    contexts = stored(
        cogroup_by_shard(
            anchors,
            lambda left, right: _extract_contexts(left, right, window),
            _CONTEXTS_SCHEMA,
        ),
        "contexts",
    )
    distinct_contexts = contexts.groupBy("key", "context_id", "context").agg(
        F.sum("copies").alias("copies")
    )
    groups = distinct_contexts.withColumn(
        "group", pmod("key", lit(num_shards))
    ).groupBy("group")
    phrases = stored(
        groups.applyInArrow(
            lambda group: _verify_repeated_phrases(group, window), _PHRASES_SCHEMA
        ),
        "phrases",
    )
    shard_phrases = (
        contexts.select("context_id", "shard")
        .join(phrases, "context_id")
        .select("shard", "phrase")
    )
    return cogroup_by_shard(
        shard_phrases,
        lambda left, right: _remove_shard_phrases(left, right, keep_layout),
        _RESULT_SCHEMA,
    )


def _find_anchors(
    words: WordSpans, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of each anchor occurrence and the start positions of its first and last windows."""
    ngram_size = min(_ANCHOR_WORD_COUNT, window)
    positions = np.arange(max(len(hashes) - ngram_size + 1, 0))
    ngram_hashes = span_hashes(hashes, positions, positions + ngram_size)
    # Pack the position into the low 32 bits, so a window's minimum key identifies its leftmost lowest-hash n-gram.
    min_keys = ngram_hashes >> 32 << 32 | positions.astype(np.uint64)
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    windows = words.windows(window)
    anchor_positions = min_keys[windows] & 0xFFFFFFFF
    is_run_start = run_start_mask(anchor_positions)
    return (
        ngram_hashes[anchor_positions[is_run_start]].view(np.int64),
        windows[is_run_start],
        windows[np.roll(is_run_start, -1)],
    )


def _find_repeated_anchors(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the anchors that occur more than once, with their ``shard`` and a ``crowded`` flag for skewed anchors."""

    def extract_anchors(batches):
        for batch in slice_batches(batches, "text"):
            words = WordSpans.split(batch["text"])
            hashes = words.hashes()
            anchors, first_windows, last_windows = _find_anchors(words, hashes, window)
            variants = (
                span_hashes(hashes, first_windows, last_windows + window)
                .astype(np.int16)
                .astype(np.int32)
            )
            shards = batch["shard"].take(words.text_of(first_windows))
            yield pa.record_batch(
                {"anchor": anchors, "variant": variants, "shard": shards}
            )

    anchors = stored(
        texts.select("text", "shard").mapInArrow(extract_anchors, _ANCHORS_SCHEMA),
        "anchors",
    )
    has_multiple_variants = F.min("variant") < F.max("variant")
    counts = anchors.groupBy("anchor").agg(
        count("*").alias("n"), has_multiple_variants.alias("varied")
    )
    repeated_anchors = counts.where("n > 1").selectExpr(
        "anchor", f"n > {crowd} AND varied AS crowded"
    )
    # Materialize the aggregation first so Spark can apply its skew join optimization to frequent anchors.
    return anchors.select("anchor", "shard").join(
        stored(repeated_anchors, "anchor-counts"), "anchor"
    )


def _extract_contexts(
    docs: pa.Table, repeated_anchors: pa.Table, window: int
) -> pa.Table:
    """Return a shard's distinct text spans around repeated anchors. Identical windows get the same grouping key."""
    words = WordSpans.split(docs["text"])
    hashes = words.hashes()
    anchors, starts, last_windows = _find_anchors(words, hashes, window)
    repeated_hashes = repeated_anchors["anchor"].to_numpy()
    is_skewed = repeated_anchors["crowded"].to_numpy()
    regular_mask = np.isin(anchors, repeated_hashes[~is_skewed])
    skewed_mask = np.isin(anchors, repeated_hashes[is_skewed])
    skewed_windows = concat_ranges(
        starts[skewed_mask], (last_windows - starts + 1)[skewed_mask]
    )
    starts = np.concatenate((starts[regular_mask], skewed_windows))
    ends = np.concatenate((last_windows[regular_mask], skewed_windows)) + window
    context_ids = span_hashes(hashes, starts, ends).view(np.int64)
    keys = np.concatenate((anchors[regular_mask], context_ids[regular_mask.sum() :]))
    context_counts = Counter()
    first_index_by_context = {}
    for index, context in enumerate(words.single_spaced().spans(starts, ends)):
        context_counts[context] += 1
        first_index_by_context.setdefault(context, index)
    first_indices = np.fromiter(first_index_by_context.values(), np.int64)
    return pa.table(
        {
            "key": keys[first_indices],
            "context_id": context_ids[first_indices],
            "context": pa.array(list(context_counts), pa.binary()),
            "copies": np.fromiter(context_counts.values(), np.int64),
            "shard": docs["shard"].take(np.zeros_like(first_indices)),
        }
    )


def _verify_repeated_phrases(contexts: pa.Table, window: int) -> pa.Table:
    """Return the maximal spans of each context in which every window has a byte-for-byte duplicate."""
    words = WordSpans.split(contexts["context"])
    windows = words.windows(window)
    is_repeated = contexts["copies"].to_numpy()[words.text_of(windows)] > 1
    fingerprints = span_hashes(words.hashes(), windows, windows + window)
    order = np.argsort(fingerprints)
    is_run_start = run_start_mask(fingerprints[order])
    is_candidate = ~(is_run_start & np.roll(is_run_start, -1))
    candidates = order[is_candidate]
    first_index_by_text = {}
    texts = words.spans(windows[candidates], windows[candidates] + window)
    for index, is_new_fingerprint, text in zip(
        candidates.tolist(), is_run_start[is_candidate].tolist(), texts, strict=True
    ):
        if is_new_fingerprint:
            first_index_by_text.clear()
        if (first_index := first_index_by_text.setdefault(text, index)) != index:
            is_repeated[first_index] = is_repeated[index] = True
    first_windows, last_windows = find_consecutive_runs(windows[is_repeated])
    phrases = pa.array(words.spans(first_windows, last_windows + window), pa.binary())
    return pa.table(
        {
            "context_id": contexts["context_id"].take(words.text_of(first_windows)),
            "phrase": phrases,
        }
    )


def _encode_words_as_letters(words: WordSpans) -> str:
    """Hash each word to one of 64 characters, so the automaton has one node per word and a low branching factor."""
    return (words.hashes() >> 58).astype(np.uint8).tobytes().decode("ascii")


def _phrase_match_mask(words: WordSpans, phrases: pa.Array) -> np.ndarray:
    """Return a mask of the single-spaced ``words`` that fall within a match of any of the ``phrases``."""
    encoded_text = _encode_words_as_letters(words)
    coverage_deltas = np.zeros(len(encoded_text) + 1, np.int64)
    for phrase_batch in batched(phrases.to_pylist(), _PHRASES_PER_AUTOMATON):
        patterns = WordSpans.split(pa.array(phrase_batch))
        encoded_patterns = _encode_words_as_letters(patterns)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in zip(
            patterns.bounds[:-1].tolist(), patterns.bounds[1:].tolist(), strict=True
        ):
            automaton.add_word(encoded_patterns[start:end])
        automaton.make_automaton()
        last_indices, lengths = np.fromiter(
            automaton.iter(encoded_text), np.dtype((np.int64, 2))
        ).T
        starts, ends, phrase_set = (
            last_indices + 1 - lengths,
            last_indices + 1,
            set(phrase_batch),
        )
        # Filter out false positives: words can hash to the same character, and matches can cross document boundaries.
        is_match = np.fromiter(
            (text in phrase_set for text in words.spans(starts, ends)), bool
        )
        is_match &= words.text_of(starts) == words.text_of(last_indices)
        np.add.at(coverage_deltas, starts[is_match], 1)
        np.add.at(coverage_deltas, ends[is_match], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _remove_shard_phrases(
    docs: pa.Table, phrases: pa.Table, keep_layout: bool
) -> pa.Table:
    original = WordSpans.split(docs["text"])
    normalized = original.single_spaced()
    match_mask = _phrase_match_mask(normalized, phrases["phrase"].unique())
    # Adding the document index leaves a gap between documents, so no run of removed words crosses a boundary.
    removed_indices = np.flatnonzero(match_mask)
    doc_indices = normalized.text_of(removed_indices)
    is_run_start = run_start_mask(
        removed_indices + doc_indices - np.arange(len(removed_indices))
    )
    indices_in_doc = removed_indices - normalized.bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [indices_in_doc[is_run_start], indices_in_doc[np.roll(is_run_start, -1)] + 1],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": normalized.counts(),
            "n_removed": np.bincount(doc_indices, minlength=len(docs)),
            "removed": to_list_array(
                spans, np.searchsorted(removed_indices[is_run_start], normalized.bounds)
            ),
            "text": _rebuild_texts(
                original if keep_layout else normalized, np.flatnonzero(~match_mask)
            ),
        }
    )


def _rebuild_texts(words: WordSpans, keep_indices: np.ndarray) -> pa.Array:
    """Rebuild each text from the words at ``keep_indices`` and the whitespace between them."""
    bounds = np.searchsorted(keep_indices, words.bounds)
    starts = words.starts[keep_indices]
    ends = np.append(words.starts, 0)[keep_indices + 1]
    last_indices = bounds[1:][np.diff(bounds) > 0] - 1
    ends[last_indices] = words.ends[keep_indices[last_indices]]
    mask_toggles = np.zeros(len(words.data), bool)
    mask_toggles[starts] = True
    mask_toggles[ends] ^= True
    return pack_binary(
        words.data[np.logical_xor.accumulate(mask_toggles)],
        counts_to_offsets(ends - starts)[bounds],
    ).view(pa.string())
