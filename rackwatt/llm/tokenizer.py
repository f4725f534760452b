"""Encode texts with a ``tokenizers`` vocabulary inside Spark tasks.

The library takes about as long to encode a repeated word as a new one. To avoid that cost, texts are split into
fragments at pre-tokenizer boundaries, and only fragments missing from the worker's cache are passed to the library.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rackwatt.llm.arrays import (
    leading_bytes,
    mix64,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

_SLOT_BITS = 21
_REMEMBERED_IDS = 1 << 23
_KEY_BYTES = 16
_PROBE_TEXT = (
    "It's  a test,\n\nof 1234.5 cuts!\nNext (ΟΔΟΣ); naïve?!\r\n  end: 漢字. x  y.\nZ ."
)


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        # A worker keeps a broadcast value while its tasks use it, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = FragmentEncoder(
                worker_state["definition"], self.dtype
            )
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class FragmentEncoder:
    """An encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, with a fixed-size fragment cache.

    Falls back to encoding whole texts if splitting a probe text into fragments changes its token ids, as happens with
    tokenizers that merge across spaces.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Each cache slot holds a fragment's bytes as the key, then the packed pool offset and count of its token ids.
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        self._pool = np.zeros(_REMEMBERED_IDS, dtype)
        self._used = 0
        # Exclude the lead bytes of non-ASCII whitespace, and of added tokens, which are matched before any splitting.
        added_token_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[[0xC2, 0xE1, 0xE2, 0xE3, *added_token_lead_bytes]] = False
        self._in_fragments = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._in_fragments = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        if self._used > _REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0
        data, offsets = unpack_binary(texts, "u1")
        boundaries = self._cuts(data, offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        key_low = leading_bytes(data, starts, lengths)
        key_high = leading_bytes(data, starts + 8, lengths - 8)
        slots = (mix64(key_low ^ mix64(key_high)) >> (64 - _SLOT_BITS)).astype(np.int64)
        cached_low, cached_high, pool_refs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_low != key_low)
            | (cached_high != key_high)
            | (pool_refs == 0)
            | (lengths > _KEY_BYTES)
        )
        pool_refs[misses] = self._ask_library(
            pack_binary(data, boundaries).take(misses)
        )
        misses = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[misses]] = np.stack(
            (key_low[misses], key_high[misses], pool_refs[misses]), axis=1
        )
        pool_starts = (pool_refs >> 32).astype(np.int64)
        counts = (pool_refs & 0xFFFFFFFF).astype(np.int64)
        return (
            self._pool.take(concat_ranges(pool_starts, counts)),
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, at a word's leading space, at punctuation after a letter and at newlines."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._in_fragments:
            candidates = np.flatnonzero(data[1:-1] < 0x40) + 1
            prev_bytes = data[candidates - 1]
            current_bytes = data[candidates]
            next_bytes = data[candidates + 1]
            word_follows = self._opens_word[next_bytes]
            is_punctuation = np.isin(
                current_bytes, list(b"!#$%&)*,.:;?"), kind="table"
            ) & ((prev_bytes | 0x20) - ord("a") < 26)
            is_newline = (
                (current_bytes == 0x0A) & (prev_bytes - 0x21 < 0x5E) & word_follows
            )
            is_boundary[
                candidates[
                    (current_bytes == 0x20) & word_follows | is_punctuation | is_newline
                ]
            ] = True
            is_boundary[candidates[is_newline] + 1] = True
        return np.flatnonzero(is_boundary)

    def _ask_library(self, fragments: pa.Array) -> np.ndarray:
        """Encode each distinct fragment into the pool, and return every fragment's packed offset and token count."""
        dict_array = fragments.dictionary_encode()
        texts = [
            text.decode(errors="replace")
            for text in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._used + counts_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), self._pool.dtype
        )
        self._used = offsets[-1]
        return (offsets[:-1] << 32 | counts)[dict_array.indices.to_numpy()]
