"""Vectorized word tokenization for text batches, using flat arrays to avoid a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rackwatt.llm.arrays import (
    leading_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
    unpack_binary,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts on ASCII whitespace without normalizing them."""
        data, offsets = _append_spaces(texts)
        return cls._from_mask(data, offsets, (data != 0x20) & (data - 0x09 > 4))

    @classmethod
    def folded(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts into lowercase alphanumeric words, so comparisons ignore case and punctuation."""
        data, offsets = _append_spaces(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        )
        word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero(data - 0xE2 < 2)
        three_byte = three_byte[data[three_byte + 1] == 0x80]
        word_mask[
            np.concatenate(
                (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
            )
        ] = False
        return cls._from_mask(data, offsets, word_mask)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Self:
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(leading_bytes(self.data, self.starts, lengths))
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            chunks = leading_bytes(
                self.data, self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
            remaining = remaining[lengths[remaining] > offset + 8]
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.spans(remaining, remaining + 1)
        ]
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the bytes of each word range, from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        text = self.data.tobytes()
        return (
            text[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), self.ends[ends - 1].tolist(), strict=True
            )
        )

    def single_spaced(self) -> Self:
        """Return a copy with exactly one space after each word, so equal word sequences are byte-identical."""
        edge_mask = np.zeros(len(self.data), bool)
        edge_mask[self.starts] = edge_mask[self.ends] = True
        keep_mask = np.logical_xor.accumulate(edge_mask)
        data = self.data.copy()
        keep_mask[self.ends], data[self.ends] = True, 0x20
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        return type(self)(data[keep_mask], offsets[:-1], offsets[1:] - 1, self.bounds)


def _append_spaces(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, with a space appended to each so words cannot span two texts."""
    return unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "), "u1"
    )


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each slice ``hashes[start:end]``."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
