"""Latent semantic analysis (LSA) of short passages, using a distributed randomised SVD of their TF-IDF vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rackwatt.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from rackwatt.llm.corpus import stored, sum_vectors, temporary_steps
from rackwatt.llm.words import WordSpans

# Sliding window step, in words. Each passage spans two strides.
STRIDE = 12

_MAX_TERMS = 1 << 16
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class Passages:
    """Overlapping passages that cover a batch of texts.

    A word's term id is its 1-based index in a vocabulary of word hashes, or 0 if it is out of vocabulary. ``terms`` has
    one row per passage. ``owners`` holds each passage's text index and ``starts`` its word offset within that text.
    """

    hashes: np.ndarray
    word_terms: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> Self:
        """Split ``texts`` into passages. A text without words produces none."""
        words = WordSpans.folded(texts)
        hashes = words.hashes()
        word_counts = words.counts()
        vocab_indices = pc.index_in(hashes, pa.array(vocabulary))
        word_terms = (
            pc.bit_wise_and(vocab_indices, _MAX_TERMS - 1)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int32)
            + 1
        )
        passage_counts = np.where(
            word_counts > 0, np.maximum((word_counts - 1) // STRIDE, 1), 0
        )
        offsets = counts_to_offsets(passage_counts + 1)
        strides = np.zeros((offsets[-1], STRIDE), np.int32)
        strides.ravel()[concat_ranges(offsets[:-1] * STRIDE, word_counts)] = word_terms
        rows = concat_ranges(offsets[:-1], passage_counts)
        text_indices = np.repeat(np.arange(len(word_counts)), passage_counts)
        terms = np.hstack((strides[rows], strides[rows + 1]))
        return cls(
            hashes,
            word_terms,
            words.bounds,
            terms,
            text_indices,
            (rows - offsets[text_indices]) * STRIDE,
        )

    def known_shares(self, idf: np.ndarray) -> np.ndarray:
        """Return the in-vocabulary fraction of each passage's TF-IDF norm, using the median IDF for unknown words."""
        vocab_sq_norms = (idf**2).take(self.terms).sum(axis=1)
        lengths = np.minimum(
            np.diff(self.bounds)[self.owners] - self.starts, 2 * STRIDE
        )
        oov_sq_norms = (lengths - np.count_nonzero(self.terms, axis=1)) * np.median(
            idf
        ) ** 2
        return np.sqrt(
            vocab_sq_norms / np.maximum(vocab_sq_norms + oov_sq_norms, 1e-20)
        ).astype(np.float32)


def compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's inverse document frequency over ``texts``. Term 0 (out of vocabulary) has an IDF of 0."""
    num_terms = min(len(vocabulary), _MAX_TERMS) + 1

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        passages = Passages.of(batch["text"], vocabulary)
        doc_term_keys = (
            np.repeat(np.arange(len(batch)) << 32, np.diff(passages.bounds))
            | passages.word_terms
        )
        doc_term_keys = np.sort(doc_term_keys[passages.word_terms > 0])
        counts = np.bincount(
            doc_term_keys[run_start_mask(doc_term_keys)] & 0xFFFFFFFF,
            minlength=num_terms,
        )
        counts[0] = len(batch)
        return counts

    counts = sum_vectors(texts.select("text"), count_doc_frequencies, (num_terms,))
    return np.append(0, np.log((counts[0] + 2) / (counts[1:] + 1)))


def embed(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each passage as the sum of its term vectors."""
    vectors = np.empty((len(terms), term_vectors.shape[1]), np.float32)
    ones = np.ones(terms.shape[1], np.float32)
    for start in range(0, len(terms), _PASSAGE_BATCH_SIZE):
        batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
        sums = vectors[batch_slice].ravel()
        np.matmul(
            ones,
            term_vectors.take(terms[batch_slice].T, axis=0).reshape(
                len(ones), len(sums)
            ),
            out=sums,
        )
    return vectors


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


def fit_term_vectors(
    texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Fit a latent vector for each term on the passages of ``texts`` (columns ``text`` and ``weight``).

    Let ``A`` be the matrix of L2-normalised passage TF-IDF vectors. Randomised subspace iteration (Halko, Martinsson
    and Tropp, 2011) finds its leading right singular vectors. Products with ``A`` and its transpose run on the
    executors, and only terms-by-``rank`` matrices are collected. Components with more variance than a single passage
    are scaled down to that level, so that the few representing the most common words do not dominate cosine similarity.
    """
    product = np.random.default_rng(0).standard_normal((len(idf), rank + _OVERSAMPLING))
    with temporary_steps(texts.sparkSession):
        matrix = stored(_passage_matrix(texts, vocabulary, idf), "passages")
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(product)[0]
            product = _gram_product(matrix, idf, basis)
    variances, rotation = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(variances > 1e-6 * max(variances[-1], 1e-6))[::-1][
        :rank
    ]
    components = (
        basis
        @ rotation[:, top_indices]
        / np.sqrt(np.maximum(variances[top_indices], 1))
    )
    return (idf[:, None] * components).astype(np.float32)


def _passage_matrix(
    texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray
) -> DataFrame:
    """Build the rows of ``A``, packed per text so that the vocabulary lookup runs only once.

    ``strides`` holds term ids in chunks of ``STRIDE``, and two adjacent strides form a passage. For each stride,
    ``scales`` holds the weight of the passage starting there divided by its squared norm, or 0 if none starts there.
    """

    def encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            passages = Passages.of(batch["text"], vocabulary)
            offsets = counts_to_offsets(
                np.bincount(passages.owners, minlength=len(batch)) + 1
            )
            starts = np.arange(len(passages.terms)) + passages.owners
            strides = np.zeros((offsets[-1], STRIDE), np.int32)
            scales = np.zeros(offsets[-1], np.float32)
            strides[starts], strides[starts + 1] = np.hsplit(passages.terms, 2)
            sq_norms = _squared_lengths(passages.terms, idf)
            scales[starts] = batch["weight"].to_numpy()[passages.owners] / np.where(
                sq_norms > 0, sq_norms, np.inf
            )
            yield pa.record_batch(
                {
                    "strides": pack_binary(strides.ravel(), offsets * STRIDE),
                    "scales": pack_binary(scales, offsets),
                }
            )

    return texts.mapInArrow(encode_passages, "strides binary, scales binary")


def _squared_lengths(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector."""
    sorted_terms = np.sort(terms).ravel()
    is_run_start = run_start_mask(sorted_terms)
    is_run_start[:: terms.shape[1]] = True
    run_starts = np.flatnonzero(is_run_start)
    tfidf = np.diff(run_starts, append=len(sorted_terms)) * idf.take(
        sorted_terms[run_starts]
    )
    return np.bincount(run_starts // terms.shape[1], tfidf**2, len(terms))


def _sum_by_term(terms: np.ndarray, vectors: np.ndarray, num_terms: int) -> np.ndarray:
    """Apply the transpose of ``embed``: for each nonzero term, sum the ``vectors`` of the rows where it occurs.

    The last row of ``vectors`` must be zero.
    """
    positions = np.flatnonzero(terms)
    term_ids = terms.ravel()[positions].astype(np.int64)
    counts = np.bincount(term_ids, minlength=num_terms)
    offsets = counts_to_offsets(-(-counts // STRIDE))
    # Split each term's row indices into fixed-size chunks, padded with the zero row, so embed can sum them efficiently.
    rows = np.full((offsets[-1], STRIDE), len(vectors) - 1)
    rows.ravel()[concat_ranges(offsets[:-1] * STRIDE, counts)] = (
        np.sort(term_ids << 32 | positions // terms.shape[1]) & 0xFFFFFFFF
    )
    sums = np.zeros((num_terms, vectors.shape[1]), np.float32)
    sums[counts > 0] = np.add.reduceat(embed(rows, vectors), offsets[:-1][counts > 0])
    return sums


def _gram_product(matrix: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    basis_broadcast = matrix.sparkSession.sparkContext.broadcast(
        (idf[:, None] * basis).astype(np.float32)
    )

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        strides = np.pad(
            unpack_binary(batch["strides"], np.int32)[0], (0, STRIDE)
        ).reshape(-1, STRIDE)
        vectors = embed(strides, basis_broadcast.value)
        projected = vectors[:-1] + vectors[1:]
        projected *= unpack_binary(batch["scales"], np.float32)[0][:, None]
        # Each stride is the first half of one passage and the second half of the previous one.
        vectors[:-1], vectors[-1] = projected, 0
        vectors[1:] += projected
        return _sum_by_term(strides, vectors, len(basis_broadcast.value))

    product = sum_vectors(matrix, multiply_batch, basis.shape, "strides")
    basis_broadcast.unpersist()
    return idf[:, None] * product
