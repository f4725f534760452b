"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, "Baselines and Bigrams", 2012) weakens regularization for n-grams that are already
discriminative. Character n-grams need no tokenizer and are robust to inflection and added symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from rackwatt.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    slice_bounds,
    slice_batches,
    unpack_binary,
)
from rackwatt.llm.corpus import select_docs_with_id, stored, sum_vectors, text_or_empty
from rackwatt.sources.tables import repartition_if_small

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
# Minimum absolute z-score of an n-gram's class association for it to be selected as a feature.
_MIN_FEATURE_SCORE = 2.5
# For the log-count ratios, longer texts are down-weighted to this length and per-document n-gram counts are capped.
_FULL_WEIGHT_CHARS = 2000
_MAX_REPEATS = 4
_SPARSE_ROWS_SCHEMA = "doc_id long, toxic int, columns binary, values binary"


@dataclass(frozen=True)
class ToxicityModel:
    """The log odds of a text are ``bias`` plus the ``weights`` of its hashed n-grams, per thousand characters."""

    lengths: tuple[int, ...]
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ngram_lengths: tuple[int, ...] = (4, 5, 6),
    max_examples: int = 20_000,
    max_features: int = 2048,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Train the classifier on the ``docs`` labeled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labeled documents by id hash and uses their full text. Executors count n-grams of
    the given ``ngram_lengths``. Per-example counts are collected to the driver only for the ``max_features`` most
    discriminative n-grams, to fit a logistic regression regularized by ``l2_penalty``.

    Null labels and ids are ignored. A duplicate id is toxic if any of its labels is, and uses the text that sorts
    first. If either class is missing, the model predicts a constant score, below 0.5 unless all examples are toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = select_docs_with_id(docs).join(broadcast(sampled_labels), "doc_id")
    examples = repartition_if_small(
        stored(
            examples.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
            "examples",
        )
    )

    clean_counts, toxic_counts = sum_vectors(
        examples, lambda batch: _class_counts(batch, ngram_lengths), (2, _BUCKETS)
    )
    features, ratios = _log_count_ratios(clean_counts, toxic_counts, max_features)
    sparse_rows = examples.mapInArrow(
        lambda batches: _feature_rows(batches, ngram_lengths, features),
        _SPARSE_ROWS_SCHEMA,
    )
    train_table = sparse_rows.toArrow().sort_by("doc_id")
    columns, offsets = unpack_binary(train_table["columns"], "<i4")
    values = unpack_binary(train_table["values"], "<f4")[0] * ratios[columns]
    coefficients = _logistic_regression(
        offsets,
        columns,
        values,
        train_table["toxic"].to_numpy(),
        len(features),
        l2_penalty,
    )
    weights = np.zeros(_BUCKETS, np.float32)
    weights[features] = coefficients[:-1] * ratios
    return ToxicityModel(
        ngram_lengths, weights, float(coefficients[-1]) if len(train_table) else -np.inf
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

    Each row is scored on its text alone, without truncation, and keeps its other columns. A null text is treated as
    empty and scored on the bias only. Identical texts get identical scores, and empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    ngram_lengths = model.lengths
    bias = model.bias

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), bias)
        for start, end in slice_bounds(texts):
            code_points, offsets = _to_code_points(texts[start:end])
            weight_sums = sum(
                broadcast_weights.value.take(buckets)
                for buckets in _hash_ngrams(code_points, offsets, ngram_lengths)
            )
            logits[start:end] += np.add.reduceat(
                weight_sums.astype(float), offsets[:-1]
            ) * _length_normalizer(offsets)
        return pa.array(_sigmoid(logits))

    return docs.withColumn("score", predict_toxicity(text_or_empty().cast("binary")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") < threshold).select("row.*")


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad the texts, and return their flattened code points and per-text offsets."""
    normalized = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    joined = "".join(normalized).replace("\n", " ")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), counts_to_offsets(
        [len(text) for text in normalized]
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, ngram_lengths: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield the hash bucket at every position for each n-gram length. N-grams crossing a text boundary get bucket 0."""
    hashes = np.ones(len(code_points), np.uint32)
    crosses_boundary = np.zeros(len(code_points), bool)
    for shift in range(max(ngram_lengths)):
        hashes[: max(len(hashes) - shift, 0)] ^= code_points[shift:]
        hashes *= np.uint32(0x9E3779B1)
        if shift:
            crosses_boundary[np.maximum(offsets[1:] - shift, offsets[:-1])] = True
        if shift + 1 in ngram_lengths:
            buckets = hashes >> (32 - _BUCKET_BITS)
            buckets[crosses_boundary] = 0
            yield buckets


def _length_normalizer(offsets: np.ndarray) -> np.ndarray:
    # Smooth the length by a few sentences' worth of characters so one n-gram cannot dominate a very short text's score.
    return 1000 / (np.diff(offsets) + 300)


def _class_counts(batch: pa.RecordBatch, ngram_lengths: tuple[int, ...]) -> np.ndarray:
    """Count bucket occurrences in clean and toxic text, scaled and capped so no single document dominates a ratio.

    Counts are multiples of 1/1024, so their sums are exact and do not depend on how the rows are partitioned.
    """
    code_points, offsets = _to_code_points(batch["text"])
    doc_label_keys = np.repeat(
        (2 * np.arange(len(batch)) + batch["toxic"].to_numpy()) << _BUCKET_BITS,
        np.diff(offsets),
    )
    packed_keys = np.concatenate(
        [
            doc_label_keys | buckets
            for buckets in _hash_ngrams(code_points, offsets, ngram_lengths)
        ]
    )
    packed_keys, raw_counts = np.unique(packed_keys, return_counts=True)
    doc_weights = np.minimum(_FULL_WEIGHT_CHARS / np.diff(offsets), 1)
    capped_counts = (
        np.ceil(
            1024
            * np.minimum(
                raw_counts * doc_weights[packed_keys >> _BUCKET_BITS + 1], _MAX_REPEATS
            )
        )
        / 1024
    )
    counts = np.bincount(
        packed_keys & (2 * _BUCKETS - 1), capped_counts, 2 * _BUCKETS
    ).reshape(2, _BUCKETS)
    counts[:, 0] = 0
    return counts


def _log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their toxic-to-clean log-count ratios."""
    if not (clean_counts.any() and toxic_counts.any()):
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    total_counts = toxic_counts + clean_counts
    z_scores = np.abs(toxic_counts - toxic_rate * total_counts) / np.sqrt(
        (total_counts + 4) * toxic_rate * (1 - toxic_rate)
    )
    features = np.argsort(-z_scores, kind="stable")[
        : min(max_features, np.count_nonzero(z_scores >= _MIN_FEATURE_SCORE))
    ]
    return features, np.log(
        (toxic_counts[features] / toxic_rate + 2)
        / (clean_counts[features] / (1 - toxic_rate) + 2)
    )


def _feature_rows(
    batches: Iterator[pa.RecordBatch],
    ngram_lengths: tuple[int, ...],
    features: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    bucket_to_column = np.full(_BUCKETS, -1, np.int32)
    bucket_to_column[features] = np.arange(len(features))
    for batch in slice_batches(batches, "text"):
        code_points, offsets = _to_code_points(batch["text"])
        doc_keys = np.repeat(np.arange(len(batch)) << 32, np.diff(offsets))
        ngram_columns = (
            bucket_to_column.take(buckets)
            for buckets in _hash_ngrams(code_points, offsets, ngram_lengths)
        )
        packed_keys = np.concatenate(
            [
                doc_keys[columns >= 0] | columns[columns >= 0]
                for columns in ngram_columns
            ]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        row_offsets = np.searchsorted(packed_keys >> 32, np.arange(len(batch) + 1))
        values = (counts * _length_normalizer(offsets)[packed_keys >> 32]).astype("<f4")
        sparse_fields = {
            "columns": pack_binary(packed_keys.astype("<i4"), row_offsets),
            "values": pack_binary(values, row_offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **sparse_fields}
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logistic_regression(
    offsets: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a logistic regression to a CSR sparse matrix using Newton-CG, and return the weights followed by the bias."""
    rows = np.repeat(np.arange(len(labels)), np.diff(offsets))
    penalties = np.append(np.full(num_features, l2_penalty), 0.01)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def multiply_transpose(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * vector[rows], num_features), vector.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, compute_logits(weights) * (1 - 2 * labels)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(num_features + 1)
    for _ in range(30):
        probs = _sigmoid(compute_logits(weights))
        gradient = multiply_transpose(probs - labels) + penalties * weights
        step = np.zeros(num_features + 1)
        residual = gradient
        direction = gradient
        for _ in range(30):
            if residual @ residual <= 0.01 * (gradient @ gradient):
                break
            hessian_product = (
                multiply_transpose(probs * (1 - probs) * compute_logits(direction))
                + penalties * direction
            )
            prev_residual_sq = residual @ residual
            step_size = prev_residual_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + direction * (residual @ residual) / prev_residual_sq
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-3 * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
