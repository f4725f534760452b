"""Detect verbatim and paraphrased benchmark items in training documents.

Each corpus passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. The context of each candidate match is then verified against the full item, using the longest common
subsequence (LCS) of words and the presence of the item's answer.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackwatt.llm.arrays import slice_batches
from rackwatt.llm.corpus import select_docs_with_id, stored, text_or_empty
from rackwatt.llm.latent import (
    STRIDE,
    Passages,
    embed,
    fit_term_vectors,
    compute_idf,
    l2_normalize,
)
from rackwatt.llm.words import WordSpans
from rackwatt.sources.tables import repartition_if_small

_MAX_COSINES_PER_BATCH = 1 << 21
_LEAK_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "subsequence": pa.float64(),
        "has_answer": pa.bool_(),
        "quoted": pa.bool_(),
    }
)
_LEAK_SPARK_SCHEMA = from_arrow_schema(_LEAK_ARROW_SCHEMA)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and search settings for benchmark leak detection.

    A passage is a candidate if its cosine similarity in the ``rank``-dimensional latent space is at least
    ``min_cosine``. Its context leaks an item if it contains ``min_overlap`` of the item's words, weighted by IDF, and
    either has an LCS ratio of ``min_subsequence``, or has an LCS ratio of ``min_subsequence_with_answer`` and contains
    ``min_answer`` of the answer's words. Quoting ``min_quote_words`` consecutive words also counts as a leak,
    regardless of item length. Items shorter than ``min_item_words`` are skipped because they match by chance.

    The latent space is fitted on all items and all documents. Items are broadcast in blocks of about ``block_bytes``,
    and each block rescans the corpus.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.5
    min_subsequence: float = 0.6
    min_subsequence_with_answer: float = 0.3
    min_answer: float = 0.8
    min_quote_words: int = 13
    min_item_words: int = 5
    block_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the match metrics described in ``LeakSearchConfig``.

    ``benchmark`` has ``item_id``, ``text`` and, optionally, ``answer``. A missing answer defaults to the item's last
    sentence. Case and punctuation are ignored.

    Null and empty texts never match, and long texts are not truncated. Rows with the same id are deduplicated to their
    best match. Identical items are all reported. Documents with a null id are excluded, and items with a null id are
    reported as null. Other columns are ignored. The result is empty if either input is empty.
    """
    texts = select_docs_with_id(docs).withColumn("text", make_valid_utf8("text"))
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    items = stored(items.distinct(), "items")
    num_blocks = math.ceil(
        _total_text_bytes(items.selectExpr("concat_ws('', text, answer) AS text"))
        / config.block_bytes
    )
    corpus_bytes = _total_text_bytes(texts)
    block_leaks = [
        stored(_search_block(texts, corpus_bytes, block, config), "leaks")
        for block_id in range(num_blocks)
        if len(
            block := items.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            ).toArrow()
        )
    ]
    leaks = (
        reduce(DataFrame.union, block_leaks)
        if block_leaks
        else docs.sparkSession.createDataFrame([], _LEAK_SPARK_SCHEMA)
    )
    best_match = F.max(
        struct("subsequence", "overlap", "has_answer", "quoted", "cosine")
    ).alias("closest")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "closest.*")
        .select(_LEAK_ARROW_SCHEMA.names)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted ``item_ids`` from ``find_leaks`` for each input row."""
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(collect_list("item_id").alias("items"))
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by ``find_leaks``, preserving all columns and rows with a null id."""
    contaminated_ids = stored(
        find_leaks(docs, benchmark, config).select("doc_id"), "leaking"
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def lcs_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs each DP table row into one integer."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word in text:
        matches = row & position_masks.get(word, 0)
        row = (row + matches | row - matches) & full_mask
    return len(item) - row.bit_count()


def _has_ngram_overlap(
    item: list[int], text: list[int], text_words: set[int], length: int
) -> bool:
    """Return whether ``item`` and ``text`` share an n-gram of ``length`` words. ``text_words`` is ``set(text)``."""
    if b"\x01" * length not in bytes(word in text_words for word in item):
        return False
    item_ngrams, text_ngrams = (
        {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        for words in (item, text)
    )
    return not item_ngrams.isdisjoint(text_ngrams)


def _total_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def _search_block(
    texts: DataFrame, corpus_bytes: int, items: pa.Table, config: LeakSearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
    vocabulary = np.unique(WordSpans.folded(items["text"]).hashes())
    idf = compute_idf(texts, vocabulary)
    # Downweight the corpus so that it never outweighs the benchmark items in the fit.
    weighted_corpus = texts.select(
        "text",
        lit(min(items["text"].nbytes / max(corpus_bytes, 1), 1.0)).alias("weight"),
    )
    weighted_items = spark.createDataFrame(items.select(["text"])).withColumn(
        "weight", lit(1.0)
    )
    term_vectors = fit_term_vectors(
        repartition_if_small(weighted_corpus.union(weighted_items)),
        vocabulary,
        idf,
        config.rank,
    )
    index_broadcast = spark.sparkContext.broadcast(
        (items, vocabulary, idf, term_vectors)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(*index_broadcast.value, config)
        for batch in slice_batches(batches, "text"):
            yield pa.RecordBatch.from_pylist(
                list(index.leaks(batch)), _LEAK_ARROW_SCHEMA
            )

    return texts.mapInArrow(scan_partition, _LEAK_SPARK_SCHEMA)


def _last_sentence(text: str) -> str:
    return next(
        (
            part
            for part in reversed(re.split(r"[.!?:]\s|\n", text))
            if re.search(r"\w", part)
        ),
        "",
    )


class _ItemIndex:
    """In-memory search index for one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        config: LeakSearchConfig,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._term_vectors = term_vectors
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._items = Passages.of(items["text"], vocabulary)
        self._lengths = np.diff(self._items.bounds)
        self._searched = np.flatnonzero(
            self._lengths[self._items.owners] >= config.min_item_words
        )
        self._vectors = l2_normalize(
            embed(self._items.terms[self._searched], term_vectors)
        ).T
        answers = WordSpans.folded(
            pa.array(
                [
                    row["answer"] or _last_sentence(row["text"])
                    for row in items.to_pylist()
                ]
            )
        )
        self._answers = np.split(answers.hashes(), answers.bounds[1:-1])

    def leaks(self, docs: pa.RecordBatch) -> Iterator[dict]:
        """Yield a leak record for each candidate match in ``docs`` that passes verification."""
        passages = Passages.of(docs["text"], self._vocabulary)
        for (doc_idx, item_idx, start), cosine in self._candidates(passages).items():
            words = passages.hashes[
                passages.bounds[doc_idx] : passages.bounds[doc_idx + 1]
            ]
            # Pad the context window: a paraphrase may be longer, and the matched passage may have moved within it.
            padding = STRIDE + self._lengths[item_idx]
            context = words[
                max(start - padding, 0) : start + self._lengths[item_idx] + padding
            ].tolist()
            if metrics := self._check(item_idx, context):
                yield {
                    "doc_id": docs["doc_id"][doc_idx].as_py(),
                    "item_id": self._ids[item_idx],
                    "cosine": cosine,
                    **metrics,
                }

    def _candidates(self, passages: Passages) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per candidate (document, item, implied word offset of the item)."""
        best_cosines: dict[tuple[int, int, int], float] = {}
        batch_size = (
            _MAX_COSINES_PER_BATCH // max(self._vectors.shape[1], self._search.rank) + 1
        )
        # Out-of-vocabulary words are orthogonal to every item, so they scale down all of a passage's cosines equally.
        vocab_coverage = passages.known_shares(self._idf)[:, None]
        for start in range(0, len(passages.terms), batch_size):
            batch_slice = slice(start, start + batch_size)
            cosines = (
                l2_normalize(embed(passages.terms[batch_slice], self._term_vectors))
                * vocab_coverage[batch_slice]
            ) @ self._vectors
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self._search.min_cosine), cosines.shape[1]
            )
            doc_rows = start + rows
            item_rows = self._searched[columns]
            keys = (
                passages.owners[doc_rows],
                self._items.owners[item_rows],
                passages.starts[doc_rows] - self._items.starts[item_rows],
            )
            for *key, cosine in zip(
                *(values.tolist() for values in (*keys, cosines[rows, columns])),
                strict=True,
            ):
                best_cosines[*key] = max(
                    round(cosine, 3), best_cosines.get(tuple(key), 0)
                )
        return best_cosines

    def _check(self, item_idx: int, text: list[int]) -> dict | None:
        config = self._search
        span = slice(*self._items.bounds[item_idx : item_idx + 2])
        text_words = set(text)
        item_words = self._items.hashes[span].tolist()
        idf_by_word = dict(
            zip(
                item_words,
                self._idf[self._items.word_terms[span]].tolist(),
                strict=True,
            )
        )
        overlap = sum(
            weight for word, weight in idf_by_word.items() if word in text_words
        ) / sum(idf_by_word.values())
        quoted = _has_ngram_overlap(
            item_words, text, text_words, config.min_quote_words
        )
        if overlap < config.min_overlap and not quoted:
            return None
        answer_words = set(self._answers[item_idx].tolist())
        has_answer = bool(answer_words) and len(
            answer_words & text_words
        ) >= config.min_answer * len(answer_words)
        lcs_ratio = lcs_length(item_words, text) / len(item_words)
        if (
            lcs_ratio
            < (
                config.min_subsequence_with_answer
                if has_answer
                else config.min_subsequence
            )
            and not quoted
        ):
            return None
        return {
            "overlap": overlap,
            "subsequence": lcs_ratio,
            "has_answer": has_answer,
            "quoted": quoted,
        }
