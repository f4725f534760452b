import random
from collections import Counter

import numpy as np
import pytest

from rackwatt.llm.repeated_phrases import remove_repeated_phrases
from rackwatt.llm.words import WordSpans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    tokenize_words,
)


def assert_matches_brute_force(spark, texts, window, **options):
    tokenized = [tokenize_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = remove_repeated_phrases(
        make_documents_df(spark, enumerate(texts)), window, keep_layout=False, **options
    )
    for row, words, ngrams in zip(
        sorted(result.collect()), tokenized, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert row.text == " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        assert [i for span in row.removed for i in range(*span)] == sorted(
            removed_indices
        )


@pytest.mark.parametrize("crowd", [1000, 2])
def test_removes_phrases_repeated_across_and_within_documents(spark, crowd):
    passage = prose("passage", 60)
    base = prose("base", 400)
    texts = [
        f"{prose(seed, seed)} {passage}\t{prose(-seed, 50 - seed)}"
        for seed in range(1, 50)
    ]
    texts += [
        base,
        replace_random_words(base, 1, 6),
        base.replace(" ", " \n", 50),
        passage.upper(),
        "so " * 35,
        "no " * 36,
    ]
    texts += [
        prose(length, length) for length in (34, 34, 35, 35)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        f"{prose('own', 40)} {prose('long', 50_000)} {prose('own', 40)}",
        "tick tock " * 3000,
    ]
    assert_matches_brute_force(spark, texts, 35, crowd=crowd)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) + f" end{i}" for i in range(80)
    ]
    assert_matches_brute_force(spark, texts, window, crowd=10)


def test_hash_collisions_do_not_remove_distinct_phrases(spark, monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    assert_matches_brute_force(
        spark, [prose(seed % 25, 20 + seed % 25) for seed in range(30)], 10
    )


def test_preserves_layout_and_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, " keep\tthis\n\nx y z  and\nthat \n"),
        (2, "x  y\nz"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "x y z"),
    ]
    result = (
        remove_repeated_phrases(make_documents_df(spark, rows), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (1, "keep\tthis\n\nand\nthat"),
        (2, ""),
        (3, ""),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_phrases(make_documents_df(spark, [])).count() == 0
