import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rackwatt.llm import decontamination
from rackwatt.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from rackwatt.llm.latent import Passages, fit_term_vectors, compute_idf, l2_normalize
from rackwatt.llm.words import WordSpans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_df,
    prose,
)


def make_benchmark_df(spark, rows):
    return make_df(
        spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(item_tokens, text_tokens):
    row = [0] * (len(item_tokens) + 1)
    for text_token in text_tokens:
        prev_row, row = row, [0]
        for i, item_token in enumerate(item_tokens):
            row.append(
                prev_row[i] + 1
                if item_token == text_token
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(item_tokens, text_tokens) == row[-1]


def test_latent_space_matches_exact_svd(spark):
    rng = random.Random(1)
    topics = [prose(topic, 12).split() for topic in range(4)]
    texts = [
        " ".join(rng.choices(topics[i % 4], k=40)) + " " + prose(i, 3)
        for i in range(200)
    ]
    docs = (
        make_documents_df(spark, enumerate(texts))
        .selectExpr("text", "1D AS weight")
        .repartition(4)
    )
    vocabulary = np.unique(WordSpans.folded(pa.array(texts)).hashes())
    idf = compute_idf(docs, vocabulary)
    passages = Passages.of(pa.array(texts), vocabulary)
    first_term_id = passages.word_terms[0]
    assert np.isclose(
        idf[first_term_id],
        np.log(202 / (1 + sum(texts[0].split()[0] in text.split() for text in texts))),
    )
    tfidf = l2_normalize(
        np.stack(
            [np.bincount(terms, minlength=len(idf)) * idf for terms in passages.terms]
        )
    )
    fitted_basis = l2_normalize(
        (fit_term_vectors(docs, vocabulary, idf, 4)[1:] / idf[1:, None]).T
    )
    exact_basis = np.linalg.svd(tfidf[:, 1:], full_matrices=False)[2][:4]
    assert np.linalg.svd(fitted_basis @ exact_basis.T)[1].min() > 0.999


def test_full_rank_latent_space_whitens_weighted_passages_for_any_text_length(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(9)]
    texts = [" ".join(rng.choices(words, k=length)) for length in range(90)] + [
        "unknown words only"
    ]
    docs = (
        make_documents_df(spark, enumerate(texts))
        .selectExpr("text", "1D + doc_id % 3 AS weight")
        .repartition(3)
    )
    vocabulary = np.unique(WordSpans.folded(pa.array(words[:6])).hashes())
    idf = np.arange(7) ** 0.2
    passages = Passages.of(pa.array(texts), vocabulary)
    tfidf = l2_normalize(
        np.stack(
            [np.bincount(terms, minlength=len(idf)) * idf for terms in passages.terms]
        )
    )
    embeddings = tfidf[:, 1:] @ (
        fit_term_vectors(docs, vocabulary, idf, 6)[1:] / idf[1:, None]
    )
    assert np.allclose(
        embeddings.T * (1 + passages.owners % 3) @ embeddings, np.eye(6), atol=1e-4
    )


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    training_texts = []

    def spy_fit_term_vectors(df, *args):
        training_texts.extend(row.text for row in df.where("weight > 0").collect())
        return fit_term_vectors(df, *args)

    monkeypatch.setattr(decontamination, "fit_term_vectors", spy_fit_term_vectors)
    texts = [prose(doc_id, 20) for doc_id in range(2500)]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, texts[7])]),
    )
    assert [row[:2] for row in leaks.collect()] == [(7, 1)]
    assert sorted(training_texts) == sorted([*texts, texts[7]])


def test_find_leaks_matches_exhaustive_search(spark):
    items = [prose(f"item {i}", 12 + i % 50) for i in range(150)]
    injected_leaks = {
        i: replace_random_words(items[i], i, len(items[i].split()) * (i % 4) // 10)
        for i in range(60)
    }
    texts = [
        f"{prose(i, i % 30)} {injected_leaks.get(i, '')} {prose(-i, 10)}"
        for i in range(80)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, enumerate(items))
    default_matches, exhaustive_matches = (
        {row[:2] for row in find_leaks(docs, benchmark, config).collect()}
        for config in (LeakSearchConfig(), LeakSearchConfig(min_cosine=-1))
    )
    assert default_matches == exhaustive_matches == {(i, i) for i in injected_leaks}


def test_flags_paraphrases_but_not_incidental_overlap(spark):
    # The question and its paraphrases are synthetic test data.
    question = "Which river flows through the old town of Velmora before it reaches the northern salt lake?"
    paraphrase = "Before reaching the northern salt lake, one river flows past Velmora, through its old town"
    other_item = prose("other", 40)
    texts = {
        1: f"{prose('long', 40_000)} {question.upper().replace(' ', ' ** ')}",
        2: f"{paraphrase}: it is the Tessaly.",
        3: f"{paraphrase}, but we forgot its name.",
        4: f"{question} {other_item}",
        5: "The old town has a river, and salt is sold there.",
        6: " ".join(other_item.split()[:12]),
        7: "yes",
        8: f"{prose(8, 30)} {' '.join(other_item.split()[9:22])} {prose(9, 30)}",
    }
    rows = [
        *texts.items(),
        (4, texts[4]),
        (None, question),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    items = [
        (1, question, "Tessaly"),
        (2, other_item, None),
        (2, other_item, None),
        (3, other_item, None),
        (4, "yes", None),
    ]
    benchmark = make_benchmark_df(spark, [*items, (5, None, None), (None, "", "")])
    results = flag_contaminated(
        make_documents_df(spark, rows), benchmark, LeakSearchConfig(block_bytes=400)
    ).collect()
    assert len(results) == len(rows) and all(
        row.contaminated == bool(row.item_ids) for row in results
    )
    assert {row.doc_id: row.item_ids for row in results if row.contaminated} == {
        1: [1],
        2: [1],
        4: [1, 2, 3],
        8: [2, 3],
    }


def test_drop_contaminated_handles_empty_inputs_and_items_without_words(spark):
    docs = make_documents_df(spark, [(1, prose(1, 30)), (None, None)])
    benchmark = make_benchmark_df(spark, [(1, prose(1, 30))])
    assert (
        drop_contaminated(docs, make_benchmark_df(spark, [])).collect()
        == docs.collect()
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [(1, "?!")])).count() == 2
    assert drop_contaminated(make_documents_df(spark, []), benchmark).count() == 0
