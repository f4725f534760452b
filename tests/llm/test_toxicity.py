import random

import pytest

from rackwatt.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_labels_df, prose

# Nonsense words used as placeholders for real insults.
INSULTS = ["grubwax", "snotchy", "quibbox"]


def insulting(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    tokens = prose(seed, words).split()
    for i in rng.sample(range(words), words // 40 + 1):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_corpus(start: int, end: int) -> list[tuple[int, str]]:
    return [
        (doc_id, (prose if doc_id % 6 else insulting)(doc_id, 40 + doc_id % 150))
        for doc_id in range(start, end)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_documents_df(
        spark, [*make_corpus(0, 600), *make_corpus(0, 5), (None, "no id")]
    )
    return train_toxicity(
        docs, make_labels_df(spark, labels, "toxic"), max_examples=500
    )


def test_classifies_unseen_documents(spark, model):
    docs = make_documents_df(spark, make_corpus(600, 1200))
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns and clean_docs.first().score == "extra"
    assert (
        len(
            {row.doc_id for row in clean_docs.collect()}
            ^ {doc_id for doc_id in range(600, 1200) if doc_id % 6}
        )
        <= 6
    )


def test_score_depends_only_on_full_document_text(spark, model):
    toxic_suffix_text = f"{prose('start', 20_000)} {'GRUBWAX!! snotchy, ' * 400}"
    texts = [toxic_suffix_text, prose("clean", 20_000), *EDGE_CASE_TEXTS, "grub", "wax"]
    docs = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in reversed(texts))]
    ).coalesce(1)
    rows = score_toxicity(docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 2 * len(texts) and all(
        row.score == scores[row.text] for row in rows
    )
    assert scores[None] == scores[""] and scores.pop(toxic_suffix_text) > 0.5
    assert all(0 <= score < 0.5 for score in scores.values())


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, marks):
    docs = make_documents_df(spark, make_corpus(0, 10))
    untrained_model = train_toxicity(docs, make_labels_df(spark, marks, "toxic"))
    assert drop_toxic(docs, untrained_model).count() == 10
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []


def test_model_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [*make_corpus(0, 200), (200, prose("long", 5000))])
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(201)], "toxic"
    )
    expected = train_toxicity(docs.coalesce(1), labels)
    actual = train_toxicity(docs.repartition(7), labels)
    assert (
        expected.bias == actual.bias
        and expected.weights.any()
        and (expected.weights == actual.weights).all()
    )


def test_detects_insult_despite_repetition_in_one_clean_document(spark):
    glossary = f"{prose('glossary', 20_000)} {'grubwax ' * 300}"
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(302)], "toxic"
    )
    model = train_toxicity(
        make_documents_df(spark, [*make_corpus(0, 301), (301, glossary)]), labels
    )
    docs = make_documents_df(
        spark,
        [(1, f"{prose(1, 60)} grubwax ka grubwax lo grubwax"), (2, prose("clean", 60))],
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [2]
