import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from rackwatt.llm import jaccard
from rackwatt.llm.components import connected_components
from rackwatt.llm.jaccard import (
    choose_min_matches,
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
)


def find_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def shingle_sets(texts, width) -> list[set]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]


def assert_matches_all_pairs(spark, texts, width=5, threshold="0.8", **options):
    sets = shingle_sets(texts, width)
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_component_roots(range(len(sets)), edges).items()
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), width, float(threshold), **options
    )
    assert sorted(map(tuple, result.collect())) == expected
    return expected


def test_groups_duplicates_transitive_chains_and_pairs_at_threshold(spark):
    base = prose("base", 200)
    chain_words = prose("strip", 400).split()
    long_text = prose("long", 30_000)
    at_threshold = prose("exact", 104).split()
    below_threshold = prose("short", 104).split()
    texts = [
        " ".join(at_threshold),
        " ".join(at_threshold[:84]),
        " ".join(below_threshold),
        " ".join(below_threshold[:83]),
    ]
    texts += [replace_random_words(base, seed, seed % 8) for seed in range(40)] + [
        base.upper(),
        base.title().replace(" ", "\n"),
    ]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in random.Random(1).sample(range(0, 300, 10), 28)
    ]
    texts += [f"{prose('footer', 60)} {prose(seed, seed)}" for seed in range(5, 30)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 300),
        "A b",
        "a  B",
        "a b c",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert [row[2] for row in assert_matches_all_pairs(spark, texts)[:4]] == [
        0,
        0,
        2,
        3,
    ]


@pytest.mark.parametrize(("threshold", "max_matches"), [("0.8", 1), ("0.65", 8)])
def test_groups_heavily_overlapping_sets_without_cluster_center(
    spark, threshold, max_matches
):
    rng = random.Random(threshold)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(25, 52))) for _ in range(120)]
    texts += [
        " ".join(rng.sample(vocabulary[:12], rng.randint(1, 9))) for _ in range(80)
    ]
    groups = {
        row[2]
        for row in assert_matches_all_pairs(
            spark, texts, 1, threshold, max_matches=max_matches
        )
    }
    assert 10 < len(groups) < 195


def test_large_near_duplicate_group_avoids_pair_explosion(spark, monkeypatch):
    pair_counts, original_fn = [], jaccard._meetings

    def record_pair_count(pairs, join):
        pair_counts.append(pairs.count())
        return original_fn(pairs, join)

    monkeypatch.setattr(jaccard, "_meetings", record_pair_count)
    # Texts with up to three edits stay above the similarity threshold; most with four fall just below it.
    texts = [
        replace_random_words(prose("base", 150), seed, seed % 5) for seed in range(1500)
    ]
    groups = near_duplicate_groups(make_documents_df(spark, enumerate(texts))).collect()
    assert {row.component_id for row in groups if row.doc_id % 5 < 4} == {0}
    assert len({row.component_id for row in groups}) > 200
    assert sum(pair_counts) < 40 * len(texts)


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (1, "0.65")])
def test_similarity_join_finds_all_edges_between_distinct_texts(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    rng = random.Random(width)
    base = prose("base", 200)
    words = prose("exact", 104).split()
    texts = [replace_random_words(base, seed, seed % 8) for seed in range(40)] + [
        base.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(words[:n_words]) for n_words in (104, 84, 83, 84)]
    texts += [" ".join(rng.sample(words[:60], rng.randint(25, 52))) for _ in range(60)]
    sets = shingle_sets(texts, width)
    canonical_ids = [
        texts.index(text) if sets[doc_id] else doc_id
        for doc_id, text in enumerate(texts)
    ]
    edges = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, base)])
    result = similarity_join(docs, width, float(threshold))
    assert sorted(result.links.collect()) == [
        edge for edge in edges if set(edge[:2]) <= set(canonical_ids)
    ]
    assert sorted(result.link_counts().collect()) == [
        (i, len(shingles), canonical_ids[i], sum(i in edge[:2] for edge in edges))
        for i, shingles in enumerate(sets)
    ]


def test_prefix_extends_only_over_low_frequency_shingles():
    assert choose_min_matches(np.full(100, 50), 10, 8) == 8
    assert choose_min_matches(np.array([50] * 12 + [10**6] * 88), 10, 8) == 3
    assert choose_min_matches(np.array([2] * 10 + [10**6] * 90), 10, 8) == 1


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = prose("text", 50)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (None, text),
        (7, None),
        (8, None),
        (9, "one text"),
        (9, "another"),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        rows[1:], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert similarity_join(make_documents_df(spark, [])).link_counts().count() == 0


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    edges += [
        (rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)
    ] + [(500, 500)]
    nodes = {node for edge in edges for node in edge}
    expected = {
        node: root
        for node, root in find_component_roots(nodes, edges).items()
        if node != root
    }
    assert sorted(
        connected_components(spark.createDataFrame(edges)).collect()
    ) == sorted(expected.items())
