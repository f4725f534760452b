import random
import re
from collections import Counter

from pyspark.sql.functions import col

from rackwatt.llm.decision_lists import Condition, first_match, learn_rules
from rackwatt.llm.quality import apply_quality_rules, judge_quality, text_statistics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    prose,
    runs_python,
    tokenize_words,
)


def reference_quality_counts(text: str) -> tuple[int, ...]:
    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def test_text_statistics_match_reference_counts(spark):
    rng, parts = random.Random(1), [
        "a ",
        "b ",
        "c ",
        "é🙂 ",
        "\n",
        "\n",
        " \r",
        "#|",
        "<",
        "\t",
        " ",
        "\x0b",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        prose("long", 150_000, 9),
        "spam " * 50_000,
    ]
    rows = sorted(text_statistics(make_documents_df(spark, enumerate(texts))).collect())
    assert [row[1:7] for row in rows] == [
        reference_quality_counts(text or "") for text in texts
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(n_repeats: int) -> str:
        return " ".join(
            ["same"] * n_repeats + [f"w{i}" for i in range(100 - n_repeats)]
        )

    rows = [
        (1, prose(1, 49)),
        (2, prose(1, 50)),
        (3, make_repetitive_text(50)),
        (4, make_repetitive_text(51)),
    ]
    rows += [(4, None), (None, make_repetitive_text(0))]
    result = judge_quality(
        make_documents_df(spark, rows), make_labels_df(spark, [], "quality")
    ).collect()
    assert Counter((row.doc_id, row.base_failed, row.kept) for row in result) == {
        (1, True, False): 1,
        (2, False, True): 1,
        (3, False, True): 1,
        (4, True, False): 2,
        (None, False, True): 1,
    }


def test_learned_rules_reject_only_low_quality_documents_including_unlabeled(spark):
    # Generate synthetic low-quality documents by corrupting clean text.
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: text.replace(" ", "123 "),
    }
    rows = [
        (i, corruptions.get(i % 10, str)(prose(i, 60 + i % 90, 15))) for i in range(900)
    ]
    labels = [
        (i, int(i % 10 not in corruptions) ^ (i % 53 == 0)) for i in range(600)
    ] + [(700, None), (None, 0)]
    result = judge_quality(
        make_documents_df(spark, rows), make_labels_df(spark, labels, "quality")
    ).collect()
    assert {row.doc_id for row in result if not row.kept} == {
        doc_id for doc_id, _ in rows if doc_id % 10 in corruptions
    }


def test_learn_rules_grows_conjunctions_and_prunes_noise(spark):
    rng = random.Random(2)
    points = [[rng.choice([1.0, 2.0, 4.0, 8.0]) for _ in "xyzw"] for _ in range(3000)]
    true_labels = [x > 3 and y < 3 or z > 6 for x, y, z, _ in points]
    rows = [
        (key, *point, true_labels[key] ^ (rng.random() < 0.03))
        for key, point in enumerate(points)
    ]
    examples = spark.createDataFrame(
        rows, "key long, x double, y double, z double, w double, bad boolean"
    ).cache()
    rules = learn_rules(examples, list("xyzw"), col("bad"), col("key"))
    assert sorted(
        sorted(condition.statistic for condition in rule) for rule in rules
    ) == [["x", "y"], ["z"]]
    assert [
        row[0]
        for row in examples.orderBy("key")
        .select(first_match(rules).isNotNull())
        .collect()
    ] == true_labels
    examples.unpersist()


def test_reports_first_matching_rule_without_python_udfs(spark):
    rules = [
        (Condition("n_words", True, 70.0),),
        (Condition("n_words", True, 55.0), Condition("digit_share", False, 0.1)),
    ]
    statistics = text_statistics(
        make_documents_df(
            spark, [(n_words, prose(1, n_words)) for n_words in (50, 60, 70)]
        )
    )
    result = apply_quality_rules(statistics, rules)
    matched_rules = [row.rule for row in sorted(result.collect())]
    assert matched_rules == [
        None,
        "n_words >= 55.0 AND digit_share < 0.1",
        "n_words >= 70.0",
    ]
    assert not runs_python(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 0)], "quality")
        ).count()
        == 0
    )
