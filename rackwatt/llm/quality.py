"""Quality filtering with two fixed rules and a learned decision list, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rackwatt.frames import evaluate_once, with_columns
from rackwatt.llm.corpus import stored, text_or_empty
from rackwatt.llm.decision_lists import Rule, first_match, learn_rules

# Features available to learned rules, derived from the ``text_statistics`` counts.
STATISTICS = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "stops_per_word": "try_divide(n_stops, n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "n_words": "n_words",
}

_BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over the full ``text`` of each row. Words are split on ASCII whitespace.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in a trigram that repeats
    within the text), ``n_lines`` (non-blank lines), ``n_capitals``, ``n_digits`` and ``n_stops`` (any of ``.!?``).

    All counts are 0 for null or empty texts. Each row is processed independently, regardless of its id, in
    ``O(n log n)`` time for ``n`` words. Other columns are ignored. Empty input returns no rows.
    """
    normalized_text = "text"
    for code_point in range(0x09, 0x0E):
        normalized_text = f"replace({normalized_text}, char({code_point}), ' ')"
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = evaluate_once(df, parts=f"split({normalized_text}, ' ')", chars="length(text)")
    df = evaluate_once(
        df,
        words="array_remove(parts, '')",
        lines=r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
        word_chars="chars - size(parts) + 1",
        n_symbols=_count_characters("[#*$%&|<>]"),
        n_capitals=_count_characters(r"\p{Lu}"),
        n_digits=_count_characters("[0-9]"),
        n_stops=_count_characters("[.!?]"),
    )
    # Sorting integer keys (hash in the high bits, position in the low bits) is several times faster than sorting
    # strings. Only trigrams with a duplicate hash are then sorted by their words.
    trigram = "words[{0}], words[{0} + 1], words[{0} + 2]"
    keys = f"transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64({trigram.format('i')}), 32) | i)"
    df = evaluate_once(df, keys=f"if(size(words) > 3, sort_array({keys}), array())")
    candidate_keys = _duplicate_elements("keys", "shiftright({}, 32)")
    positions = f"transform({candidate_keys}, key -> int(key & 4294967295))"
    trigrams = f"transform({positions}, i -> named_struct('words', concat_ws(' ', {trigram.format('i')}), 'place', i))"
    df = evaluate_once(df, windows=f"sort_array({trigrams})")
    repeated_positions = f"flatten(transform({_duplicate_elements('windows', '{}.words')}, w -> sequence(w.place, w.place + 2)))"
    counts = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": "n_symbols",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({repeated_positions}))",
        "n_lines": "size(lines)",
        "n_capitals": "n_capitals",
        "n_digits": "n_digits",
        "n_stops": "n_stops",
    }
    return df.selectExpr(
        "doc_id",
        *(f"bigint({expression}) AS {name}" for name, expression in counts.items()),
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, min_precision: float = 0.8
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have ``quality`` 0 in ``labels``.

    Labels are joined on ``doc_id``. All labelled rows are used, including duplicates. Null ids and labels are ignored.
    """
    labelled = statistics.where(f"NOT ({_BASE_FAILED})").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    examples = stored(
        with_columns(labelled, **STATISTICS).select("doc_id", "quality", *STATISTICS),
        "examples",
    )
    return learn_rules(
        examples,
        list(STATISTICS),
        col("quality") == 0,
        col("doc_id"),
        min_precision=min_precision,
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the first of the learned ``rules`` that rejects the text, if any).

    A text fails the fixed rules if it has fewer than 50 words or more than half its words are in repeated trigrams.
    """
    evaluated = with_columns(
        statistics, **STATISTICS, base_failed=_BASE_FAILED
    ).withColumn("rule", first_match(rules))
    input_columns = [
        name
        for name in statistics.columns
        if name not in ("base_failed", "kept", "rule")
    ]
    return evaluated.select(
        *input_columns,
        "base_failed",
        expr("NOT base_failed AND rule IS NULL AS kept"),
        "rule",
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute text statistics once, learn rules from the labelled documents, and apply them to all documents.

    Without usable labels, only the fixed rules apply. See ``text_statistics`` for edge cases.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    return apply_quality_rules(statistics, learn_quality_rules(statistics, labels))


def _count_characters(char_class: str) -> str:
    return f"chars - length(regexp_replace(text, r'{char_class}+', ''))"


def _duplicate_elements(array: str, key_expr: str) -> str:
    """Build SQL to select the elements of a sorted array whose key (``key_expr``) occurs more than once."""
    key, prev_key, next_key = (
        key_expr.format(item)
        for item in ("e", f"get({array}, k - 1)", f"get({array}, k + 1)")
    )
    return f"filter({array}, (e, k) -> {key} = {prev_key} OR {key} = {next_key})"
