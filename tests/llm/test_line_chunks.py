from itertools import pairwise

import pytest
import xxhash

from rackwatt.llm.line_chunks import remove_repeated_chunks
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose, tokenize_words

_SPARK_HASH_SEED = 42


def reference_dedup_chunks(
    texts: list[str | None], hash_window: int, min_lines: int
) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if tokenize_words(line)]
        hashes = [
            xxhash.xxh64_intdigest(lines[i].encode(), _SPARK_HASH_SEED)
            for i in nonblank_indices
        ]
        rolling_hashes = [2**63] * len(hashes)
        for i in range(len(hashes)):
            for lag in range(min(hash_window, i + 1)):
                rolling_hashes[i] ^= (
                    hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
                ) % 2**64
        chunk_starts = [0] * (len(nonblank_indices) >= min_lines) + [
            i + 1
            for i in range(min_lines - 1, len(nonblank_indices) - min_lines)
            if all(
                rolling_hashes[i] < rolling_hashes[i + offset]
                for offset in range(1 - min_lines, min_lines)
                if offset
            )
        ]
        removed_indices = set()
        for start, end in pairwise([*chunk_starts, len(nonblank_indices)]):
            chunk = tuple(
                lines[nonblank_indices[start] : nonblank_indices[end - 1] + 1]
            )
            if chunk in seen:
                removed_indices.update(
                    range(nonblank_indices[start], [*nonblank_indices, len(lines)][end])
                )
            seen.add(chunk)
        remaining = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            text
            if not removed_indices
            else "" if removed_indices >= set(nonblank_indices) else remaining
        )
    return results


@pytest.mark.parametrize(("rolling", "least"), [(2, 2), (3, 4)])
def test_chunk_dedup_matches_sequential_reference(spark, rolling, least):
    block = prose("block", 200, 5)
    repeated_line = "a line that recurs by itself"
    texts = [
        f"{prose(seed, 5 * seed, 5)}\n{block}\n\n{prose(-seed, 20, 5)}\n{repeated_line}"
        for seed in range(1, 20)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3],
        f"{prose('own', 150, 5)}\n" * 3,
        prose("long", 40_000, 2),
        "a\n \nb\n",
    ] * 2
    docs = make_documents_df(spark, enumerate(texts))
    result = remove_repeated_chunks(docs, rolling, least)
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == reference_dedup_chunks(texts, rolling, least)
    assert result.columns == [*docs.columns, "n_removed_chunks", "n_removed_lines"]
    assert {row.lines for row in rows} == {"extra"}
    # Later copies of the block are mostly removed regardless of their offset; all other lines are kept.
    assert rows[0].text == texts[0]
    for row, text in zip(rows[1:19], texts[1:19], strict=True):
        removed_lines = set(text.split("\n")) - set(row.text.split("\n")) - {""}
        assert (
            removed_lines <= set(block.split("\n"))
            and 20 <= len(removed_lines) <= row.n_removed_lines
        )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (2, "c\nd"),
        (None, "a\nb"),
        (3, "a\nB"),
    ]
    result = (
        remove_repeated_chunks(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, result), key=str) == sorted(
        [*rows[:2], (2, ""), *rows[3:]], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
