"""Deduplicate blocks of lines that repeat across the corpus, such as menus, footers and quoted email.

Uses content-defined chunking: a rolling hash is computed over the line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a repeated block splits the same way wherever it appears and its interior
chunks match. Isolated repeated lines, such as a closing brace, are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, struct, xxhash64

from rackwatt.frames import evaluate_once
from rackwatt.llm.corpus import select_docs_with_id, stored, text_or_empty

# ``version`` is a hash of the text, which distinguishes different rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]


def remove_repeated_chunks(
    docs: DataFrame, rolling_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by ``doc_id`` and then position.

    The rolling hash covers ``rolling_lines`` lines. Chunks have at least ``min_lines`` lines and average about
    ``2 * min_lines - 1``. Blank lines are not counted and belong to the preceding chunk. Fingerprints only select
    candidates; a chunk is removed only if it matches an earlier one byte for byte.

    Returns all input rows and columns with the deduplicated ``text``, and adds or overwrites ``n_removed_chunks`` and
    ``n_removed_lines``. A text becomes empty if all its chunks are removed. Null texts, texts with too few lines and
    rows with a null id are unchanged. Rows with the same id and text are treated as one document and get the same
    result; different texts with the same id are ordered by hash. Long texts are not truncated. Empty input returns
    no rows.
    """
    if not 1 <= rolling_lines <= 64 or min_lines < 2:
        raise ValueError(
            "The hash rolls over 1 to 64 lines, and a chunk has at least 2."
        )

    def add_chunks(df: DataFrame) -> DataFrame:
        return _with_chunks(df, rolling_lines, min_lines)

    texts = select_docs_with_id(docs).withColumn("version", xxhash64("text"))
    fingerprints = add_chunks(texts).selectExpr(
        *_DOCUMENT_KEYS,
        f"posexplode(transform(chunks, c -> xxhash64({_chunk_text('c')}))) AS (number, fingerprint)",
    )
    candidates = stored(
        _find_duplicate_candidates(stored(fingerprints, "chunk-fingerprints")),
        "suspect-chunks",
    )
    chunk_texts = add_chunks(_shuffle_hash_join(texts, candidates, "inner")).selectExpr(
        *_DOCUMENT_KEYS,
        f"inline(transform(suspects, n -> struct(n, {_chunk_text('chunks[n]')}))) AS (number, chunk)",
    )
    first_occurrences = (
        chunk_texts.groupBy("chunk")
        .agg(F.min(struct(*_DOCUMENT_KEYS, "number")).alias("first"))
        .select("first.*")
    )
    retained_chunks = first_occurrences.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list("number").alias("kept")
    )
    removals = candidates.join(retained_chunks, _DOCUMENT_KEYS, "left").selectExpr(
        *_DOCUMENT_KEYS, "array_except(suspects, coalesce(kept, array())) AS removed"
    )
    removals = stored(removals.where("size(removed) > 0"), "removed-chunks")

    df = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(text_or_empty()).alias("version")
    )
    df = _shuffle_hash_join(df, removals, "left")
    return _apply_chunk_removals(
        add_chunks(
            df.selectExpr("row", "removed", "nvl2(removed, row.text, NULL) AS text")
        )
    )


def _shuffle_hash_join(texts: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Join per-document metadata, which grows with the corpus, using a shuffle hash join (no broadcast or sort)."""
    return texts.join(metadata.hint("shuffle_hash"), _DOCUMENT_KEYS, how)


def _with_chunks(df: DataFrame, rolling_lines: int, min_lines: int) -> DataFrame:
    """Replace ``text`` with ``lines`` and ``chunks`` (``first`` line, ``last`` line and ``next`` chunk's start)."""
    rotated_hashes = (
        f"coalesce(shiftleft(get(hashes, k - {lag}), {lag}) | shiftrightunsigned(get(hashes, k - {lag}), {64 - lag}), 0)"
        for lag in range(1, rolling_lines)
    )
    is_local_min = " AND ".join(
        f"h < get(rolled, k - {i}) AND h < get(rolled, k + {i})"
        for i in range(1, min_lines)
    )
    df = evaluate_once(df, lines=r"split(text, '\n')").drop("text")
    steps = {
        "filled": r"array_compact(transform(lines, (line, i) -> if(line RLIKE '\\S', i, NULL)))",
        "hashes": "transform(filled, i -> xxhash64(lines[i]))",
        "rolled": f"transform(hashes, (h, k) -> {' ^ '.join(['h', *rotated_hashes])})",
        "opens": f"array_compact(array(if(size(filled) >= {min_lines}, 0, NULL)) "
        f"|| transform(rolled, (h, k) -> if({is_local_min} AND k + {min_lines} < size(rolled), k + 1, NULL)))",
        "chunks": "transform(opens, (k, n) -> named_struct('first', filled[k], "
        "'last', filled[coalesce(get(opens, n + 1), size(filled)) - 1], "
        "'next', coalesce(filled[get(opens, n + 1)], size(lines))))",
    }
    for name, expression in steps.items():
        df = evaluate_once(df, **{name: expression})
    return df


def _chunk_text(chunk: str) -> str:
    return rf"array_join(transform(sequence({chunk}.first, {chunk}.last), i -> lines[i]), '\n')"


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return, per document, the indices of chunks whose fingerprint occurs more than once in the corpus."""
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    # Materialize the aggregation first so Spark can split join partitions skewed by a frequent fingerprint.
    candidates = fingerprints.join(
        stored(repeated, "repeated-fingerprints"), "fingerprint", "left_semi"
    )
    return candidates.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set("number").alias("suspects")
    )


def _apply_chunk_removals(df: DataFrame) -> DataFrame:
    df = evaluate_once(
        df,
        gone="flatten(transform(removed, n -> sequence(chunks[n].first, chunks[n].next - 1)))",
    )
    remaining = r"array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n')"
    text = f"CASE WHEN removed IS NULL THEN row.text WHEN size(removed) = size(chunks) THEN '' ELSE {remaining} END"
    row = col("row").withField("text", expr(text))
    row = row.withField(
        "n_removed_chunks", expr("bigint(coalesce(array_size(removed), 0))")
    )
    row = row.withField(
        "n_removed_lines", expr("bigint(coalesce(array_size(gone), 0))")
    )
    return df.select(row.alias("row")).select("row.*")
