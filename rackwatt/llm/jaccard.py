"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on its matches.

Candidates come from adaptive prefix filtering. With shingles sorted by ascending document frequency, two sufficiently
similar sets share at least one shingle in their base prefixes, and at least ``k`` if the prefixes are extended by
``k - 1``. Each document's ``k`` is chosen to balance prefix length against the number of pairs to verify (Wang, Li and
Feng, "Can We Beat the Prefix Filtering?", 2012).

Three optimisations keep the cost proportional to corpus size. Exact duplicates are collapsed first. Shingles unique to
one text are counted but never stored. When only clusters are needed, each document is first compared with a single
pivot document, and later candidates are restricted to pairs in different components, so a large cluster of near
duplicates is never expanded into all its pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
)

from rackwatt.frames import evaluate_once
from rackwatt.llm.arrays import (
    run_start_mask,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from rackwatt.llm.components import connected_components
from rackwatt.llm.corpus import (
    SHARD_BYTES,
    select_docs_with_id,
    shard_count,
    stored,
    with_shard,
)
from rackwatt.llm.words import WordSpans, span_hashes

# Ratio between consecutive boundaries of the size buckets used to index sets.
_SIZE_BUCKET_RATIO = 1.02
# Target number of indexed postings per tile (salt bucket) of a shingle in the all-pairs join.
_TILE = 256

_COUNTS_SCHEMA = "bucket long, shard int, keys binary, counts binary"
_SETS_SCHEMA = "doc_id long, size long, shared array<long>, prefix int, matches int"
_B_IS_SMALLER = "b.size < a.size OR b.size = a.size AND b.doc_id < a.doc_id"


@dataclass(frozen=True)
class _JoinConfig:
    width: int
    threshold: Fraction
    max_matches: int
    buckets: int

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap that sets of these sizes need to meet the threshold."""
        numerator = self.threshold.numerator
        divisor = self.threshold.numerator + self.threshold.denominator
        return (
            f"((({size} + {other_size}) * {numerator} + {divisor - 1}) div {divisor})"
        )

    def partner_sizes(self, size: str, overlap: str) -> tuple[str, str]:
        """Return SQL for the minimum and maximum size of a set that can match one of ``size`` given ``overlap``."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            f"({size} * {numerator} + {denominator - 1}) div {denominator}",
            f"{overlap} * {numerator + denominator}L div {numerator} - {size}",
        )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Similarity join output, with exact duplicates grouped into classes identified by their smallest ``doc_id``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id`` for each document. ``links`` has ``class_id``,
    ``other_id``, ``n_shared`` and ``jaccard`` for each matching pair of classes, where ``class_id < other_id``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each matches, including exact duplicates."""
        class_sizes = stored(
            self.members.groupBy("class_id").agg(count("*").alias("copies")),
            "class-sizes",
        )
        directed_edges = self.links.selectExpr(
            "stack(2, class_id, other_id, other_id, class_id) AS (own_id, class_id)"
        )
        neighbour_sizes = directed_edges.join(class_sizes, "class_id").select(
            "own_id", "copies"
        )
        neighbour_sizes = class_sizes.selectExpr(
            "class_id", "copies - 1 AS copies"
        ).union(neighbour_sizes)
        counts = neighbour_sizes.groupBy("class_id").agg(
            F.sum("copies").alias("n_links")
        )
        return self.members.join(stored(counts, "link-counts"), "class_id").select(
            *self.members.columns, "n_links"
        )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct texts with their similarity, and each document's exact-duplicate class.

    Shingling, matching and edge cases follow ``near_duplicate_groups``; a text without words forms a singleton class.
    Exact duplicates add no pairs, but a thousand near duplicates of one text produce half a million. Prefer
    ``near_duplicate_groups`` when only the clusters are needed.
    """
    join, digests, canonical_ids, sets = _prepare_join_inputs(
        docs, width, threshold, max_matches, shard_bytes
    )
    eligible_sets = sets.where("prefix > 0")
    links = _verify_pairs(
        _meetings(_tiled_self_join(_prefix_postings(eligible_sets), join), join),
        eligible_sets,
        join,
    ).selectExpr(
        "least(doc_id, other_id) AS class_id",
        "greatest(doc_id, other_id) AS other_id",
        "n_shared",
        "n_shared / (size + other_size - n_shared) AS jaccard",
    )
    classes = canonical_ids.join(sets.select("doc_id", "size"), "doc_id").selectExpr(
        "digest", "size", "doc_id AS root"
    )
    return SimilarityJoinResult(
        _expand_to_documents(digests, classes, "class_id"), stored(links, "links")
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of distinct
    ``width``-word shingles, compared by 64-bit hash. Two documents match if the Jaccard similarity of their sets is at
    least ``threshold``. ``max_matches`` and ``shard_bytes`` only affect performance.

    A text shorter than ``width`` words is a single shingle. A null or blank text has no shingles and never matches,
    even its exact duplicates. Long texts are not truncated. Rows with the same id are deduplicated to the text with the
    smallest SHA-256. Rows with a null id are excluded, other columns are ignored, and empty input gives empty output.
    """
    join, digests, canonical_ids, sets = _prepare_join_inputs(
        docs, width, threshold, max_matches, shard_bytes
    )
    components = _cluster_similar_sets(sets.where("prefix > 0"), join).selectExpr(
        "node AS doc_id", "root"
    )
    text_roots = canonical_ids.join(sets.select("doc_id", "size"), "doc_id").join(
        components, "doc_id", "left"
    )
    text_roots = text_roots.selectExpr(
        "digest", "size", "coalesce(root, doc_id) AS root"
    )
    return _expand_to_documents(digests, text_roots, "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_groups`` cluster, preserving all columns.

    Rows with a null id or no words are kept. Rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, width, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = stored(duplicate_ids, "near-duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _prepare_join_inputs(
    docs: DataFrame, width: int, threshold: float, max_matches: int, shard_bytes: int
) -> tuple[_JoinConfig, DataFrame, DataFrame, DataFrame]:
    """Return the join config, document digests, the canonical (smallest) id per digest, and those ids' shingle sets."""
    if width < 1 or max_matches < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width and the number of matches must be positive, and the threshold in (0, 1]."
        )
    texts = select_docs_with_id(docs).withColumn("digest", unhex(sha2("text", 256)))
    digests = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    digests = digests.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), F.sum("bytes").alias("bytes")
    )
    digests = stored(digests, "digests")
    canonical_ids = stored(
        digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "originals"
    )
    num_shards = shard_count(digests, col("bytes"), shard_bytes)
    join = _JoinConfig(
        width, Fraction(threshold).limit_denominator(10**6), max_matches, num_shards
    )
    sets = stored(
        _order_sets_by_frequency(
            with_shard(texts, num_shards), with_shard(canonical_ids, num_shards), join
        ),
        "shingle-sets",
    )
    return join, digests, canonical_ids, sets


def _expand_to_documents(
    digests: DataFrame, text_roots: DataFrame, name: str
) -> DataFrame:
    """Join each distinct text's ``size`` and ``root`` back to its documents. A document with no shingles is its own root."""
    joined = digests.join(text_roots, "digest")
    return joined.selectExpr(
        "doc_id", "size AS n_shingles", f"if(size = 0, doc_id, root) AS {name}"
    )


def _order_sets_by_frequency(
    texts: DataFrame, canonical_ids: DataFrame, join: _JoinConfig
) -> DataFrame:
    """Sort each shingle set by document frequency, computed over distinct texts.

    Per-shard counts are shuffled to buckets as packed arrays. Only totals for non-unique shingles are shuffled back.
    """
    by_shard = texts.groupBy("shard")
    cogrouped = by_shard.cogroup(canonical_ids.groupBy("shard"))
    partial_counts = cogrouped.applyInArrow(
        lambda docs, ids: _count_shard_shingles(docs, ids, join), _COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, _COUNTS_SCHEMA
    )
    ids_and_totals = canonical_ids.unionByName(
        totals, allowMissingColumns=True
    ).groupBy("shard")
    return by_shard.cogroup(ids_and_totals).applyInArrow(
        lambda docs, rows: _order_shard_sets(docs, rows, join), _SETS_SCHEMA
    )


def _shingle_sets(
    docs: pa.Table, canonical_ids: pa.Table, width: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a shard's canonical documents, their distinct shingles, and each document's offsets into the shingles."""
    row_by_key = {key: row for row, key in enumerate(_document_keys(docs))}
    docs = docs.take(
        pa.array([row_by_key[key] for key in _document_keys(canonical_ids)], pa.int64())
    )
    words = WordSpans.split(pc.ascii_lower(docs["text"]))
    widths = np.minimum(words.counts(), width)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = counts_to_offsets(counts)
    shingles = span_hashes(words.hashes(), starts, starts + np.repeat(widths, counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return docs, shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]


def _document_keys(rows: pa.Table) -> list[tuple[int, bytes]]:
    return list(
        zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist(), strict=True)
    )


def _shingle_count_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Return each shingle's aggregation key: the bucket id in the high bits and a hash in the low 32 bits.

    Collisions inflate frequencies, but are harmless because every document sees the same counts.
    """
    return (
        ((shingles >> 32) * np.uint64(buckets)) >> 32 << 32 | shingles & 0xFFFFFFFF
    ).view(np.int64)


def _build_counts_table(
    buckets: np.ndarray,
    shards: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
):
    packed = {
        "keys": pack_binary(keys.astype("<u4"), offsets),
        "counts": pack_binary(counts.astype("<f4"), offsets),
    }
    return pa.table({"bucket": buckets, "shard": shards, **packed})


def _count_shard_shingles(
    docs: pa.Table, canonical_ids: pa.Table, join: _JoinConfig
) -> pa.Table:
    _, shingles, _ = _shingle_sets(docs, canonical_ids, join.width)
    count_keys, counts = np.unique(
        _shingle_count_keys(shingles, join.buckets), return_counts=True
    )
    bucket_starts = np.flatnonzero(run_start_mask(count_keys >> 32))
    shards = docs["shard"].take(np.zeros_like(bucket_starts))
    return _build_counts_table(
        count_keys[bucket_starts] >> 32,
        shards,
        count_keys,
        counts,
        np.append(bucket_starts, len(count_keys)),
    )


def _sum_shared_counts(tallies: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(tallies["keys"], "<u4")
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack_binary(tallies["counts"], "<f4")[0])[
        key_indices
    ]
    is_shared = totals > 1
    offsets = counts_to_offsets(is_shared)[offsets]
    shared_counts = _build_counts_table(
        tallies["bucket"], tallies["shard"], keys[is_shared], totals[is_shared], offsets
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _order_shard_sets(docs: pa.Table, known: pa.Table, join: _JoinConfig) -> pa.Table:
    """Return each set's ``size``, sorted ``shared`` shingles, base ``prefix`` length within them and required ``matches``."""
    docs, shingles, offsets = _shingle_sets(
        docs, known.filter(known["doc_id"].is_valid()), join.width
    )
    totals = known.filter(known["bucket"].is_valid())
    keys, key_offsets = unpack_binary(totals["keys"], "<u4")
    count_keys = (
        np.repeat(totals["bucket"].to_numpy(), np.diff(key_offsets)) << 32 | keys
    )
    key_indices = pc.index_in(
        _shingle_count_keys(shingles, join.buckets), pa.array(count_keys)
    )
    frequencies = unpack_binary(totals["counts"], "<f4")[0][
        key_indices.drop_null().to_numpy()
    ]
    is_shared = key_indices.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    shingles = shingles[is_shared].view(np.int64)
    offsets = counts_to_offsets(is_shared)[offsets]
    # Unique shingles sort first. If they fill the base prefix, the set cannot match and its shingles are not stored.
    prefix_lengths = (
        np.diff(offsets)
        + (-sizes * join.threshold.numerator // join.threshold.denominator)
        + (sizes > 0)
    )
    matches = np.zeros(len(docs), np.int32)
    sorted_shingles = [shingles[:0]]
    for row in np.flatnonzero(prefix_lengths > 0):
        sort_indices = offsets[row] + np.argsort(
            frequencies[offsets[row] : offsets[row + 1]], kind="stable"
        )
        matches[row] = choose_min_matches(
            frequencies[sort_indices], prefix_lengths[row], join.max_matches
        )
        sorted_shingles.append(shingles[sort_indices])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "shared": to_list_array(
                np.concatenate(sorted_shingles),
                counts_to_offsets(np.diff(offsets) * (prefix_lengths > 0)),
            ),
            "prefix": np.maximum(prefix_lengths, 0).astype(np.int32),
            "matches": matches,
        }
    )


def choose_min_matches(
    frequencies: np.ndarray, prefix_length: int, max_matches: int
) -> int:
    """Choose how many prefix shingles must match, given the ascending document ``frequencies`` of a set's shingles.

    The base prefix yields at most one candidate per posting from another document. Requiring ``k`` matches costs
    ``k - 1`` extra shingle comparisons per candidate, and leaves at most one set to verify per ``k`` postings.
    """
    posting_counts = np.cumsum(
        frequencies[: prefix_length + max_matches - 1] - 1, dtype=float
    )[prefix_length - 1 :]
    matches = np.arange(1, len(posting_counts) + 1)
    return (
        int(
            np.argmin(
                posting_counts[0] * (prefix_length + matches - 1)
                + posting_counts / matches * len(frequencies)
            )
        )
        + 1
    )


def _prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per base prefix shingle, where ``rest`` is the length of the suffix starting at that shingle.

    ``rest`` is an upper bound on the overlap of two sets whose first common shingle is this one.
    """
    return sets.selectExpr(
        "doc_id",
        "size",
        "size(shared) AS held",
        "posexplode(slice(shared, 1, prefix)) AS (place, shingle)",
    ).selectExpr(
        "shingle",
        "doc_id",
        "size",
        "held - place AS rest",
        "1 - held / size AS own_share",
    )


def _tiled_self_join(postings: DataFrame, join: _JoinConfig) -> DataFrame:
    """Self-join postings on shingle as ``a`` and ``b`` (the smaller set), salting frequent shingles to reduce skew."""
    postings = postings.selectExpr("shingle", "struct(doc_id, size, rest) AS a")
    tile_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        expr(f"ceil(count_if({_in_index_prefix(join)}) / {_TILE}) AS tiles"),
    )
    tile_counts = stored(
        tile_counts.where("holders > 1 AND tiles > 0").drop("holders"), "tiles"
    )
    postings = stored(postings.join(tile_counts, "shingle"), "postings")
    index = postings.where(_in_index_prefix(join)).selectExpr(
        "shingle", "pmod(xxhash64(a.doc_id), tiles) AS tile", "a AS b"
    )
    probes = postings.selectExpr(
        "shingle", "explode(sequence(0, tiles - 1)) AS tile", "a"
    )
    return probes.join(index, ["shingle", "tile"]).where(_B_IS_SMALLER)


def _in_index_prefix(join: _JoinConfig) -> str:
    """Return a SQL predicate for whether posting ``a`` is in the index prefix, used for the smaller set of any pair."""
    return f"a.rest >= {join.overlap('a.size', 'a.size')}"


def _cluster_similar_sets(sets: DataFrame, join: _JoinConfig) -> DataFrame:
    """Return the connected components of the similarity graph over ``sets``."""
    postings = _prefix_postings(sets)
    # Use the least edited document containing each shingle as its pivot, as it is the most likely to match the others.
    pivot = F.min(
        struct(
            "own_share",
            (-col("rest") / col("size")).alias("late"),
            "doc_id",
            "size",
            "rest",
        )
    )
    pivots = postings.groupBy("shingle").agg(
        pivot.alias("b"), count("*").alias("holders")
    )
    postings = postings.join(stored(pivots.where("holders > 1"), "centres"), "shingle")
    postings = stored(
        postings.selectExpr("shingle", "struct(doc_id, size, rest) AS a", "b"),
        "postings",
    )

    pivot_overlaps = _meetings(postings.where("a.doc_id != b.doc_id"), join)
    best_pivots = pivot_overlaps.groupBy("doc_id").agg(
        expr("max_by(other_id, struct(count, other_id)) AS other_id")
    )
    components = connected_components(
        _verify_pairs(best_pivots, sets, join).select("doc_id", "other_id")
    )
    candidates = _meetings(
        _cross_component_candidates(postings.drop("b"), components, join), join
    )
    return connected_components(
        components.union(
            _verify_pairs(candidates, sets, join).select("doc_id", "other_id")
        )
    )


def _size_bucket(size: str) -> str:
    return f"int(log({_SIZE_BUCKET_RATIO}, {size}))"


def _cross_component_candidates(
    postings: DataFrame, components: DataFrame, join: _JoinConfig
) -> DataFrame:
    """Return pairs of postings ``a`` and ``b`` (the smaller set) that share a shingle but are in different components.

    Sets in a shingle's largest component only probe other components, which avoids joining that component to itself.
    Each posting only probes the size buckets its suffix length allows, which also avoids joining heavily edited copies
    to the component they resemble.
    """
    size_bucket_expr = (
        f"if({_in_index_prefix(join)}, {_size_bucket('a.size')}, NULL) AS size_class"
    )
    labelled = postings.join(components, col("a.doc_id") == col("node"), "left")
    labelled = stored(
        labelled.selectExpr(
            "shingle", "a", "coalesce(root, a.doc_id) AS root", size_bucket_expr
        ),
        "postings",
    )
    component_counts = labelled.groupBy("shingle", "root", "size_class").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        expr("max_by(root, struct(count, root)) AS largest"),
        expr("min(root) < max(root) AS mixed"),
        collect_set("size_class").alias("classes"),
    )
    mixed_postings = labelled.join(
        stored(shingle_stats.where("mixed"), "mixed-shingles"), "shingle"
    )
    min_size, max_size = join.partner_sizes("a.size", "a.rest")
    probe_buckets = f"filter(classes, c -> c BETWEEN {_size_bucket(min_size)} AND {_size_bucket(f'least(a.size, {max_size})')})"
    mixed_postings = mixed_postings.selectExpr(
        "shingle",
        "a",
        "root",
        "size_class",
        "root = largest AS inside",
        f"{probe_buckets} AS wanted",
    )
    mixed_postings = stored(mixed_postings, "mixed-postings")
    probes = mixed_postings.withColumn("size_class", explode("wanted"))
    probes = probes.withColumn(
        "inside", expr("explode(if(inside, array(false), array(false, true)))")
    )
    index = mixed_postings.selectExpr(
        "shingle", "size_class", "inside", "a AS b", "root AS other_root"
    )
    return probes.join(index, ["shingle", "size_class", "inside"]).where(
        f"root != other_root AND ({_B_IS_SMALLER})"
    )


def _meetings(pairs: DataFrame, join: _JoinConfig) -> DataFrame:
    """Return the ``count`` of shared shingles that pass the positional filter for each document pair."""
    filtered_pairs = pairs.where(
        f"least(a.rest, b.rest) >= {join.overlap('a.size', 'b.size')}"
    )
    return filtered_pairs.groupBy(
        col("a.doc_id").alias("doc_id"), col("b.doc_id").alias("other_id")
    ).count()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, join: _JoinConfig) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, with both set sizes and ``n_shared``.

    Full sets are only joined for pairs with enough matches in their extended prefixes.
    """

    def join_both_sides(pair_ids: DataFrame, rows: DataFrame) -> DataFrame:
        other_rows = rows.toDF(
            "other_id", *(f"other_{name}" for name in rows.columns[1:])
        )
        return (
            pair_ids.select("doc_id", "other_id")
            .join(rows, "doc_id")
            .join(other_rows, "other_id")
        )

    min_overlap = join.overlap("size", "other_size")
    min_matches = f"least(matches, other_matches, {min_overlap})"
    prefix, other_prefix = (
        f"slice({side}head, 1, int({side}held - {min_overlap} + {min_matches}))"
        for side in ("", "other_")
    )
    prefixes = sets.selectExpr(
        "doc_id",
        "size",
        "matches",
        "size(shared) AS held",
        "slice(shared, 1, prefix + matches - 1) AS head",
    )
    candidates = join_both_sides(pairs, prefixes).where(
        f"size(array_intersect({prefix}, {other_prefix})) >= {min_matches}"
    )
    set_pairs = join_both_sides(candidates, sets.select("doc_id", "size", "shared"))
    set_pairs = evaluate_once(
        set_pairs, n_shared="bigint(size(array_intersect(shared, other_shared)))"
    )
    return set_pairs.where(f"n_shared >= {min_overlap}").select(
        "doc_id", "other_id", "size", "other_size", "n_shared"
    )
