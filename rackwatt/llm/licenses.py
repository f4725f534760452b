"""Detect the licence of every file in a directory tree using only built-in Spark functions.

Passages from each file are compared with licence templates by the cosine similarity of their sparse TF-IDF vectors,
computed as a join on terms. A file with no licence of its own inherits one from the nearest licence file up the tree.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from rackwatt.frames import evaluate_once, summarize, with_columns
from rackwatt.functions.text import is_in
from rackwatt.llm.corpus import stored, text_or_empty
from rackwatt.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

# Template terms are broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARS = 8 << 20

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
_FILE_KEYS = ["doc_id", "path", "version"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``path``, ``text``) using (id, text) ``templates``.

    A *header* is a line, anywhere in the text, with at least half of its terms in the template vocabulary, or a block
    of such lines within or across paragraphs. Headers are compared with every template, as is the full text of files
    named like ``LICENSE`` or ``COPYING``. Among passages that reach ``min_cosine``, licence grants rank above
    all-rights-reserved notices, with ties broken by the most matched text and then the highest licence id. Multiple
    licence files in a directory are ranked the same way. A licence with no template may be misclassified as the most
    similar one that has a template.

    Returns one row per input row, including duplicates, with ``doc_id``, ``path``, ``license``, ``cosine``, ``origin``
    (``own``, ``inherited`` or ``none``) and ``license_path`` (the file in which the licence was detected). Null or
    empty texts have no licence of their own, and long texts are not truncated. Files with a null path neither inherit
    nor propagate a licence, and null ids are preserved. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold some text, and at most {MAX_TEMPLATE_CHARS} characters."
        )
    files = files.select("doc_id", "path", text_or_empty().alias("text")).withColumn(
        "version", xxhash64("text")
    )
    own = stored(_match_file_licenses(files, templates, min_cosine), "own-licenses")
    listing = stored(
        files.selectExpr(*_FILE_KEYS, f"{_directory_parts('path')} AS directory"),
        "listing",
    )
    inherited = stored(
        _resolve_inherited_licenses(listing.select("directory").distinct(), own),
        "directory-licenses",
    )
    join_condition = [listing[name].eqNullSafe(own[name]) for name in _FILE_KEYS]
    df = (
        listing.join(own, join_condition, "left")
        .select(listing["*"], "own")
        .join(inherited, "directory", "left")
    )
    return with_columns(df, found="coalesce(own, inherited)").selectExpr(
        "doc_id",
        "path",
        "found.license",
        "found.cosine",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin",
        "found.path AS license_path",
    )


def _extract_terms(text: str) -> str:
    """Build SQL to extract lowercase words and version numbers. Years and other long numbers are skipped as noise."""
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}[\p{{L}}\d]*|\b\d\b(?:\.\d\b)?', 0)"


def _directory_parts(path: str) -> str:
    return f"array_remove(split(regexp_replace({path}, '[^/]*$', ''), '/'), '')"


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` across licences and its weight in each L2-normalized template vector."""
    licenses, texts = (lit(list(values)) for values in zip(*templates, strict=True))
    df = spark.range(1).select(
        posexplode(arrays_zip(licenses.alias("license"), texts.alias("text")))
    )
    counts = df.selectExpr(
        "pos AS template",
        "col.license",
        f"explode({_extract_terms('col.text')}) AS term",
    )
    counts = counts.groupBy("template", "license", "term").count()
    counts = with_columns(
        counts,
        idf=_idf("size(collect_set(license) OVER (PARTITION BY term))", templates),
    )
    weighted = with_columns(counts, weight="(1 + ln(count)) * idf")
    normalized = with_columns(
        weighted,
        weight="weight / sqrt(sum(weight * weight) OVER (PARTITION BY template))",
    )
    return summarize(
        normalized,
        ["term", "idf"],
        postings="collect_list(struct(template, license, weight))",
    )


def _idf(doc_frequency: str, templates: Sequence[tuple[str, str]]) -> str:
    return f"ln(1 + {len(dict(templates))} / {doc_frequency})"


def _extract_passages(files: DataFrame, in_vocabulary: str) -> DataFrame:
    """Return the ``terms`` of each file's headers and of the full text of each licence file."""
    is_legal = f"size(l) > 0 AND 2 * size(filter(l, {in_vocabulary})) >= size(l)"
    line_terms = rf"transform(split(text, '\n'), l -> {_extract_terms('l')})"
    df = evaluate_once(
        files,
        lines=f"transform({line_terms}, l -> named_struct('terms', l, 'legal', {is_legal}))",
    )
    df = evaluate_once(df, filled="filter(lines, l -> size(l.terms) > 0)")
    full_text = f"if(path RLIKE r'{_LICENSE_FILE_PATTERN}', array(flatten(lines.terms)), array())"
    passages = f"filter(lines, l -> l.legal).terms || {_legal_block_terms('lines')} || {_legal_block_terms('filled')} || {full_text}"
    return df.selectExpr(*_FILE_KEYS, f"explode({passages}) AS terms")


def _legal_block_terms(lines: str) -> str:
    """Build SQL for the terms of each block of two or more consecutive lines flagged as ``legal``."""
    starts, ends = (
        f"array_compact(transform({lines}, (l, i) -> if(l.legal AND get({lines}, {index}).legal IS NOT TRUE, i, NULL)))"
        for index in ("i - 1", "i + 1")
    )
    blocks = f"filter(zip_with({starts}, {ends}, (first, last) -> sequence(first, last)), run -> size(run) > 1)"
    return f"transform({blocks}, run -> flatten(transform(run, i -> {lines}[i].terms)))"


def _prefilter_passages(
    passages: DataFrame, in_vocabulary: str, min_cosine: float
) -> DataFrame:
    """Drop passages with too many out-of-vocabulary terms to reach ``min_cosine``, before any shuffle.

    The upper bound assumes that in-vocabulary terms have the same IDF as out-of-vocabulary terms and are all equally
    frequent in the passage, which maximizes their weight.
    """
    df = evaluate_once(
        passages,
        known=f"filter(terms, {in_vocabulary})",
        kinds="size(array_distinct(terms))",
    )
    df = evaluate_once(
        df, known="size(known)", known_kinds="size(array_distinct(known))"
    )
    max_squared_norm = "known_kinds * pow(1 + ln(try_divide(known, known_kinds)), 2)"
    cosine_upper_bound = expr(
        f"sqrt({max_squared_norm} / ({max_squared_norm} + kinds - known_kinds))"
    )
    return df.where(cosine_upper_bound >= min_cosine - 1e-6).select(passages.columns)


def _match_file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    vectors = stored(_template_vectors(files.sparkSession, templates), "license-terms")
    in_vocabulary = "term -> " + is_in(
        "term", (row.term for row in vectors.select("term").collect())
    )
    passages = _prefilter_passages(
        _extract_passages(files, in_vocabulary), in_vocabulary, min_cosine
    )
    passages = stored(
        with_columns(passages, passage="unhex(md5(array_join(terms, ' ')))"),
        "license-passages",
    )
    # The same few notices appear in many files, so deduplicate passages before scoring.
    counts = (
        passages.select("passage", "terms")
        .distinct()
        .selectExpr("passage", "explode(terms) AS term")
    )
    counts = (
        counts.groupBy("passage", "term")
        .count()
        .join(broadcast(vectors), "term", "left")
    )
    weights = with_columns(
        counts, own=f"(1 + ln(count)) * coalesce(idf, {_idf('1', templates)})"
    )
    norms = summarize(
        weights,
        ["passage"],
        norm="sqrt(sum(own * own))",
        known="sqrt(sum(nvl2(idf, own * own, 0)))",
    )
    # Cosine similarity is at most the in-vocabulary norm divided by the full norm, which rules out ordinary prose.
    candidates = weights.join(
        norms.where(col("known") >= (min_cosine - 1e-6) * col("norm")), "passage"
    )
    postings = candidates.selectExpr("passage", "own", "norm", "inline(postings)")
    scores = summarize(
        postings,
        ["passage", "norm", "template", "license"],
        matched="round(sum(own * weight), 9)",
    )
    scores = with_columns(scores, cosine="round(matched / norm, 6)")
    best_matches = summarize(
        scores.where(col("cosine") >= min_cosine),
        ["passage"],
        best=f"max(struct(license != '{ALL_RIGHTS_RESERVED}' AS grants, matched, license, cosine))",
    )
    matches = passages.drop("terms").join(
        stored(best_matches, "license-matches"), "passage"
    )
    return summarize(
        matches,
        _FILE_KEYS,
        own="max(struct(best.grants, best.matched, best.license, best.cosine, path))",
    )


def _resolve_inherited_licenses(directories: DataFrame, own: DataFrame) -> DataFrame:
    """Resolve each directory's ``inherited`` licence from the nearest licence file in it or one of its ancestors."""
    license_files = own.where(col("path").rlike(_LICENSE_FILE_PATTERN))
    declared_licenses = summarize(
        license_files, [f"{_directory_parts('path')} AS ancestor"], declared="max(own)"
    )
    ancestors = directories.where("directory IS NOT NULL").selectExpr(
        "directory",
        "explode(transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))) AS ancestor",
    )
    ancestor_licenses = ancestors.join(
        stored(declared_licenses, "declared-licenses"), "ancestor"
    )
    return summarize(
        ancestor_licenses, ["directory"], inherited="max_by(declared, size(ancestor))"
    )
