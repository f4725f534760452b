"""Synthetic documents and DataFrame helpers for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_COMMON_WORDS = ["ka", "lo", "mi", "su", "te", "ra"]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "shard",
    "lines",
    "words",
    "row",
    "score",
    "digest",
    "version",
    "removed",
    "count",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\n\nleading and trailing\n\n",
    "no break spaces \x1c are\x0bnot\x0cwhite \x00 space",
    "ÉCOLE Straße ΟΔΟΣ 漢字かな 🙂🙂 é",
    "x" * 5000,
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, words: int, per_line: int | None = None) -> str:
    """Generate deterministic text in which about 30% of the words are common and the rest rarely repeat."""
    rng = random.Random(str(seed))
    tokens = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    ]
    step = per_line or max(words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, words, step)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with the given columns, plus extras that could collide with an operator's internal columns."""
    records = [
        dict(zip(column_types, row, strict=False))
        | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    schema = pa.schema(column_types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and, optionally, ``source``."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_labels_df(spark: SparkSession, rows, label_col: str) -> DataFrame:
    return make_df(spark, rows, **{"doc_id": pa.int64(), label_col: pa.int32()})


def runs_python(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
