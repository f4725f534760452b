import math
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from rackwatt.llm import licenses
from rackwatt.llm.license_templates import FULL_TEXTS, ALL_RIGHTS_RESERVED
from rackwatt.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, prose, runs_python


def files(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string())


def make_source_with_header(license_text: str) -> str:
    # The copyright holder is fictional.
    comment = [
        "Copyright (c) 2019 Example Widgets",
        "All rights reserved.",
        "",
        *textwrap.wrap(license_text, 70),
    ]
    return "\n".join(
        [*(f" * {line}" for line in comment), "", "int main(void) { return 0; }"]
    )


def test_detects_license_headers_at_any_position(spark, monkeypatch):
    cases = [
        (make_source_with_header(license_text), name)
        for name, license_text in FULL_TEXTS.items()
    ]
    cases += [
        (f"{prose('long', 30_000, 12)}\nReleased under the MIT license", "MIT"),
        (
            f"{prose(1, 30)}\nLICENSED UNDER CC BY-NC-SA 4.0!\n{prose(2, 30)}",
            "CC-BY-NC-SA-4.0",
        ),
        ("Licensed under the GNU General Public License version 2", "GPL-2.0-only"),
        ("// SPDX-License-Identifier: Apache-2.0\nfn main() {}", "Apache-2.0"),
        ("All rights reserved.\nLicensed under the MIT License.", "MIT"),
        ("Copyright 2021. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license under the bridge.", None),
        ("the of and to in", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    intermediate_dfs = []
    original_stored = licenses.stored
    monkeypatch.setattr(
        licenses,
        "stored",
        lambda df, name: intermediate_dfs.append(df) or original_stored(df, name),
    )
    result = scan_licenses(
        files(
            spark,
            [
                (doc_id, f"src/{doc_id}.c", text)
                for doc_id, (text, _) in enumerate(cases)
            ],
        )
    )
    assert [row.license for row in sorted(result.collect())] == [
        name for _, name in cases
    ]
    assert not any(map(runs_python, [*intermediate_dfs, result]))


def test_files_inherit_from_nearest_license_file(spark):
    tree = [
        ("p/LICENSE", FULL_TEXTS["MIT"], "MIT", "own", "p/LICENSE"),
        ("p/a/b/c/deep.py", "pass", "MIT", "inherited", "p/LICENSE"),
        ("p/a/own.py", "# Licensed under the ISC License.", "ISC", "own", "p/a/own.py"),
        ("p/a/beside.py", None, "MIT", "inherited", "p/LICENSE"),
        ("p/a/LICENSE", "ask us", "MIT", "inherited", "p/LICENSE"),
        (
            "p/lib/Copying.txt",
            FULL_TEXTS["MPL-2.0"],
            "MPL-2.0",
            "own",
            "p/lib/Copying.txt",
        ),
        ("p/lib//x/y.py", "", "MPL-2.0", "inherited", "p/lib/Copying.txt"),
        ("p/library/z.py", "", "MIT", "inherited", "p/LICENSE"),
        ("q/LICENSE-1", "Licensed under the ISC License.", "ISC", "own", "q/LICENSE-1"),
        ("q/LICENSE-2", "Licensed under the MIT License.", "MIT", "own", "q/LICENSE-2"),
        ("q/tied.py", "", "MIT", "inherited", "q/LICENSE-2"),
        ("top.py", "", None, "none", None),
        (None, "Licensed under CC BY 4.0.", "CC-BY-4.0", "own", None),
        (None, "nothing", None, "none", None),
    ]
    rows = [(doc_id or None, *row) for doc_id, row in enumerate(tree)]
    rows += rows[:2]
    result = (
        scan_licenses(files(spark, [row[:3] for row in rows])).drop("cosine").collect()
    )
    assert Counter(map(tuple, result)) == Counter((*row[:2], *row[3:]) for row in rows)


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    templates = [("A", "red red green blue"), ("B", "green black white")]
    doc_freq = Counter(term for _, text in templates for term in set(text.split()))

    def tfidf(text: str) -> dict[str, float]:
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * math.log(1 + 2 / (doc_freq[term] or 1))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = ["red green blue other", "white black black green", "blue red red green"]
    rows = scan_licenses(
        files(spark, [(doc_id, "f", text) for doc_id, text in enumerate(texts)]),
        templates,
        0.1,
    ).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        cosines = {
            name: sum(w * tfidf(template).get(t, 0) for t, w in tfidf(text).items())
            for name, template in templates
        }
        assert row.license == max(cosines, key=cosines.get)
        assert row.cosine == pytest.approx(max(cosines.values()), abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0
