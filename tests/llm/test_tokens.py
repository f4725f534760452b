from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from rackwatt.llm import tokenizer
from rackwatt.llm.queries import STORAGE_VOCABULARY, TRAINING_VOCABULARY
from rackwatt.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from rackwatt.llm.tokenizer import FragmentEncoder, vocabulary_file
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, prose

TEXT_FRAGMENTS = [
    *"ab Z09.,!?:;)#<=\n\n\r\t\x0b\x1c\x00\x7f\x85  　̸́éΣ漢🙂’",
    "  ",
    "'s",
    "'",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, FragmentEncoder]:
    hf_tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return hf_tokenizer, FragmentEncoder(hf_tokenizer.to_str(), np.dtype("<u2"))


def assert_same_encoding(
    hf_tokenizer: Tokenizer, encoder: FragmentEncoder, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [STORAGE_VOCABULARY, TRAINING_VOCABULARY])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=5
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert_same_encoding(*encoders(name), texts)


def test_encoder_resets_cache_when_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_IDS", 100)
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 4)
    hf_tokenizer = Tokenizer.from_file(vocabulary_file(TRAINING_VOCABULARY))
    encoder = FragmentEncoder(hf_tokenizer.to_str(), np.dtype("<u2"))
    for seed in range(12):
        assert_same_encoding(
            hf_tokenizer, encoder, [prose(seed % 3, 5 + 10 * (seed % 4))]
        )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    hf_tokenizer = Tokenizer.from_file(vocabulary_file(TRAINING_VOCABULARY))
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_encoding(
        hf_tokenizer,
        FragmentEncoder(hf_tokenizer.to_str(), np.dtype("<u2")),
        ["one, two.\nthree"],
    )


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_requested_layout(
    spark, output, encoding, named
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 60_000),
        *(prose(seed, 200) for seed in range(300)),
    ]
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)] + [
        (3, "twice"),
        (3, "twice"),
        (3, "also"),
    ]
    layout = TokenFileLayout(encoding, row_group_bytes=50_000, page_bytes=8000, files=3)
    docs = make_documents_df(spark, [*reversed(rows), (None, "no id")])
    write_token_files(docs, output, vocabulary_file(STORAGE_VOCABULARY), 1, layout)

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    ids = [
        encoders(STORAGE_VOCABULARY)[0].encode(text or "", add_special_tokens=False).ids
        + [1]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids, strict=False)
    ]
    assert sorted(map(tuple, read_token_files(spark, output).collect())) == expected

    files = sorted(Path(output, "ids").glob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    footers = [pq.read_metadata(file) for file in files]
    assert len(files) == 3 < sum(footer.num_row_groups for footer in footers)
    column = footers[-1].row_group(0).column(4)
    assert (
        named in column.encodings
        and column.has_offset_index
        and column.has_column_index
    )

    range_rows = sorted(
        read_token_range(spark, output, 1000, 300_000).collect(),
        key=lambda row: row.start,
    )
    assert [token for row in range_rows for token in row.ids] == [
        token for tokens in ids for token in tokens
    ][1000:300_000]


def test_empty_input_writes_empty_dataset(spark, output):
    write_token_files(
        make_documents_df(spark, []), output, vocabulary_file(STORAGE_VOCABULARY), 1
    )
    assert (
        read_token_files(spark, output).count()
        == read_token_range(spark, output, 0, 10).count()
        == 0
    )
