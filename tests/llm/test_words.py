import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rackwatt.llm.arrays import pack_binary, slice_batches, unpack_binary
from rackwatt.llm.words import WordSpans, span_hashes
from tests.llm.texts import tokenize_words

TEXTS = st.lists(
    st.text(st.sampled_from("aab é漢\x00\t\n\r\x0b "), max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_and_hashes_match_regex_tokenizer(texts):
    words = WordSpans.split(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in tokenize_words(text)]
    indices = np.arange(len(expected))
    assert list(words.spans(indices, indices + 1)) == expected
    assert words.counts().tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.single_spaced().data.tobytes() == b"".join(
        word + b" " for word in expected
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_words_that_differ_in_any_byte_have_different_hashes():
    words = ["a" * length for length in range(1, 70)] + [
        "a" * i + "b" + "a" * (68 - i) for i in range(69)
    ]
    assert len(set(WordSpans.split(pa.array(words)).hashes())) == len(words)


def test_span_hash_is_position_independent_and_order_sensitive():
    hashes = WordSpans.split(pa.array(["a b c x a b c b a c"])).hashes()
    original, repeated, reordered = span_hashes(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert original == repeated != reordered


def test_normalization_ignores_case_and_punctuation():
    words = WordSpans.folded(
        pa.array(["«Große» ÉCOLE—it’s 42!", "GROSSE école, it's (42)"])
    )
    assert words.counts().tolist() == [5, 5]
    assert words.hashes()[:5].tolist() == words.hashes()[5:].tolist()


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 300_000] * 10 + ["y" * 3_000_000, ""]})
    parts = list(slice_batches([batch, batch[:0]], "text"))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()
    assert max(len(part) for part in parts) <= 4


def test_unpack_binary_handles_sliced_column():
    values, offsets = unpack_binary(
        pack_binary(np.arange(6, dtype="<u2"), np.array([0, 1, 1, 4, 6]))[1:3], "<u2"
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])
