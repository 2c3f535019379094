"""Tests for word splitting, hashing, array packing and chunking against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm.parcels import pack, repeat_per_entry, unpack
from tailback.llm.tasks import chunks
from tailback.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x1c\x85 é🚧", max_size=80), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_on_ascii_whitespace_and_hashes_words_consistently(texts):
    texts = [*texts, *EDGE_CASE_TEXTS, "w" * 4999 + "v"]
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    indices = np.arange(len(expected))
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.passages(indices, indices + 1) == expected
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


def test_unpack_handles_mixed_integer_widths():
    arrays = [
        np.array(values, np.uint64)
        for values in ([1, 2, 3], [70_000, 4, 5], [2**64 - 1, 0, 6])
    ]
    packed_table = pa.concat_tables(
        pack(np.array([7, 7, 9]), sender, n=array)
        for sender, array in enumerate(arrays)
    )
    assert packed_table["block"].to_pylist() == [7, 9] * 3
    assert unpack(packed_table, "n").tolist() == np.concatenate(arrays).tolist()
    assert repeat_per_entry(packed_table, "sender").tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_chunks_preserve_rows_and_have_bounded_size():
    texts = [None, "a" * 5000, *["b" * 84] * 100, ""]
    text_chunks = list(chunks(pa.table({"text": texts}).to_batches(7), 1000))
    assert [
        text for chunk in text_chunks for text in chunk["text"].to_pylist()
    ] == texts
    assert max(map(len, text_chunks)) <= 11 and len(text_chunks) < 16
