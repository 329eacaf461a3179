"""Tests for text chunking, word splitting and word hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattshed.llm.chunks import chunk_slices
from wattshed.llm.words import split_words

TEXT_LISTS_STRATEGY = st.lists(st.text("ab é\n\t\x00", max_size=200), max_size=6)


@settings(database=None, deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_words_match_python_split_and_hash_consistently_without_collisions(texts):
    words = split_words(
        pa.array([*texts, "a" * 70 + " " + "a" * 69 + "b"], pa.string())
    )
    actual = words.values().to_pylist()
    for i, text in enumerate(texts):
        assert actual[words.offsets[i] : words.offsets[i + 1]] == text.encode().split()
    hashes = words.hashes().tolist()
    assert (
        len(set(actual))
        == len(set(hashes))
        == len(set(zip(actual, hashes, strict=True)))
    )


@settings(database=None, deadline=None)
@given(TEXT_LISTS_STRATEGY, st.integers(1, 300))
def test_chunks_cover_every_text_exactly_once(texts, chunk_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in chunk_slices(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        chunk and len("".join(chunk[:-1]).encode()) <= chunk_bytes for chunk in chunks
    )


def test_splitting_long_words_preserves_all_bytes():
    words = split_words(pa.array(["abcdefg hi", "", "jkl"])).cut(3)
    assert words.values().to_pylist() == [b"abc", b"def", b"g", b"hi", b"jkl"]
    assert words.offsets.tolist() == [0, 4, 4, 5]
