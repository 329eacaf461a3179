"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference implementation."""

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_rows, read_sample_rows
from tests.support import assert_close, get_sample_data_dir, values
from wattshed.llm.bpe import BytePairModel, decode_ids, encode_texts
from wattshed.llm.corpus import get_tokenizer_path
from wattshed.llm.queries import TOKEN_VOCABULARY_FILE, bpe_round_trip

MODEL = BytePairModel.from_file(get_tokenizer_path(TOKEN_VOCABULARY_FILE))
REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(TOKEN_VOCABULARY_FILE))
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "!",
    "aaa",
    "ha",
    " ",
    "\u0338",
    "Σ",
]


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(texts):
    expected = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert MODEL.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encode_matches_reference_for_low_unicode_blocks():
    texts = [
        f"A{chr(code_point) * 2}!{chr(code_point)}7" for code_point in range(0x3100)
    ]
    expected = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert MODEL.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_and_decodes_edge_case_rows(spark):
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in make_edge_case_rows()
    ]
    encoded_df = encode_texts(documents(spark, make_edge_case_rows()), MODEL)
    assert_close(values(encoded_df), expected)
    expected_decoded = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_close(values(decode_ids(encoded_df, MODEL)), expected_decoded)


def test_decode_skips_null_and_out_of_range_ids():
    assert MODEL.decode(pa.array([None, [-5, 320, None, 10**6]])).to_pylist() == [
        "",
        "a</w>",
    ]


def test_sample_document_digests_match_reference(spark):
    def compute_count_and_digests(text):
        ids = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_sample_rows("documents")
    ]
    assert_close(values(bpe_round_trip(spark, get_sample_data_dir("sf0.01"))), expected)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        BytePairModel.from_file(get_tokenizer_path("byte_bpe_50k.json"))
