"""Tests for exact deduplication."""

import hashlib

import pytest

from tests.llm.support import documents, make_edge_case_rows
from tests.support import values
from wattshed.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    *make_edge_case_rows(),
    *(
        (doc_id, "copied" if doc_id % 3 else f"Text {doc_id % 40}")
        for doc_id in range(300)
    ),
]


def compute_expected_groups(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: (ids, max((i for i in ids if i is not None), default=None))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("digest_bytes", [8, 0], ids=["usual", "every digest collides"])
def test_groups_documents_by_identical_text(spark, either_scale, digest_bytes):
    expected = {
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, (ids, keep_id) in compute_expected_groups(ROWS).items()
        for doc_id in ids
    }
    actual = values(find_exact_duplicates(documents(spark, ROWS), digest_bytes))
    assert set(actual) == expected and len(actual) == len(expected)


def test_keeps_one_row_per_text_with_all_columns(spark, either_scale):
    docs = documents(spark, [*ROWS, (5000, None), (5000, None)])
    deduplicated_df = drop_exact_duplicates(docs, digest_bytes=1)
    expected_pairs = {
        (keep_id, text)
        for text, (_, keep_id) in compute_expected_groups(ROWS).items()
        if text
    } | {(5000, None)}
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df) == [
        row for row in dict.fromkeys(values(docs)) if row[:2] in expected_pairs
    ]
