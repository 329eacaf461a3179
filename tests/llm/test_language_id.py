"""Tests for language identification."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import collect_dicts, get_sample_data_dir, values
from wattshed.llm.corpus import read_corpus
from wattshed.llm.language_id import (
    SegmentationLattice,
    PieceTrie,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from wattshed.llm.queries import language_id, train_default_language_model

LONG_PIECES = [b" a", b"ab", b"aba", b"ba", b" abab", b"bb"]
PIECES = sorted([*LONG_PIECES, *(bytes([byte]) for byte in range(255))])
TRIE = PieceTrie.of(LONG_PIECES)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages with disjoint alphabets, with unlabelled rows in the input."""
    texts = [
        prose(doc_id, 50, "abcde" if doc_id % 2 else "vwxyé") for doc_id in range(20)
    ]
    lang = F.when(
        F.col("doc_id") < 20,
        F.when(F.col("doc_id") % 2 == 1, "early").otherwise("late"),
    )
    return train_language_model(
        documents(spark, [*texts[:-1], None, "unlabelled"]).withColumn("lang", lang),
        TRIE,
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"ababa", b"b", b"abbbab", "é".encode()]
    counts = np.array([3, 1, 2, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(TRIE.size))
    word_probabilities = []
    expected_counts = np.zeros(TRIE.size)
    for word, count in zip(words, counts, strict=True):
        segmentations = [
            (piece_ids, math.prod(probabilities[piece_ids]))
            for piece_ids in enumerate_segmentations(b" " + word)
        ]
        word_probabilities.append(sum(weight for _, weight in segmentations))
        for piece_ids, weight in segmentations:
            np.add.at(
                expected_counts, piece_ids, count * weight / word_probabilities[-1]
            )
    lattice = SegmentationLattice(TRIE, pa.array(words))
    np.testing.assert_allclose(
        lattice.word_probabilities(probabilities), word_probabilities
    )
    np.testing.assert_allclose(
        lattice.expected_uses(probabilities, counts), expected_counts
    )


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    held_out = [
        row
        for row in collect_dicts(language_id(spark, get_sample_data_dir("sf0.01")))
        if row["held_out"]
    ]
    assert len(held_out) > 300
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.97
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, prose(1, 20_000, "abcde") + " " + prose(2, 30_000, "vwxyé")),
        (2, "VÉXY"),
        (3, "😀 ½"),
    ]
    predictions = values(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [
        None,
        3,
        1000,
        1001,
        1002,
        1003,
        1005,
    ]
    assert {(1, "late"), (2, "late"), (1008, "early")} <= {
        row[:2] for row in predictions
    }


def test_drops_only_non_linguistic_texts(spark, model):
    docs = documents(spark, ["bad cab", None, "42", "wavy"])
    untrained_model = train_language_model(
        docs.withColumn("lang", F.lit(None).cast("string")), TRIE
    )
    for candidate_model in (model, untrained_model):
        assert values(drop_unidentified(docs, candidate_model)) == values(
            docs.where("doc_id IN (0, 3)")
        )


def test_drops_unknown_language_but_keeps_text_quoting_it(spark, model):
    unknown_text = prose("unknown", 40, "abklmnop")
    docs = documents(
        spark,
        [
            unknown_text,
            prose("script", 40, "абвгде"),
            f"{prose(3, 80, 'abcde')} {unknown_text}",
            "Olm",
        ],
    )
    predictions = values(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert all(
        lang in model.languages and score < 0.01 for _, lang, score in predictions[:2]
    )
    assert values(drop_unidentified(docs, model), "doc_id") == [(2,), (3,)]


def test_keeps_all_sample_documents(spark):
    docs = read_corpus(spark, get_sample_data_dir("sf0.001"), "documents")
    assert (
        drop_unidentified(docs, train_default_language_model(docs)).count()
        == docs.count()
    )
