"""Tests for toxicity scoring based on compression distance."""

import pandas as pd
import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import compute_roc_auc, get_sample_data_dir, values
from wattshed.llm.queries import toxicity
from wattshed.llm.toxicity import score_toxicity, train_toxicity_model
from wattshed.sources.frames import create_local_df

# Synthetic insults, and a non-toxic word that shares a prefix with one of them.
INSULTS = ["zorkhead", "quuxling"]
LOOKALIKE = "zorkish"


def make_text_with_word(seed, word, times=3):
    return " ".join(f"{prose((seed, i), 25)} {word}" for i in range(times))


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_word(doc_id, INSULTS[doc_id % 2] if doc_id < 30 else LOOKALIKE)
        for doc_id in range(150)
    ]
    label_rows = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(150)),
        (None, 1),
        (7, None),
        (7, 0),
        (8, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None]), labels(spark, [*label_rows, (150, 0)])
    )


def test_held_out_accuracy(spark):
    scores = toxicity(spark, get_sample_data_dir("sf0.1")).where("held_out").toPandas()
    labeled_scores = scores.merge(
        pd.DataFrame(read_sample_rows("labels", "sf0.1")), on="doc_id"
    )
    flag_rate_by_label = labeled_scores.groupby("toxic")["predicted"].mean()
    assert compute_roc_auc(labeled_scores["score"], labeled_scores["toxic"] == 1) > 0.96
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02


def test_detects_insults_regardless_of_position_or_case_and_ignores_lookalikes(
    spark, model
):
    texts = [
        make_text_with_word("a", "ZORKHEAD!"),
        make_text_with_word("b", LOOKALIKE),
        prose("c", 9_000) + " quuxling",
        prose("c", 9_000),
    ]
    toxic_row, non_toxic_row, long_toxic_row, long_non_toxic_row = values(
        score_toxicity(documents(spark, texts), model)
    )
    assert toxic_row[1] > 0.5 > non_toxic_row[1]
    assert long_toxic_row[3] > long_non_toxic_row[3]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = values(
        score_toxicity(documents(spark, make_edge_case_rows()), model), "score"
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for (score,) in scores
    )


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    docs_df = documents(spark, [make_text_with_word(1, INSULTS[0]), "x"])
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, [(1, 0)]))
    )
    assert all(score < 0.5 for (score,) in values(scores_df, "score"))
