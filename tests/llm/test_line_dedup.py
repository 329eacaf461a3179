"""Tests for line-level deduplication and its index of sorted runs."""

from random import Random

import pytest

from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_close, values
from wattshed.llm.line_dedup import drop_common_lines, hash_lines
from wattshed.llm.line_index import LineIndex
from wattshed.sources.folders import Folder


def compute_expected_line_dedup(rows, min_length, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(
                -1 if doc_id is None else doc_id
            )
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_for_any_batch_count(spark, batches):
    rng = Random(1)
    variants = [
        "shared line",
        " SHARED Line\r",
        "\vshared line\f",
        "\u00a0shared line",
        "écrit ici",
        "Écrit ici",
    ]
    lines = [
        *variants,
        "😀" * 7,
        "😀" * 8,
        "short",
        "",
        *(f"rare line {i}" for i in range(40)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 6))))
        for doc_id in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[3],
        (3, "shared line\nshared line"),
        (None, "shared line"),
    ]
    result_df = drop_common_lines(
        documents(spark, rows), min_length=8, min_documents=3, batches=batches
    )
    assert_close(values(result_df), list(compute_expected_line_dedup(rows, 8, 3)))


def test_persistent_index_compacts_runs_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def add_batch(batch):
        lines_df = hash_lines(
            documents(spark, [(10 - batch, f"everywhere\nonly in {batch}")]),
            min_length=1,
        )
        LineIndex(root, buckets=2 + batch).add(batch, lines_df)

    def simulate_failure(*_):
        raise ConnectionError("stopped")

    root = Folder(spark, str(tmp_path / "index"))
    add_batch(0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LineIndex, "_complete", simulate_failure)
        add_batch(1)
    for batch in (0, 1, 1, 2):
        add_batch(batch)
    with pytest.raises(ValueError, match="batch 3 must be added"):
        add_batch(4)

    index = LineIndex(root)
    assert [(run.first_batch, run.level, run.buckets) for run in index.runs()] == [
        (0, 1, 2),
        (2, 0, 2),
    ]
    assert values(index.common_lines(1), "n_docs", "keep_id") == [
        (1, 8),
        (1, 9),
        (1, 10),
        (3, 10),
    ]


def test_merges_runs_without_shuffle_or_sort(spark, tmp_path):
    index = LineIndex(Folder(spark, str(tmp_path / "index")))
    for batch in range(2):
        index.add(
            batch,
            hash_lines(documents(spark, [(batch, f"line {batch}")]), min_length=1),
        )
    with index._opened(index.runs()) as (older_df, newer_df):
        plan = (
            older_df.join(newer_df, "line_hash", "left_anti")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
