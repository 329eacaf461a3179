"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import values

BENCHMARK_ITEM = prose("item", 20)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_pipeline_applies_every_stage(spark, corpus_dir):
    texts = {
        1: prose("clean", 80),
        2: "1234 5678",
        3: prose("copied", 80),
        4: prose("copied", 80),
        5: prose("similar", 80),
        6: prose("similar", 80) + " and more",
        7: f"{prose('leaking', 80)} {BENCHMARK_ITEM}",
        8: None,
    }
    table = pa.table(
        {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": ["en"] * len(texts),
        }
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    token_counts = values(
        corpus_pipeline.run(spark, str(corpus_dir)), "doc_id", "n_tokens"
    )
    assert [doc_id for doc_id, _ in token_counts] == [1, 4, 5] and all(
        count >= 80 for _, count in token_counts
    )


@pytest.mark.parametrize(
    ("name", "dropped"), list(zip(STAGES, [6, 3, 2, 0, 0], strict=True))
)
def test_stage_handles_edge_case_rows(spark, corpus_dir, name, dropped):
    docs_df = documents(spark, [*make_edge_case_rows(), (2000, "X")]).withColumn(
        "lang", F.when(F.col("doc_id") > 1005, "en")
    )
    result_df = STAGES[name](spark, docs_df, str(corpus_dir))
    rows = values(result_df)
    assert len(rows) == docs_df.count() - dropped
    if name != "bpe_round_trip":
        assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(values(docs_df))


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), corpus_dir / "documents.parquet")
    assert corpus_pipeline.run(spark, str(corpus_dir)).collect() == []
