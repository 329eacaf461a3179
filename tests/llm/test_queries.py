"""Tests that the named corpus queries match their reference SQL and handle empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, get_sample_data_dir
from wattshed.llm import queries

QUERIES_WITH_SQL = ["exact_dedup", "line_dedup", "url_filter", "jaccard_join"]
QUERIES_WITHOUT_SQL = [
    "decontamination",
    "html_extraction",
    "bpe_round_trip",
    "language_id",
    "lm_scoring",
    "toxicity",
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        run_corpus_sql(data_dir, queries.get_reference_sql(name)),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []
