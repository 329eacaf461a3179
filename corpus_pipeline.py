"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. Every stage except the
last filters ``docs`` and leaves its columns unchanged. Null texts are treated as empty, ids may be null or
duplicated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wattshed.llm.corpus import read_corpus, materialize_and_free_shuffle
from wattshed.llm.decontamination import drop_contaminated
from wattshed.llm.exact_dedup import drop_exact_duplicates
from wattshed.llm.jaccard_join import drop_near_duplicates
from wattshed.llm.language_id import drop_unidentified
from wattshed.llm.queries import train_default_language_model, tokenize_with_digests


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts it cannot confidently classify."""
    return drop_unidentified(docs, train_default_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id for each."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token ids packed as 32-bit integers and digests of both forms."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_leaks),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
