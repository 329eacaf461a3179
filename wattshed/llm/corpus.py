"""Corpus table readers and shared helpers for keying, sampling and materialising documents."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName
from wattshed.session import changed_settings
from wattshed.sources.folders import Folder, materialize

# Composite key that distinguishes rows even when doc_id is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")
SAMPLING_BUCKETS = 2**40


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns.

    The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
    ``pages`` (page_id, url, html).
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. ``translate`` is slow, so pure ASCII text uses ``lower`` as a fast path."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``."""
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def row_key_join_condition(docs: DataFrame, keys_df: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to a materialised table on ``ROW_KEY``."""
    return docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        F.xxhash64(null_to_empty(docs["text"])) == keys_df["text_hash"]
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_sampled(rate: Column) -> Column:
    """Return a predicate that deterministically samples a fraction ``rate`` of ``doc_id`` values by hash."""
    return (
        F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_BUCKETS)) < rate * SAMPLING_BUCKETS
    )


def materialize_and_free_shuffle(
    df: DataFrame, parent_dir: Folder | None = None
) -> DataFrame:
    """Materialise ``df`` in the shared directory and immediately clean up the shuffle files used to compute it."""
    with changed_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, parent_dir)
