"""Exact deduplication using salted aggregation to handle skew.

Identical texts are aggregated in three stages: within each input partition, per digest and salt, and finally across
salts. Every stage groups by the full text, so a digest collision never merges different texts, and a heavily
duplicated text cannot overload a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.corpus import (
    null_to_empty,
    materialize_and_free_shuffle,
    select_texts,
)
from wattshed.operators.joins import fits_broadcast

NUM_SALTS = 1024


def find_exact_duplicates(docs: DataFrame, digest_bytes: int = 8) -> DataFrame:
    """Map each document to the one to keep among those with identical text: the one with the largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null ids rank lowest. Rows with the
    same id and text are reported once, but all of them count towards ``group_size``. ``digest_bytes`` is the length
    of the SHA-256 prefix used as the shuffle key and only affects performance.
    """
    hashed_df = select_texts(docs).withColumn("text_sha256", F.sha2("text", 256))
    hashed_df = hashed_df.withColumn(
        "digest", _truncate_digest(F.col("text_sha256"), digest_bytes)
    )
    fingerprints_df = materialize_and_free_shuffle(hashed_df.drop("text"))
    candidates_df, _ = _split_duplicate_candidates(
        hashed_df.withColumn("row", F.struct("doc_id")), fingerprints_df
    )

    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize_and_free_shuffle(
        _aggregate_duplicates(candidates_df).select(
            F.col("digest").alias("group_digest"),
            F.when(has_collision, F.col("text")).alias("colliding_text"),
            F.col("row.doc_id").alias("keep_id"),
            "group_size",
        )
    )
    # Join documents to their group on the digest. The full text is only needed if digests collide.
    members_df = fingerprints_df
    join_condition = F.col("digest") == F.col("group_digest")
    if not groups_df.where("colliding_text IS NOT NULL").isEmpty():
        members_df = hashed_df
        join_condition = join_condition & (
            F.coalesce("colliding_text", "text") == F.col("text")
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    result_df = members_df.join(groups_df, join_condition, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
    return result_df.distinct()


def drop_exact_duplicates(docs: DataFrame, digest_bytes: int = 8) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id``. Ties are broken arbitrarily."""
    text = null_to_empty("text")
    # Shuffle the text only once, as the grouping key. The row struct just records whether it was null.
    row_struct = F.struct("*").withField("text", F.col("text").isNotNull())
    hashed_df = docs.select(
        _truncate_digest(F.sha2(text, 256), digest_bytes).alias("digest"),
        text.alias("text"),
        row_struct.alias("row"),
    )
    candidates_df, unique_df = _split_duplicate_candidates(hashed_df, hashed_df)
    deduped_df = (
        _aggregate_duplicates(candidates_df).drop("group_size").unionByName(unique_df)
    )
    restored_row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    return deduped_df.select(restored_row.alias("row")).select("row.*")


def _truncate_digest(sha256: Column, digest_bytes: int) -> Column:
    return F.unhex(F.substring(sha256, 1, 2 * digest_bytes))


def _split_duplicate_candidates(
    df: DataFrame, digests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows with a unique digest, which can skip the shuffle.

    If there are too many duplicate digests to broadcast, the split would itself shuffle every text, so all rows are
    treated as candidates.
    """
    duplicate_digests = materialize_and_free_shuffle(
        digests_df.groupBy("digest").count().where("count > 1").select("digest")
    )
    if not fits_broadcast(duplicate_digests):
        return df, df.limit(0)
    candidates_df, unique_df = (
        df.join(F.broadcast(duplicate_digests), "digest", how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unique_df


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    """Return the ``row`` with the largest ``doc_id`` and the ``group_size`` for each ``digest`` and ``text``."""
    max_id_row = F.max_by("row", F.struct("row.doc_id")).alias("row")
    salt = (F.spark_partition_id() % NUM_SALTS).alias("salt")
    # The salt is constant within a partition, so map-side partial aggregation emits each text once per partition.
    salted_agg_df = (
        df.select("*", salt)
        .groupBy("digest", "salt", "text")
        .agg(max_id_row, F.count("*").alias("copies"))
    )
    repartitioned_df = salted_agg_df.repartition("digest")
    return repartitioned_df.groupBy("digest", "text").agg(
        max_id_row, F.sum("copies").alias("group_size")
    )
