"""Removing lines that many documents share, such as notices and signatures, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    row_key_join_condition,
    select_keyed_texts,
    materialize_and_free_shuffle,
    select_texts,
)
from wattshed.llm.line_index import LineIndex
from wattshed.sources.folders import create_scratch_folder

ASCII_WHITESPACE = " \t\n\v\f\r"
HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 3
) -> DataFrame:
    """Remove lines whose key is found in ``min_documents`` documents or more, except in the largest ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` before dropping and ``n_dropped`` for every input row.
    An empty text is one empty line. Rows that share an id count as one document, and a null id is the smallest.

    The documents pass through a temporary :class:`LineIndex` in ``batches`` parts, which divides the largest
    shuffle and leaves the result as it is. A corpus that keeps growing should have a lasting index instead.
    """
    lines = hash_lines(docs, min_length).withColumn(
        "batch", F.pmod(F.hash("doc_id"), F.lit(batches))
    )
    with create_scratch_folder(docs.sparkSession, "lines") as scratch:
        lines.write.partitionBy("batch").parquet((scratch / "batches").path)
        lines = docs.sparkSession.read.schema(lines.schema).parquet(
            (scratch / "batches").path
        )
        index = LineIndex(scratch / "index")
        for batch in range(batches):
            index.add(batch, lines.where(F.col("batch") == batch))
        return strip_lines(docs, lines, index.common_lines(min_documents))


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """The row key, ``line_number`` and ``line_hash`` of each line whose key has ``min_length`` code points or more.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case.
    """
    lines = select_keyed_texts(docs).select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    line_hash = F.unhex(
        F.substring(F.sha2(ascii_lower(stripped), 256), 1, 2 * HASH_BYTES)
    )
    return lines.where(F.length(stripped) >= min_length).select(
        *ROW_KEY, "line_number", line_hash.alias("line_hash")
    )


def strip_lines(docs: DataFrame, lines: DataFrame, common: DataFrame) -> DataFrame:
    """Rebuild ``docs``, whose :func:`hashed_lines` are ``lines``, without the ``common`` lines of an index."""
    unwanted = lines.join(common, "line_hash").where(
        ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    drops = materialize_and_free_shuffle(
        unwanted.groupBy(*ROW_KEY).agg(F.collect_set("line_number").alias("dropped"))
    )
    texts = select_texts(docs)
    split = texts.join(drops, row_key_join_condition(texts, drops), "left").select(
        texts["doc_id"], "text", F.split("text", "\n").alias("lines"), "dropped"
    )
    return split.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(_join_kept_lines())
        .alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _join_kept_lines() -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return F.array_join(F.transform(kept, lambda number: F.col("lines")[number]), "\n")
