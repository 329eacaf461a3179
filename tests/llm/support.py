"""Helpers for building and reading small test corpora. All texts defined here are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_data_dir
from wattshed.sources.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12345 !!",
    "İstanbul ΟΔΟΣ Straße ÉÉ e\u0301 \u00a0no\u00a0break\u2028 \x1c\x85 \x00",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "a" * 5_000,
]
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "batch",
    "component",
    "count",
    "digest",
    "found",
    "group_size",
    "hash",
    "host",
    "keep_id",
    "kept",
    "key",
    "lane",
    "lines",
    "path",
    "point",
    "row",
    "rule",
    "score",
    "set_id",
    "size",
    "text_hash",
    "toxic",
    "word",
    "wrapper",
)


def prose(seed: object, num_words: int, alphabet: str = "abcdefghijklmnoprstu") -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_local_df(spark, pairs, "doc_id bigint, text string").repartition(3)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    texts = [*EDGE_CASE_TEXTS, prose("long", 60_000)]
    return [
        *enumerate(texts, 1000),
        (1004, "x"),
        (1004, "another text"),
        (None, "without an id"),
        (None, None),
    ]


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        Path(get_sample_data_dir(scale)) / f"{table_name}.parquet"
    ).to_pylist()


def run_corpus_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()
