"""Helpers for creating, combining, repartitioning and caching DataFrames."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.session import TASK_ROWS, changed_settings


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from ``rows``. Using Arrow makes it a local relation that needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core before expensive per-row work, unless there are already enough."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Hash partitioning avoids the sort that precedes a round-robin shuffle.
    return (
        rows.repartition(num_cores, *rows.columns)
        if rows.rdd.getNumPartitions() < num_cores
        else rows
    )


@contextmanager
def tasks_sized_for(rows: DataFrame, growth: int = 1) -> Iterator[None]:
    """Temporarily scale the number of scan and shuffle partitions with the row count, keeping task size bounded.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory that sorts and aggregations need.
    ``growth`` is the factor by which a row expands during processing. Has no effect if one task per core is enough.
    """
    spark = rows.sparkSession
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(rows.count() * growth / TASK_ROWS.get(spark) / num_cores)
    settings = {
        "spark.sql.files.minPartitionNum": str(tasks_per_core * num_cores),
        "spark.sql.shuffle.partitions": str(tasks_per_core * num_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings if tasks_per_core > 1 else {}):
        yield


def time_range(rows: DataFrame, time_column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a timestamp column as literals. Both are null if ``rows`` is empty."""
    bounds = rows.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
    )
    return earliest, latest


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan. Otherwise even a small DataFrame keeps all its shuffle partitions,
    # and every use of it runs that many tasks.
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
