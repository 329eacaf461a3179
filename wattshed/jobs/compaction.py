"""Compaction of the small files produced by frequent loads."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattshed.functions.times import to_utc
from wattshed.session import changed_settings
from wattshed.sources.definitions import DAY_PARTITION, TableDefinition
from wattshed.sources.frames import create_local_df, union_all
from wattshed.sources.store import SINK_METADATA_DIR, Store

TARGET_FILE_BYTES = 128_000_000
# Skip partitions whose average file size reaches this fraction of the target, leaving one file out of the count.
MIN_FILL_RATIO = 1 / 4
PARTITIONS_PER_REWRITE = 32
REPORT_SCHEMA = "day date, finished boolean, files_before bigint, files_after bigint, bytes_after bigint"


def compact(
    store: Store,
    table: TableDefinition,
    as_of: datetime,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with too many files for days that ended by ``as_of``, and return stats for every stored day.

    Output is range-partitioned by the table's ``cluster_by`` columns, newest first within each key. Source-specific
    columns are preserved. If the job is interrupted, the next run or load completes the rewrite.
    """
    if (store.folder(table) / SINK_METADATA_DIR).exists():
        raise ValueError(
            f"the files of {table.name} are listed in a stream's log and cannot be replaced"
        )
    store.recover(table)
    today = to_utc(as_of).date()

    def needs_compaction(partition: Row) -> bool:
        return partition.day < today and partition.files > 1 + partition.bytes / (
            MIN_FILL_RATIO * target_bytes
        )

    stats_before = stats_after = _list_partition_stats(store, table)
    # Larger files compress better, so a compacted partition may shrink enough to need another pass.
    while pending := list(filter(needs_compaction, stats_after)):
        for start in range(0, len(pending), PARTITIONS_PER_REWRITE):
            _compact_partitions(
                store,
                table,
                pending[start : start + PARTITIONS_PER_REWRITE],
                target_bytes,
            )
        stats_after = _list_partition_stats(store, table)

    report_rows = [(row.day, row.day < today, row.files, 0, 0) for row in stats_before]
    report_rows += [
        (row.day, row.day < today, 0, row.files, row.bytes) for row in stats_after
    ]
    totals = [
        F.sum(name).alias(name)
        for name in ("files_before", "files_after", "bytes_after")
    ]
    return (
        create_local_df(store.spark, report_rows, REPORT_SCHEMA)
        .groupBy("day", "finished")
        .agg(*totals)
    )


def _list_partition_stats(store: Store, table: TableDefinition) -> list[Row]:
    """Return each partition's ``path``, ``day``, number of ``files`` and ``bytes``, using only file metadata."""
    if not store.days(table):
        return []
    files_df = store.spark.read.format("binaryFile").load(store.folder(table).path)
    partition_path = F.regexp_replace("path", "/[^/]*$", "").alias("path")
    day = F.col(DAY_PARTITION).cast("date").alias("day")
    return (
        files_df.groupBy(partition_path, day)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .collect()
    )


def _compact_partitions(
    store: Store, table: TableDefinition, partitions: list[Row], target_bytes: int
) -> None:
    table = store.as_written(table, [partition.path for partition in partitions])
    reader = store.spark.read.schema(table.stored_columns).option(
        "basePath", store.folder(table).path
    )
    sort_order = [*table.cluster_by, F.desc(table.time_column)]
    compacted_df = union_all(
        reader.parquet(partition.path).repartitionByRange(
            math.ceil(partition.bytes / target_bytes), *sort_order
        )
        for partition in partitions
    )
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    with changed_settings(store.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        store.rewrite(table, compacted_df, whole_files=True)
