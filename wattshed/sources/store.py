"""Table store: partitioned Parquet tables under one root directory, with one subdirectory per namespace.

The tables can be read by any Parquet reader. Each table supports only one writer at a time.
"""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.columns import all_of, any_of, is_true
from wattshed.functions.times import to_utc, timestamp_lit
from wattshed.operators.ranking import first_per_key
from wattshed.session import changed_settings
from wattshed.sources.definitions import DAY_PARTITION, TableDefinition
from wattshed.sources.folders import Folder, create_scratch_folder
from wattshed.sources.frames import cached, create_local_df, time_range
from wattshed.sources.sql_catalog import SqlCatalog, refresh_catalogs

STAGED_MARKER = "_STAGED"
PUBLISHED_MARKER = "_PUBLISHED"
WHOLE_FILES_MARKER = "_WHOLE_FILES"
# Directory where a streaming file sink logs its committed files.
SINK_METADATA_DIR = "_spark_metadata"
# Read one file per task: these settings stop a scan from splitting or combining files.
TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "4g",
    "spark.sql.files.openCostInBytes": "4g",
}

WriteMode = Literal["append", "static", "dynamic"]


class KeyViolationError(ValueError):
    """Raised when an upsert has null or duplicate keys, which would make its result ambiguous."""


def get_partitions(table: TableDefinition, df: DataFrame) -> list[str]:
    """Return the distinct partitions of ``table`` that the rows of ``df`` belong to."""
    return [partition for (partition,) in df.select(table.part()).distinct().collect()]


class Store:
    """Reads and writes tables under ``location``, or under a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, location)
            if location
            else create_scratch_folder(spark, "store")
        )

    def folder(self, table: TableDefinition) -> Folder:
        return self.root / table.name.replace(".", "/")

    def checkpoint(self, job_name: str) -> Folder:
        """Return the checkpoint directory for a streaming job."""
        return self.root / "checkpoints" / job_name

    def read(
        self, table: TableDefinition, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table (empty if never written). With ``partitions``, files elsewhere are not listed or read."""
        return self._stored(table, partitions).drop(*table.partition_names)

    def days(self, table: TableDefinition) -> set[date]:
        """Return the dates for which the table has a partition directory."""
        folders = self._part_folders(table, [f"{DAY_PARTITION}=*"])
        return {date.fromisoformat(folder.name.partition("=")[2]) for folder in folders}

    def scan(
        self,
        table: TableDefinition,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning day partitions outside that range."""
        days = self.days(table)
        time_col = F.col(table.time_column)
        day_col = F.col(DAY_PARTITION)
        predicates = []
        if start is not None:
            first_day = to_utc(start).date()
            days = {day for day in days if day >= first_day}
            predicates += [day_col >= first_day, time_col >= timestamp_lit(start)]
        if end is not None:
            last_day = to_utc(end - datetime.resolution).date()
            days = {day for day in days if day <= last_day}
            predicates += [day_col <= last_day, time_col < timestamp_lit(end)]
        stored_df = self._stored(table, [f"{DAY_PARTITION}={day}" for day in days])
        return stored_df.where(all_of(predicates)).drop(*table.partition_names)

    def append(self, table: TableDefinition, df: DataFrame) -> None:
        self.recover(table)
        self._write(table, _rebalance(table, table.to_stored(df)), "append")

    def append_missing(self, table: TableDefinition, df: DataFrame) -> None:
        """Append the rows of ``df`` that are missing from the table, preserving duplicates (``EXCEPT ALL``)."""
        self.recover(table)
        df = df.select(*table.schema.names)
        if self.folder(table).exists():
            df = df.exceptAll(self.read(table, get_partitions(table, df)))
        self.append(table, df)

    def overwrite(self, table: TableDefinition, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, which must not read from it, and return the stored rows."""
        self.recover(table)
        self._write(table, _rebalance(table, table.to_stored(df)), "static")
        return self.read(table)

    def overwrite_partitions(self, table: TableDefinition, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. The rest, such as those of other origins, are unchanged."""
        self.recover(table)
        self._write(table, _rebalance(table, table.to_stored(df)), "dynamic")

    def upsert(self, table: TableDefinition, updates_df: DataFrame) -> int:
        """Insert rows with new keys, replace rows with existing keys, and return the total number upserted.

        Only affected partitions are rewritten. Raises :class:`KeyViolationError`, before anything is written, if
        ``updates_df`` has null or duplicate keys.
        """
        self.recover(table)
        with cached(table.to_stored(updates_df)) as source_df:
            is_invalid_key = (F.col("count") > 1) | any_of(
                F.col(name).isNull() for name in table.key
            )
            partition_stats = (
                source_df.groupBy(table.part().alias("part"), *table.key)
                .count()
                .groupBy("part")
                .agg(
                    F.count("*").alias("keys"),
                    F.count_if(is_invalid_key).alias("unsound"),
                )
                .collect()
            )
            if invalid_key_count := sum(stats.unsound for stats in partition_stats):
                raise KeyViolationError(
                    f"{invalid_key_count} null or repeated keys in an update of {table.name}"
                )
            if partition_stats:
                unchanged_df = self._stored(
                    table, [stats.part for stats in partition_stats]
                ).join(source_df, list(table.key), "left_anti")
                self.rewrite(
                    table, _rebalance(table, unchanged_df.unionByName(source_df))
                )
        return sum(stats.keys for stats in partition_stats)

    def merge(
        self, table: TableDefinition, updates_df: DataFrame, order_by: Sequence[Column]
    ) -> None:
        """Merge ``updates_df`` into the table, keeping the first row per key according to ``order_by``.

        Merges are idempotent and order-independent. Ties keep the existing row, and only partitions where an
        incoming row ranks first are rewritten.
        """
        self.recover(table)
        if not self.folder(table).exists():
            self.append(
                table,
                first_per_key(
                    updates_df.select(*table.schema.names), table.key, order_by
                ),
            )
            return

        def merge_with_existing(
            incoming_df: DataFrame, partitions: list[str]
        ) -> DataFrame:
            existing_df = self._stored(table, partitions).withColumn(
                "_is_new", F.lit(False)
            )
            return first_per_key(
                existing_df.unionByName(incoming_df), table.key, [*order_by, "_is_new"]
            )

        with cached(
            table.to_stored(updates_df).withColumn("_is_new", F.lit(True))
        ) as source_df:
            if changed_partitions := get_partitions(
                table,
                merge_with_existing(source_df, get_partitions(table, source_df)).where(
                    "_is_new"
                ),
            ):
                merged_df = merge_with_existing(
                    source_df.where(table.part().isin(changed_partitions)),
                    changed_partitions,
                )
                self.rewrite(table, _rebalance(table, merged_df.drop("_is_new")))

    def insert_new(
        self,
        table: TableDefinition,
        df: DataFrame,
        stamped_by: str | None = None,
        unique_keys: bool = False,
    ) -> None:
        """Append one row for each key that is not already in the table, using null-safe key comparison.

        ``stamped_by`` names a timestamp column whose value is the same across duplicates. Existing rows outside its
        range in ``df`` are not compared, so a small load stays cheap even when its day partition is large. Set
        ``unique_keys`` to skip deduplication when ``df`` is known to have unique keys, e.g. after grouping by them.
        """
        self.recover(table)
        source_df = df.select(*table.schema.names)
        if not unique_keys:
            source_df = source_df.dropDuplicates(list(table.key))
        if not self.folder(table).exists():
            self.append(table, source_df)
            return
        with cached(source_df):
            existing_df = self.read(table, get_partitions(table, source_df))
            if stamped_by:
                existing_df = existing_df.where(
                    F.col(stamped_by).between(*time_range(source_df, stamped_by))
                )
            join_condition = all_of(
                source_df[name].eqNullSafe(existing_df[name]) for name in table.key
            )
            self.append(table, source_df.join(existing_df, join_condition, "left_anti"))

    def delete_rows(self, table: TableDefinition, condition: Column) -> None:
        """Delete rows matching ``condition`` from a partitioned table, rewriting only the affected partitions."""
        self.recover(table)
        existing_df = self._stored(table)
        partition_cols = table.partition_names
        partition_key = F.concat_ws("/", *partition_cols)
        affected_partitions = dict(
            existing_df.where(condition)
            .select(partition_key, F.struct(*partition_cols))
            .distinct()
            .collect()
        )
        remaining_df = existing_df.where(
            partition_key.isin(list(affected_partitions)) & ~is_true(condition)
        )
        nonempty_partitions = {
            key for (key,) in remaining_df.select(partition_key).distinct().collect()
        }
        if nonempty_partitions:
            self.rewrite(table, _rebalance(table, remaining_df))
        # Dynamic partition overwrite skips partitions with no remaining rows, so truncate those explicitly.
        if emptied_partitions := [
            partition
            for key, partition in affected_partitions.items()
            if key not in nonempty_partitions
        ]:
            SqlCatalog(self.root).empty_partitions(table, emptied_partitions)

    def recover(self, table: TableDefinition) -> None:
        """Complete any rewrite that an earlier run staged but did not publish."""
        for staging_dir in self._staging(table).children():
            if (staging_dir / STAGED_MARKER).exists() and not (
                staging_dir / PUBLISHED_MARKER
            ).exists():
                self._publish(table, staging_dir)

    def rewrite(
        self, table: TableDefinition, df: DataFrame, whole_files: bool = False
    ) -> None:
        """Overwrite partitions with ``df``, which must include the partition columns and may read from the table.

        Spark deletes a partition before moving the new files in, so the data is fully staged first. If the job
        fails at any point, either the table is unchanged or :meth:`recover` can complete the rewrite.
        With ``whole_files``, each staged file is published as a single file by its own task.
        """
        if not self.folder(table).exists():
            self._write(table, df, "append")
            return
        staging_dir = self._staging(table).new_scratch("rewrite")
        _write_files(table, df, staging_dir / "rows", "append")
        if whole_files:
            staging_dir.mark(WHOLE_FILES_MARKER)
        staging_dir.mark(STAGED_MARKER)
        self._publish(table, staging_dir)
        staging_dir.discard()

    def as_written(
        self, table: TableDefinition, paths: Sequence[str]
    ) -> TableDefinition:
        """Return ``table`` extended with any extra columns in the files under ``paths``, e.g. origin-specific ones."""
        declared_columns = {*table.schema.names, *table.partition_names}
        files_df = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        ).parquet(*paths)
        extra_columns = [
            f"`{name}` {data_type}"
            for name, data_type in files_df.dtypes
            if name not in declared_columns
        ]
        return replace(table, columns=", ".join([table.columns, *extra_columns]))

    def _publish(self, table: TableDefinition, staging_dir: Folder) -> None:
        path = (staging_dir / "rows").path
        staged_table = self.as_written(table, [path]) if table.origin else table
        with changed_settings(
            self.spark,
            TASK_PER_FILE_CONF if (staging_dir / WHOLE_FILES_MARKER).exists() else {},
        ):
            self._write(
                table,
                self.spark.read.schema(staged_table.stored_columns).parquet(path),
                "dynamic",
            )
        staging_dir.mark(PUBLISHED_MARKER)

    def _write(self, table: TableDefinition, df: DataFrame, mode: WriteMode) -> None:
        _write_files(table, df, self.folder(table), mode)
        refresh_catalogs(self.root, table)

    def _staging(self, table: TableDefinition) -> Folder:
        return self.root / "rewrites" / table.name

    def _part_folders(
        self, table: TableDefinition, partitions: Collection[str]
    ) -> list[Folder]:
        """Return the existing directories for ``partitions``, which may be glob patterns."""
        parent_glob = "*/" * len(table.divide_by)
        return (
            (self.folder(table) / f"{parent_glob}{{{','.join(partitions)}}}").matches()
            if partitions
            else []
        )

    def _stored(
        self, table: TableDefinition, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows, including their partition columns."""
        table_dir = self.folder(table)
        is_full_scan = partitions is None or "" in partitions
        folders = (
            table_dir.matches()
            if is_full_scan
            else self._part_folders(table, partitions)
        )
        if not folders:
            return create_local_df(self.spark, [], table.stored_columns)
        reader = self.spark.read.schema(table.stored_columns).option(
            "basePath", table_dir.path
        )
        if not is_full_scan and (table_dir / SINK_METADATA_DIR).exists():
            # Spark uses the sink's metadata log to skip uncommitted files only when reading from the table root.
            days = [
                date.fromisoformat(partition.split("/")[0].partition("=")[2])
                for partition in partitions
            ]
            return reader.parquet(table_dir.path).where(F.col(DAY_PARTITION).isin(days))
        return reader.parquet(*(folder.path for folder in folders))


def _rebalance(table: TableDefinition, df: DataFrame) -> DataFrame:
    """Add a rebalance hint so that AQE splits large partitions and coalesces small ones into well-sized files."""
    return df.hint("rebalance", *table.partition_names)


def _write_files(
    table: TableDefinition, df: DataFrame, target_dir: Folder, mode: WriteMode
) -> None:
    """Write ``df`` with the table's partitioning and sort order, as an append or a static or dynamic overwrite."""
    time_desc = [F.desc(table.time_column)] if table.time_column else []
    if sort_cols := [*table.partition_names, *table.cluster_by, *time_desc]:
        df = df.sortWithinPartitions(*sort_cols)
    # Writes with the same attempt ID share a temp directory, so a random ID avoids committing a killed job's files.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(30) + 1}
    writer = df.write.partitionBy(*table.partition_names).options(**attempt_options)
    if mode == "append":
        writer.mode("append").parquet(target_dir.path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            target_dir.path
        )
