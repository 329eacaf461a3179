"""An incremental index of line hashes, stored as LSM-style leveled sorted runs.

A run is a Parquet table, bucketed and sorted by hash, of the lines first seen in its batches. Each new batch is
sort-merge anti-joined against the existing runs and the remaining lines are written as a level-0 run. The batch's
counts for already indexed lines go to a small repeats table alongside it. Two runs at the same level are compacted
into one at the next level, so ``n`` batches produce about ``log2(n)`` runs. All runs use the same bucketing, so they
never need to be shuffled or sorted again.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.corpus import materialize_and_free_shuffle
from wattshed.session import SHUFFLE_PARTITIONS, changed_settings
from wattshed.sources.folders import Folder, ScratchFolder
from wattshed.sources.frames import create_local_df, union_all

LINE_COUNTS_SCHEMA = "line_hash binary, n_docs bigint, keep_id bigint"
COMPLETION_MARKER = "_COMPLETE"
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class IndexRun:
    """A sorted run covering ``2 ** level`` consecutive batches, valid only once its completion marker is written."""

    folder: Folder
    first_batch: int
    level: int
    buckets: int

    @property
    def next_batch(self) -> int:
        return self.first_batch + 2**self.level


class LineIndex:
    """Tracks the document count and the maximum ``doc_id`` for each line hash.

    The index is stored under ``root`` and supports a single writer at a time. ``buckets`` is fixed by the first batch
    and defaults to the number of shuffle partitions.
    """

    def __init__(self, root: Folder, buckets: int | None = None):
        self._root = root
        self._spark = root.spark
        self._buckets = buckets or SHUFFLE_PARTITIONS.get(root.spark)
        self._own_folders: dict[str, ScratchFolder] = {}

    def runs(self) -> list[IndexRun]:
        """Return the completed runs that have not been superseded by compaction, oldest first."""
        folders = [
            folder
            for folder in self._root.children()
            if (folder / COMPLETION_MARKER).exists()
        ]
        completed_runs = [
            IndexRun(folder, *map(int, folder.name.split("-")[1:4]))
            for folder in folders
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(
            completed_runs, key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or run.first_batch == active_runs[-1].next_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``line_hash`` rows. Its documents must not appear in any other batch.

        Batch IDs start at 0. A batch that was already added is skipped, so an interrupted load can be safely retried.
        """
        runs = self.compact()
        expected_batch_id = runs[-1].next_batch if runs else 0
        if batch_id < expected_batch_id:
            return
        if batch_id > expected_batch_id:
            raise ValueError(
                f"batch {expected_batch_id} must be added before batch {batch_id}"
            )

        line_docs_df = lines_df.select(
            "line_hash", F.col("doc_id").alias("keep_id")
        ).distinct()
        counts_df = _merge_line_counts(line_docs_df.withColumn("n_docs", F.lit(1)))
        new_run = self._new_run(batch_id, 0, runs[0].buckets if runs else self._buckets)
        with self._opened(runs) as run_dfs:
            new_lines_df = counts_df
            for run_df in run_dfs:
                new_lines_df = new_lines_df.join(run_df, "line_hash", "left_anti")
            self._write_sorted(new_run, new_lines_df)
        with self._opened([new_run]) as (added_df,):
            self._complete(
                new_run,
                (
                    counts_df.join(added_df, "line_hash", "left_anti")
                    if runs
                    else counts_df.limit(0)
                ),
            )

    def compact(self) -> list[IndexRun]:
        """Merge the two newest runs while they are at the same level, and return the remaining runs."""
        runs = self.runs()
        while len(runs) > 1 and runs[-2].level == runs[-1].level:
            input_runs = runs[-2:]
            merged_run = self._new_run(
                input_runs[0].first_batch,
                input_runs[0].level + 1,
                input_runs[0].buckets,
            )
            with self._opened(input_runs) as (older_df, newer_df):
                coalesced_cols = [
                    F.coalesce(older_df[name], newer_df[name]).alias(name)
                    for name in ("n_docs", "keep_id")
                ]
                self._write_sorted(
                    merged_run,
                    older_df.join(newer_df, "line_hash", "full").select(
                        "line_hash", *coalesced_cols
                    ),
                )
            self._complete(merged_run, self._repeats(input_runs))
            for run in input_runs:
                if owned_folder := self._own_folders.pop(run.folder.name, None):
                    owned_folder.discard()
            runs[-2:] = [merged_run]
        return runs

    def common_lines(self, min_documents: int) -> DataFrame:
        """Return ``line_hash``, ``n_docs`` and ``keep_id`` for lines found in at least ``min_documents`` documents."""
        if not (runs := self.runs()):
            return create_local_df(self._spark, [], LINE_COUNTS_SCHEMA)
        repeats_df = self._repeats(runs).toDF("line_hash", "more_docs", "later_id")
        with self._opened(runs) as run_dfs:
            totals_df = union_all(
                run_df.join(repeats_df, "line_hash", "left") for run_df in run_dfs
            ).select(
                "line_hash",
                (F.col("n_docs") + F.coalesce("more_docs", F.lit(0))).alias("n_docs"),
                F.greatest("keep_id", "later_id").alias("keep_id"),
            )
            return materialize_and_free_shuffle(
                totals_df.where(F.col("n_docs") >= min_documents)
            )

    def _new_run(self, first_batch: int, level: int, buckets: int) -> IndexRun:
        folder = self._root.new_scratch(f"run-{first_batch}-{level}-{buckets}")
        self._own_folders[folder.name] = folder
        return IndexRun(folder, first_batch, level, buckets)

    def _write_sorted(self, run: IndexRun, df: DataFrame) -> None:
        with self._table_name() as table_name:
            writer = df.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(
                table_name, format="parquet", path=(run.folder / "lines").uri()
            )

    def _complete(self, run: IndexRun, repeats_df: DataFrame) -> None:
        repeats_df.write.parquet((run.folder / "repeats").path)
        run.folder.mark(COMPLETION_MARKER)

    def _repeats(self, runs: Sequence[IndexRun]) -> DataFrame:
        return _merge_line_counts(
            self._spark.read.schema(LINE_COUNTS_SCHEMA).parquet(
                *((run.folder / "repeats").path for run in runs)
            )
        )

    @contextmanager
    def _opened(self, runs: Sequence[IndexRun]) -> Iterator[list[DataFrame]]:
        """Yield each run's lines as a DataFrame ready for sort-merge joins.

        The runs are registered as tables because Spark only reads bucketing metadata from the catalog.
        """
        with ExitStack() as stack:
            stack.enter_context(changed_settings(self._spark, SORTED_BUCKET_SCAN_CONF))
            run_dfs = []
            for run in runs:
                table_name = stack.enter_context(self._table_name())
                bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
                ddl = f"CREATE TABLE {table_name} ({LINE_COUNTS_SCHEMA}) USING parquet {bucket_spec} LOCATION :location"
                self._spark.sql(ddl, {"location": (run.folder / "lines").uri()})
                run_dfs.append(self._spark.table(table_name).hint("merge"))
            yield run_dfs

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
        table_name = f"line_run_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge_line_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
    )
