"""Replay an input table's files through a streaming job in multiple batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.session import REPLAY_BATCHES, changed_settings
from wattshed.sources.folders import Folder, ScratchFolder
from wattshed.sources.ledger import get_pending_loads
from wattshed.streaming.job import StreamJob

BATCH_ROWS_PER_CORE = 5_000_000
MIN_FILE_ROWS = 40_000
# Each task writes up to this many time ranges concurrently and buffers one Parquet row group for each.
MAX_OPEN_SPANS = 32
ROW_GROUP_BYTES = 8 * 1024 * 1024


def replay_in_arrival_order(
    job_factory: Callable[[DataFrame], StreamJob],
    source_df: DataFrame,
    columns: Sequence[str],
    progress_folder: Folder,
) -> StreamJob:
    """Run a job on ``columns`` of the source's new files in ``received_at`` order, regardless of file layout.

    New rows are partitioned into arrival time ranges without a shuffle. Ranges are enqueued one at a time while
    the job is stopped, so a batch never sees a partial range. Each range's folder is named after its end timestamp,
    which tells a restarted run where to resume.
    """
    queue = progress_folder / "queue"
    stream = source_df.sparkSession.readStream.schema(
        source_df.select(*columns).schema
    ).parquet((queue / "*/queued/*").path)
    job = job_factory(stream)
    for load in get_pending_loads(progress_folder / "loads", source_df):
        pending_df = load.rows.select(*columns)
        if queued_ranges := (queue / f"{load.number}-*/queued/*").matches():
            job.run_available()
            pending_df = pending_df.where(
                F.unix_micros("received_at")
                > max(int(folder.name) for folder in queued_ranges)
            )
        staging_folder = queue.new_scratch(str(load.number))
        for range_end in _write_time_ranges(pending_df, staging_folder):
            staging_folder.move(f"waiting/end={range_end}", f"queued/{range_end}")
            job.run_available()
        load.finish()
        staging_folder.discard()
    return job


def split_into_batches(df: DataFrame, scratch: Folder) -> DataFrame:
    """Copy ``df`` to ``scratch`` and stream it back in multiple batches, in no particular order."""
    spark = df.sparkSession
    staging_path = scratch.new_scratch("batches").path
    num_batches = REPLAY_BATCHES.get(spark)
    files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / num_batches))
    df.repartition(num_batches * files_per_batch, *df.columns).write.parquet(
        staging_path
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_path)
    )


def _write_time_ranges(df: DataFrame, folder: ScratchFolder) -> list[int]:
    """Write time ranges with similar row counts to ``waiting`` and return their sorted inclusive ends in microseconds."""
    spark = df.sparkSession
    arrival_micros = F.unix_micros("received_at")
    row_count, max_arrival = df.agg(F.count("*"), F.max(arrival_micros)).first()
    if max_arrival is None:
        return []
    rows_per_core = row_count // spark.sparkContext.defaultParallelism
    num_ranges = max(
        REPLAY_BATCHES.get(spark), math.ceil(rows_per_core / BATCH_ROWS_PER_CORE)
    )
    probabilities = [(i + 1) / num_ranges for i in range(num_ranges)]
    (quantiles,) = df.agg(
        F.percentile_approx(arrival_micros, probabilities, accuracy=10 * num_ranges)
    ).first()
    range_ends = sorted({*quantiles[:-1], max_arrival})

    # Cap the file size, or a table sorted by arrival time would produce too few files per range to use all cores.
    max_rows_per_file = max(MIN_FILE_ROWS, rows_per_core // num_ranges)
    writer = df.withColumn(
        "end", _find_lower_bound(arrival_micros, range_ends)
    ).write.partitionBy("end")
    writer = writer.option("maxRecordsPerFile", max_rows_per_file).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    # Without concurrent writers, each task would first have to sort all of its rows by range.
    with changed_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_SPANS)}
    ):
        writer.parquet((folder / "waiting").path)
    (folder / "queued").create()
    return range_ends


def _find_lower_bound(value: Column, range_ends: Sequence[int]) -> Column:
    """Build a binary search expression for the first of the sorted ``range_ends`` that is at least ``value``."""
    if len(range_ends) == 1:
        return F.lit(range_ends[0])
    lower = range_ends[: len(range_ends) // 2]
    upper = range_ends[len(range_ends) // 2 :]
    return F.when(value > lower[-1], _find_lower_bound(value, upper)).otherwise(
        _find_lower_bound(value, lower)
    )
