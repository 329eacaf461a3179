"""Backfill and incremental refresh of the hourly rollup."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import (
    HOUR,
    epoch_micros,
    floor_datetime,
    to_utc,
    timestamp_lit,
)
from wattshed.operators.quality import filter_trailing_window
from wattshed.operators.rollups import (
    LOOKBACK,
    hourly_aggregates,
    rollup_key,
    rollup_measures,
)
from wattshed.sources.frames import tasks_sized_for
from wattshed.sources.store import Store, get_partitions
from wattshed.sources.tables import (
    HOURLY_AGGREGATES,
    LOADED_READINGS,
    REPAIRED_AGGREGATES,
)

BEGUN_MARK, FINISHED_MARK = "_BEGUN_", "_FINISHED"


@contextmanager
def backfill_due(store: Store, run: datetime) -> Iterator[bool]:
    """Yield whether the run at time ``run`` needs a full backfill, which the caller must perform inside the block.

    A backfill is due if the rollup is empty, this is a retry of a backfill run, or an earlier backfill was interrupted.
    """
    checkpoint_dir = store.checkpoint("backfill")
    run_marker = f"{BEGUN_MARK}{epoch_micros(run)}"
    is_unfinished = (
        checkpoint_dir.exists() and not (checkpoint_dir / FINISHED_MARK).exists()
    )
    is_due = (
        is_unfinished
        or (checkpoint_dir / run_marker).exists()
        or not store.days(HOURLY_AGGREGATES)
    )
    if is_due:
        checkpoint_dir.mark(run_marker)
    yield is_due
    if is_due:
        checkpoint_dir.mark(FINISHED_MARK)


def backfill_hourly(
    store: Store, readings_df: DataFrame, received_by: datetime
) -> None:
    """Backfill an empty or partially backfilled rollup from readings received at or before ``received_by``."""
    if (store.checkpoint("backfill") / FINISHED_MARK).exists() and store.days(
        HOURLY_AGGREGATES
    ):
        return
    with backfill_due(store, received_by) as is_due:
        if is_due:
            received_df = readings_df.where(
                F.col("received_at") <= timestamp_lit(received_by)
            )
            with tasks_sized_for(readings_df):
                store.insert_new(
                    HOURLY_AGGREGATES, hourly_aggregates(received_df), unique_keys=True
                )


def refresh_hourly(
    store: Store,
    readings_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    align: bool = True,
    bounded: bool = False,
) -> int:
    """Recompute and upsert the rollup for the ``lookback`` window. Returns the number of rows upserted.

    With ``align``, the cutoff is rounded down to the hour. Otherwise, the hour containing the cutoff is
    overwritten with a partial aggregate, which loses that hour's readings from before the cutoff.
    """
    if align:
        lookback = (
            to_utc(as_of) - floor_datetime(as_of - lookback, HOUR) + datetime.resolution
        )
    return store.upsert(
        HOURLY_AGGREGATES,
        hourly_aggregates(
            filter_trailing_window(readings_df, as_of, lookback, bounded)
        ),
    )


def apply_incremental_load(store: Store, readings_df: DataFrame, load_id: int) -> None:
    """Store a batch of readings under ``load_id`` and recompute every affected rollup group, regardless of age.

    This is idempotent: each load overwrites its own partitions, and affected groups are fully recomputed.
    """
    store.overwrite_partitions(
        LOADED_READINGS, readings_df.withColumn("load", F.lit(load_id))
    )
    aggregates_df = (
        store.read(LOADED_READINGS, get_partitions(LOADED_READINGS, readings_df))
        .groupBy(*rollup_key())
        .agg(
            *rollup_measures(),
            F.min("load").alias("first_load"),
            F.max("load").alias("last_load"),
            F.bool_or(F.col("load") == load_id).alias("touched"),
        )
    )
    store.upsert(REPAIRED_AGGREGATES, aggregates_df.where("touched"))
