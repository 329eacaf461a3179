"""Framework for jobs that depend on arrival order: arrival clock, cross-batch state and out-of-order handling.

The arrival clock is the maximum ``received_at`` seen so far. An event-time watermark on ``time`` is unsuitable: one
sensor with clock skew could advance it, and Spark would then silently drop on-time readings from all other sensors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.json import MESSAGE_JSON_OPTIONS
from wattshed.sources.frames import create_local_df
from wattshed.sources.store import Store
from wattshed.sources.tables import OUT_OF_ORDER_READINGS
from wattshed.streaming.job import StreamJob, foreach_batch_sink

BATCH_MARK, CLOSED_MARK = "_BATCH", "_CLOSED"


class BatchStateStore:
    """Persists state rows and the arrival clock between micro-batches, next to the job's checkpoint.

    Unlike per-key state, a state table can be merged with a batch using a regular aggregation, so hot keys are
    reduced map-side, and it can be read after the input ends. Batches alternate between two folders so that a
    batch retried after a restart can still read the previous batch's state.
    """

    def __init__(self, store: Store, name: str, columns: str):
        self.folder = store.checkpoint(f"{name}_carried")
        self._slots = [self.folder / slot for slot in ("even", "odd")]
        self._columns = columns

    def received_by(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_local_df(self.folder.spark, [], self._columns)
        return self.folder.spark.read.schema(self._columns).parquet(
            self._slots[(batch_id - 1) % 2].path
        )

    def hand_on(self, batch_id: int, state_df: DataFrame, clock: int | None) -> None:
        slot = self._slots[batch_id % 2]
        state_df.hint("rebalance").write.mode("overwrite").parquet(slot.path)
        slot.mark(f"{BATCH_MARK}_{batch_id}_{'' if clock is None else clock}")

    def clocks(self) -> dict[int, int | None]:
        """Return the arrival clock in microseconds after each of the last two batches, keyed by batch ID."""
        marker_parts = [
            marker.name.split("_")[-2:]
            for marker in (self.folder / f"*/{BATCH_MARK}_*").matches()
        ]
        return {
            int(batch_id): int(clock) if clock else None
            for batch_id, clock in marker_parts
        }


@dataclass(frozen=True)
class MicroBatch:
    """Context for one micro-batch.

    ``arrived`` holds the new readings, ``carried`` the previous batch's state, and ``now`` the arrival clock after
    this batch. ``hand_on`` saves the state for the next batch.
    """

    number: int
    arrived: DataFrame
    carried: DataFrame
    now: Column
    hand_on: Callable[[DataFrame], None]


def build_ordered_job(
    store: Store,
    name: str,
    readings: DataFrame,
    carried_columns: str,
    is_overtaken: Callable[[Column], Column],
    advance: Callable[[MicroBatch], None],
    release: Callable[[DataFrame, int], None] | None = None,
) -> StreamJob:
    """Build a stateful job that calls ``advance`` with each micro-batch.

    ``is_overtaken`` takes the arrival clock before a batch and identifies readings that would change finalized
    results, which in-order readings never do. These are quarantined in the out-of-order readings table before any
    other write. If ``release`` is given, closing the job flushes the remaining state to it, and all subsequent
    readings are quarantined too.
    """
    state_store = BatchStateStore(store, name, carried_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_closed = (state_store.folder / CLOSED_MARK).exists()
        previous_clock = _micros_to_timestamp(state_store.clocks().get(batch_id - 1))
        is_rejected = (
            F.lit(True) if is_closed else is_true(is_overtaken(previous_clock))
        )
        max_received_at = F.greatest(F.max("received_at"), previous_clock)
        clock, rejected_count = batch_df.agg(
            F.unix_micros(max_received_at), F.count_if(is_rejected)
        ).first()
        if rejected_count:
            metadata = {
                "job": name,
                "batch": batch_id,
                "reason": "job_closed" if is_closed else "overtaken",
            }
            records = batch_df.where(is_rejected).select(
                F.to_json(F.struct("*"), MESSAGE_JSON_OPTIONS).alias("record")
            )
            rejected_df = records.withColumns(
                {column: F.lit(value) for column, value in metadata.items()}
            )
            store.overwrite_partitions(OUT_OF_ORDER_READINGS, rejected_df)
        if not is_closed:
            save_state = partial(state_store.hand_on, batch_id, clock=clock)
            advance(
                MicroBatch(
                    batch_id,
                    batch_df.where(~is_rejected),
                    state_store.received_by(batch_id),
                    _micros_to_timestamp(clock),
                    save_state,
                )
            )

    def close() -> None:
        if release:
            state_store.folder.mark(CLOSED_MARK)
            next_batch_id = max(state_store.clocks(), default=-1) + 1
            release(state_store.received_by(next_batch_id), next_batch_id)

    return StreamJob(
        store, [foreach_batch_sink(store, name, readings, process_batch)], close
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
