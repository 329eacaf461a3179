"""Streaming jobs that track each sensor's latest reading, reporting gaps (silences) and breaker state changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.sensors import is_flagged
from wattshed.functions.times import HOUR, bucket_index, shift_timestamp
from wattshed.operators.quality import LATENESS_THRESHOLD, is_late
from wattshed.operators.series import Series
from wattshed.sources.frames import cached, union_all
from wattshed.sources.store import Store
from wattshed.sources.tables import BREAKER_CHANGES, LIVE_STATE, SILENCES
from wattshed.streaming.job import StreamJob, upsert_sink
from wattshed.streaming.ordered import MicroBatch, build_ordered_job

# Input columns required by each job.
LIVE_STATE_INPUT_COLUMNS = ("time", "sensor_id", "value", "quality_flag", "received_at")
SILENCE_INPUT_COLUMNS = ("sensor_id", "received_at")
BREAKER_INPUT_COLUMNS = ("time", "sensor_id", "reading_type", "value", "received_at")

BREAKER_OPEN, BREAKER_CLOSED = 0.0, 1.0


def stream_live_state(store: Store, readings: DataFrame) -> StreamJob:
    """Maintain each sensor's latest reading and counts, regardless of arrival order.

    Ties on ``time`` are broken by the latest ``received_at``, so a correction replaces the original reading.
    """
    value = F.col("value")
    flag = F.col("quality_flag")
    sort_keys = [
        -F.unix_micros("time"),
        -F.unix_micros("received_at"),
        value.isNull(),
        value,
        flag.isNull(),
        flag,
    ]
    latest_reading = F.min(F.struct(*sort_keys))
    sensor_states = readings.groupBy("sensor_id").agg(
        F.max("time").alias("last_time"),
        latest_reading["value"].alias("last_value"),
        latest_reading["quality_flag"].alias("last_flag"),
        F.count("*").alias("reading_count"),
        F.max(F.when(is_flagged(), F.col("time"))).alias("last_flagged_time"),
    )
    return StreamJob(
        store, [upsert_sink(store, "live_state", sensor_states, LIVE_STATE)]
    )


def stream_silences(
    store: Store, readings: DataFrame, max_gap: timedelta = 2 * HOUR
) -> StreamJob:
    """Record every gap longer than ``max_gap`` in which a previously seen sensor sends no readings.

    Readings should arrive in ``received_at`` order. A gap is written as soon as other sensors' readings advance the
    arrival clock past the threshold, and its ``resumed_at`` is set when the sensor reports again.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy(
        "last_heard_at", "first_heard_at"
    )
    is_latest = F.col("resumed_at").isNull()

    def is_out_of_order(previous_clock: Column) -> Column:
        return F.col("received_at") < previous_clock

    def process_batch(batch: MicroBatch) -> None:
        # A gap longer than max_gap cannot fit in one bucket, so only each bucket's first and last arrival matter.
        new_intervals = batch.arrived.groupBy(
            "sensor_id", bucket_index("received_at", max_gap).alias("bucket")
        ).agg(
            F.min("received_at").alias("first_heard_at"),
            F.max("received_at").alias("last_heard_at"),
        )
        active_intervals = union_all([batch.carried, new_intervals])
        is_gap = F.coalesce("resumed_at", batch.now) > shift_timestamp(
            "last_heard_at", max_gap
        )
        with cached(
            active_intervals.withColumn(
                "resumed_at", F.lead("first_heard_at").over(sensor_window)
            )
        ) as timeline:
            store.upsert(
                SILENCES, timeline.where(is_gap & ~(is_latest & is_true("recorded")))
            )
            batch.hand_on(
                timeline.where(is_latest).select(
                    "sensor_id", "last_heard_at", is_gap.alias("recorded")
                )
            )

    state_schema = "sensor_id string, last_heard_at timestamp, recorded boolean"
    return build_ordered_job(
        store,
        "silences",
        readings.select(*SILENCE_INPUT_COLUMNS),
        state_schema,
        is_out_of_order,
        process_batch,
    )


def stream_breaker_changes(
    store: Store, readings: DataFrame, lateness: timedelta = LATENESS_THRESHOLD
) -> StreamJob:
    """Record every breaker open and close transition in event-time order.

    Readings should arrive in ``received_at`` order. A reading is buffered until no on-time reading can precede it,
    or until the job is closed, so a recorded transition is never retracted. Of the finalized readings, only the
    one that started each breaker's current state is retained between batches.
    """
    is_breaker_state = (F.col("reading_type") == "breaker_state") & F.col("value").isin(
        BREAKER_OPEN, BREAKER_CLOSED
    )
    is_eligible = is_breaker_state & ~is_late(lateness)

    def is_final(clock: Column) -> Column:
        return shift_timestamp("time", lateness) <= clock

    def write_transitions(transitions: DataFrame) -> None:
        store.insert_new(
            BREAKER_CHANGES, transitions.where(F.col("previous_since").isNotNull())
        )

    def process_batch(batch: MicroBatch) -> None:
        new_states = batch.arrived.where(is_eligible).select(
            "sensor_id", "time", "value"
        )
        with (
            cached(batch.carried.unionByName(new_states)) as states,
            cached(
                _get_state_transitions(states.where(is_final(batch.now)))
            ) as transitions,
        ):
            write_transitions(transitions)
            current_states = transitions.where("is_present").select(*states.columns)
            batch.hand_on(
                current_states.unionByName(
                    states.where(~is_final(batch.now)).distinct()
                )
            )

    return build_ordered_job(
        store,
        "breaker_changes",
        readings.select(*BREAKER_INPUT_COLUMNS),
        carried_columns="sensor_id string, time timestamp, value double",
        is_overtaken=lambda previous_clock: is_eligible & is_final(previous_clock),
        advance=process_batch,
        release=lambda states, _: write_transitions(_get_state_transitions(states)),
    )


def _get_state_transitions(states: DataFrame) -> DataFrame:
    """Return the first reading of each run of equal breaker states, with the start time of the previous run."""
    return (
        Series.by_time(states, "sensor_id", prefer=["value"])
        .with_neighbours(
            lambda window: {"previous": F.lag("value").over(window)}, before=1
        )
        .where("NOT value <=> previous")
        .with_neighbours(
            lambda window: {
                "previous_since": F.lag("time").over(window),
                "is_present": F.lead("time").over(window).isNull(),
            },
            before=1,
            after=1,
        )
        .rows.withColumn(
            "change",
            F.when(F.col("value") == BREAKER_OPEN, "opened").otherwise("closed"),
        )
    )
