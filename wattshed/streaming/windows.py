"""Windowed aggregations over the readings stream. Readings should arrive in ``received_at`` order."""

import math
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import finite_or_null
from wattshed.functions.sensors import is_flagged
from wattshed.functions.times import HOUR, QUARTER_HOUR, shift_timestamp, time_bucket
from wattshed.operators.quality import LATENESS_THRESHOLD, is_late
from wattshed.sources.frames import cached, union_all
from wattshed.sources.store import Store
from wattshed.sources.tables import HOURLY_AGGREGATES, LATE_READINGS, SLIDING_AGGREGATES
from wattshed.streaming.job import StreamJob, append_sink
from wattshed.streaming.ordered import MicroBatch, build_ordered_job

# Input columns required by the sliding aggregates job.
SLIDING_INPUT_COLUMNS = ("time", "reading_type", "value", "quality_flag", "received_at")
WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp, reading_count bigint, flagged_count bigint, value_count bigint, value_sum double, "
    "min_value double, max_value double"
)


def stream_hourly_aggregates(
    store: Store, readings: DataFrame, lateness: timedelta = LATENESS_THRESHOLD
) -> StreamJob:
    """Incrementally update the hourly rollup and append late readings to a side table."""

    def upsert(hourly_df: DataFrame) -> None:
        store.upsert(
            HOURLY_AGGREGATES,
            hourly_df.withColumnsRenamed(
                {"window_start": "hour", "sensor_id": "station_id"}
            ),
        )

    group_keys = ["sensor_id", "reading_type"]
    rollup_job = _stream_window_aggregates(
        store, "hourly_aggregates", readings, group_keys, HOUR, HOUR, lateness, upsert
    )
    late_writer = append_sink(
        store, "late_readings", readings.where(is_late(lateness)), LATE_READINGS
    )
    return StreamJob(store, [*rollup_job.writers, late_writer])


def stream_sliding_aggregates(
    store: Store,
    readings: DataFrame,
    width: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    lateness: timedelta = LATENESS_THRESHOLD,
) -> StreamJob:
    """Maintain fleet-wide statistics per reading type over sliding windows that start every ``slide``."""
    readings = readings.withColumn("value", finite_or_null("value"))
    upsert = partial(store.upsert, SLIDING_AGGREGATES)
    return _stream_window_aggregates(
        store,
        "sliding_aggregates",
        readings,
        ["reading_type"],
        width,
        slide,
        lateness,
        upsert,
    )


def _stream_window_aggregates(
    store: Store,
    name: str,
    readings: DataFrame,
    group_keys: list[str],
    width: timedelta,
    slide: timedelta,
    lateness: timedelta,
    upsert: Callable[[DataFrame], object],
) -> StreamJob:
    """Aggregate on-time readings by window and ``group_keys``, upsert changes, and evict closed windows from state."""

    def is_window_closed(window_start: Column, clock: Column) -> Column:
        return shift_timestamp(window_start, width + lateness) <= clock

    def is_out_of_order(previous_clock: Column) -> Column:
        first_window_start = shift_timestamp(
            time_bucket(shift_timestamp("time", -width), slide), slide
        )
        return ~is_late(lateness) & is_window_closed(first_window_start, previous_clock)

    def process_batch(batch: MicroBatch) -> None:
        increments = _assign_windows(
            batch.arrived.where(~is_late(lateness)), width, slide
        ).select(*group_keys, *_reading_to_totals_columns())
        totals = (
            union_all([batch.carried, increments])
            .groupBy(*group_keys, "window_start")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in (
                        "reading_count",
                        "flagged_count",
                        "value_count",
                        "value_sum",
                    )
                ),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.bool_or("changed").alias("changed"),
            )
        )
        with cached(totals) as windows:
            upsert(
                windows.where("changed").withColumn(
                    "avg_value", F.try_divide("value_sum", "value_count")
                )
            )
            batch.hand_on(
                windows.where(~is_window_closed(F.col("window_start"), batch.now)).drop(
                    "changed"
                )
            )

    state_schema = ", ".join(
        [*(f"{key} string" for key in group_keys), WINDOW_TOTALS_SCHEMA]
    )
    return build_ordered_job(
        store, name, readings, state_schema, is_out_of_order, process_batch
    )


def _assign_windows(
    readings: DataFrame, width: timedelta, slide: timedelta
) -> DataFrame:
    window_starts = [
        shift_timestamp(time_bucket("time", slide), -offset * slide)
        for offset in range(math.ceil(width / slide))
    ]
    windowed_df = readings.withColumn(
        "window_start", F.explode(F.array(*window_starts))
    )
    return windowed_df.where(F.col("time") < shift_timestamp("window_start", width))


def _reading_to_totals_columns() -> list[Column]:
    """Return the expressions that map a single reading to the window totals schema, marked as changed."""
    value = F.col("value")
    return [
        F.col("window_start"),
        F.lit(1).alias("reading_count"),
        is_flagged().cast("int").alias("flagged_count"),
        value.isNotNull().cast("int").alias("value_count"),
        *(value.alias(name) for name in ("value_sum", "min_value", "max_value")),
        F.lit(True).alias("changed"),
    ]
