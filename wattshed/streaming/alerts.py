"""Streaming jobs for anomaly detection, windowed alerts and subscriber notifications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import QUARTER_HOUR, shift_timestamp, time_bucket
from wattshed.operators.alerts import anomalies, match_subscriptions
from wattshed.operators.messages import route_messages
from wattshed.operators.quality import (
    LATENESS_THRESHOLD,
    filter_flagged_readings,
    is_late,
)
from wattshed.sources.frames import cached
from wattshed.sources.store import Store
from wattshed.sources.tables import ALERT_OUTBOX, ANOMALIES
from wattshed.sources.topics import ALERT_TOPIC, Broker
from wattshed.streaming.job import StreamJob, append_sink, foreach_batch_sink
from wattshed.streaming.ordered import MicroBatch, build_ordered_job

# Input columns required by each job.
ALERT_INPUT_COLUMNS = (
    "time",
    "sensor_id",
    "reading_type",
    "value",
    "quality_flag",
    "received_at",
)
NOTIFICATION_INPUT_COLUMNS = ("time", "sensor_id", "reading_type", "quality_flag")
ALERT_MESSAGE_SCHEMA = (
    "sensor_id string, window_start timestamp, anomaly_count bigint, flagged_count bigint, "
    "out_of_band_count bigint, first_time timestamp, last_time timestamp"
)


def stream_anomalies(store: Store, readings: DataFrame, types: DataFrame) -> StreamJob:
    """Append every flagged or out-of-band reading to the anomaly table, including late readings."""
    return StreamJob(
        store, [append_sink(store, "anomalies", anomalies(readings, types), ANOMALIES)]
    )


def stream_alerts(
    store: Store,
    readings: DataFrame,
    types: DataFrame,
    broker: Broker,
    width: timedelta = QUARTER_HOUR,
    min_count: int = 1,
    lateness: timedelta = LATENESS_THRESHOLD,
) -> StreamJob:
    """Publish one alert per sensor and window with at least ``min_count`` on-time anomalies.

    Readings should arrive in ``received_at`` order. A window is buffered until the arrival clock is ``lateness``
    past its end, at which point only late readings could change it, or until the job is closed.
    """
    count_columns = ("anomaly_count", "flagged_count", "out_of_band_count")

    def is_window_closed(window_start: Column, clock: Column) -> Column:
        return shift_timestamp(window_start, width + lateness) <= clock

    def is_out_of_order(previous_clock: Column) -> Column:
        return ~is_late(lateness) & is_window_closed(
            time_bucket("time", width), previous_clock
        )

    def publish_alerts(windows: DataFrame, batch_id: int) -> None:
        alerts = windows.where(F.col("anomaly_count") >= min_count)
        broker.publish(route_messages({ALERT_TOPIC: alerts}), "alerts", batch_id)

    def process_batch(batch: MicroBatch) -> None:
        increments = anomalies(batch.arrived.where(~is_late(lateness)), types).select(
            *_anomaly_to_alert_columns(width)
        )
        totals = (
            batch.carried.unionByName(increments)
            .groupBy("sensor_id", "window_start")
            .agg(
                *(F.sum(column).alias(column) for column in count_columns),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        is_final = is_window_closed(F.col("window_start"), batch.now)
        with cached(totals) as windows:
            publish_alerts(windows.where(is_final), batch.number)
            batch.hand_on(windows.where(~is_final))

    input_df = readings.select(*ALERT_INPUT_COLUMNS)
    return build_ordered_job(
        store,
        "alerts",
        input_df,
        ALERT_MESSAGE_SCHEMA,
        is_out_of_order,
        process_batch,
        release=publish_alerts,
    )


def _anomaly_to_alert_columns(width: timedelta) -> list[Column]:
    """Return the expressions that map a single anomaly to the alert schema."""
    return [
        F.col("sensor_id"),
        time_bucket("time", width).alias("window_start"),
        F.lit(1).alias("anomaly_count"),
        (F.col("reason") != "out_of_band").cast("int").alias("flagged_count"),
        (F.col("reason") != "flagged").cast("int").alias("out_of_band_count"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
    ]


def stream_notifications(
    store: Store, readings: DataFrame, stations: DataFrame, subscriptions: DataFrame
) -> StreamJob:
    """Queue one notification per subscriber and flagged event in the outbox table, without sending it."""

    def enqueue_notifications(flagged_df: DataFrame, _: int) -> None:
        store.merge(
            ALERT_OUTBOX,
            match_subscriptions(flagged_df, stations, subscriptions),
            [F.asc("subscription_id")],
        )

    input_df = filter_flagged_readings(readings).select(*NOTIFICATION_INPUT_COLUMNS)
    return StreamJob(
        store,
        [foreach_batch_sink(store, "notifications", input_df, enqueue_notifications)],
    )
