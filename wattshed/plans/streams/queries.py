"""Named queries that run a streaming job and return the table it maintains.

Given a ``store``, a job processes only the input files added since its last run against that store, and can be rerun
as more files arrive. ``end_of_input`` signals that no more will arrive and flushes the job's buffered state. Without
a store, a job processes the entire input into a temporary store and treats the input as complete.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.json import from_json_message
from wattshed.operators.alerts import anomalies
from wattshed.operators.messages import decode_telemetry
from wattshed.operators.quality import filter_flagged_readings
from wattshed.session import REPLAY_BATCHES
from wattshed.sources import tables
from wattshed.sources.folders import create_scratch_folder
from wattshed.sources.frames import ensure_parallelism
from wattshed.sources.inputs import read_input, read_inputs, stream_input
from wattshed.sources.store import Store
from wattshed.sources.topics import (
    ALERT_TOPIC,
    GENERATION_TOPIC,
    SENSOR_TOPIC,
    FolderBroker,
)
from wattshed.streaming import (
    alerts,
    balance,
    ingest,
    prices,
    publish,
    sensors,
    windows,
)
from wattshed.streaming.job import StreamJob
from wattshed.streaming.replay import replay_in_arrival_order, split_into_batches


def publish_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_topic: str = SENSOR_TOPIC,
    store: str | None = None,
) -> DataFrame:
    """Publish readings and generation samples as JSON to the store's topic folders, and return the decoded messages."""
    table_store = Store(spark, store)
    streams = [
        stream_input(spark, data_dir, name)
        for name in ("sensor_readings", "power_generation")
    ]
    stations = read_input(spark, data_dir, "grid_stations")
    publish.publish_telemetry(
        table_store, *streams, stations, _create_broker(table_store), sensor_topic
    ).run_available()
    return decode_telemetry(
        ensure_parallelism(
            _create_broker(table_store).read(sensor_topic, GENERATION_TOPIC)
        )
    )


def ingest_sensor_stream(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Consume the sensor topic into the raw readings table."""
    return _ingest_and_read(spark, data_dir, store, ingest.SENSOR_ROUTE)


def ingest_generation_stream(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Consume the generation topic into the raw generation table."""
    return _ingest_and_read(spark, data_dir, store, ingest.GENERATION_ROUTE)


def ingest_demand_stream(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Consume the demand topic into the raw demand table."""
    return _ingest_and_read(spark, data_dir, store, ingest.DEMAND_ROUTE)


def quarantine_sensor_messages(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Consume the sensor topic and return the rejected messages with their reason and payload."""
    table_store = _ingest(spark, data_dir, store, ingest.SENSOR_ROUTE)
    return table_store.read(ingest.SENSOR_ROUTE.rejects).select(
        "partition_id", "message_offset", "reason", "payload"
    )


def messages_to_gold(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Process sensor messages through the raw and cleaned layers into the daily equipment health table."""
    table_store = Store(spark, store)
    message_stream = stream_input(spark, data_dir, "topic_messages")
    reading_types = read_input(spark, data_dir, "reading_types")
    ingest.ingest_through_layers(
        table_store, message_stream, reading_types
    ).run_available()
    return table_store.read(tables.LIVE_HEALTH)


def stream_hourly_aggregates(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain the hourly rollup from the stream, accepting readings up to two hours late."""
    table_store = Store(spark, store)
    _run_ordered_job(
        table_store,
        data_dir,
        windows.stream_hourly_aggregates,
        tables.LATE_READINGS.schema.names,
    )
    return table_store.read(tables.HOURLY_AGGREGATES)


def stream_sliding_aggregates(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compute fleet-wide statistics per reading type over a one-hour window that slides every 15 minutes."""
    table_store = Store(spark, store)
    _run_ordered_job(
        table_store,
        data_dir,
        windows.stream_sliding_aggregates,
        windows.SLIDING_INPUT_COLUMNS,
    )
    return table_store.read(tables.SLIDING_AGGREGATES)


def stream_anomalies(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return every flagged or out-of-tolerance reading in the stream, with the reason."""
    table_store = Store(spark, store)
    reading_types = read_input(spark, data_dir, "reading_types")

    def filter_anomalies(readings: DataFrame) -> DataFrame:
        return anomalies(readings, reading_types).drop("reason")

    with _open_input_stream(
        spark, data_dir, store, "sensor_readings", filter_anomalies
    ) as stream:
        alerts.stream_anomalies(table_store, stream, reading_types).run_available()
    return table_store.read(tables.ANOMALIES)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Publish one alert per sensor and 15-minute window with anomalies, and return the decoded alerts topic."""
    table_store = Store(spark, store)
    reading_types = read_input(spark, data_dir, "reading_types")
    job = _run_ordered_job(
        table_store,
        data_dir,
        alerts.stream_alerts,
        alerts.ALERT_INPUT_COLUMNS,
        types=reading_types,
        broker=_create_broker(table_store),
    )
    if end_of_input or not store:
        job.close()
    alert_messages = _create_broker(table_store).read(ALERT_TOPIC)
    return alert_messages.select(
        from_json_message("payload", alerts.ALERT_MESSAGE_SCHEMA).alias("alert")
    ).select("alert.*")


def stream_alert_delivery(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Populate the outbox with one notification per subscriber and flagged event matching a subscription."""
    table_store = Store(spark, store)
    stations, subscriptions = read_inputs(
        spark, data_dir, "grid_stations", "alert_subscriptions"
    )

    def select_flagged(readings: DataFrame) -> DataFrame:
        return filter_flagged_readings(readings).select(
            *alerts.NOTIFICATION_INPUT_COLUMNS
        )

    with _open_input_stream(
        spark, data_dir, store, "sensor_readings", select_flagged
    ) as stream:
        alerts.stream_notifications(
            table_store, stream, stations, subscriptions
        ).run_available()
    return table_store.read(tables.ALERT_OUTBOX)


def stream_live_state(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain the latest reading for each sensor. Late-arriving readings never overwrite newer ones."""
    table_store = Store(spark, store)
    input_columns = sensors.LIVE_STATE_INPUT_COLUMNS
    with _open_input_stream(
        spark, data_dir, store, "sensor_readings", lambda df: df.select(*input_columns)
    ) as stream:
        sensors.stream_live_state(table_store, stream).run_available()
    return table_store.read(tables.LIVE_STATE)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Detect when sensors stop reporting for more than two hours, and when they resume."""
    table_store = Store(spark, store)
    _run_ordered_job(
        table_store, data_dir, sensors.stream_silences, sensors.SILENCE_INPUT_COLUMNS
    )
    return table_store.read(tables.SILENCES)


def stream_breaker_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Detect breaker open and close transitions in event-time order, even when readings arrive out of order."""
    table_store = Store(spark, store)
    job = _run_ordered_job(
        table_store,
        data_dir,
        sensors.stream_breaker_changes,
        sensors.BREAKER_INPUT_COLUMNS,
    )
    if end_of_input or not store:
        job.close()
    return table_store.read(tables.BREAKER_CHANGES)


def stream_regional_balance(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain each region's hourly balance from the generation and demand streams."""
    table_store = Store(spark, store)
    stations = read_input(spark, data_dir, "grid_stations")
    with (
        _open_input_stream(spark, data_dir, store, "power_generation") as generation,
        _open_input_stream(spark, data_dir, store, "power_demand") as demand,
    ):
        balance.stream_regional_balance(
            table_store, generation, demand, stations
        ).run_available()
    return table_store.read(tables.REGIONAL_BALANCE)


def stream_market_prices(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Consume the price topic into the raw price table, and maintain the current price for each node."""
    table_store = Store(spark, store)
    with _open_input_stream(spark, data_dir, store, "price_messages") as message_stream:
        prices.stream_market_prices(table_store, message_stream).run_available()
    return table_store.read(tables.CURRENT_PRICES).drop("batch")


def _create_broker(table_store: Store) -> FolderBroker:
    return FolderBroker(table_store.root / "topics")


def _ingest(
    spark: SparkSession, data_dir: str, location: str | None, route: ingest.Route
) -> Store:
    table_store = Store(spark, location)
    ingest.ingest_stream(
        table_store, stream_input(spark, data_dir, "topic_messages"), route
    ).run_available()
    return table_store


def _ingest_and_read(
    spark: SparkSession, data_dir: str, location: str | None, route: ingest.Route
) -> DataFrame:
    ingested_df = _ingest(spark, data_dir, location, route).read(route.table)
    return ingested_df.where("message_offset IS NOT NULL").drop("logged_at")


def _run_ordered_job(
    table_store: Store,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    columns: Sequence[str],
    **job_kwargs,
) -> StreamJob:
    """Run an order-sensitive job by replaying ``columns`` of the new readings in arrival order."""
    readings = read_input(table_store.spark, data_dir, "sensor_readings")
    input_checkpoint = table_store.checkpoint(f"{job_factory.__name__}_input")
    return replay_in_arrival_order(
        partial(job_factory, table_store, **job_kwargs),
        readings,
        columns,
        input_checkpoint,
    )


@contextmanager
def _open_input_stream(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    name: str,
    needed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[DataFrame]:
    """Open an input as a stream of micro-batches for an order-insensitive job, reading its files in place.

    A single file would produce only one micro-batch, so for a one-off run it is first reduced to the rows and columns
    that ``needed`` selects and then split into batches.
    """
    input_df = read_input(spark, data_dir, name)
    if location or len(input_df.inputFiles()) != 1:
        yield stream_input(spark, data_dir, name, REPLAY_BATCHES.get(spark))
        return
    with create_scratch_folder(spark, "stream") as scratch_folder:
        yield split_into_batches(needed(input_df), scratch_folder)
