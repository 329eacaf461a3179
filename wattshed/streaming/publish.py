"""Streaming jobs that publish telemetry to topics."""

from pyspark.sql import DataFrame

from wattshed.operators.messages import (
    to_power_messages,
    to_sensor_messages,
    route_messages,
)
from wattshed.sources.store import Store
from wattshed.sources.topics import GENERATION_TOPIC, SENSOR_TOPIC, Broker
from wattshed.streaming.job import StreamJob


def publish_topics(
    store: Store, name: str, messages: DataFrame, broker: Broker
) -> StreamJob:
    """Publish a stream of (topic, payload) rows, routing each by its ``topic`` column."""
    writer = broker.stream_writer(messages, name).option(
        "checkpointLocation", store.checkpoint(name).path
    )
    return StreamJob(store, [writer])


def publish_telemetry(
    store: Store,
    readings: DataFrame,
    generation: DataFrame,
    stations: DataFrame,
    broker: Broker,
    sensor_topic: str = SENSOR_TOPIC,
) -> StreamJob:
    """Publish sensor readings and generation samples as JSON messages in a single streaming query."""
    messages = route_messages(
        {
            sensor_topic: to_sensor_messages(readings, stations),
            GENERATION_TOPIC: to_power_messages(generation, stations),
        }
    )
    return publish_topics(store, "telemetry", messages, broker)
