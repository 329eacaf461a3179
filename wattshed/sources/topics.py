"""Topic names, retention periods, and the file-based and Kafka broker implementations."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattshed.sources.folders import Folder
from wattshed.sources.frames import create_local_df, union_all

SENSOR_TOPIC = "grid.sensor.readings"
GENERATION_TOPIC = "grid.power.generation"
DEMAND_TOPIC = "grid.power.demand"
ALERT_TOPIC = "grid.alerts"
PRICE_TOPIC = "market.prices"

# Message retention period per topic.
RETENTION = {
    SENSOR_TOPIC: timedelta(days=7),
    GENERATION_TOPIC: timedelta(days=7),
    DEMAND_TOPIC: timedelta(days=7),
    ALERT_TOPIC: timedelta(days=30),
}

MESSAGE_SCHEMA = "payload string, topic string"


class Broker(Protocol):
    """Interface for publishing unkeyed (topic, payload) rows. ``publisher`` identifies the producing job."""

    def publish(self, messages: DataFrame, publisher: str, batch_id: int = 0) -> None:
        """Publish one batch of messages, identified by ``batch_id``."""

    def stream_writer(self, messages: DataFrame, publisher: str) -> DataStreamWriter:
        """Return a writer for a message stream. The caller must set the checkpoint location."""


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker with one folder per publisher and topic. Republishing a batch is idempotent."""

    folder: Folder

    def publish(self, messages: DataFrame, publisher: str, batch_id: int = 0) -> None:
        batch_df = messages.select("payload", "topic", F.lit(batch_id).alias("batch"))
        writer = batch_df.write.partitionBy("topic", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet((self.folder / publisher).path)

    def stream_writer(self, messages: DataFrame, publisher: str) -> DataStreamWriter:
        writer = (
            messages.select("payload", "topic")
            .writeStream.format("parquet")
            .partitionBy("topic")
        )
        return writer.option("path", (self.folder / publisher).path)

    def read(self, *topics: str) -> DataFrame:
        """Return all messages published to ``topics`` so far as (payload, topic) rows."""
        spark = self.folder.spark
        publisher_dfs = [
            spark.read.schema(MESSAGE_SCHEMA).parquet(folder.path)
            for folder in self.folder.children()
        ]
        messages = union_all(
            [create_local_df(spark, [], MESSAGE_SCHEMA), *publisher_dfs]
        )
        return messages.where(F.col("topic").isin(*topics)).select("payload", "topic")


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker using Spark's ``spark-sql-kafka`` connector, with at-least-once delivery."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, publisher: str, batch_id: int = 0) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._options(publisher)
        ).save()

    def stream_writer(self, messages: DataFrame, publisher: str) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._options(publisher))
        )

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream ``topics`` from the earliest offset, using the schema of the ``topic_messages`` table."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self._options("consumer"),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, client_name: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.client.id": f"wattshed-{client_name}",
            **self.options,
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select("topic", F.encode("payload", "UTF-8").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("logged_at"),
        F.col("value").cast("string").alias("payload"),
    )
