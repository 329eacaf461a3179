"""Ingest topics into the raw tables, then update the cleaned layer and daily equipment health.

The jobs take a stream with the broker log schema: topic, partition_id, message_offset, logged_at, payload.
Messages are deduplicated by partition and offset on insert. This handles both broker redeliveries and batches
retried after a restart and, unlike a watermark, never drops late data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.sensors import has_station_id, extract_station_id
from wattshed.functions.times import HOUR, shift_timestamp, utc_day, utc_hour
from wattshed.operators.bands import check_tolerance
from wattshed.operators.cleaning import reading_dedup_order
from wattshed.operators.health import band_counts, health_index
from wattshed.sources import tables
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.frames import cached, ensure_parallelism, time_range
from wattshed.sources.records import get_table_fields, parse_json
from wattshed.sources.store import Store, get_partitions
from wattshed.sources.topics import DEMAND_TOPIC, GENERATION_TOPIC, SENSOR_TOPIC
from wattshed.streaming.job import StreamJob, foreach_batch_sink


@dataclass(frozen=True)
class Route:
    """Mapping from a topic to a raw table.

    ``sources`` maps columns to message fields where their names differ. ``absent`` lists the columns that are
    not in the payload; they are null unless the input DataFrame provides them.
    """

    topic: str
    raw_table: TableDefinition
    sources: dict[str, str] = field(default_factory=dict)
    absent: tuple[str, ...] = ()

    @property
    def table(self) -> TableDefinition:
        """The raw table plus partition, offset and log time columns, which readers of ``raw_table`` do not see."""
        columns = f"partition_id bigint, message_offset bigint, {self.raw_table.columns}, logged_at timestamp"
        return replace(
            self.raw_table,
            columns=columns,
            key=("partition_id", "message_offset"),
            origin="topic",
        )

    @property
    def rejects(self) -> TableDefinition:
        """The dead-letter table. Each route has its own so that routes can run concurrently."""
        return replace(tables.REJECTED_MESSAGES, name=f"{self.raw_table.name}_rejects")


SENSOR_ROUTE = Route(SENSOR_TOPIC, tables.SENSOR_READINGS, {"location": "station_name"})
GENERATION_ROUTE = Route(
    GENERATION_TOPIC,
    tables.POWER_GENERATION,
    {"fuel_type": "station_type"},
    ("emissions_tons",),
)
DEMAND_ROUTE = Route(DEMAND_TOPIC, tables.POWER_DEMAND)


def decode_messages(deliveries: DataFrame, route: Route) -> DataFrame:
    """Parse payloads into the raw table's columns and add a rejection ``reason``, null for valid messages."""
    decoded_df = parse_json(
        deliveries,
        "payload",
        get_table_fields(route.raw_table, route.sources, without=route.absent),
    )
    return decoded_df.withColumns(
        {
            column: F.lit(None)
            for column in route.absent
            if column not in deliveries.columns
        }
    )


@contextmanager
def stored_messages(
    store: Store, deliveries: DataFrame, route: Route
) -> Iterator[DataFrame]:
    """Write valid and rejected messages to their tables, then yield the valid ones while they are cached."""
    # The raw payload is only needed for rejected messages.
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    with cached(
        decode_messages(ensure_parallelism(deliveries), route).withColumn(
            "payload", rejected_payload
        )
    ) as decoded_df:
        valid_df = decoded_df.where(F.col("reason").isNull())
        store.insert_new(route.table, valid_df, stamped_by="logged_at")
        store.insert_new(
            route.rejects,
            decoded_df.where(F.col("reason").isNotNull()),
            stamped_by="logged_at",
        )
        yield valid_df


def store_messages(store: Store, deliveries: DataFrame, route: Route) -> None:
    with stored_messages(store, deliveries, route):
        pass


def ingest_stream(store: Store, message_log: DataFrame, route: Route) -> StreamJob:
    """Append a topic's valid messages to its raw table and quarantine the rest."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store_messages(store, batch_df, route)

    deliveries = message_log.where(F.col("topic") == route.topic)
    return StreamJob(
        store,
        [foreach_batch_sink(store, f"ingest_{route.topic}", deliveries, process_batch)],
    )


def ingest_through_layers(
    store: Store, message_log: DataFrame, types: DataFrame
) -> StreamJob:
    """Load sensor messages into the raw (bronze), cleaned (silver) and daily health (gold) tables.

    Silver keeps the highest-priority finite reading per sensor and time. Per-station counts are recomputed for the
    hours a batch affects and rolled up into gold. Every step is idempotent, so the job can safely be interrupted
    between steps.
    """
    counts_table = tables.STATION_HOUR_COUNTS

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stored_messages(store, batch_df, SENSOR_ROUTE) as readings:
            store.merge(
                tables.CLEAN_READINGS,
                readings.where(is_finite("value")),
                reading_dedup_order("reading_type"),
            )
            store.upsert(counts_table, _recount_station_hours(store, readings, types))
            affected_days = get_partitions(counts_table, readings.select(utc_hour()))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts_table.schema.names
            if name not in counts_table.key
        ]
        daily_counts = (
            store.read(counts_table, affected_days)
            .groupBy(utc_day("hour"), "station_id")
            .agg(*sum_exprs)
        )
        store.overwrite_partitions(
            tables.LIVE_HEALTH, daily_counts.select("*", health_index())
        )

    deliveries = message_log.where(F.col("topic") == SENSOR_TOPIC)
    return StreamJob(
        store,
        [foreach_batch_sink(store, "ingest_through_layers", deliveries, process_batch)],
    )


def _recount_station_hours(
    store: Store, readings: DataFrame, types: DataFrame
) -> DataFrame:
    """Recompute bronze and silver counts per station for the hours present in ``readings``."""
    bronze = SENSOR_ROUTE.table
    silver = tables.CLEAN_READINGS
    affected_hours = get_partitions(silver, readings)
    # Bronze is partitioned by day. The time range filter lets the scan skip files that only contain other hours.
    min_hour, max_hour = time_range(readings.select(utc_hour()), "hour")
    is_affected = (
        (F.col("time") >= min_hour)
        & (F.col("time") < shift_timestamp(max_hour, HOUR))
        & silver.part().isin(affected_hours)
    )
    raw_df = store.read(bronze, get_partitions(bronze, readings)).where(
        is_affected & has_station_id()
    )
    clean_df = check_tolerance(
        store.read(silver, affected_hours).where(has_station_id()), types
    )
    raw_counts = raw_df.groupBy(utc_hour(), extract_station_id()).agg(
        F.count("*").alias("bronze_count")
    )
    clean_counts = clean_df.groupBy(utc_hour(), extract_station_id()).agg(
        F.count("*").alias("silver_count"), *band_counts()
    )
    return raw_counts.join(clean_counts, ["hour", "station_id"], "left").fillna(0)
