"""Telemetry message serialization and topic routing, plus broker log retention and auditing."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import any_of
from wattshed.functions.json import from_json_message, to_json_message
from wattshed.functions.numbers import decimal_product, finite_or_null, is_finite
from wattshed.functions.sensors import build_sensor_id, extract_station_id
from wattshed.functions.times import timestamp_lit
from wattshed.operators.joins import join_dimension
from wattshed.operators.ranking import first_per_key
from wattshed.sources.frames import union_all

# Ordered fields of the two telemetry message schemas.
SENSOR_MESSAGE_FIELDS = (
    "time",
    "sensor_id",
    "station_id",
    "station_name",
    "reading_type",
    "value",
    "unit",
    "quality_flag",
)
POWER_MESSAGE_FIELDS = (
    "time",
    "station_id",
    "station_name",
    "station_type",
    "generation_mw",
    "capacity_mw",
    "capacity_factor",
)


def encode_json(records: DataFrame) -> DataFrame:
    """Add a ``payload`` column containing the whole row serialized as a JSON object."""
    return records.withColumn("payload", to_json_message(records.schema))


def route_messages(records_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize records with different schemas and union them into one (topic, payload) DataFrame."""
    return union_all(
        encode_json(records).select(F.lit(topic).alias("topic"), "payload")
        for topic, records in records_by_topic.items()
    )


def build_sensor_readings(
    measurements: DataFrame, stations: DataFrame, types: DataFrame
) -> DataFrame:
    """Build normalized sensor messages from measurements of registered stations and known reading types.

    The sensor id and unit come from the catalogs, and the value is rounded half to even to 4 decimal places.
    """
    value = F.bround(finite_or_null("value"), 4).alias("value")
    rounded = measurements.select(
        "time", extract_station_id(), "reading_type", value, "quality_flag"
    )
    with_station_name = join_dimension(
        rounded, stations.select("station_id", "station_name"), "station_id", "inner"
    )
    enriched = join_dimension(
        with_station_name, types.select("reading_type", "unit"), "reading_type", "inner"
    )
    return enriched.select("*", build_sensor_id()).select(*SENSOR_MESSAGE_FIELDS)


def build_power_readings(factors: DataFrame, stations: DataFrame) -> DataFrame:
    """Build power messages from the capacity factors of registered stations.

    Output is the registered capacity times the unrounded factor, rounded to 2 decimal places. The factor is
    rounded to 4 decimal places.
    """
    station_dim = stations.select(
        "station_id",
        "station_name",
        "station_type",
        finite_or_null("capacity_mw").alias("capacity_mw"),
    )
    valid_factors = factors.where(is_finite("capacity_factor")).select(
        "time", "station_id", "capacity_factor"
    )
    rounded_cols = {
        "generation_mw": decimal_product(
            F.col("capacity_mw"), F.col("capacity_factor"), places=2
        ),
        "capacity_factor": F.bround("capacity_factor", 4),
    }
    return (
        join_dimension(valid_factors, station_dim, "station_id", "inner")
        .withColumns(rounded_cols)
        .select(*POWER_MESSAGE_FIELDS)
    )


def to_sensor_messages(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert every reading to a sensor message, leaving values unchanged. Missing station metadata is null."""
    station_names = stations.select("station_id", "station_name")
    return join_dimension(
        readings.select("*", extract_station_id()), station_names, "station_id"
    ).select(*SENSOR_MESSAGE_FIELDS)


def to_power_messages(generation: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert every sample to a power message, leaving values unchanged. Missing station metadata is null."""
    station_dim = stations.select(
        "station_id", "station_name", "station_type", "capacity_mw"
    )
    return join_dimension(generation, station_dim, "station_id").select(
        *POWER_MESSAGE_FIELDS
    )


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Parse the main fields of published sensor or power messages and add each message's ``field_count``."""
    fields = F.col("fields")
    return messages.withColumn(
        "fields", from_json_message("payload", "map<string, string>")
    ).select(
        "topic",
        fields["time"].cast("timestamp").alias("time"),
        *(
            fields[name].alias(name)
            for name in ("station_id", "station_name", "sensor_id")
        ),
        F.coalesce(fields["value"], fields["generation_mw"])
        .cast("double")
        .alias("amount"),
        F.size(fields).alias("field_count"),
    )


def is_expired(policies: Mapping[str, timedelta], as_of: datetime) -> Column:
    """Return whether a message is older than its topic's retention period. Topics without a policy never expire."""
    return any_of(
        (F.col("topic") == topic)
        & (F.col("logged_at") < timestamp_lit(as_of - retention))
        for topic, retention in policies.items()
    )


def audit_topic_log(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries, missing offsets and producer retries (duplicate payloads) per topic partition."""
    return (
        _audit_offsets(deliveries)
        .join(_audit_retries(deliveries), ["topic", "partition_id"], "left")
        .withColumn("retry_count", F.col("with_payload") - F.zeroifnull("originals"))
        .drop("with_payload", "originals")
    )


def _audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Count messages and offset gaps using 64-bit bitmaps, which avoids sorting each partition's log.

    A gap ends at every offset, other than the first, whose predecessor is missing.
    """
    offset = F.col("message_offset")
    bits = F.col("bits")
    offset_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, F.lit(64)).cast("int")
    )
    bitmaps = deliveries.groupBy(
        "topic", "partition_id", F.shiftright(offset, 6).alias("word")
    ).agg(
        F.bit_or(offset_mask).alias("bits"),
        F.bit_or(F.when(F.col("payload").isNotNull(), offset_mask).otherwise(0)).alias(
            "payload_bits"
        ),
        F.count("*").alias("deliveries"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    carry_bits = (
        deliveries.where(F.pmod(offset, F.lit(64)) == 63)
        .select(
            "topic",
            "partition_id",
            (F.shiftright(offset, 6) + 1).alias("word"),
            F.lit(1).alias("carry"),
        )
        .distinct()
    )
    predecessor_mask = F.shiftleft(bits, 1).bitwiseOR(F.zeroifnull("carry"))
    message_count = F.sum(F.bit_count(bits))
    return (
        bitmaps.join(carry_bits, ["topic", "partition_id", "word"], "left")
        .groupBy("topic", "partition_id")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            message_count.alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (
                F.sum(F.bit_count(bits.bitwiseAND(F.bitwise_not(predecessor_mask)))) - 1
            ).alias("gap_count"),
            (F.max("last") - F.min("first") - (message_count - 1)).alias(
                "missing_count"
            ),
            F.sum(F.bit_count("payload_bits")).alias("with_payload"),
        )
    )


def _audit_retries(deliveries: DataFrame) -> DataFrame:
    """Count messages per partition after deduplicating each topic by payload. Hashing keeps the shuffle small."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    order_cols = ["logged_at", "partition_id", "message_offset"]
    digests = deliveries.where(F.col("payload").isNotNull()).select(
        "topic", digest, *order_cols
    )
    deduplicated = first_per_key(digests, ["digest", "topic"], order_cols)
    return deduplicated.groupBy("topic", "partition_id").agg(
        F.count("*").alias("originals")
    )
