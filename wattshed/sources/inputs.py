"""Input table schemas and readers. The data directory holds one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources.folders import Folder

TOPIC_LOG_SCHEMA = "topic string, partition_id bigint, message_offset bigint, logged_at timestamp, payload string"
FEED_FILES_SCHEMA = "file_id bigint, feed string, file_name string, content string"
INPUT_SCHEMAS = {
    "sensor_readings": (
        "time timestamp, sensor_id string, location string, reading_type string, value double, unit string, "
        "quality_flag int, received_at timestamp"
    ),
    "power_generation": (
        "time timestamp, station_id string, generation_mw double, capacity_factor double, fuel_type string, "
        "emissions_tons double"
    ),
    "power_demand": (
        "time timestamp, region string, demand_mw double, temperature_c double, forecast_demand_mw double"
    ),
    "grid_stations": (
        "station_id string, station_name string, station_type string, latitude double, longitude double, "
        "capacity_mw double, region string, created_at timestamp, updated_at timestamp, cost_per_mwh double"
    ),
    "station_updates": (
        "update_id bigint, station_id string, station_name string, station_type string, latitude double, "
        "longitude double, capacity_mw double, region string, updated_at timestamp, cost_per_mwh double"
    ),
    "reading_types": "reading_type string, unit string, base double, half_width double",
    "topic_messages": TOPIC_LOG_SCHEMA,
    "price_messages": TOPIC_LOG_SCHEMA,
    "weather_docs": (
        "doc_id bigint, timestamp timestamp, "
        "regions array<struct<name: string, temp_c: double, wind_kph: double>>"
    ),
    "market_prices": "time timestamp, node string, region string, price double, published_at timestamp",
    "outages": (
        "outage_id bigint, station_id string, start_time timestamp, end_time timestamp, kind string, "
        "cause string, note string"
    ),
    "feed_files": FEED_FILES_SCHEMA,
    "archive_files": FEED_FILES_SCHEMA,
    "alert_subscriptions": (
        "subscription_id bigint, subscriber string, station_id string, region string, reading_type string, "
        "active_from timestamp, active_to timestamp"
    ),
}

STREAM_BYTES_PER_CORE = 512 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, min_batches: int = 1
) -> DataFrame:
    """Stream an input table in place, oldest files first, in micro-batches sized to the cluster.

    A small table is still split into ``min_batches`` micro-batches, provided it has enough files.
    """
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if min_batches > 1:
        batch_bytes = min(
            batch_bytes,
            Folder(spark, f"{data_dir}/{table_name}.parquet").size() // min_batches + 1,
        )
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a path to a single file, so use a glob that matches either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
