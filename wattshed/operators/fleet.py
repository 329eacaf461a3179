"""Sensor fleet: station enrichment, the catalog of expected sensors, and each sensor's latest status."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.sensors import is_flagged, build_sensor_id, extract_station_id
from wattshed.functions.times import HOUR, timestamp_lit
from wattshed.operators.bands import is_out_of_band, with_bands
from wattshed.operators.joins import broadcast_if_small, join_dimension
from wattshed.operators.ranking import top_n_per_key


def enrich_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich each reading with its station's ID, name, type, capacity and region, and a ``registered`` flag."""
    station_cols = ["station_name", "station_type", "capacity_mw", "region"]
    registry = stations.select(
        "station_id", *station_cols, F.lit(True).alias("registered")
    )
    return join_dimension(
        readings.select("*", extract_station_id()), registry, "station_id"
    ).select(
        *readings.columns,
        "station_id",
        *station_cols,
        is_true("registered").alias("registered")
    )


def sensor_catalog(stations: DataFrame, reading_types: DataFrame) -> DataFrame:
    """Return all expected sensors, one per station and reading type."""
    pairs = stations.select("station_id").crossJoin(
        broadcast_if_small(reading_types.select("reading_type"))
    )
    return pairs.select("*", build_sensor_id())


def catalog_coverage(
    readings: DataFrame, stations: DataFrame, reading_types: DataFrame
) -> DataFrame:
    """Reconcile the catalog with the readings, labelling each sensor ``reporting``, ``silent`` or ``unexpected``."""
    reading_stats = readings.groupBy("sensor_id").agg(
        F.count("*").alias("reading_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    status = (
        F.when(F.col("station_id").isNull(), "unexpected")
        .when(F.col("reading_count").isNull(), "silent")
        .otherwise("reporting")
    )
    return (
        sensor_catalog(stations, reading_types)
        .join(reading_stats, "sensor_id", "full")
        .select(
            "sensor_id",
            "station_id",
            "reading_type",
            status.alias("status"),
            F.zeroifnull("reading_count").alias("reading_count"),
            "first_time",
            "last_time",
        )
    )


def get_latest_readings(
    readings: DataFrame, by: str = "sensor_id", n: int = 1
) -> DataFrame:
    """Return the latest ``n`` readings per sensor or reading type. Ties are broken by sensor, value and flag."""
    order = [
        F.desc("time"),
        F.asc("sensor_id"),
        F.asc_nulls_last("value"),
        F.asc_nulls_last("quality_flag"),
    ]
    return top_n_per_key(readings, [by], order, n)


def grid_status(
    readings: DataFrame,
    stations: DataFrame,
    reading_types: DataFrame,
    as_of: datetime,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Return each expected sensor's latest value and state: ``missing``, ``stale``, ``anomalous`` or ``ok``."""
    history = readings.where(F.col("time") <= timestamp_lit(as_of)).select(
        "sensor_id", "time", "value", "quality_flag"
    )
    state = (
        F.when(F.col("time").isNull(), "missing")
        .when(F.col("time") < timestamp_lit(as_of - stale_after), "stale")
        .when(is_flagged() | is_out_of_band(), "anomalous")
        .otherwise("ok")
    )
    return (
        with_bands(sensor_catalog(stations, reading_types), reading_types)
        .join(get_latest_readings(history), "sensor_id", "left")
        .select(
            "station_id",
            "reading_type",
            "sensor_id",
            F.col("time").alias("last_time"),
            F.col("value").alias("last_value"),
            state.alias("state"),
        )
    )
