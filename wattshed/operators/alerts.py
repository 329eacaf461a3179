"""Anomaly detection and subscription matching, for both batch tables and streaming micro-batches."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.sensors import is_flagged, extract_station_id
from wattshed.operators.bands import check_tolerance
from wattshed.operators.joins import broadcast_if_small, join_dimension
from wattshed.operators.quality import filter_flagged_readings

# Columns a subscription can filter on. A null filter is a wildcard.
FILTER_COLUMNS = ("station_id", "region", "reading_type")


def anomalies(readings: DataFrame, reading_types: DataFrame) -> DataFrame:
    """Return flagged or out-of-band readings, with a ``reason`` of ``flagged``, ``out_of_band`` or ``both``."""
    flagged = is_flagged()
    out_of_band = is_true("out_of_band")
    reason = (
        F.when(flagged & out_of_band, "both")
        .when(flagged, "flagged")
        .otherwise("out_of_band")
    )
    anomalous = check_tolerance(readings, reading_types).where(flagged | out_of_band)
    return anomalous.select(*readings.columns, reason.alias("reason"))


def match_subscriptions(
    readings: DataFrame, stations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Match flagged readings to subscriptions, keeping the lowest ``subscription_id`` per subscriber, sensor and time.

    A "null or equal" join condition would compare every reading with every subscription. Instead, each reading is
    exploded into all eight wildcard combinations of the filter columns, which allows an equi-join.
    """
    events = (
        filter_flagged_readings(readings)
        .select("sensor_id", "time", extract_station_id(), "reading_type")
        .distinct()
    )
    filter_options = [
        (F.col(name), F.lit(None).cast("string").alias(name)) for name in FILTER_COLUMNS
    ]
    scopes = F.array(*(F.struct(*filters) for filters in product(*filter_options)))
    unique_subscriptions = subscriptions.groupBy(
        F.struct(*FILTER_COLUMNS).alias("scope"),
        "subscriber",
        "active_from",
        "active_to",
    ).agg(F.min("subscription_id").alias("subscription_id"))
    return (
        join_dimension(events, stations.select("station_id", "region"), "station_id")
        .select("sensor_id", "time", F.explode(scopes).alias("scope"))
        .join(broadcast_if_small(unique_subscriptions), "scope")
        .where("time >= active_from AND (active_to IS NULL OR time < active_to)")
        .groupBy("subscriber", "sensor_id", "time")
        .agg(F.min("subscription_id").alias("subscription_id"))
    )
