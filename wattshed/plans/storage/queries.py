"""Named queries that set up and load the store."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs import archives, feeds
from wattshed.jobs.retention import apply_retention
from wattshed.jobs.scheduled import load_weather
from wattshed.operators import market
from wattshed.operators.quality import split_by_arrival
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.feeds import (
    ANCILLARY_FEED,
    INTERCHANGE_FEED,
    MAINTENANCE_FEED,
    PRICES_FEED,
    Feed,
    explode_feed_lines,
)
from wattshed.sources.frames import union_all
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store
from wattshed.sources.topics import RETENTION


def timeseries_store_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    load_cuts: Sequence[datetime] = defaults.STORE_LOAD_CUTOFFS,
    start: datetime = defaults.SCAN_START,
    end: datetime = defaults.SCAN_END,
    store: str | None = None,
) -> DataFrame:
    """Append all readings in batches to a table organized by day and sensor, then scan a time range."""
    table_store = Store(spark, store)
    for load_df in split_by_arrival(
        read_input(spark, data_dir, "sensor_readings"), load_cuts
    ):
        table_store.append(tables.SENSOR_READINGS, load_df)
    return table_store.scan(tables.SENSOR_READINGS, start, end)


def weather_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Flatten weather documents into the stored table, one row per time and region."""
    table_store = Store(spark, store)
    load_weather(table_store, read_input(spark, data_dir, "weather_docs"))
    return table_store.read(tables.WEATHER).select(
        "time", "region", "temp_c", "wind_kph"
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.LAST_RUN,
    policies: Mapping[str, timedelta] = RETENTION,
    store: str | None = None,
) -> DataFrame:
    """Store the broker's log by topic and delete messages older than their topic's retention period."""
    table_store = Store(spark, store)
    table_store.append_missing(
        tables.TOPIC_LOG, read_input(spark, data_dir, "topic_messages")
    )
    return apply_retention(table_store, as_of, policies)


def price_files_merge(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert corrections and missing hours from the price files into the stored prices."""
    table_store = Store(spark, store)
    feeds.upsert_prices(
        table_store, read_input(spark, data_dir, "market_prices"), "table"
    )
    prices = feeds.load_prices(
        table_store, _read_feed_lines(spark, data_dir, PRICES_FEED)
    )
    return prices.select("node", "time", "region", "price", "published_at", "source")


def interchange_files_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load interchange schedules and sum each region's scheduled imports and exports per hour."""
    return market.interchange_flows(
        feeds.load_interchange(
            Store(spark, store), _read_feed_lines(spark, data_dir, INTERCHANGE_FEED)
        )
    )


def ancillary_files_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load reserve awards and report cleared volume and cost per day, region and product."""
    return market.ancillary_costs(
        feeds.load_ancillary(
            Store(spark, store), _read_feed_lines(spark, data_dir, ANCILLARY_FEED)
        )
    )


def maintenance_log_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load maintenance logs into a typed table, quarantining invalid records."""
    return feeds.load_maintenance(
        Store(spark, store), _read_feed_lines(spark, data_dir, MAINTENANCE_FEED)
    )


def weather_archive_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the weather table from the fetched documents, then extend it and fill gaps from archive files."""
    table_store = Store(spark, store)
    load_weather(table_store, read_input(spark, data_dir, "weather_docs"))
    return archives.load_weather_archives(
        table_store, read_input(spark, data_dir, "archive_files")
    )


def outage_records_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load historical outage tickets with their revisions and withdrawals, flagging those already reported."""
    return archives.load_outage_tickets(
        Store(spark, store), *read_inputs(spark, data_dir, "archive_files", "outages")
    )


def asset_registry_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the asset registry from station exports, recording when each asset was first seen and retired."""
    return archives.load_asset_registry(
        Store(spark, store), read_input(spark, data_dir, "archive_files")
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return explode_feed_lines(read_input(spark, data_dir, "feed_files"), feed)
