"""Idempotent loads of feed files. Files may arrive in any order or more than once.

Each job takes (file_name, line) rows, as read by :mod:`wattshed.sources.feeds`, and returns its target table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.sources.feeds import (
    ANCILLARY_FEED,
    INTERCHANGE_FEED,
    MAINTENANCE_FEED,
    PRICES_FEED,
    Feed,
    parse_feed,
)
from wattshed.sources.frames import cached
from wattshed.sources.store import Store


@contextmanager
def _parse_and_quarantine(
    store: Store, lines: DataFrame, feed: Feed
) -> Iterator[DataFrame]:
    """Parse and cache the lines, quarantine invalid records and yield the valid ones."""
    with cached(parse_feed(lines, feed)) as parsed_df:
        store.insert_new(feed.rejects, parsed_df.where(F.col("reason").isNotNull()))
        yield parsed_df.where(F.col("reason").isNull())


def upsert_prices(store: Store, prices_df: DataFrame, source: str) -> None:
    """Upsert the latest published finite price per node and time. Ties prefer file sources, then the highest price."""
    order_by = [
        F.desc("published_at"),
        F.col("source") != "file",
        F.desc("price"),
        F.asc_nulls_last("region"),
    ]
    store.merge(
        PRICES_FEED.table,
        prices_df.where(is_finite("price")).withColumn("source", F.lit(source)),
        order_by,
    )


def load_prices(store: Store, lines: DataFrame) -> DataFrame:
    """Merge corrections and missing hours from price files into the price table."""
    with _parse_and_quarantine(store, lines, PRICES_FEED) as prices_df:
        upsert_prices(store, prices_df, "file")
    return store.read(PRICES_FEED.table)


def load_interchange(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert the latest revision of each interchange schedule."""
    order_columns = [
        "revision",
        "mw",
        "start_time",
        "end_time",
        "from_region",
        "to_region",
    ]
    with _parse_and_quarantine(store, lines, INTERCHANGE_FEED) as schedules_df:
        store.merge(
            INTERCHANGE_FEED.table,
            schedules_df,
            [F.desc(column) for column in order_columns],
        )
    return store.read(INTERCHANGE_FEED.table)


def load_ancillary(store: Store, lines: DataFrame) -> DataFrame:
    """Insert reserve awards that are not already stored."""
    return _insert_new_records(store, lines, ANCILLARY_FEED)


def load_maintenance(store: Store, lines: DataFrame) -> DataFrame:
    """Insert maintenance records that are not already stored."""
    return _insert_new_records(store, lines, MAINTENANCE_FEED)


def _insert_new_records(store: Store, lines: DataFrame, feed: Feed) -> DataFrame:
    with _parse_and_quarantine(store, lines, feed) as valid_df:
        store.insert_new(feed.table, valid_df)
    return store.read(feed.table)
