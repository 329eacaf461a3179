"""Idempotent loads of historical files. Files may arrive in any order or more than once."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.operators.demand import GRID_TIME_ZONE
from wattshed.operators.series import Series
from wattshed.operators.weather import best_source_first
from wattshed.sources import tables
from wattshed.sources.archives import (
    asset_exports,
    parse_outage_records,
    parse_weather_records,
)
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.frames import cached
from wattshed.sources.store import Store


def get_rejects_table(table: TableDefinition) -> TableDefinition:
    """Return the definition of the quarantine table for invalid ``table`` records."""
    return replace(tables.REJECTED_LINES, name=f"{table.name}_rejects")


def load_weather_archives(store: Store, files_df: DataFrame) -> DataFrame:
    """Backfill the weather table without overwriting fetched observations, and return it with a ``source`` column."""
    records_df = parse_weather_records(files_df).withColumns(
        {"doc_id": F.lit(None), "list_position": F.col("record_number")}
    )
    _upsert_valid_records(store, tables.WEATHER, records_df, best_source_first())
    source = (
        F.when(F.col("doc_id").isNull(), "archive").otherwise("fetched").alias("source")
    )
    return store.read(tables.WEATHER).select(
        "time", "region", "temp_c", "wind_kph", source
    )


def load_outage_tickets(
    store: Store,
    files_df: DataFrame,
    outages_df: DataFrame,
    time_zone: str = GRID_TIME_ZONE,
) -> DataFrame:
    """Store and return the latest revision of each non-withdrawn ticket, flagging those already in ``outages_df``.

    Withdrawals stay in the revisions table as tombstones, so a late-arriving older revision cannot restore a ticket.
    """
    latest_first = [
        F.desc(column) for column in ("revision", "file_id", "record_number")
    ]
    _upsert_valid_records(
        store,
        tables.OUTAGE_REVISIONS,
        parse_outage_records(files_df, time_zone),
        latest_first,
    )
    reported_df = (
        outages_df.select("station_id", "start_time")
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    current_df = store.read(tables.OUTAGE_REVISIONS).where(
        ~F.col("status").eqNullSafe("withdrawn")
    )
    joined_df = current_df.join(reported_df, ["station_id", "start_time"], "left")
    return store.overwrite(
        tables.OUTAGE_TICKETS,
        joined_df.withColumn("already_reported", is_true("reported")),
    )


def load_asset_registry(store: Store, files_df: DataFrame) -> DataFrame:
    """Store and return each asset's latest attributes. ``retired_at`` is the next export time after ``last_seen``."""
    _upsert_valid_records(
        store, tables.ASSET_EXPORTS, asset_exports(files_df), [F.desc("file_id")]
    )
    export_series = Series.by_time(
        store.read(tables.ASSET_EXPORTS).withColumnRenamed("exported_at", "time"),
        "station_id",
    )
    exports_df = export_series.with_neighbours(
        lambda window: {"retired_at": F.lead("time").over(window)}, after=1
    ).rows
    exploded_df = exports_df.select(
        "station_id",
        "time",
        "retired_at",
        F.posexplode("assets").alias("place", "asset"),
    )
    attributes = F.struct(
        "asset.kind", "asset.rating_mva", "asset.installed_on", "retired_at"
    )
    assets_df = exploded_df.groupBy("station_id", "asset.asset_id").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.max_by(attributes, F.struct("time", "place")).alias("latest"),
    )
    return store.overwrite(tables.ASSETS, assets_df.select("*", "latest.*"))


def _upsert_valid_records(
    store: Store,
    table: TableDefinition,
    records_df: DataFrame,
    order_by: Sequence[Column],
) -> None:
    with cached(
        records_df.select(*table.schema.names, *tables.REJECTED_LINES.schema.names)
    ) as parsed_df:
        store.insert_new(
            get_rejects_table(table), parsed_df.where(F.col("reason").isNotNull())
        )
        store.merge(table, parsed_df.where(F.col("reason").isNull()), order_by)
