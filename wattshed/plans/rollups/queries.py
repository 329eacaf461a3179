"""Named queries on rollups of sensor readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.refresh import (
    apply_incremental_load,
    backfill_hourly,
    refresh_hourly,
)
from wattshed.jobs.scheduled import run_grid_job, run_topic_job
from wattshed.operators.quality import split_by_arrival
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store


def scheduled_grid_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.LAST_RUN,
    backfill_until: datetime | None = defaults.BACKFILLED_UNTIL,
    store: str | None = None,
) -> DataFrame:
    """Run the 15-minute job once (weather load, quality checks, unaligned rollup refresh) and return its counts."""
    readings, weather_docs = read_inputs(
        spark, data_dir, "sensor_readings", "weather_docs"
    )
    return run_grid_job(
        _build_backfilled_store(readings, backfill_until, store),
        readings,
        weather_docs,
        as_of,
        align=False,
    )


def topic_to_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Ingest new sensor messages, then validate and aggregate the stored readings.

    Runs once at ``as_of`` if given, otherwise at each of the period's final scheduled run times.
    """
    table_store = Store(spark, store)
    topic_messages = read_input(spark, data_dir, "topic_messages")
    if as_of is not None:
        run_topic_job(table_store, topic_messages, as_of)
    else:
        for run_time in defaults.TOPIC_RUNS:
            run_topic_job(
                table_store,
                topic_messages,
                run_time,
                take_all=run_time == defaults.PERIOD_END,
            )
    return table_store.read(tables.CHECKED_AGGREGATES)


def refresh_hourly_strict_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.LAST_RUN,
    backfill_until: datetime | None = defaults.BACKFILLED_UNTIL,
    store: str | None = None,
) -> DataFrame:
    """Refresh the stored rollup with a lookback of exactly two hours, which truncates the oldest hour in the window."""
    readings = read_input(spark, data_dir, "sensor_readings")
    table_store = _build_backfilled_store(readings, backfill_until, store)
    refresh_hourly(table_store, readings, as_of, align=False)
    return table_store.read(tables.HOURLY_AGGREGATES)


def refresh_hourly_aligned(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.LAST_RUN,
    backfill_until: datetime | None = defaults.BACKFILLED_UNTIL,
    store: str | None = None,
) -> DataFrame:
    """Refresh the stored rollup with an hour-aligned lookback, so no hour is overwritten by a partial aggregate."""
    readings = read_input(spark, data_dir, "sensor_readings")
    table_store = _build_backfilled_store(readings, backfill_until, store)
    refresh_hourly(table_store, readings, as_of, align=True)
    return table_store.read(tables.HOURLY_AGGREGATES)


def _build_backfilled_store(
    readings: DataFrame, until: datetime | None, location: str | None
) -> Store:
    table_store = Store(readings.sparkSession, location)
    if until is not None:
        backfill_hourly(table_store, readings, until)
    return table_store


def late_rows_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    load_cuts: Sequence[datetime] = defaults.ROLLUP_LOAD_CUTOFFS,
    store: str | None = None,
) -> DataFrame:
    """Build the rollup from incremental loads, recomputing every affected group no matter how late its rows arrive."""
    table_store = Store(spark, store)
    loads = split_by_arrival(read_input(spark, data_dir, "sensor_readings"), load_cuts)
    for load_number, load_df in enumerate(loads, start=1):
        apply_incremental_load(table_store, load_df, load_number)
    return table_store.read(tables.REPAIRED_AGGREGATES)
