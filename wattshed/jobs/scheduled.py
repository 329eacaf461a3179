"""Batch jobs that run every 15 minutes. They are scheduler-agnostic and idempotent, so retries are safe."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import (
    EPOCH,
    HOUR,
    epoch_micros,
    floor_datetime,
    to_utc,
    timestamp_lit,
)
from wattshed.jobs.refresh import backfill_due, refresh_hourly
from wattshed.operators.quality import STANDARD_CHECKS, QualityCheck, run_quality_checks
from wattshed.operators.rollups import LOOKBACK, hourly_aggregates
from wattshed.operators.weather import best_source_first, flatten_weather
from wattshed.sources.frames import create_local_df, union_all
from wattshed.sources.ledger import get_pending_loads
from wattshed.sources.store import Store
from wattshed.sources.tables import (
    CHECK_REPORTS,
    CHECKED_AGGREGATES,
    HOURLY_AGGREGATES,
    SENSOR_READINGS,
    WEATHER,
)
from wattshed.streaming.ingest import SENSOR_ROUTE, store_messages


def load_weather(store: Store, docs: DataFrame) -> None:
    """Upsert weather observations. An older document never overwrites a newer one, regardless of arrival order."""
    store.merge(
        WEATHER,
        flatten_weather(docs).withColumn("file_id", F.lit(None)),
        best_source_first(),
    )


def run_grid_job(
    store: Store,
    readings: DataFrame,
    weather_docs: DataFrame,
    as_of: datetime,
    checks: Sequence[QualityCheck] = STANDARD_CHECKS,
    align: bool = True,
    bounded: bool = False,
) -> DataFrame:
    """Load weather data, save the quality report, and refresh the hourly rollup regardless of the check results.

    Returns (item, value) metrics: ``weather_rows``, one row per check, the refresh's ``rows_inserted`` and
    ``rows_replaced``, and the rollup's resulting ``table_rows`` and ``table_readings``. The job itself scans only
    recent days of the rollup; a full scan happens only when the returned DataFrame is evaluated.
    """
    load_weather(store, weather_docs)

    report = _run_quality_checks(store, readings, as_of, checks, bounded)

    def count_lookback_rows() -> int:
        return store.scan(
            HOURLY_AGGREGATES, start=floor_datetime(as_of - LOOKBACK, HOUR)
        ).count()

    store.recover(HOURLY_AGGREGATES)
    count_before = count_lookback_rows()
    num_upserted = refresh_hourly(store, readings, as_of, align=align, bounded=bounded)
    num_inserted = count_lookback_rows() - count_before

    upsert_metrics = [
        ("rows_inserted", num_inserted),
        ("rows_replaced", num_upserted - num_inserted),
    ]
    totals = store.read(HOURLY_AGGREGATES).agg(
        F.count("*").alias("table_rows"),
        F.zeroifnull(F.sum("reading_count")).alias("table_readings"),
    )
    return union_all(
        [
            store.read(WEATHER).agg(
                F.lit("weather_rows").alias("item"), F.count("*").alias("value")
            ),
            report.select(F.col("check_name").alias("item"), "value"),
            create_local_df(store.spark, upsert_metrics, "item string, value bigint"),
            totals.unpivot([], None, "item", "value"),
        ]
    )


def run_topic_job(
    store: Store,
    log_df: DataFrame,
    as_of: datetime,
    extra_checks: Sequence[QualityCheck] = (),
    take_all: bool = False,
) -> None:
    """Ingest sensor messages logged up to ``as_of``, then run quality checks on the raw table and aggregate it.

    ``log_df`` is the broker log as a Parquet table; ``take_all`` also ingests messages logged after ``as_of``. Each
    run aggregates the last two hours of readings, or backfills all of them if the rollup is empty. Every row written
    includes the run time and the results of the two standard checks.
    """
    _ingest_pending_messages(store, log_df, as_of, take_all)
    recent_df = store.scan(
        SENSOR_READINGS, start=as_of - LOOKBACK + datetime.resolution
    )
    report = _run_quality_checks(
        store, recent_df, as_of, [*STANDARD_CHECKS, *extra_checks], bounded=False
    )
    recent_count, anomaly_count, *_ = (F.lit(check.value) for check in report.collect())
    audit_cols = {
        "run_time": timestamp_lit(as_of),
        "recent_count": recent_count,
        "anomaly_count": anomaly_count,
    }
    with backfill_due(store, as_of) as needs_backfill:
        hourly_df = hourly_aggregates(
            store.read(SENSOR_READINGS) if needs_backfill else recent_df
        )
        store.upsert(CHECKED_AGGREGATES, hourly_df.withColumns(audit_cols))


def _ingest_pending_messages(
    store: Store, log_df: DataFrame, as_of: datetime, take_all: bool
) -> None:
    """Incrementally ingest new log files, plus messages in already loaded files that were logged after the last run."""
    checkpoint = store.checkpoint("topic_job")
    loads = get_pending_loads(checkpoint / "loads", log_df)
    run_times = [
        EPOCH + timedelta(microseconds=int(marker.name))
        for marker in (checkpoint / "runs").children()
    ]
    pending_dfs = [load.rows for load in loads]
    if run_times:
        pending_dfs.append(
            log_df.where(F.col("logged_at") > timestamp_lit(max(run_times)))
        )
    if pending_dfs:
        is_due = (
            F.lit(True)
            if take_all
            else F.col("logged_at") <= timestamp_lit(max([to_utc(as_of), *run_times]))
        )
        store_messages(
            store,
            union_all(pending_dfs).where(
                is_due & (F.col("topic") == SENSOR_ROUTE.topic)
            ),
            SENSOR_ROUTE,
        )
    (checkpoint / "runs").mark(str(epoch_micros(as_of)))
    for load in loads:
        load.finish()


def _run_quality_checks(
    store: Store,
    readings: DataFrame,
    as_of: datetime,
    checks: Sequence[QualityCheck],
    bounded: bool,
) -> DataFrame:
    report = run_quality_checks(readings, as_of, checks, bounded)
    store.upsert(CHECK_REPORTS, report.withColumn("as_of", timestamp_lit(as_of)))
    return report
