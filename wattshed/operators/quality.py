"""Data quality checks for freshness, flagged readings and arrival lag."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.sensors import is_flagged
from wattshed.functions.times import (
    HOUR,
    QUARTER_HOUR,
    epoch_micros,
    floor_divide,
    timestamp_lit,
    micros,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from wattshed.sources.frames import create_local_df

# A reading is late if it arrives at least this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=2)
REPORT_SCHEMA = "check_name string, value bigint, failed boolean, error string"
QUERY_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class QualityCheck:
    """A check that counts recent readings matching a SQL condition. Unnamed checks are reported by index."""

    condition: str
    name: str | None = None

    def count(self) -> Column:
        return F.count_if(F.expr(self.condition))


RECENT_DATA_CHECK = QualityCheck("true")
RECENT_ANOMALIES_CHECK = QualityCheck("quality_flag > 0")
STANDARD_CHECKS = (RECENT_DATA_CHECK, RECENT_ANOMALIES_CHECK)


def is_late(threshold: timedelta = LATENESS_THRESHOLD) -> Column:
    return F.col("received_at") >= shift_timestamp("time", threshold)


def filter_trailing_window(
    df: DataFrame, as_of: datetime, duration: timedelta, bounded: bool = False
) -> DataFrame:
    """Return rows with ``time`` strictly after ``as_of - duration``. ``bounded`` also excludes rows after ``as_of``."""
    recent_df = df.where(F.col("time") > timestamp_lit(as_of - duration))
    return (
        recent_df.where(F.col("time") <= timestamp_lit(as_of)) if bounded else recent_df
    )


def split_by_arrival(
    readings: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split readings into ``len(cutoffs) + 1`` batches by arrival time. Each cutoff is a batch's inclusive start."""
    past_cutoff = [
        F.lit(True),
        *(F.col("received_at") >= timestamp_lit(cutoff) for cutoff in sorted(cutoffs)),
        F.lit(False),
    ]
    return [readings.where(start & ~end) for start, end in pairwise(past_cutoff)]


def filter_flagged_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("quality_flag") > 0)


def recent_count(
    readings: DataFrame, as_of: datetime, bounded: bool = False
) -> DataFrame:
    """Count the readings in the last hour, returning a single row with ``count``."""
    return filter_trailing_window(readings, as_of, HOUR, bounded).agg(
        F.count("*").alias("count")
    )


def anomaly_count(
    readings: DataFrame, as_of: datetime, bounded: bool = False
) -> DataFrame:
    """Count the flagged readings in the last hour, returning a single row with ``anomaly_count``."""
    return recent_count(filter_flagged_readings(readings), as_of, bounded).toDF(
        "anomaly_count"
    )


def run_quality_checks(
    readings: DataFrame,
    as_of: datetime,
    checks: Sequence[QualityCheck] = STANDARD_CHECKS,
    bounded: bool = False,
) -> DataFrame:
    """Run checks on the last hour's readings and return one (check_name, value, failed, error) row per check.

    A check that raises is reported as failed without affecting the others. All checks that pass query analysis
    share a single scan, and are retried individually only if that scan fails.
    """
    recent_df = filter_trailing_window(readings, as_of, HOUR, bounded)
    values: dict[int, int] = {}
    errors: dict[int, str] = {}

    def try_checks(indices: list[int], execute: bool) -> None:
        try:
            counts = recent_df.agg(*(checks[index].count() for index in indices))
            if execute:
                values.update(zip(indices, counts.first(), strict=True))
        except QUERY_ERRORS as error:
            if len(indices) == 1:
                errors[indices[0]] = summarize_error(error)
                return
            for index in indices:
                try_checks([index], execute)

    for execute in (False, True):
        if pending := [index for index in range(len(checks)) if index not in errors]:
            try_checks(pending, execute)
    report_rows = [
        (
            check.name or f"check_{index}",
            values.get(index),
            index in errors,
            errors.get(index),
        )
        for index, check in enumerate(checks)
    ]
    return create_local_df(readings.sparkSession, report_rows, REPORT_SCHEMA)


def summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def compute_check_history(
    readings: DataFrame,
    first_run: datetime,
    last_run: datetime,
    period: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute the two standard checks for every scheduled run, using only the readings received by that run.

    A reading counts towards a range of runs, from its arrival until it is an hour old. Readings are pre-aggregated
    by run range, so the table is scanned once and individual readings are never exploded per run.
    """
    run_count = (last_run - first_run) // period + 1

    def ceil_to_run_index(timestamp: Column) -> Column:
        return -floor_divide(
            epoch_micros(first_run) - F.unix_micros(timestamp), micros(period)
        )

    run_ranges = (
        readings.groupBy(
            F.greatest(ceil_to_run_index(F.col("received_at")), F.lit(0)).alias(
                "first"
            ),
            (
                F.least(
                    ceil_to_run_index(shift_timestamp("time", HOUR)), F.lit(run_count)
                )
                - 1
            ).alias("last"),
        )
        .agg(F.count("*").alias("recent"), F.count_if(is_flagged()).alias("anomalies"))
        .where(F.col("first") <= F.col("last"))
    )
    partial_counts = run_ranges.select(
        F.explode(F.sequence("first", "last")).alias("run"), "recent", "anomalies"
    )
    zero_counts = readings.sparkSession.range(run_count).select(
        "id", F.lit(0), F.lit(0)
    )
    run_time = F.timestamp_micros(
        epoch_micros(first_run) + F.col("run") * micros(period)
    )
    return (
        partial_counts.union(zero_counts)
        .groupBy(run_time.alias("run_time"))
        .agg(
            F.sum("recent").alias("recent_count"),
            F.sum("anomalies").alias("anomaly_count"),
        )
    )


def arrival_lag(
    readings: DataFrame,
    threshold: timedelta = LATENESS_THRESHOLD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Summarize arrival lag per UTC day of arrival. Quantiles have a relative rank error of at most ``1 / accuracy``."""
    lag = seconds_between("time", "received_at")
    quantiles = F.percentile_approx(lag, [0.5, 0.99, 0.999], accuracy)
    return readings.groupBy(utc_day("received_at")).agg(
        F.count("*").alias("reading_count"),
        F.count_if(is_late(threshold)).alias("late_count"),
        F.count_if(lag < 0).alias("early_count"),
        F.max(lag).alias("max_lag_seconds"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p99_seconds"),
        quantiles[2].alias("p999_seconds"),
    )
