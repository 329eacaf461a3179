"""Named queries on data quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.times import DAY, QUARTER_HOUR
from wattshed.jobs.checks import DEFAULT_CHECK_STATEMENTS, run_sql_checks
from wattshed.operators import quality
from wattshed.operators.messages import audit_topic_log
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.frames import union_all
from wattshed.sources.inputs import read_input
from wattshed.sources.sql_catalog import inputs_as_tables
from wattshed.sources.store import Store

# The columns expected to uniquely identify a row in each input table.
NATURAL_KEYS = {
    "station_updates": ("station_id",),
    "sensor_readings": ("sensor_id", "time"),
    "power_generation": ("station_id", "time"),
    "power_demand": ("region", "time"),
}
ARRIVAL_COLUMNS = ("update_id", "received_at")


def recent_count(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Count the readings in the last hour."""
    return quality.recent_count(read_input(spark, data_dir, "sensor_readings"), as_of)


def anomaly_count(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Count the flagged readings in the last hour."""
    return quality.anomaly_count(read_input(spark, data_dir, "sensor_readings"), as_of)


def quality_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.LAST_RUN,
    checks: Sequence[quality.QualityCheck] = quality.STANDARD_CHECKS,
) -> DataFrame:
    """Run checks on the last hour's readings, reporting any that fail without stopping the others."""
    return quality.run_quality_checks(
        read_input(spark, data_dir, "sensor_readings"), as_of, checks
    )


def quality_check_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.TELEMETRY_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Compute point-in-time results of the two standard checks for each 15-minute run after ``start``."""
    return quality.compute_check_history(
        read_input(spark, data_dir, "sensor_readings"), start + QUARTER_HOUR, end
    )


def arrival_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily arrival lag, to assess whether the refresh lookback window is long enough."""
    return quality.arrival_lag(read_input(spark, data_dir, "sensor_readings"))


def recent_flagged_readings(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Return the flagged readings from the 24 hours up to ``as_of``, for review."""
    recent_df = quality.filter_trailing_window(
        read_input(spark, data_dir, "sensor_readings"), as_of, DAY, bounded=True
    )
    return quality.filter_flagged_readings(recent_df).drop("received_at")


def topic_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redeliveries and producer retries for each topic partition."""
    return audit_topic_log(read_input(spark, data_dir, "topic_messages"))
