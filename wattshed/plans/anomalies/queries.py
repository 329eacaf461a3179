"""Named queries for anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.models import isolation
from wattshed.operators import baselines, drift, patterns
from wattshed.sources.inputs import read_input, read_inputs

READINGS_AND_TYPES = ("sensor_readings", "reading_types")


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reading against three-sigma control limits from its sensor's previous 20 readings."""
    return patterns.control_limits(read_input(spark, data_dir, "sensor_readings"))


def run_rule_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shifts, trends and oscillation in each sensor's time series using run rules."""
    return patterns.detect_patterns(*read_inputs(spark, data_dir, *READINGS_AND_TYPES))


def cusum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow drift from the nominal value using a CUSUM chart that resets after each alarm."""
    return drift.cusum_alarms(*read_inputs(spark, data_dir, *READINGS_AND_TYPES))


def robust_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline mean and standard deviation, excluding outliers."""
    return baselines.robust_control_limits(
        read_input(spark, data_dir, "sensor_readings")
    )


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-band readings into episodes with a start, end and peak deviation."""
    return patterns.excursion_episodes(
        *read_inputs(spark, data_dir, *READINGS_AND_TYPES)
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a measurement sensor repeatedly reported exactly the same value."""
    return patterns.stuck_sensors(read_input(spark, data_dir, "sensor_readings"))


def frequency_disturbances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the fleet-wide frequency was outside its normal band."""
    return patterns.frequency_disturbances(
        read_input(spark, data_dir, "sensor_readings")
    )


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each station and hour using an isolation forest."""
    features = isolation.station_hour_features(
        *read_inputs(spark, data_dir, *READINGS_AND_TYPES)
    )
    return isolation.isolation_scores(features, ["station_id", "hour"])
