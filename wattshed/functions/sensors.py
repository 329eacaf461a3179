"""Column expressions for sensor IDs and quality flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column, is_true


def build_sensor_id(
    station_id: ColumnOrName = "station_id", reading_type: ColumnOrName = "reading_type"
) -> Column:
    """Build ``sensor_id`` by joining the station ID and the upper-cased reading type with a hyphen."""
    return F.concat(station_id, F.lit("-"), F.upper(reading_type)).alias("sensor_id")


def has_station_id(sensor_id: ColumnOrName = "sensor_id") -> Column:
    return as_column(sensor_id).contains("-")


def extract_station_id(sensor_id: ColumnOrName = "sensor_id") -> Column:
    """Extract ``station_id``, the part of the sensor ID before the last hyphen. Returns null if there is no hyphen."""
    suffix = F.substring_index(sensor_id, "-", -1)
    station_id = F.substr(
        sensor_id, F.lit(1), F.length(sensor_id) - F.length(suffix) - 1
    )
    return F.when(has_station_id(sensor_id), station_id).alias("station_id")


def is_flagged(quality_flag: ColumnOrName = "quality_flag") -> Column:
    """Check whether the producer flagged the reading as anomalous. Null and negative values count as unflagged."""
    return is_true(as_column(quality_flag) > 0)
