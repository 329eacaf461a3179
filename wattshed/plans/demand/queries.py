"""Named queries on demand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.times import WEEK, timestamp_lit
from wattshed.models import recurrent
from wattshed.models.load_shapes import cluster_load_shapes
from wattshed.models.seasonal import forecast_seasonal
from wattshed.operators import demand
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.frames import tasks_sized_for
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store


def demand_vs_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly system demand, generation and surplus."""
    return demand.demand_vs_generation(
        *read_inputs(spark, data_dir, "power_demand", "power_generation")
    )


def demand_profile(
    spark: SparkSession, data_dir: str, *, zone: str = demand.GRID_TIME_ZONE
) -> DataFrame:
    """Compute each region's typical demand, peak and load factor by local hour of day."""
    return demand.demand_profile(read_input(spark, data_dir, "power_demand"), zone)


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's system peak hour, with each region's contribution to it and the region's own peak."""
    return demand.coincident_peaks(read_input(spark, data_dir, "power_demand"))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the grid operator's published forecast, per region and day."""
    return demand.forecast_accuracy(read_input(spark, data_dir, "power_demand"))


def demand_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature sensitivity of each region's demand."""
    return demand.temperature_response(read_input(spark, data_dir, "power_demand"))


def seasonal_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.PERIOD_END,
    store: str | None = None
) -> DataFrame:
    """Forecast and store each region's hourly demand for seven days, using trend and weekly seasonality."""
    history = read_input(spark, data_dir, "power_demand").where(
        F.col("time") < timestamp_lit(as_of)
    )
    forecast = forecast_seasonal(
        demand.hourly_region_demand(history), "region", "demand_mw", as_of, WEEK
    )
    demand_forecast = forecast.withColumnsRenamed(
        {"trend": "trend_mw", "forecast": "forecast_mw"}
    )
    return Store(spark, store).overwrite(
        tables.SEASONAL_DEMAND_FORECASTS, demand_forecast
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Cluster regional daily demand curves into four load shapes and store the centroids."""
    assignments, centroids = cluster_load_shapes(
        read_input(spark, data_dir, "power_demand")
    )
    Store(spark, store).overwrite(tables.LOAD_SHAPE_CENTROIDS, centroids)
    return assignments
