"""Named queries on prices, costs and trading."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.times import DAY, timestamp_lit
from wattshed.models import trading_plan
from wattshed.models.failure import failure_probability
from wattshed.models.seasonal import forecast_seasonal
from wattshed.operators import dispatch, market
from wattshed.operators.health import reported_health
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store


def current_prices(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Return the latest known price for each market node."""
    return market.current_prices(read_input(spark, data_dir, "market_prices"), as_of)


def marginal_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly system marginal cost, set by the last station dispatched to meet demand."""
    return dispatch.marginal_cost(
        *read_inputs(spark, data_dir, "power_demand", "grid_stations")
    )


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate buy, sell or hold signals per node and hour by comparing price with the system marginal cost."""
    return dispatch.trade_signals(
        read_input(spark, data_dir, "market_prices"), marginal_cost(spark, data_dir)
    )


def regional_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum cost of meeting each region's hourly demand from its own in-service stations."""
    return dispatch.regional_dispatch(
        *read_inputs(spark, data_dir, "power_demand", "grid_stations", "outages")
    )


def station_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each station's daily output at regional prices, along with its operating cost."""
    inputs = read_inputs(
        spark, data_dir, "power_generation", "grid_stations", "market_prices"
    )
    return market.station_market_value(*inputs)


def best_trading_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum arbitrage profit from 4 MWh of storage at each node, as a benchmark for trade signals."""
    return market.best_trading_profit(read_input(spark, data_dir, "market_prices"))


def price_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.PERIOD_END
) -> DataFrame:
    """Forecast each node's price for the next 24 hours, using trend and weekly seasonality."""
    hourly_prices = market.hourly_node_prices(
        market.prices_as_of(read_input(spark, data_dir, "market_prices"), as_of)
    )
    forecast = forecast_seasonal(hourly_prices, "node", "price", as_of, DAY)
    return forecast.withColumnsRenamed(
        {"trend": "trend_price", "forecast": "forecast_price"}
    )
