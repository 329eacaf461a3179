"""Next-day hourly plan of generation, purchases and sales for each region."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.times import DAY, timestamp_lit, utc_day
from wattshed.models.seasonal import forecast_seasonal
from wattshed.operators.demand import hourly_region_demand
from wattshed.operators.dispatch import (
    with_marginal_station,
    build_merit_order,
    region_capacity,
    with_running_cost,
)
from wattshed.operators.market import DEFAULT_SPREAD, prices_as_of, hourly_region_prices
from wattshed.operators.weather import observations
from wattshed.sources.folders import materialize

# Minimum days of weather data required to estimate a region's temperature sensitivity.
MIN_WEATHER_DAYS = 7


def forecast_next_day_demand(
    demand: DataFrame, weather: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each region's next-day seasonal forecast of ``demand_mw``, assuming the latest weather persists.

    Historical demand is first normalized to the latest day's temperature, so that past weather events such as a
    cold snap do not bias the trend or the weekly seasonality.
    """
    is_historical = F.col("time") < timestamp_lit(as_of)
    hourly_demand = materialize(
        hourly_region_demand(demand.where(is_historical)).select("*", utc_day("hour"))
    )
    daily_demand = hourly_demand.groupBy("region", "day").agg(
        F.avg("demand_mw").alias("mean_mw")
    )
    observed_weather = observations(weather.where(is_historical)).where(
        is_finite("temp_c")
    )
    daily_weather = observed_weather.groupBy("region", utc_day()).agg(
        F.avg("temp_c").alias("temp_c")
    )

    by_region = Window.partitionBy("region")
    mw_per_degree = F.regr_slope("mean_mw", "temp_c").over(by_region)
    adjustment = mw_per_degree * (
        F.max_by("temp_c", "day").over(by_region) - F.col("temp_c")
    )
    adjustments = daily_demand.join(daily_weather, ["region", "day"]).select(
        "region",
        "day",
        F.when(F.count("*").over(by_region) >= MIN_WEATHER_DAYS, adjustment).alias(
            "shift_mw"
        ),
    )
    normalized_demand = hourly_demand.join(
        adjustments, ["region", "day"], "left"
    ).withColumn("demand_mw", F.col("demand_mw") + F.zeroifnull("shift_mw"))
    forecast = forecast_seasonal(normalized_demand, "region", "demand_mw", as_of, DAY)
    return forecast.select(
        "region", "hour", F.greatest("forecast", F.lit(0.0)).alias("demand_mw")
    )


def forecast_next_day_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return each region's next-day seasonal forecast of ``price``."""
    forecast = forecast_seasonal(
        hourly_region_prices(prices_as_of(prices, as_of)), "region", "price", as_of, DAY
    )
    return forecast.select("region", "hour", F.col("forecast").alias("price"))


def derate_stations(
    stations: DataFrame, outages: DataFrame, risks: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the stations in service at ``as_of``, with capacity derated by their latest failure probability.

    Missing probabilities are imputed with the fleet mean.
    """
    now = timestamp_lit(as_of)
    ongoing = outages.where(
        (F.col("start_time") <= now)
        & (F.col("end_time").isNull() | (F.col("end_time") > now))
    )
    latest_risks = risks.groupBy("station_id").agg(
        F.max_by("probability", "day").alias("probability")
    )
    probability = F.coalesce(
        "probability", latest_risks.agg(F.avg("probability")).scalar(), F.lit(0.0)
    )
    return (
        stations.join(
            ongoing.select("station_id").distinct(), "station_id", "left_anti"
        )
        .join(latest_risks, "station_id", "left")
        .select(
            "station_id",
            "region",
            "cost_per_mwh",
            (F.col("capacity_mw") * (1 - probability)).alias("capacity_mw"),
        )
    )


def build_trading_plan(
    demand: DataFrame,
    prices: DataFrame,
    stations: DataFrame,
    spread: float = DEFAULT_SPREAD,
) -> DataFrame:
    """Build the least-cost plan for each region to meet its forecast hourly demand as a price taker.

    Stations that cost less than the sale price (the forecast price minus ``spread``) run at full capacity. Those
    that cost less than the purchase price run only as needed to meet demand. Any shortfall is bought and any surplus
    is sold. A region with no market price uses only its own stations and reports the shortfall as ``unserved_mw``.
    """
    merit = build_merit_order(stations)
    demand_mw = F.col("demand_mw")
    price = F.col("price")
    fleet_mw = F.zeroifnull("fleet_mw")
    hourly = materialize(
        demand.join(prices, ["region", "hour"], "left").join(
            region_capacity(merit), "region", "left"
        )
    )

    def with_supply(df: DataFrame, output_col: str, cost_limit: Column) -> DataFrame:
        supply_mw = F.coalesce(
            F.col("marginal.total_mw") - F.col("marginal.capacity_mw"), fleet_mw
        )
        return (
            with_marginal_station(df, merit, "cost_per_mwh", cost_limit)
            .withColumn(output_col, supply_mw)
            .drop("marginal")
        )

    hourly = with_supply(
        with_supply(hourly, "worth_selling_mw", price - spread),
        "worth_running_mw",
        price,
    )
    has_market = price.isNotNull()
    output_mw = F.col("output_mw")
    market_output = F.greatest(
        "worth_selling_mw", F.least(demand_mw, "worth_running_mw")
    )
    plan = hourly.withColumn(
        "output_mw",
        F.when(has_market, market_output).otherwise(F.least(demand_mw, fleet_mw)),
    )

    shortfall = F.greatest(demand_mw - output_mw, F.lit(0.0))
    sale = F.greatest(output_mw - demand_mw, F.lit(0.0))
    purchase = F.when(has_market, shortfall).otherwise(0.0)
    return with_running_cost(plan, merit, output_mw).select(
        "region",
        "hour",
        demand_mw,
        price,
        fleet_mw.alias("expected_capacity_mw"),
        output_mw,
        purchase.alias("purchase_mw"),
        sale.alias("sale_mw"),
        (shortfall - purchase).alias("unserved_mw"),
        "running_cost",
        (
            F.col("running_cost")
            + F.zeroifnull(purchase * price - sale * (price - spread))
        ).alias("net_cost"),
        F.when(purchase > 0, "buy")
        .when(sale > 0, "sell")
        .otherwise("hold")
        .alias("action"),
    )
