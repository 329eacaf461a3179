"""Merit-order dispatch (cheapest stations first), and the resulting costs and trade signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.numbers import decimal_sum, is_finite
from wattshed.functions.times import WEEK, bucket_index, utc_hour
from wattshed.operators.demand import hourly_region_demand, hourly_system_demand
from wattshed.operators.joins import join_dimension
from wattshed.operators.market import DEFAULT_SPREAD, final_prices
from wattshed.operators.series import Series, running_min, running_sum
from wattshed.sources.folders import materialize
from wattshed.sources.frames import union_all

# Shortfalls within this tolerance are ignored, so that floating-point error never dispatches an extra station.
SHORTFALL_TOLERANCE_MW = 0.001
MERIT_ORDER = ("cost_per_mwh", "station_id")


def build_merit_order(stations: DataFrame) -> DataFrame:
    """Rank each region's stations by cost, excluding those without a finite cost or a finite, positive capacity.

    ``total_mw`` and ``total_cost`` are the cumulative output and hourly cost with this station and all cheaper ones
    at full capacity.
    """
    capacity = F.col("capacity_mw")
    cost = F.col("cost_per_mwh")
    eligible = stations.where(
        F.col("region").isNotNull()
        & is_finite(cost)
        & is_finite(capacity)
        & (capacity > 0)
    )
    ranked = Series.by_rank(
        eligible.select("region", *MERIT_ORDER, capacity), "region", MERIT_ORDER
    )
    cumulative = ranked.accumulate(
        total_mw=running_sum(capacity), total_cost=running_sum(capacity * cost)
    )
    return materialize(cumulative.to_frame())


def with_marginal_station(
    df: DataFrame, merit: DataFrame, search_col: str, threshold: Column
) -> DataFrame:
    """Add ``marginal``: the first station in the region's merit order whose ``search_col`` is at least ``threshold``.

    It is null if no station qualifies. The rows are unioned with the stations and sorted, which avoids joining each
    row to every station.
    """
    station = F.struct(*MERIT_ORDER, "capacity_mw", "total_mw", "total_cost")
    steps = merit.select(
        "region",
        F.col(search_col).alias("level"),
        F.lit(True).alias("is_step"),
        station.alias("marginal"),
    )
    probes = df.select("*", threshold.alias("level"), F.lit(False).alias("is_step"))
    return (
        Series.by_rank(union_all([steps, probes]), "region", ["level", "is_step"])
        .accumulate(backwards=True, marginal=running_min("marginal"))
        .where("NOT is_step")
        .rows.select(*df.columns, "marginal")
    )


def with_running_cost(df: DataFrame, merit: DataFrame, output_mw: Column) -> DataFrame:
    """Add ``running_cost``: the minimum hourly cost of ``output_mw``, which must not exceed the region's capacity."""
    marginal = F.col("marginal")
    cost = marginal.total_cost - (marginal.total_mw - output_mw) * marginal.cost_per_mwh
    with_marginal = with_marginal_station(df, merit, "total_mw", output_mw)
    return with_marginal.withColumn(
        "running_cost", F.when(output_mw > 0, cost).otherwise(0.0)
    ).drop("marginal")


def region_capacity(merit: DataFrame) -> DataFrame:
    return merit.groupBy("region").agg(
        F.max("total_mw").alias("fleet_mw"), F.count("*").alias("fleet_size")
    )


def marginal_cost(demand: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the marginal station and its cost for each hour's system demand; null if capacity is insufficient."""
    system_region = {"region": F.lit("system")}
    hourly_demand = materialize(
        hourly_system_demand(hourly_region_demand(demand))
    ).withColumns(system_region)
    merit = build_merit_order(stations.withColumns(system_region))
    return with_marginal_station(
        hourly_demand, merit, "total_mw", F.col("demand_mw") - SHORTFALL_TOLERANCE_MW
    ).select(
        "hour",
        "demand_mw",
        F.col("marginal.station_id").alias("marginal_station_id"),
        F.col("marginal.cost_per_mwh").alias("marginal_cost"),
    )


def trade_signals(
    prices: DataFrame, marginal_costs: DataFrame, spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Compare each final price with the :func:`marginal_cost` for its hour.

    The ``signal`` is ``sell`` if the price is more than ``spread`` above the cost, ``buy`` if it is more than
    ``spread`` below the cost or capacity is insufficient, and ``hold`` otherwise.
    """
    cost = F.col("marginal_cost")
    price = F.col("price")
    thresholds = marginal_costs.select(
        "hour",
        cost,
        decimal_sum(cost, F.lit(-spread)).alias("buy_below"),
        decimal_sum(cost, F.lit(spread)).alias("sell_above"),
    )
    signal = (
        F.when(cost.isNull() | (price < F.col("buy_below")), "buy")
        .when(price > F.col("sell_above"), "sell")
        .otherwise("hold")
    )
    joined = join_dimension(
        final_prices(prices).select("*", utc_hour()),
        materialize(thresholds),
        "hour",
        "inner",
    )
    return joined.select("node", "time", price, cost, signal.alias("signal"))


def regional_dispatch(
    demand: DataFrame, stations: DataFrame, outages: DataFrame
) -> DataFrame:
    """Compute the minimum cost of meeting each region's hourly demand from its own in-service stations.

    A single merit order is reused for all hours. Stations on outage are skipped by adding their capacity to the
    lookup position in the merit order and then subtracting their cost. The work therefore scales with the number
    of station-hours on outage, rather than with stations times hours.
    """
    merit = build_merit_order(stations)
    hourly_demand = materialize(hourly_region_demand(demand))
    outage_hours = materialize(_outage_station_hours(merit, outages, hourly_demand))
    join_keys = ["region", "hour"]

    outage_totals = outage_hours.groupBy(*join_keys).agg(
        F.sum("capacity_mw").alias("lost_mw"), F.count("*").alias("lost_count")
    )
    any_in_service = F.col("fleet_size") > F.zeroifnull("lost_count")
    available_mw = F.when(
        any_in_service, F.col("fleet_mw") - F.zeroifnull("lost_mw")
    ).otherwise(0.0)
    served_mw = F.greatest(F.least(available_mw, "demand_mw"), F.lit(0.0))
    is_skipped = F.col("available_below_mw") < F.col("served_mw")
    dispatched = materialize(
        hourly_demand.join(region_capacity(merit), "region", "left")
        .join(outage_totals, join_keys, "left")
        .withColumns({"available_mw": available_mw, "served_mw": served_mw})
        .join(outage_hours, join_keys, "left")
        .groupBy(*join_keys, "demand_mw", "available_mw", "served_mw", "fleet_mw")
        .agg(
            F.sum(F.when(is_skipped, F.col("capacity_mw")).otherwise(0.0)).alias(
                "passed_mw"
            ),
            F.sum(
                F.when(
                    is_skipped, F.col("capacity_mw") * F.col("cost_per_mwh")
                ).otherwise(0.0)
            ).alias("passed_cost"),
        )
    )
    lookup_mw = F.least(F.col("served_mw") + F.col("passed_mw"), "fleet_mw")
    cost = F.when(
        F.col("served_mw") > 0, F.col("running_cost") - F.col("passed_cost")
    ).otherwise(0.0)
    return with_running_cost(dispatched, merit, lookup_mw).select(
        *join_keys,
        "demand_mw",
        "available_mw",
        "served_mw",
        cost.alias("dispatch_cost")
    )


def _outage_station_hours(
    merit: DataFrame, outages: DataFrame, hourly_demand: DataFrame
) -> DataFrame:
    """Return one row per station and demand hour on outage, with the cheaper capacity still in service."""
    # Join outages to weekly buckets of their region's hours, so that ongoing outages need no end date.
    weekly_buckets = hourly_demand.groupBy(
        "region", bucket_index("hour", WEEK).alias("week")
    ).agg(
        F.collect_list("hour").alias("hours"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
    )

    def outage_overlaps(first_hour: Column, last_hour: Column) -> Column:
        return (F.col("start_time") <= last_hour) & ~is_true(
            F.col("end_time") <= first_hour
        )

    outage_hours = (
        outages.join(merit, "station_id")
        .join(weekly_buckets, "region")
        .where(outage_overlaps(F.col("first"), F.col("last")))
        .withColumn("hour", F.explode("hours"))
        .where(outage_overlaps(F.col("hour"), F.col("hour")))
        .select("region", "hour", *MERIT_ORDER, "capacity_mw", "total_mw")
        .distinct()
    )
    ranked = Series.by_rank(
        outage_hours.withColumn("slot", F.struct("region", "hour")), "slot", MERIT_ORDER
    )
    return ranked.accumulate(lost_mw=running_sum("capacity_mw")).rows.select(
        "region",
        "hour",
        "cost_per_mwh",
        "capacity_mw",
        (F.col("total_mw") - F.col("lost_mw")).alias("available_below_mw"),
    )
