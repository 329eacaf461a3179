"""Market data: effective prices, reserve awards, interchange flows and perfect-foresight trading profit."""

from datetime import datetime
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import finite_or_null, is_finite
from wattshed.functions.times import (
    HOUR,
    bucket_index,
    bucket_start,
    timestamp_lit,
    seconds_between,
    shift_timestamp,
    utc_day,
    utc_hour,
)
from wattshed.operators.generation import hourly_station_generation
from wattshed.operators.joins import join_dimension
from wattshed.operators.ranking import first_per_key
from wattshed.operators.series import BLOCK_COLUMN, Series

# Round-trip cost per MWh bought and sold.
DEFAULT_SPREAD = 5.0
# Long schedules are split into segments of this many hours and repartitioned before exploding to hourly rows.
SEGMENT_HOURS = 2048
# The number of prices whose gain matrices are held in memory at once.
PRICES_PER_STEP = 4096


def price_revision_order() -> list[Column]:
    """Return the sort order used to deduplicate prices with the same node and time."""
    return [F.desc("published_at"), F.desc("price")]


def final_prices(prices: DataFrame, keys: tuple[str, ...] = ("node",)) -> DataFrame:
    """Return the most recently published finite price per ``keys`` and time."""
    return first_per_key(
        prices.where(is_finite("price")), [*keys, "time"], price_revision_order()
    )


def prices_as_of(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time price history: prices dated before ``as_of`` and published by then."""
    return prices.where(
        (F.col("time") < timestamp_lit(as_of))
        & (F.col("published_at") <= timestamp_lit(as_of))
    )


def hourly_node_prices(prices: DataFrame) -> DataFrame:
    """Return the mean final ``price`` per node and UTC hour."""
    return (
        final_prices(prices)
        .groupBy("node", utc_hour())
        .agg(F.avg("price").alias("price"))
    )


def hourly_region_prices(prices: DataFrame) -> DataFrame:
    """Return the mean final ``price`` across nodes, per region and UTC hour."""
    node_prices = final_prices(
        prices.where(F.col("region").isNotNull()), ("region", "node")
    )
    return node_prices.groupBy("region", utc_hour()).agg(F.avg("price").alias("price"))


def current_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return each node's latest price that was both effective and published by ``as_of``, regardless of age."""
    cutoff = timestamp_lit(as_of)
    known_prices = prices.where(
        is_finite("price")
        & (F.col("time") <= cutoff)
        & (F.col("published_at") <= cutoff)
    )
    latest = first_per_key(
        known_prices, ["node"], [F.desc("time"), *price_revision_order()]
    )
    return latest.select("node", "time", "price", "published_at")


def station_market_value(
    generation: DataFrame, stations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each registered station's daily energy, revenue at regional prices and running cost."""
    station_dim = stations.select(
        "station_id", "region", finite_or_null("cost_per_mwh").alias("cost")
    )
    energy = F.col("generation_mw")
    return (
        join_dimension(
            hourly_station_generation(generation.where(is_finite(energy))),
            station_dim,
            "station_id",
            "inner",
        )
        .join(hourly_region_prices(prices), ["region", "hour"], "left")
        .groupBy("station_id", utc_day("hour"))
        .agg(
            F.sum(energy).alias("energy_mwh"),
            F.count("price").alias("priced_hours"),
            F.sum(energy * F.col("price")).alias("revenue"),
            (F.sum(energy) * F.max("cost")).alias("running_cost"),
        )
    )


def ancillary_costs(awards: DataFrame) -> DataFrame:
    """Return cleared reserve volume, cost and volume-weighted price per UTC day, region and product."""
    return (
        awards.groupBy(utc_day(), "region", "product")
        .agg(
            F.count("*").alias("award_count"),
            F.sum("cleared_mw").alias("cleared_mw"),
            F.sum(F.col("cleared_mw") * F.col("price")).alias("cost"),
        )
        .withColumn("mean_price", F.try_divide("cost", "cleared_mw"))
    )


def interchange_flows(schedules: DataFrame) -> DataFrame:
    """Return scheduled imports and exports in MWh for each region and UTC hour that a schedule overlaps."""
    inclusive_end = shift_timestamp("end_time", -datetime.resolution)
    first_hour = bucket_index("start_time", HOUR)
    last_hour = bucket_index(inclusive_end, HOUR)
    hour_indices = F.sequence(
        "stretch", F.least(F.col("stretch") + SEGMENT_HOURS - 1, last_hour)
    )
    hour = bucket_start("hour_index", HOUR)
    overlap_seconds = seconds_between(
        F.greatest("start_time", hour), F.least("end_time", shift_timestamp(hour, HOUR))
    )
    energy = F.col("mw") * (overlap_seconds / HOUR.total_seconds())
    return (
        schedules.where(F.col("start_time") < F.col("end_time"))
        .withColumn(
            "stretch",
            F.explode(F.sequence(first_hour, last_hour, F.lit(SEGMENT_HOURS))),
        )
        .repartition("stretch", "from_region", "to_region", "mw")
        .unpivot(
            ["start_time", "end_time", "mw", "stretch"],
            ["from_region", "to_region"],
            "role",
            "region",
        )
        .withColumn("hour_index", F.explode(hour_indices))
        .groupBy("region", hour.alias("hour"))
        .agg(
            F.sum(F.when(F.col("role") == "to_region", energy).otherwise(0.0)).alias(
                "imported_mwh"
            ),
            F.sum(F.when(F.col("role") == "from_region", energy).otherwise(0.0)).alias(
                "exported_mwh"
            ),
        )
    )


def best_trading_profit(
    prices: DataFrame, capacity_mwh: int = 4, spread: float = DEFAULT_SPREAD
) -> DataFrame:
    """Compute the maximum storage arbitrage profit per node, trading 1 MWh at a time with perfect foresight.

    Storage starts and ends empty. Each block of prices is reduced to a matrix of the maximum gain between
    every pair of charge levels. The matrices combine by max-plus multiplication, which is associative, so the
    blocks of a long history are solved independently and then combined.
    """
    num_levels = capacity_mwh + 1

    @F.pandas_udf("array<double>")
    def compute_block_gains(price_lists: pd.Series) -> pd.Series:
        return price_lists.map(
            lambda block: _compute_gain_matrix(block, num_levels, spread).ravel()
        )

    @F.pandas_udf("double")
    def compute_best_profit(gain_lists: pd.Series) -> pd.Series:
        return gain_lists.map(
            lambda gains: _reduce_gain_matrices(
                gains.reshape(-1, num_levels, num_levels)
            )[0, 0]
        )

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]

    valid_prices = prices.where(is_finite("price")).select(
        "node", "time", "price", "published_at"
    )
    return (
        Series.by_time(valid_prices, "node", price_revision_order())
        .rows.groupBy("node", BLOCK_COLUMN)
        .agg(
            F.count("*").alias("price_count"),
            collect_sorted("time", "price").alias("prices"),
        )
        .withColumn("gains", compute_block_gains("prices"))
        .groupBy("node")
        .agg(
            F.sum("price_count").alias("price_count"),
            F.flatten(collect_sorted(BLOCK_COLUMN, "gains")).alias("gains"),
        )
        .select(
            "node", "price_count", compute_best_profit("gains").alias("best_profit")
        )
    )


def _compute_gain_matrix(
    prices: np.ndarray, num_levels: int, spread: float
) -> np.ndarray:
    """Return the maximum gain over ``prices`` for each initial (row) and final (column) charge level."""
    levels = np.arange(num_levels)
    chunk_gains = []
    for start in range(0, len(prices), PRICES_PER_STEP):
        chunk_prices = prices[start : start + PRICES_PER_STEP, None]
        transitions = np.full((len(chunk_prices), num_levels, num_levels), -np.inf)
        transitions[:, levels, levels] = 0.0
        transitions[:, levels[:-1], levels[1:]] = -chunk_prices
        transitions[:, levels[1:], levels[:-1]] = chunk_prices - spread
        chunk_gains.append(_reduce_gain_matrices(transitions))
    return reduce(_max_plus_product, chunk_gains)


def _max_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[..., :, :, None] + second[..., None, :, :]).max(axis=-2)


def _reduce_gain_matrices(gains: np.ndarray) -> np.ndarray:
    """Combine a stack of gain matrices in order using a pairwise tree reduction."""
    while len(gains) > 1:
        num_paired = len(gains) // 2 * 2
        gains = np.concatenate(
            [
                _max_plus_product(gains[0:num_paired:2], gains[1:num_paired:2]),
                gains[num_paired:],
            ]
        )
    return gains[0]
