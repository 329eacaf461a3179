"""Additive forecast model: a linear trend plus hour-of-week seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.times import (
    EPOCH,
    HOUR,
    WEEK,
    bucket_index,
    bucket_start,
    to_utc,
)

HOURS_PER_WEEK = WEEK // HOUR


def forecast_seasonal(
    hourly: DataFrame, key_col: str, value_col: str, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Return (key, hour, trend, forecast) for each whole hour within ``horizon``, starting from ``as_of``.

    ``hourly`` has one row per key and ``hour``; keys with fewer than two rows are dropped. The history is aggregated
    to sufficient statistics per key and hour of the week. Both the trend line and the mean residuals are derived
    from these, so the input is scanned only once.
    """
    first_hour = -((EPOCH - to_utc(as_of)) // HOUR)
    x = bucket_index("hour", HOUR) - first_hour
    y = F.col(value_col)
    slot_stats = hourly.groupBy(
        key_col, F.pmod(x, F.lit(HOURS_PER_WEEK)).alias("slot")
    ).agg(
        F.count("*").alias("n"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
    )

    # Each key has at most 168 slots. Its total sums of squares are the within-slot plus the between-slot sums.
    n = F.col("n")
    key_window = Window.partitionBy(key_col)
    mean_x, mean_y = (
        F.sum(n * F.col(axis)).over(key_window) / F.sum(n).over(key_window)
        for axis in ("x", "y")
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    offsets = F.struct(dx.alias("dx"), dy.alias("dy"))
    trend_fits = (
        slot_stats.withColumns({"mean_x": mean_x, "mean_y": mean_y})
        .groupBy(key_col, "mean_x", "mean_y")
        .agg(
            F.sum(n).alias("hours"),
            F.try_divide(
                F.sum(F.col("sxy") + n * dx * dy), F.sum(F.col("sxx") + n * dx * dx)
            ).alias("slope"),
            F.map_from_entries(F.collect_list(F.struct("slot", offsets))).alias(
                "slots"
            ),
        )
        .where("hours >= 2")
    )

    hours_ahead = F.col("ahead")
    slope = F.col("slope")
    trend = F.col("mean_y") + slope * (hours_ahead - F.col("mean_x"))
    slot_offsets = F.try_element_at("slots", hours_ahead % HOURS_PER_WEEK)
    forecast_steps = F.sequence(F.lit(0).cast("bigint"), F.lit(horizon // HOUR - 1))
    return trend_fits.withColumn("ahead", F.explode(forecast_steps)).select(
        key_col,
        bucket_start(hours_ahead + first_hour, HOUR).alias("hour"),
        trend.alias("trend"),
        (trend + F.zeroifnull(slot_offsets.dy - slope * slot_offsets.dx)).alias(
            "forecast"
        ),
    )
