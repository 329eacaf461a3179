"""Predict the probability of a next-day forced outage with logistic regression on a station's recent health."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.functions.times import DAY, timestamp_lit, utc_day
from wattshed.operators.outages import forced
from wattshed.sources.folders import materialize

# Maximum number of preceding days in the rolling mean that each day's health is compared with.
RECENT_DAYS = 3
# Scale up the wear level so regularization favours it over its noisier change. The effect fades with more data.
WEAR_WEIGHT = 10


def build_labelled_days(health: DataFrame, outages: DataFrame) -> DataFrame:
    """Return ``features`` and the label ``failed`` per station and day: whether a forced outage starts the next day."""
    pre_outage_days = (
        forced(outages)
        .select("station_id", F.date_sub(utc_day("start_time"), 1).alias("day"))
        .distinct()
    )
    # The square root spreads out small health losses, which account for most days.
    wear = F.sqrt(1 - F.col("health_index") / 100)
    lookback_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-RECENT_DAYS, -1)
    )
    return (
        health.where(F.col("health_index").isNotNull())
        .withColumn(
            "features",
            F.array(
                WEAR_WEIGHT * wear,
                F.zeroifnull(wear - F.avg(wear).over(lookback_window)),
            ),
        )
        .join(
            pre_outage_days.withColumn("failed", F.lit(True)),
            ["station_id", "day"],
            "left",
        )
        .select(
            "station_id",
            "day",
            "health_index",
            is_true("failed").alias("failed"),
            "features",
        )
    )


def failure_probability(
    health: DataFrame, outages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return (station_id, day, health_index, failed, probability) for every day with a health index.

    The model is trained only on days whose following day had ended by ``as_of``. If the training set does not
    contain both classes, every day gets the smoothed failure rate.
    """
    days = materialize(build_labelled_days(health, outages)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    training = days.where(F.col("day") <= utc_day(timestamp_lit(as_of - 2 * DAY)))
    day_count, failure_count = training.agg(F.count("*"), F.count_if("failed")).first()
    if 0 < failure_count < day_count:
        # Regularization equivalent to a few rows keeps coefficients finite on small datasets and fades on large ones.
        regression = LogisticRegression(
            regParam=2 / day_count, standardization=False, probabilityCol="chances"
        )
        model = regression.fit(
            training.withColumn("label", F.col("failed").cast("double"))
        )
        days = model.transform(days)
        probability = vector_to_array(F.col("chances"))[1]
    else:
        probability = F.lit((failure_count + 0.5) / (day_count + 1))
    return days.select(
        "station_id", "day", "health_index", "failed", probability.alias("probability")
    )
