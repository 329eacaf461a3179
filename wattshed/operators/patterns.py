"""Patterns in sensor series: control limits, run rules, excursions, stuck sensors and frequency events."""

from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.columns import any_of, is_true, true_condition_names
from wattshed.functions.numbers import is_finite
from wattshed.functions.sensors import is_flagged
from wattshed.functions.times import HOUR, MINUTE, shift_timestamp, time_bucket
from wattshed.operators.bands import check_tolerance, with_bands
from wattshed.operators.cleaning import sensor_series
from wattshed.operators.joins import join_dimension
from wattshed.operators.series import Series, running_max, running_sum
from wattshed.sources.folders import materialize

# Added to limits so that floating-point error does not flag a value exactly on the limit.
LIMIT_TOLERANCE = 1e-9
NOMINAL_HZ = 60.0
FREQUENCY_BAND_HZ = 0.1
# The number of consecutive readings required by each run rule (Nelson, 1984).
RUN_LENGTHS = {"one_side": 9, "trend": 6, "alternating": 14}


def _build_lag_columns(
    col_name: str, num_lags: int, window: WindowSpec
) -> dict[str, Column]:
    """Build one column per lag. Arithmetic on lag columns is several times faster than sliding window frames."""
    return {
        f"{col_name}_{lag}": F.lag(col_name, lag).over(window)
        for lag in range(1, num_lags + 1)
    }


def _current_and_lags(col_name: str, num_lags: int) -> list[Column]:
    """Return a column and its lag columns from :func:`_build_lag_columns`, newest first."""
    return [
        F.col(col_name),
        *(F.col(f"{col_name}_{lag}") for lag in range(1, num_lags + 1)),
    ]


def control_limits(readings: DataFrame, n: int = 20, k: float = 3) -> DataFrame:
    """Flag readings more than ``k`` sample standard deviations from the mean of the sensor's previous ``n`` values.

    ``centre``, ``sigma`` and ``out_of_control`` are null until a sensor has ``n`` prior readings.
    """

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return _build_lag_columns("value", n, window)

    # Sum offsets from the previous value for numerical stability. The result is exact when all values are equal.
    previous, *older_values = _current_and_lags("value", n)[1:]
    offsets = [value - previous for value in older_values]
    offset_sum = F.col("total")
    sum_of_squares = F.col("squares")
    return (
        sensor_series(readings)
        .with_neighbours(build_lags, before=n)
        .rows.withColumns(
            {
                "total": sum(offsets),
                "squares": sum(offset * offset for offset in offsets),
            }
        )
        .select(
            "sensor_id",
            "time",
            "value",
            (previous + offset_sum / n).alias("centre"),
            F.sqrt((sum_of_squares - offset_sum * offset_sum / n) / (n - 1)).alias(
                "sigma"
            ),
        )
        .withColumn(
            "out_of_control",
            F.abs(F.col("value") - F.col("centre"))
            > k * F.col("sigma") + LIMIT_TOLERANCE,
        )
    )


def detect_patterns(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Return one row per reading and run rule matched by a run ending at that reading.

    ``one_side`` matches a run entirely above or below the nominal value, ``trend`` a strictly increasing or
    decreasing run, and ``alternating`` a run that changes direction at every step.
    """
    num_lags = max(RUN_LENGTHS.values()) - 1

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return _build_lag_columns("value", num_lags, window) | _build_lag_columns(
            "side", RUN_LENGTHS["one_side"] - 1, window
        )

    def all_same_sign(signs: list[Column]) -> Column:
        return F.abs(sum(signs)) == len(signs)

    diff_signs = [
        F.signum(later - earlier)
        for later, earlier in pairwise(_current_and_lags("value", num_lags))
    ]
    alternated_signs = [
        -sign if lag % 2 else sign for lag, sign in enumerate(diff_signs)
    ]
    rules = {
        "one_side": all_same_sign(
            _current_and_lags("side", RUN_LENGTHS["one_side"] - 1)
        ),
        "trend": all_same_sign(diff_signs[: RUN_LENGTHS["trend"] - 1]),
        "alternating": all_same_sign(
            alternated_signs[: RUN_LENGTHS["alternating"] - 1]
        ),
    }
    side = F.signum(F.col("value") - F.col("base"))
    return (
        sensor_series(readings, "reading_type")
        .transform(lambda df: with_bands(df, types).withColumn("side", side))
        .with_neighbours(build_lags, before=num_lags)
        .rows.where(any_of(rules.values()))
        .select(
            "sensor_id",
            "time",
            F.explode(true_condition_names(rules)).alias("rule"),
            "value",
        )
    )


def _with_run_start(
    series: Series, in_run: Column, continues_run: Callable[[WindowSpec], Column]
) -> DataFrame:
    """Return the rows matching ``in_run``, each with the ``start_time`` of its run.

    ``continues_run`` builds the condition under which a row extends the previous row's run.
    """
    marked = series.with_neighbours(
        lambda window: {"continues": is_true(continues_run(window))}, before=1
    )
    start_time = running_max(F.when(~F.col("continues"), F.col("time")))
    return (
        marked.where_rare(in_run)
        .accumulate(start_time=start_time)
        .to_frame()
        .drop("continues")
    )


def excursion_episodes(
    readings: DataFrame, types: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of consecutive out-of-band readings at most ``max_gap`` apart, with their peak deviation."""

    def continues_run(window: WindowSpec) -> Column:
        within_max_gap = F.col("time") <= shift_timestamp(
            F.lag("time").over(window), max_gap
        )
        return F.lag("out_of_band").over(window) & within_max_gap

    series = sensor_series(readings, "reading_type").transform(
        lambda df: check_tolerance(df, types)
    )
    return (
        _with_run_start(series, F.col("out_of_band"), continues_run)
        .groupBy("sensor_id", "start_time")
        .agg(
            F.max("time").alias("end_time"),
            F.count("*").alias("reading_count"),
            F.max(F.abs("deviation")).alias("peak_deviation"),
        )
    )


def stuck_sensors(readings: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` (two or more) equal values.

    Breaker states are excluded because they normally stay constant for days.
    """
    value = F.col("value")

    def build_lag_and_lead(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }

    non_breaker_readings = readings.where(F.lower("reading_type") != "breaker_state")
    return (
        sensor_series(non_breaker_readings)
        .with_neighbours(build_lag_and_lead, before=1, after=1)
        .where_rare((value == F.col("previous")) | (value == F.col("next")))
        .accumulate(
            start_time=running_max(
                F.when(~value.eqNullSafe(F.col("previous")), F.col("time"))
            )
        )
        .rows.groupBy("sensor_id", "start_time")
        .agg(
            F.max("time").alias("end_time"),
            F.count("*").alias("reading_count"),
            F.min(value).alias("value"),
            F.bool_or(F.col("next").isNull()).alias("ongoing"),
        )
        .where(F.col("reading_count") >= min_length)
    )


def exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key by rank, so no single task has to hold all of a key's values."""
    value_counts = df.groupBy(key_col, value_col).agg(F.count("*").alias("copies"))
    series = Series.by_rank(value_counts, key_col, [value_col])
    group_sizes = series.rows.groupBy(key_col).agg(F.sum("copies").alias("size"))
    ranked = join_dimension(
        series.accumulate(rank=running_sum("copies")).rows, group_sizes, key_col
    )
    midpoint = F.col("size") / 2
    median_rows = ranked.where(
        (F.col("rank") >= midpoint) & (F.col("rank") - F.col("copies") <= midpoint)
    )
    return median_rows.groupBy(key_col).agg(F.avg(value_col).alias("median"))


def frequency_disturbances(
    readings: DataFrame,
    nominal_hz: float = NOMINAL_HZ,
    band_hz: float = FREQUENCY_BAND_HZ,
) -> DataFrame:
    """Find runs of minutes in which the fleet frequency (the median of per-sensor means) is out of band.

    The median can only be out of band if at least half of the means are. A count prefilters to those few
    candidate minutes, so only their means need to be sorted.
    """

    def is_out_of_band(hz_col: str) -> Column:
        return F.abs(F.col(hz_col) - nominal_hz) > band_hz + LIMIT_TOLERANCE

    valid_readings = readings.where(
        (F.col("reading_type") == "frequency") & is_finite("value") & ~is_flagged()
    )
    sensor_means = valid_readings.groupBy(
        "sensor_id", time_bucket("time", MINUTE).alias("time")
    ).agg(F.avg("value").alias("hz"))
    candidate_minutes = (
        sensor_means.groupBy("time")
        .agg(F.avg(is_out_of_band("hz").cast("int")).alias("off"))
        .where("off >= 0.5")
    )
    candidate_means = materialize(
        sensor_means.join(candidate_minutes, "time", "left_semi")
    )

    # Group consecutive out-of-band minutes into events (gaps and islands).
    disturbed_minutes = (
        exact_medians(candidate_means, "time", "hz")
        .where(is_out_of_band("median"))
        .withColumn("grid", F.lit(0))
    )
    event_minutes = _with_run_start(
        Series.by_time(materialize(disturbed_minutes), "grid"),
        F.lit(True),
        lambda window: F.col("time")
        == shift_timestamp(F.lag("time").over(window), MINUTE),
    )
    return (
        join_dimension(candidate_means, event_minutes, "time", "inner")
        .groupBy("start_time")
        .agg(
            F.count_distinct("time").alias("minute_count"),
            F.min("median").alias("lowest_hz"),
            F.max("median").alias("highest_hz"),
            F.count_distinct("sensor_id").alias("sensor_count"),
        )
    )
