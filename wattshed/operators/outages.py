"""Outage analysis: downtime, pre-outage anomalies and incident clustering."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.geo import position
from wattshed.functions.sensors import has_station_id, is_flagged, extract_station_id
from wattshed.functions.times import (
    DAY,
    MINUTE,
    timestamp_lit,
    seconds_between,
    shift_timestamp,
    utc_hour,
)
from wattshed.operators.bands import check_tolerance
from wattshed.operators.joins import join_dimension
from wattshed.operators.series import Series, running_max, running_min, running_sum
from wattshed.operators.spatial import cluster_events, station_sites
from wattshed.sources.folders import materialize
from wattshed.sources.frames import union_all

READING_COUNT_COLUMNS = ("reading_count", "flagged_count", "out_of_band_count")


def forced(outages: DataFrame) -> DataFrame:
    return outages.where(F.col("kind") == "forced")


def merge_outage_intervals(
    outages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Merge each station's overlapping or adjacent outage intervals, clipped to the given period.

    A sweep line keeps a running count of open reports, which avoids a self-join.
    """
    clipped = outages.select(
        "station_id",
        F.greatest("start_time", timestamp_lit(start)).alias("start_time"),
        F.least("end_time", timestamp_lit(end)).alias("end_time"),
    ).where(F.col("station_id").isNotNull() & (F.col("start_time") < F.col("end_time")))
    deltas = (
        clipped.unpivot("station_id", ["start_time", "end_time"], "edge", "time")
        .groupBy("station_id", "time")
        .agg(
            F.sum(F.when(F.col("edge") == "start_time", 1).otherwise(-1)).alias("step")
        )
    )
    return (
        Series.by_time(deltas, "station_id")
        .accumulate(open_reports=running_sum("step"))
        .where("open_reports IN (0, step)")
        .accumulate(
            start_time=running_max(F.when(F.col("open_reports") > 0, F.col("time")))
        )
        .where("open_reports = 0")
        .rows.select("station_id", "start_time", F.col("time").alias("end_time"))
    )


def availability(
    outages: DataFrame, stations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each registered station's outage interval count, downtime and availability over a period."""
    duration_seconds = seconds_between("start_time", "end_time")
    downtime = (
        merge_outage_intervals(outages, start, end)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("spell_count"),
            F.sum(duration_seconds).alias("down_seconds"),
            F.max(duration_seconds).alias("longest_spell_seconds"),
        )
    )
    return (
        stations.select("station_id")
        .join(downtime, "station_id", "left")
        .fillna(0)
        .withColumn(
            "availability", 1 - F.col("down_seconds") / (end - start).total_seconds()
        )
    )


def pre_outage_anomalies(
    outages: DataFrame,
    readings: DataFrame,
    types: DataFrame,
    lead_time: timedelta = DAY,
) -> DataFrame:
    """Return the station's reading counts and first warning time in the ``lead_time`` before each outage.

    Each count is the difference of two running totals, which avoids a range join between readings and outages.
    """
    lookback_start = shift_timestamp("start_time", -lead_time).alias("since")
    lookback_windows = outages.select(
        "outage_id", "station_id", "start_time", lookback_start
    )
    boundaries = lookback_windows.select(
        "station_id", F.explode(F.array("since", "start_time")).alias("time")
    )
    totals = materialize(
        _reverse_running_totals(boundaries.dropna(), check_tolerance(readings, types))
    )
    start_totals = F.col("earlier")
    end_totals = F.col("later")
    return (
        lookback_windows.join(
            totals.toDF("station_id", "since", "earlier"),
            ["station_id", "since"],
            "left",
        )
        .join(
            totals.toDF("station_id", "start_time", "later"),
            ["station_id", "start_time"],
            "left",
        )
        .select(
            "outage_id",
            "station_id",
            "start_time",
            *(
                F.zeroifnull(start_totals[name] - end_totals[name]).alias(name)
                for name in READING_COUNT_COLUMNS
            ),
            F.when(
                start_totals.warning < F.col("start_time"), start_totals.warning
            ).alias("first_warning_time"),
        )
    )


def _reverse_running_totals(boundaries: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``totals`` for each (station_id, time) boundary: reading counts and first warning from then on."""
    # In hours that contain no boundary, reading times can be truncated to the hour for map-side aggregation.
    boundary_hours = materialize(
        boundaries.select(
            "station_id", utc_hour(), F.lit(True).alias("is_split")
        ).distinct()
    )
    station_readings = readings.where(has_station_id()).select(
        extract_station_id(),
        utc_hour(),
        F.col("time").alias("taken_at"),
        "quality_flag",
        "out_of_band",
    )
    bucket_time = F.when(F.col("is_split"), F.col("taken_at")).otherwise(F.col("hour"))
    bucketed = join_dimension(
        station_readings, boundary_hours, ["station_id", "hour"]
    ).withColumn("time", bucket_time)
    timeline = (
        union_all([bucketed, boundaries])
        .groupBy("station_id", "time")
        .agg(
            F.bool_or(F.col("taken_at").isNull()).alias("is_asked"),
            F.count("taken_at").alias("reading_count"),
            F.count_if(is_flagged()).alias("flagged_count"),
            F.count_if("out_of_band").alias("out_of_band_count"),
            F.min(F.when(is_flagged() | F.col("out_of_band"), F.col("taken_at"))).alias(
                "warning"
            ),
        )
    )
    running_sums = {name: running_sum(name) for name in READING_COUNT_COLUMNS}
    return (
        Series.by_time(materialize(timeline), "station_id")
        .accumulate(backwards=True, warning=running_min("warning"), **running_sums)
        .where("is_asked")
        .rows.select(
            "station_id",
            "time",
            F.struct("warning", *READING_COUNT_COLUMNS).alias("totals"),
        )
    )


def outage_incidents(
    outages: DataFrame,
    stations: DataFrame,
    radius_m: float = 20_000,
    max_delay: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Cluster forced outages into incidents: connected components of outages close in start time and location.

    Outages at a station without coordinates can only be linked to other outages at that station.
    """
    events = join_dimension(
        forced(outages), station_sites(stations), "station_id"
    ).select(
        F.col("outage_id").alias("id"),
        F.col("start_time").alias("time"),
        "station_id",
        _outage_blocking_key().alias("realm"),
        F.coalesce("site", position(F.lit(0.0), F.lit(0.0))).alias("site"),
    )
    clustered = materialize(
        cluster_events(events, radius_m, max_delay).select(
            "id", "time", "station_id", "cluster"
        )
    )
    incidents = clustered.groupBy("cluster").agg(
        F.min("id").alias("incident_id"),
        F.count("*").alias("outage_count"),
        F.count_distinct("station_id").alias("station_count"),
        F.min("time").alias("incident_start"),
    )
    return (
        clustered.select(F.col("id").alias("outage_id"), "cluster")
        .join(incidents, "cluster")
        .drop("cluster")
    )


def _outage_blocking_key() -> Column:
    """Return the clustering blocking key: shared by all geolocated outages, else per station, else per outage."""
    return (
        F.when(F.col("site").isNotNull(), "map")
        .when(
            F.col("station_id").isNotNull(), F.concat(F.lit("station "), "station_id")
        )
        .otherwise(F.concat(F.lit("outage "), "outage_id"))
    )
