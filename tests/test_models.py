"""Tests for trained models: accuracy on held-out data and absence of look-ahead leakage."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    compute_roc_auc,
    assert_close,
    assert_same_rows,
    march_utc,
    make_df,
    run_sql,
    get_sample_data_dir,
    values,
)
from wattshed.models import load_shapes
from wattshed.models.failure import failure_probability
from wattshed.models.load_shapes import cluster_load_shapes, daily_shapes
from wattshed.plans import defaults
from wattshed.plans.catalog import get_all_queries, get_sql_statements
from wattshed.sources.folders import materialize
from wattshed.sources.inputs import read_input
from wattshed.sources.tables import LOAD_SHAPE_CENTROIDS

QUERIES = get_all_queries()
# Maximum forecast error as a fraction of the running-mean baseline's error, keyed by horizon in minutes.
MAX_ERROR_BY_HORIZON = {15: 0.2, 60: 0.25, 1440: 0.7, 10080: 0.9}
BACKTEST_ROWS_SQL = """
    WITH actuals AS (
        SELECT region, time, avg(demand_mw) AS actual_mw,
               avg(avg(demand_mw)) OVER (PARTITION BY region ORDER BY time) AS baseline_mw
        FROM power_demand WHERE isfinite(demand_mw) GROUP BY region, time
    ), targets AS (
        SELECT *, unnest([15, 60, 1440, 10080]) AS horizon_minutes FROM actuals WHERE time >= '2024-03-08'
    )
    SELECT t.region, t.time AS target_time, horizon_minutes, t.actual_mw, a.baseline_mw
    FROM targets t ASOF JOIN actuals a ON t.region = a.region AND t.time - to_minutes(horizon_minutes) >= a.time
"""
MAX_LEDGER_ERROR_BY_HORIZON = {15: 0.2, 60: 0.25, 1440: 0.8, 10080: 1.1}
LEDGER_ROWS_SQL = """
    WITH actuals AS (
        SELECT region, time, avg(demand_mw) AS actual_mw,
               avg(avg(demand_mw)) OVER (PARTITION BY region ORDER BY time) AS baseline_mw
        FROM power_demand WHERE isfinite(demand_mw) GROUP BY region, time
    ), issues AS (
        SELECT *, issued_at + to_minutes(horizon_minutes) AS target_time
        FROM (SELECT DISTINCT region FROM actuals),
             generate_series(TIMESTAMPTZ '2024-03-01', TIMESTAMPTZ '2024-03-15', INTERVAL 1 HOUR) hours(issued_at),
             unnest([15, 60, 1440, 10080]) horizons(horizon_minutes)
    )
    SELECT i.*, past.baseline_mw, outcome.actual_mw
    FROM issues i ASOF JOIN actuals past ON i.region = past.region AND issued_at >= past.time
    LEFT JOIN actuals outcome ON i.region = outcome.region AND target_time = outcome.time
"""


def sum_errors_by_horizon(df):
    return dict(
        values(
            df.groupBy("horizon_minutes").agg(
                F.sum(F.abs(df.forecast_mw - df.actual_mw))
            )
        )
    )


def test_load_shapes_are_assigned_to_nearest_centroid(spark, store):
    data_dir = get_sample_data_dir("sf0.01")
    demand_df = read_input(spark, data_dir, "power_demand")
    result_df = QUERIES["load_shape_clusters"](spark, data_dir, store=store.root.path)
    days_pdf = result_df.join(
        daily_shapes(demand_df).drop("mean_mw"), ["region", "day"]
    ).toPandas()
    shapes = np.stack(days_pdf["shape"])
    centroids = np.stack(
        [shapes[days_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    assert shapes.mean(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == days_pdf.cluster).all()
    assert distances.min(axis=1) == pytest.approx(days_pdf.distance.to_numpy())
    assert (days_pdf.distance**2).sum() < 0.5 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    assert np.array(
        [row[-1] for row in values(store.read(LOAD_SHAPE_CENTROIDS))]
    ) == pytest.approx(centroids)
    assert_close(
        values(cluster_load_shapes(demand_df.repartition(5)).days), values(result_df)
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(load_shapes, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_load_shapes(
            read_input(spark, get_sample_data_dir("sf0.01"), "power_demand"), starts=1
        )


@pytest.mark.parametrize("distinct_shapes", [1, 2, 4])
def test_rare_shapes_form_separate_clusters(spark, distinct_shapes):
    peak_hours = [0] * 25 + list(range(1, distinct_shapes))
    rows = [
        {
            "region": "R",
            "time": march_utc(f"{hour:02}:00", day),
            "demand_mw": 1 + (hour == peak_hour) * 10.0**peak_hour,
        }
        for day, peak_hour in enumerate(peak_hours, start=1)
        for hour in range(24)
    ]
    days_df = cluster_load_shapes(make_df(spark, "power_demand", rows[1:])).days
    assert days_df.count() == len(peak_hours) - 1
    assert values(days_df.select("cluster").distinct()) == [
        (cluster,) for cluster in range(distinct_shapes)
    ]


def test_failure_probability_auc_and_calibration_on_held_out_days(spark):
    data_dir = get_sample_data_dir("sf0.1")
    result_df = QUERIES["failure_probability"](spark, data_dir)
    labels_sql = f"""
        SELECT station_id, day, health_index,
               EXISTS (FROM outages o
                       WHERE kind = 'forced' AND o.station_id = h.station_id AND start_time::DATE = day + 1) AS failed
        FROM ({get_sql_statements()["equipment_health"]}) h
        WHERE health_index IS NOT NULL AND day BETWEEN '2024-03-09' AND '2024-03-13'
    """
    assert_same_rows(result_df.drop("probability"), run_sql(data_dir, labels_sql))
    days_pdf = result_df.toPandas()
    assert (
        compute_roc_auc(days_pdf.probability, days_pdf.failed)
        > compute_roc_auc(-days_pdf.health_index, days_pdf.failed) - 0.02
    )
    assert days_pdf.probability.mean() == pytest.approx(
        days_pdf.failed.mean(), abs=0.05
    )


def test_outages_after_training_cutoff_do_not_affect_probabilities(spark):
    rng = Random(0)
    health_rows = [
        {
            "station_id": f"S{station}",
            "day": march_utc("00:00", day).date(),
            "health_index": rng.uniform(40, 100),
        }
        for station in range(20)
        for day in range(1, 14)
    ]
    health_df = make_df(
        spark, "station_id string, day date, health_index double", health_rows
    )
    outages = [
        {
            "station_id": row["station_id"],
            "kind": "forced",
            "start_time": march_utc("00:00", row["day"].day + 1),
        }
        for row in health_rows
        if row["health_index"] < 55
    ]

    def predict_probabilities(outage_rows):
        scored_df = failure_probability(
            health_df, make_df(spark, "outages", outage_rows), march_utc("00:00", 10)
        )
        return values(scored_df, "station_id", "day", "probability")

    training_outages = [
        outage for outage in outages if outage["start_time"] < march_utc("00:00", 10)
    ]
    assert_close(
        predict_probabilities(training_outages), predict_probabilities(outages)
    )
    assert {probability for *_, probability in predict_probabilities([])} == {0.5 / 161}
