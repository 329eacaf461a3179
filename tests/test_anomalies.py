"""Tests for anomaly detectors that cannot be expressed in SQL, using pure-Python reference implementations."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.support import (
    compute_roc_auc,
    assert_close,
    march_utc,
    make_df,
    reading,
    run_sql,
    get_sample_data_dir,
    values,
)
from wattshed.models.isolation import isolation_scores
from wattshed.operators import drift
from wattshed.operators.baselines import robust_control_limits
from wattshed.plans.anomalies import queries
from wattshed.sources.folders import materialize

CONTROL_CHART_READINGS_SQL = """
    SELECT sensor_id, time, (value - base) / half_width AS z
    FROM (SELECT * FROM sensor_readings WHERE isfinite(value)
          QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY quality_flag, value, reading_type) = 1)
    JOIN reading_types USING (reading_type)
    WHERE coalesce(quality_flag, 0) <= 0
    ORDER BY time
"""
COMPLETE_HOURS_SQL = """
    SELECT station_id, hour, max(deviation) AS worst_deviation
    FROM (SELECT regexp_replace(sensor_id, '-[^-]*$', '') AS station_id, date_trunc('hour', time) AS hour,
                 abs(avg(value) - base) / half_width AS deviation
          FROM sensor_readings JOIN reading_types USING (reading_type)
          WHERE isfinite(value) AND contains(sensor_id, '-')
          GROUP BY station_id, hour, reading_type, base, half_width)
    GROUP BY ALL HAVING count(*) = 5
"""


def compute_sigma_clipped_stats(sample: list[float]) -> tuple:
    retained, iterations = sample, 0
    while True:
        mean, sigma = statistics.mean(retained), (
            statistics.stdev(retained) if len(retained) > 1 else None
        )
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * (sigma or 0) + 1e-9
        ]
        if len(inliers) == len(retained):
            return len(retained), len(sample) - len(retained), iterations, mean, sigma
        retained, iterations = inliers, iterations + 1


def test_cusum_drift(spark, either_scale, data_dir):
    states = defaultdict(lambda: (0.0, 0.0, 0))
    expected = []
    for sensor_id, time, z in (
        row.values()
        for row in run_sql(data_dir, CONTROL_CHART_READINGS_SQL).to_pylist()
    ):
        upper_sum, lower_sum, run_length = states[sensor_id]
        upper_sum, lower_sum, run_length = states[sensor_id] = (
            max(0, upper_sum + z - 0.5),
            max(0, lower_sum - z - 0.5),
            run_length + 1,
        )
        if max(upper_sum, lower_sum) > 5.000001:
            expected.append(
                (
                    sensor_id,
                    time,
                    "up" if upper_sum > lower_sum else "down",
                    max(upper_sum, lower_sum),
                    run_length,
                )
            )
            del states[sensor_id]
    assert expected
    assert_close(values(queries.cusum_drift(spark, data_dir)), expected)


def test_steady_drift_across_many_blocks_needs_no_extra_passes(
    spark, as_if_large, types, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        drift, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    rows = [
        reading(march_utc("00:00") + timedelta(seconds=20 * n), 235.0)
        for n in range(50 * 40)
    ]
    expected = [("ST-1-VOLTAGE", row["time"], "up", 5.5, 11) for row in rows[10::11]]
    assert_close(
        values(drift.cusum_alarms(make_df(spark, "sensor_readings", rows), types)),
        expected,
    )
    assert len(materialized_dfs) == 3


def test_block_transfer_function_matches_sequential_run_from_any_initial_state():
    rng, chart = Random(0), drift.DEFAULT_CHART
    for _ in range(300):
        mean, stddev = rng.choice([0, 0.5, -0.52, 1]), rng.choice([0, 0.05, 1])
        scores = [rng.gauss(mean, stddev) for _ in range(rng.choice([1, 5, 400]))]
        scores[rng.randrange(len(scores))] = rng.choice([0, 0, 1e300, -math.inf])
        transfer = chart.transfer(np.array(scores))
        for initial_state in (
            [0, 0],
            [rng.uniform(0, 5), 0],
            [rng.uniform(0, 5), rng.uniform(0, 5)],
        ):
            assert drift._apply_transfer(initial_state, transfer) == pytest.approx(
                chart.run(scores, *initial_state)[-1][2:], abs=1e-9
            )


@pytest.mark.parametrize("outlier", [1e200, -1.7e308])
def test_robust_control_limits_exclude_extreme_outliers(spark, either_scale, outlier):
    sample = [230 + n % 7 / 10 for n in range(200)]
    rows = [
        reading(march_utc("00:00") + timedelta(minutes=n), value)
        for n, value in enumerate([*sample, outlier])
    ]
    expected = [
        ("ST-1-VOLTAGE", 200, 1, 1, statistics.mean(sample), statistics.stdev(sample))
    ]
    assert_close(
        values(robust_control_limits(make_df(spark, "sensor_readings", rows))), expected
    )


def test_robust_control_limits(spark, either_scale, data_dir):
    samples = run_sql(
        data_dir,
        "SELECT sensor_id, list(value) FROM sensor_readings WHERE isfinite(value) GROUP BY 1",
    )
    expected = [
        (sensor_id, *compute_sigma_clipped_stats(sample))
        for sensor_id, sample in (row.values() for row in samples.to_pylist())
    ]
    assert_close(values(queries.robust_control_limits(spark, data_dir)), expected)


def test_robust_control_limits_exclude_masked_outliers(spark, either_scale):
    samples = {
        "hot": [0.1] * 300 + [10.0**power for power in range(1, 13, 2)],
        "single": [7.0],
        "even": [0.1] * 3,
    }
    rows = [
        reading(march_utc("00:00"), value, sensor_id=sensor_id)
        for sensor_id, sample in samples.items()
        for value in sample
    ]
    assert values(robust_control_limits(make_df(spark, "sensor_readings", rows))) == [
        ("even", 3, 0, 0, 0.1, 0.0),
        ("hot", 300, 6, 6, 0.1, 0.0),
        ("single", 1, 0, 0, 7.0, None),
    ]


def test_isolation_scores_cover_complete_hours(spark, data_dir):
    expected = [
        tuple(row.values()) for row in run_sql(data_dir, COMPLETE_HOURS_SQL).to_pylist()
    ]
    assert_close(
        values(queries.isolation_scores(spark, data_dir).drop("score")), expected
    )


def test_isolation_scores_rank_anomalous_hours_above_normal_hours(spark):
    scores = queries.isolation_scores(spark, get_sample_data_dir("sf0.01")).toPandas()
    assert scores.score.between(0, 1, inclusive="right").all()
    unambiguous = scores[~scores.worst_deviation.between(1, 3, inclusive="right")]
    assert compute_roc_auc(unambiguous.score, unambiguous.worst_deviation > 3) > 0.95


def test_isolation_scores_are_independent_of_partitioning(spark):
    rng = Random(0)
    points = [[rng.gauss(0, 1), 5.0] for _ in range(400)] + [[9.0, 5.0]] * 2
    features_df = make_df(
        spark,
        "id int, features array<double>",
        [{"id": n, "features": p} for n, p in enumerate(points)],
    )
    scores = values(isolation_scores(features_df, ["id"]))
    assert scores == values(isolation_scores(features_df.repartition(3), ["id"]))
    assert scores[-1][1] == scores[-2][1] > max(score for _, score in scores[:-2])


def test_isolation_scores_handle_single_row(spark):
    ((_, score),) = values(
        isolation_scores(spark.sql("SELECT 1 AS id, array(2D) AS features"), ["id"])
    )
    assert 0 < score <= 1
