"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import collect_dicts, run_sql
from wattshed.plans.quality.queries import arrival_lag_approx


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_arrival_lag(spark, as_if_large, data_dir):
    lags_by_day = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT time, received_at FROM sensor_readings"
    ).to_pylist():
        lags_by_day[row["received_at"].date()].append(
            (row["received_at"] - row["time"]).total_seconds()
        )
    for row in collect_dicts(arrival_lag_approx(spark, data_dir)):
        sorted_lags = sorted(lags_by_day.pop(row["day"]))
        assert (row["reading_count"], row["max_lag_seconds"]) == (
            len(sorted_lags),
            sorted_lags[-1],
        )
        assert row["late_count"] == sum(lag >= 7200 for lag in sorted_lags)
        assert row["early_count"] == sum(lag < 0 for lag in sorted_lags)
        for column, quantile in [
            ("p50_seconds", 0.5),
            ("p99_seconds", 0.99),
            ("p999_seconds", 0.999),
        ]:
            assert_near_quantile(row[column], sorted_lags, quantile, 0.0005)
    assert not lags_by_day
