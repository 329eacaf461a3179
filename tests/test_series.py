"""Tests that block-partitioned series match plain window functions and split skewed keys."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import march_utc, make_df, values
from wattshed.operators.patterns import exact_medians
from wattshed.operators.ranking import MAP_SIDE_RANK_LIMIT, first_per_key, top_n_per_key
from wattshed.operators.series import (
    BLOCK_COLUMN,
    Series,
    find_skewed_keys,
    running_max,
    running_min,
    running_sum,
)
from wattshed.session import changed_settings

SCHEMA = "key string, time timestamp, value bigint"


def make_reference_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a few small keys and one hot key that has a burst, gaps and many duplicate timestamps."""
    rng = Random(0)
    seconds = [rng.randrange(3600) for _ in range(500)] + [
        rng.randrange(10**6) for _ in range(100)
    ]
    keys = ["hot"] * len(seconds)
    keys, seconds = keys + ["hot"] * 300 + list("abc") * 10, seconds + [
        77
    ] * 300 + list(range(30))
    records = [
        {
            "key": key,
            "time": march_utc("00:00") + timedelta(seconds=second),
            "value": rng.choice([None, *range(9)]),
        }
        for key, second in zip(keys, seconds, strict=True)
    ]
    return make_df(spark, SCHEMA, records)


@pytest.fixture
def series(rows, as_if_large):
    return Series.by_time(rows, "key", prefer=["value"])


@pytest.fixture(scope="module")
def distinct(rows):
    return first_per_key(rows, ["key", "time"], ["value"])


def test_small_input_is_not_split(rows):
    assert not Series.by_time(rows, "key").is_cut


def test_only_skewed_key_is_split_into_small_blocks(rows, series):
    assert values(find_skewed_keys(rows, "key"), "key") == [("hot",)]
    assert (
        max(
            count
            for (count,) in values(
                series.rows.groupBy("key", BLOCK_COLUMN).count(), "count"
            )
        )
        < 80
    )


def test_large_keys_are_split_even_when_evenly_distributed(spark, as_if_large):
    df = spark.range(20 * 2000).selectExpr(
        "string(id % 20) AS key", "timestamp_seconds(id) AS time"
    )
    assert find_skewed_keys(df, "key").count() == 20


def test_series_deduplicates_by_key_and_time(series, distinct):
    assert values(series.to_frame()) == values(distinct)


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (25, 3)])
def test_window_frames_span_block_boundaries(series, distinct, before, after):
    def build_columns(window):
        return {
            "around": F.collect_list("time").over(window.rowsBetween(-before, after))
        }

    expected_df = distinct.withColumns(build_columns(make_reference_window()))
    assert values(
        series.with_neighbours(build_columns, before, after).to_frame()
    ) == values(expected_df)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_blocks(series, distinct, backwards):
    running_window = (
        make_reference_window().rowsBetween(0, Window.unboundedFollowing)
        if backwards
        else make_reference_window()
    )
    expected_df = distinct.select(
        "*",
        *(
            aggregate("value").over(running_window)
            for aggregate in (F.sum, F.min, F.max)
        )
    )
    aggregates = {
        "sum": running_sum("value"),
        "min": running_min("value"),
        "max": running_max("value"),
    }
    assert values(series.accumulate(backwards, **aggregates).to_frame()) == values(
        expected_df
    )

    ranked_series = Series.by_rank(distinct, "key", ["time"])
    assert ranked_series.rows.select(BLOCK_COLUMN).distinct().count() > 4
    assert values(
        ranked_series.accumulate(backwards, **aggregates).to_frame()
    ) == values(expected_df)


def test_exact_medians(rows, as_if_large):
    non_null_df = rows.dropna()
    assert values(exact_medians(non_null_df, "key", "value")) == values(
        non_null_df.groupBy("key").agg(F.median("value"))
    )


def test_top_n_per_key_above_map_side_rank_limit(spark, rows):
    expected = values(top_n_per_key(rows, ["key"], ["time", "value"], 5))
    with changed_settings(spark, {MAP_SIDE_RANK_LIMIT.name: "2"}):
        assert values(top_n_per_key(rows, ["key"], ["time", "value"], 5)) == expected
