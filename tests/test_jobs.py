"""Tests for batch jobs on a persistent store: hourly refreshes, invalid row quarantine and idempotent reruns."""

import pytest

from tests.support import (
    march_utc,
    list_table_files,
    make_df,
    reading,
    make_sensor_message,
    values,
    write_input,
)
from wattshed.functions.times import HOUR
from wattshed.jobs.refresh import refresh_hourly
from wattshed.jobs.scheduled import load_weather, run_grid_job
from wattshed.operators.quality import RECENT_DATA_CHECK, QualityCheck
from wattshed.plans.catalog import get_all_queries
from wattshed.sources import tables
from wattshed.sources.inputs import read_input

QUERIES = get_all_queries()


@pytest.mark.parametrize(("align", "expected"), [(False, (30.0, 1)), (True, (20.0, 2))])
def test_refresh_truncates_oldest_hour_only_when_unaligned(
    spark, store, align, expected
):
    readings_df = make_df(
        spark,
        "sensor_readings",
        [reading(march_utc("09:10"), 10.0), reading(march_utc("09:50"), 30.0)],
    )
    for run_time in ("10:00", "11:45"):
        refresh_hourly(store, readings_df, march_utc(run_time), align=align)
    assert values(
        store.read(tables.HOURLY_AGGREGATES), "avg_value", "reading_count"
    ) == [expected]


def test_failed_check_is_recorded_without_blocking_rollup(spark, store):
    readings_df = make_df(spark, "sensor_readings", [reading(march_utc("11:30"))])
    checks = [QualityCheck("no_such_column = 1"), RECENT_DATA_CHECK]
    report_df = run_grid_job(
        store,
        readings_df,
        make_df(spark, "weather_docs", []),
        march_utc("12:00"),
        checks,
    )
    assert dict(values(report_df))["rows_inserted"] == 1
    assert values(store.read(tables.CHECK_REPORTS), "check_name", "value") == [
        ("check_0", None),
        ("check_1", 1),
    ]


def test_refresh_rewrites_only_partitions_in_lookback_window(spark, store):
    readings_df = make_df(
        spark,
        "sensor_readings",
        [reading(march_utc(f"{hour:02}:30")) for hour in range(12)],
    )
    refresh_hourly(store, readings_df, march_utc("12:00"), lookback=12 * HOUR)
    files_before = list_table_files(store, tables.HOURLY_AGGREGATES)
    refresh_hourly(store, readings_df, march_utc("12:00"))
    replaced_files = files_before - list_table_files(store, tables.HOURLY_AGGREGATES)
    assert len(files_before) == 12 and {
        file.parent.name for file in replaced_files
    } == {"utc_hour=10", "utc_hour=11"}


def test_rerun_does_not_rewrite_unchanged_weather_or_backfill(spark, store, tmp_path):
    write_input(
        tmp_path,
        "weather_docs",
        [
            {
                "doc_id": 1,
                "timestamp": march_utc("12:00"),
                "regions": [{"name": "North"}],
            }
        ],
    )
    write_input(tmp_path, "sensor_readings", [reading(march_utc("01:00"))])
    QUERIES["scheduled_grid_run"](spark, str(tmp_path), store=store.root.path)
    files_before = list_table_files(store, tables.WEATHER) | list_table_files(
        store, tables.HOURLY_AGGREGATES
    )
    write_input(tmp_path, "sensor_readings", [reading(march_utc("02:00"))])
    QUERIES["scheduled_grid_run"](spark, str(tmp_path), store=store.root.path)
    assert len(files_before) == 2 and files_before == list_table_files(
        store, tables.WEATHER
    ) | list_table_files(store, tables.HOURLY_AGGREGATES)


def test_topic_rollup_is_idempotent_and_prunes_old_partitions(spark, store, tmp_path):
    def run_rollup(run_time):
        rollup_df = QUERIES["topic_to_rollup"](
            spark, str(tmp_path), as_of=march_utc(run_time), store=store.root.path
        )
        return values(rollup_df, "hour", "reading_count", "run_time", "recent_count")

    event_times = [
        march_utc("08:00", 1),
        march_utc("10:10"),
        march_utc("10:50"),
        march_utc("13:00"),
    ]
    write_input(
        tmp_path,
        "topic_messages",
        [make_sensor_message(offset, time) for offset, time in enumerate(event_times)],
    )
    first_run_rows = [
        (march_utc("08:00", 1), 1, march_utc("12:30"), 0),
        (march_utc("10:00"), 2, march_utc("12:30"), 0),
    ]
    assert run_rollup("12:30") == run_rollup("12:30") == first_run_rows
    for file in list_table_files(store, tables.SENSOR_READINGS):
        if "03-01" in str(file):
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"not parquet")
    write_input(
        tmp_path,
        "topic_messages",
        [make_sensor_message(9, march_utc("13:05"), logged_at=march_utc("12:00"))],
    )
    assert run_rollup("13:15") == [
        *first_run_rows,
        (march_utc("13:00"), 2, march_utc("13:15"), 2),
    ]


def test_older_weather_document_does_not_overwrite_newer(spark, store):
    for doc_id in (2, 1):
        doc = {
            "doc_id": doc_id,
            "timestamp": march_utc("12:00"),
            "regions": [{"name": "North", "temp_c": -doc_id}],
        }
        load_weather(store, make_df(spark, "weather_docs", [doc]))
    assert values(store.read(tables.WEATHER), "temp_c") == [(-2.0,)]


def test_invalid_readings_are_quarantined_with_reason(spark, store, awkward_tables):
    QUERIES["validated_readings"](spark, awkward_tables, store=store.root.path)
    reason_counts = dict(
        values(store.read(tables.INVALID_READINGS).groupBy("reason").count())
    )
    too_long_reasons = {
        f"{column}_too_long" for column in ("location", "sensor_id", "unit")
    }
    assert reason_counts.keys() == {"value_null", "value_not_finite", *too_long_reasons}
    assert (
        reason_counts["value_null"]
        == read_input(spark, awkward_tables, "sensor_readings")
        .where("value IS NULL")
        .count()
    )
