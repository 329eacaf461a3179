"""Tests for data quality checks, constraints and tolerance bands."""

from itertools import permutations

from tests.support import (
    march_utc,
    make_df,
    reading,
    collect_dicts,
    run_sql,
    get_sample_data_dir,
    values,
)
from wattshed.functions.times import HOUR
from wattshed.operators.bands import check_tolerance
from wattshed.operators.quality import (
    STANDARD_CHECKS,
    QualityCheck,
    filter_flagged_readings,
    run_quality_checks,
    filter_trailing_window,
)
from wattshed.plans.catalog import get_sql_statements
from wattshed.plans.quality.queries import quality_checks
from wattshed.sources.tables import SENSOR_READINGS


def test_trailing_window_excludes_start_and_has_optional_upper_bound(spark):
    times = ["11:00", "11:00:00.000001", "12:00", "12:00:00.000001"]
    readings_df = make_df(
        spark,
        "sensor_readings",
        [reading(march_utc(time), n) for n, time in enumerate(times)],
    )
    assert values(
        filter_trailing_window(readings_df, march_utc("12:00"), HOUR), "value"
    ) == [(1,), (2,), (3,)]
    assert values(
        filter_trailing_window(readings_df, march_utc("12:00"), HOUR, bounded=True),
        "value",
    ) == [(1,), (2,)]


def test_filter_flagged_readings_keeps_only_positive_flags(spark):
    rows = [
        reading(march_utc("12:00"), quality_flag=flag) for flag in (None, -1, 0, 1, 2)
    ]
    assert values(
        filter_flagged_readings(make_df(spark, "sensor_readings", rows)), "quality_flag"
    ) == [(1,), (2,)]


def test_failing_checks_do_not_affect_other_checks(spark):
    readings_df = make_df(
        spark,
        "sensor_readings",
        [reading(march_utc("11:30")), reading(march_utc("11:40"), quality_flag=1)],
    )
    checks = [
        QualityCheck("quality_flag > 0", "works"),
        QualityCheck("value >", "unparsable"),
        QualityCheck("1 / quality_flag > 0", "raises"),
    ]
    for ordered_checks in permutations(checks):
        report_df = run_quality_checks(readings_df, march_utc("12:00"), ordered_checks)
        assert {
            row["check_name"]: (row["value"], row["failed"], bool(row["error"]))
            for row in collect_dicts(report_df)
        } == {
            "works": (1, False, False),
            "unparsable": (None, True, True),
            "raises": (None, True, True),
        }


def test_quality_report_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    recent_count, flagged_count = (
        run_sql(data_dir, get_sql_statements()[name])[0][0].as_py()
        for name in ("recent_count", "anomaly_count")
    )
    report = values(
        quality_checks(
            spark,
            data_dir,
            checks=[*STANDARD_CHECKS, QualityCheck("no_such_column IS NULL")],
        )
    )
    assert report[:2] == [
        ("check_0", recent_count, False, None),
        ("check_1", flagged_count, False, None),
    ]
    assert report[2][:3] == ("check_2", None, True)
    assert "no_such_column" in report[2][3]


def test_tolerance_band_bounds_are_inclusive(spark, types):
    frequencies = [59.8999, 59.9, 60.1, 60.1001]
    readings_df = make_df(
        spark,
        "sensor_readings",
        [
            reading(march_utc("12:00"), hz, reading_type="frequency")
            for hz in frequencies
        ],
    )
    out_of_band = dict(
        values(check_tolerance(readings_df, types), "value", "out_of_band")
    )
    assert [out_of_band[hz] for hz in frequencies] == [True, False, False, True]
