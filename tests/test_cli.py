"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from tests.support import march_utc, reading, values, write_input
from wattshed.cli import main
from wattshed.plans.catalog import get_all_queries
from wattshed.sources.folders import get_run_scratch_folder
from wattshed.sources.tables import HOURLY_AGGREGATES


def test_list_describes_every_query(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__ in output
        for name, query in get_all_queries().items()
    )


def test_run_passes_options_writes_output_and_cleans_up(spark, store, tmp_path):
    write_input(
        tmp_path / "input",
        "sensor_readings",
        [reading(march_utc("06:00")), reading(march_utc("11:30"))],
    )
    path_args = [
        "--data",
        str(tmp_path / "input"),
        "--store",
        store.root.path,
        "--output",
        str(tmp_path / "result"),
    ]
    main(
        [
            "run",
            "refresh_hourly_aligned",
            *path_args,
            "--as-of",
            "2024-03-14T13:00+01:00",
            "--backfill-until",
            "never",
        ]
    )
    assert values(store.read(HOURLY_AGGREGATES), "hour") == [(march_utc("11:00"),)]
    assert values(spark.read.parquet(str(tmp_path / "result"))) == values(
        store.read(HOURLY_AGGREGATES)
    )
    assert not get_run_scratch_folder(spark).exists()


def test_quality_checks_default_to_standard_checks_at_current_time(spark, tmp_path):
    write_input(
        tmp_path,
        "sensor_readings",
        [reading(march_utc("23:30")), reading(datetime.now(UTC))],
    )
    main(
        [
            "run",
            "quality_checks",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    report = values(spark.read.parquet(str(tmp_path / "result")), "check_name", "value")
    assert report == [("check_0", 1), ("check_1", 0)]


def test_exits_when_required_period_is_missing():
    with pytest.raises(SystemExit):
        main(["run", "outage_availability", "--data", "anywhere"])
