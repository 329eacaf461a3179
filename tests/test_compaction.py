"""Tests for small-file compaction."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import march_utc, list_table_files, make_df, reading, values
from wattshed.jobs.compaction import compact
from wattshed.sources.store import Store
from wattshed.sources.tables import SENSOR_READINGS

READINGS_WITH_RECEIVED_AT = replace(
    SENSOR_READINGS, columns=f"{SENSOR_READINGS.columns}, received_at timestamp"
)


def load(spark, store, hour):
    rows = [
        reading(march_utc(f"{hour:02}:00", day), sensor_id=f"S-{n % 3}")
        for day in (12, 13, 14)
        for n in range(4)
    ]
    store.append(READINGS_WITH_RECEIVED_AT, make_df(spark, "sensor_readings", rows))


@pytest.fixture
def rows(spark, store):
    for hour in range(3):
        load(spark, store, hour)
    return values(store.read(READINGS_WITH_RECEIVED_AT))


def test_compacts_closed_partitions_once_and_preserves_all_columns(spark, store, rows):
    current_day_files = {
        file
        for file in list_table_files(store, SENSOR_READINGS)
        if "03-14" in str(file)
    }
    report_df = compact(store, SENSOR_READINGS, march_utc("00:00"))
    assert values(report_df, "finished", "files_before", "files_after") == [
        (False, 3, 3),
        (True, 3, 1),
        (True, 3, 1),
    ]
    assert values(store.read(READINGS_WITH_RECEIVED_AT)) == rows
    files = list_table_files(store, SENSOR_READINGS)
    assert current_day_files < files
    for file in files - current_day_files:
        sort_keys = [
            (row["sensor_id"], -row["time"].hour)
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    compact(store, SENSOR_READINGS, march_utc("00:00"))
    assert list_table_files(store, SENSOR_READINGS) == files


def test_recovers_without_data_loss_from_failure_after_partition_delete(
    spark, store, rows, monkeypatch
):
    def delete_partition_and_fail(*_):
        for file in list_table_files(store, SENSOR_READINGS):
            if "03-12" in str(file):
                file.unlink()
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "_publish", delete_partition_and_fail)
        compact(store, SENSOR_READINGS, march_utc("00:00"))
    compact(store, SENSOR_READINGS, march_utc("00:00"))
    assert values(store.read(READINGS_WITH_RECEIVED_AT)) == rows
    load(spark, store, 5)
    assert store.read(SENSOR_READINGS).count() == len(rows) + 12


def test_each_partition_is_staged_and_published_by_a_separate_task(
    store, rows, monkeypatch
):
    original_publish = Store._publish
    staged_files = []

    def spy_publish(self, table, staging_dir):
        staged_files.extend(Path(staging_dir.path).rglob("*.parquet"))
        original_publish(self, table, staging_dir)

    monkeypatch.setattr(Store, "_publish", spy_publish)
    compact(store, SENSOR_READINGS, march_utc("00:00", 15))
    for files in (staged_files, list_table_files(store, SENSOR_READINGS)):
        assert len({file.name.split("-")[1] for file in files}) == len(files) == 3
