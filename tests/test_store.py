"""Tests for table store writes, reads and crash recovery."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import march_utc, list_table_files, make_df, reading, values
from wattshed.session import changed_settings
from wattshed.sources import folders
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.sql_catalog import SqlCatalog
from wattshed.sources.store import KeyViolationError, Store
from wattshed.sources.tables import SENSOR_READINGS

NOTES_TABLE = TableDefinition(
    "raw.notes",
    "id string, time timestamp, n int",
    key=("id", "time"),
    time_column="time",
)


def notes(spark, *rows):
    """Build a notes DataFrame from (id, day of March, n) tuples."""
    return make_df(
        spark,
        NOTES_TABLE.columns,
        [
            {"id": note_id, "time": march_utc("12:00", day), "n": n}
            for note_id, day, n in rows
        ],
    )


def test_unwritten_table_reads_as_empty(store):
    assert store.read(NOTES_TABLE).columns == ["id", "time", "n"]
    assert store.read(NOTES_TABLE).count() == 0


def test_upsert_updates_inserts_and_preserves_other_rows(spark, store):
    store.upsert(NOTES_TABLE, notes(spark, ("a", 1, 1), ("b", 1, 1), ("z", 2, 1)))
    other_partition_files = {
        file
        for file in list_table_files(store, NOTES_TABLE)
        if "03-02" in file.parent.name
    }
    for _ in range(2):
        assert store.upsert(NOTES_TABLE, notes(spark, ("b", 1, 2), ("c", 1, 2))) == 2
        assert values(store.read(NOTES_TABLE), "id", "n") == [
            ("a", 1),
            ("b", 2),
            ("c", 2),
            ("z", 1),
        ]
    assert other_partition_files and other_partition_files <= list_table_files(
        store, NOTES_TABLE
    )


@pytest.mark.parametrize("update", [[("a", 1, 2), ("a", 1, 3)], [(None, 1, 2)]])
def test_upsert_rejects_duplicate_or_null_keys(spark, store, update):
    store.upsert(NOTES_TABLE, notes(spark, ("a", 1, 1)))
    with pytest.raises(KeyViolationError):
        store.upsert(NOTES_TABLE, notes(spark, *update))
    assert values(store.read(NOTES_TABLE), "id", "n") == [("a", 1)]


def test_upsert_recovers_without_data_loss_after_crash_empties_partition(
    spark, store, monkeypatch
):
    store.upsert(NOTES_TABLE, notes(spark, ("a", 1, 1), ("b", 1, 1)))

    def crash_during_publish(*_):
        for file in list_table_files(store, NOTES_TABLE):
            file.unlink()
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "_publish", crash_during_publish)
        store.upsert(NOTES_TABLE, notes(spark, ("b", 1, 2)))

    restarted_store = Store(spark, store.root.path)
    restarted_store.upsert(NOTES_TABLE, notes(spark, ("b", 1, 3)))
    restarted_store.upsert(NOTES_TABLE, notes(spark, ("c", 2, 1)))
    assert values(restarted_store.read(NOTES_TABLE), "id", "n") == [
        ("a", 1),
        ("b", 3),
        ("c", 1),
    ]


def test_orphaned_files_from_killed_write_are_not_committed(spark, store):
    notes_df = notes(spark, ("a", 1, 1))
    # Simulate orphaned output from a task that finished before its job was killed.
    NOTES_TABLE.to_stored(notes_df).write.partitionBy("utc_date").parquet(
        (store.folder(NOTES_TABLE) / "_temporary/0/task_0").path
    )
    store.insert_new(NOTES_TABLE, notes_df)
    assert values(store.read(NOTES_TABLE), "id") == [("a",)]


def test_merge_keeps_preferred_row_regardless_of_arrival_order(spark, store):
    for batch in ([("a", 1, 5), ("a", 1, 7), ("b", 1, 1)], [("a", 1, 6), ("b", 1, 2)]):
        store.merge(NOTES_TABLE, notes(spark, *batch), [F.desc("n")])
    assert values(store.read(NOTES_TABLE), "id", "n") == [("a", 7), ("b", 2)]


def test_merge_rewrites_only_changed_partitions(spark, store):
    store.merge(
        NOTES_TABLE, notes(spark, ("a", 1, 5), ("b", 1, 5), ("c", 2, 5)), [F.desc("n")]
    )
    files_before = list_table_files(store, NOTES_TABLE)
    store.merge(
        NOTES_TABLE, notes(spark, ("a", 1, 5), ("b", 1, 4), ("c", 2, 6)), [F.desc("n")]
    )
    assert [
        file.parent.name for file in files_before - list_table_files(store, NOTES_TABLE)
    ] == ["utc_date=2024-03-02"]


def test_append_missing_preserves_duplicates_and_existing_rows(spark, store):
    for note_ids in ("aab", "aaac", "aaac"):
        store.append_missing(
            NOTES_TABLE, notes(spark, *((note_id, 1, 1) for note_id in note_ids))
        )
    assert values(store.read(NOTES_TABLE), "id") == list(zip("aaabc"))


def test_insert_new_skips_existing_keys_including_nulls(spark, store):
    store.insert_new(NOTES_TABLE, notes(spark, ("a", 1, 1), ("a", 1, 1), (None, 1, 1)))
    store.insert_new(
        NOTES_TABLE,
        notes(spark, ("a", 1, 9), (None, 1, 9), ("b", 2, 1)),
        stamped_by="time",
    )
    assert values(store.read(NOTES_TABLE), "id", "n") == [(None, 1), ("a", 1), ("b", 1)]


def test_delete_rows_handles_partial_and_full_partition_deletes(spark, store):
    store.append(
        NOTES_TABLE,
        notes(
            spark, ("a", 1, 0), ("b", 2, 0), ("c", 2, 1), ("d", 2, None), ("e", 3, 1)
        ),
    )
    for _ in range(2):
        store.delete_rows(NOTES_TABLE, F.col("n") == 0)
        assert values(store.read(NOTES_TABLE), "id") == [("c",), ("d",), ("e",)]


def test_delete_rows_with_dynamic_partition_overwrite(spark, store):
    store.append(NOTES_TABLE, notes(spark, ("a", 1, 0), ("b", 2, 1)))
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store.delete_rows(NOTES_TABLE, F.col("n") == 0)
    assert values(store.read(NOTES_TABLE), "id") == [("b",)]


def test_files_are_sorted_by_sensor_then_time_descending(spark, store):
    rows = [
        reading(march_utc(f"{hour:02}:00"), sensor_id=f"S-{hour % 3}")
        for hour in range(24)
    ]
    store.append(SENSOR_READINGS, make_df(spark, "sensor_readings", rows))
    (file,) = list_table_files(store, SENSOR_READINGS)
    sort_keys = [
        (row["sensor_id"], -row["time"].hour)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_range_scan_prunes_partitions(spark, store):
    store.append(NOTES_TABLE, notes(spark, ("a", 1, 1), ("b", 2, 1), ("c", 3, 1)))
    for file in list_table_files(store, NOTES_TABLE):
        if "03-02" not in file.parent.name:
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"not parquet")
    assert values(
        store.scan(NOTES_TABLE, march_utc("00:00", 2), march_utc("00:00", 3)), "id"
    ) == [("b",)]


def test_scan_supports_open_ended_ranges(spark, store):
    store.append(NOTES_TABLE, notes(spark, ("a", 1, 1), ("b", 2, 1)))
    assert values(store.scan(NOTES_TABLE, start=march_utc("12:00", 2)), "id") == [
        ("b",)
    ]
    assert values(store.scan(NOTES_TABLE, end=march_utc("12:00", 2)), "id") == [("a",)]
    assert values(store.scan(NOTES_TABLE, start=march_utc("12:00", 9))) == []


def test_sql_reads_partitions_added_after_table_creation(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store"))
    store.append(NOTES_TABLE, notes(spark, ("a", 1, 1)))
    table_name = SqlCatalog(store.root).create_table(NOTES_TABLE)
    assert spark.table(table_name).count() == 1
    store.append(NOTES_TABLE, notes(spark, ("b", 2, 1)))
    assert values(spark.sql(f"SELECT id FROM {table_name}")) == [("a",), ("b",)]


def test_materialize_writes_under_checkpoint_dir(spark):
    (file,) = folders.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(folders.CHECKPOINT_DIR_KEY) in file


def test_scratch_folder_rejects_paths_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        folders.ScratchFolder(spark, str(tmp_path))


def test_shared_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_location(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
