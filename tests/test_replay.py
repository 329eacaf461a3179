"""Tests for splitting a table into replay batches by arrival time."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import READING_TYPES, march_utc, reading, write_input
from wattshed.plans.catalog import get_all_queries


@pytest.mark.parametrize("name", ["stream_hourly_aggregates", "stream_alerts"])
def test_replay_batches_use_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch, name
):
    write_input(
        tmp_path,
        "sensor_readings",
        [reading(march_utc(f"{7 * n % 24:02}:00")) for n in range(24)],
    )
    write_input(tmp_path, "reading_types", READING_TYPES)
    original_write = DataFrameWriter.parquet

    def interrupt_after_batch_write(writer, path):
        original_write(writer, path)
        if path.endswith("/waiting"):
            batch_sizes = [
                count
                for _, count in spark.read.parquet(path)
                .groupBy("end")
                .count()
                .collect()
            ]
            raise InterruptedError(
                batch_sizes,
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupt_after_batch_write)
    with pytest.raises(InterruptedError) as exc_info:
        get_all_queries()[name](spark, str(tmp_path))
    batch_sizes, max_writers = exc_info.value.args
    assert sum(batch_sizes) == 24 and 1 < len(batch_sizes) < max_writers
