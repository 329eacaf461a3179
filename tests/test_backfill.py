"""Tests that the hourly rollup backfill keeps task sizes bounded."""

import pytest

from tests.support import march_utc, reading, write_input
from wattshed.plans.catalog import get_all_queries
from wattshed.session import TASK_ROWS, changed_settings
from wattshed.sources.store import Store


@pytest.mark.parametrize(
    "name",
    ["refresh_hourly_aligned", "refresh_hourly_strict_cutoff", "scheduled_grid_run"],
)
def test_backfill_aggregates_once_with_bounded_task_size(
    spark, tmp_path, monkeypatch, capsys, name
):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    write_input(
        tmp_path,
        "sensor_readings",
        [
            reading(march_utc("10:00"), sensor_id=f"S-{n}")
            for n in range(10 * num_tasks)
        ],
    )
    write_input(tmp_path, "weather_docs", [])

    def explain_and_abort(store, table, df):
        df.explain()
        raise InterruptedError(df.rdd.getNumPartitions(), df.count())

    monkeypatch.setattr(Store, "append", explain_and_abort)
    with changed_settings(spark, {TASK_ROWS.name: "10"}), pytest.raises(
        InterruptedError
    ) as exc_info:
        get_all_queries()[name](spark, str(tmp_path))
    assert exc_info.value.args == (num_tasks, 10 * num_tasks)
    assert capsys.readouterr().out.count("Aggregate(") == 2
