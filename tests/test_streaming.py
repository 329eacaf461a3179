"""Micro-batch tests for streaming jobs: output timing, state eviction and recovery after a failure."""

import json
import shutil
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    READING_TYPES,
    march_utc,
    list_table_files,
    reading,
    make_sensor_message,
    values,
    write_input,
)
from wattshed.plans.catalog import get_all_queries, get_sql_statements
from wattshed.session import REPLAY_BATCHES, changed_settings
from wattshed.sources import tables
from wattshed.sources.inputs import stream_input
from wattshed.sources.store import Store
from wattshed.streaming.ingest import DEMAND_ROUTE, SENSOR_ROUTE, ingest_stream
from wattshed.streaming.job import StreamJob
from wattshed.streaming.windows import stream_sliding_aggregates

QUERIES = get_all_queries()
STATEMENTS = get_sql_statements()


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Provide a helper that writes a file of readings, runs a job on the new input and returns its output table."""
    data_dir = tmp_path / "input"
    write_input(data_dir, "reading_types", READING_TYPES)

    def run_query(query_name, *readings):
        write_input(data_dir, "sensor_readings", list(readings))
        return QUERIES[query_name](spark, str(data_dir), store=store.root.path)

    return run_query


@pytest.fixture
def stops(monkeypatch):
    """Fail each batch once before its first rewrite is published and once after processing, restarting each time."""
    run_available = StreamJob.run_available
    foreach_batch = DataStreamWriter.foreachBatch
    publish = Store._publish
    injected_failures, current = set(), {}

    def fail_once(*failure_point):
        if failure_point not in injected_failures:
            injected_failures.add(failure_point)
            raise ConnectionError("stopped")

    def flaky_foreach_batch(writer, handler):
        def flaky_handler(batch_df, batch_id):
            current["batch"] = batch_id
            handler(batch_df, batch_id)
            fail_once("after", batch_id)

        return foreach_batch(writer, flaky_handler)

    def flaky_publish(*args):
        fail_once("during", current["batch"])
        publish(*args)

    def run_with_restarts(job):
        for _ in range(12):
            with suppress(StreamingQueryException):
                return run_available(job)
        return run_available(job)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)
    monkeypatch.setattr(Store, "_publish", flaky_publish)
    monkeypatch.setattr(StreamJob, "run_available", run_with_restarts)
    return injected_failures


def test_new_message_rewrites_only_affected_silver_partition(spark, tmp_path, store):
    def run_pipeline(*messages):
        write_input(tmp_path, "topic_messages", list(messages))
        gold_df = QUERIES["messages_to_gold"](
            spark, str(tmp_path), store=store.root.path
        )
        return list_table_files(store, tables.CLEAN_READINGS), values(
            gold_df, "bronze_count", "silver_count"
        )

    write_input(tmp_path, "reading_types", READING_TYPES)
    before, _ = run_pipeline(
        make_sensor_message(1, march_utc("08:00")),
        make_sensor_message(2, march_utc("09:00")),
    )
    after, counts = run_pipeline(
        make_sensor_message(3, march_utc("09:30")),
        make_sensor_message(4, march_utc("09:30")),
    )
    assert [file.parent.name for file in before - after] == ["utc_hour=9"]
    assert counts == [(4, 3)]


def test_new_reading_rewrites_only_affected_live_state_bucket(store, deliver):
    deliver(
        "stream_live_state",
        *(reading(march_utc("08:00"), sensor_id=f"S-{i}") for i in range(20)),
    )
    before = list_table_files(store, tables.LIVE_STATE)
    assert (
        deliver(
            "stream_live_state", reading(march_utc("09:00"), sensor_id="S-1")
        ).count()
        == 20
    )
    assert (
        len(before) > 5
        and len(before - list_table_files(store, tables.LIVE_STATE)) == 1
    )


def test_publishing_resumes_from_checkpoint(spark, tmp_path, store):
    data_dir, counter = tmp_path / "input", count()
    for table_name in ("grid_stations", "power_generation"):
        write_input(data_dir, table_name, [])
    for size in (2, 0, 1):
        write_input(
            data_dir,
            "sensor_readings",
            [reading(march_utc("12:00"), next(counter)) for _ in range(size)],
        )
        published_df = QUERIES["publish_telemetry"](
            spark, str(data_dir), sensor_topic="lab", store=store.root.path
        )
    assert values(published_df, "topic", "amount") == [
        ("lab", 0),
        ("lab", 1),
        ("lab", 2),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_hourly_aggregates",
        "stream_alerts",
        "stream_silence_alerts",
        "stream_breaker_changes",
    ],
)
def test_out_of_order_reading_is_quarantined(store, deliver, name):
    def breaker_reading(time, value):
        return reading(
            march_utc(time), value, reading_type="breaker_state", quality_flag=1
        )

    with changed_settings(store.spark, {REPLAY_BATCHES.name: "1"}):
        before = values(
            deliver(name, breaker_reading("03:00", 1), breaker_reading("20:00", 1))
        )
    assert values(deliver(name, breaker_reading("03:01", 0))) == before
    ((reason, record),) = values(
        store.read(tables.OUT_OF_ORDER_READINGS), "reason", "record"
    )
    assert reason == "overtaken" and "03:01:10" in record


def test_running_job_quarantines_out_of_order_readings(spark, tmp_path, store):
    write_input(tmp_path, "sensor_readings", [reading(march_utc("20:00"))])
    (query,) = stream_sliding_aggregates(
        store, stream_input(spark, str(tmp_path), "sensor_readings")
    ).start("1 second")
    try:
        query.processAllAvailable()
        write_input(
            tmp_path,
            "sensor_readings",
            [reading(march_utc("18:00")), reading(march_utc("17:59"))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        store.read(tables.SLIDING_AGGREGATES).groupBy().sum("reading_count")
    ) == [(8,)]
    assert store.read(tables.OUT_OF_ORDER_READINGS).count() == 1


def test_no_new_alerts_after_end_of_input(spark, tmp_path, store, deliver):
    deliver("stream_alerts", reading(march_utc("09:05"), 250.0))
    alerts = values(
        QUERIES["stream_alerts"](
            spark, str(tmp_path / "input"), store=store.root.path, end_of_input=True
        )
    )
    assert (
        len(alerts) == 1
        and values(deliver("stream_alerts", reading(march_utc("20:00")))) == alerts
    )
    assert values(store.read(tables.OUT_OF_ORDER_READINGS), "reason") == [
        ("job_closed",)
    ]


def test_alert_is_emitted_only_after_allowed_lateness(deliver):
    deliver("stream_alerts", reading(march_utc("09:05"), 250.0))
    delayed_reading = reading(
        march_utc("09:14:59"), quality_flag=1, received_at=march_utc("11:14:58")
    )
    assert values(deliver("stream_alerts", delayed_reading)) == []
    alerts = deliver(
        "stream_alerts", reading(march_utc("11:15"), received_at=march_utc("11:15"))
    )
    assert values(alerts) == [
        (
            "ST-1-VOLTAGE",
            march_utc("09:00"),
            2,
            1,
            1,
            march_utc("09:05"),
            march_utc("09:14:59"),
        )
    ]


def test_silence_alert_is_emitted_before_sensor_resumes(deliver):
    def send_reading(sensor_id, time):
        return values(
            deliver(
                "stream_silence_alerts",
                reading(
                    march_utc(time), sensor_id=sensor_id, received_at=march_utc(time)
                ),
            )
        )

    assert send_reading("a", "09:00") == send_reading("b", "11:00") == []
    assert send_reading("b", "11:01") == [("a", march_utc("09:00"), None)]
    assert send_reading("a", "12:00") == [("a", march_utc("09:00"), march_utc("12:00"))]


def test_breaker_changes_follow_event_time_order(deliver):
    def send_state(event_time, value, received_at):
        row = reading(
            march_utc(event_time),
            value,
            reading_type="breaker_state",
            received_at=march_utc(received_at),
        )
        return values(
            deliver("stream_breaker_changes", row), "time", "change", "previous_since"
        )

    assert (
        send_state("06:00", 1, "06:00")
        == send_state("09:30", 0, "09:30")
        == send_state("09:10", 0, "10:00")
        == []
    )
    assert send_state("11:40", 1, "11:40") == [
        (march_utc("09:10"), "opened", march_utc("06:00"))
    ]


def test_running_job_consumes_new_messages(spark, tmp_path, store):
    data_dir = tmp_path / "input"
    write_input(data_dir, "topic_messages", [])
    job = ingest_stream(
        store, stream_input(spark, str(data_dir), "topic_messages"), DEMAND_ROUTE
    )
    (query,) = job.start(every="1 second")
    try:
        # Synthetic test message.
        payload = json.dumps({"time": "2024-03-14T12:00:00Z", "region": "North"})
        metadata = {"topic": DEMAND_ROUTE.topic, "partition_id": 0, "message_offset": 0}
        write_input(
            data_dir,
            "topic_messages",
            [{**metadata, "logged_at": march_utc("12:00"), "payload": payload}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(tables.POWER_DEMAND), "time", "region") == [
        (march_utc("12:00"), "North")
    ]
