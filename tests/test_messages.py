"""Tests that check message values against exact decimal arithmetic and payloads against an independent JSON parser."""

import json
import math
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from tests.support import (
    assert_close,
    march_utc,
    make_df,
    collect_dicts,
    run_sql,
    values,
)
from wattshed.functions.numbers import decimal_product
from wattshed.plans.generation.queries import power_messages
from wattshed.plans.readings.queries import sensor_messages
from wattshed.sources.topics import from_kafka_records, to_kafka_records


def compute_rounded_product(places: int, *factors: float | None) -> float | None:
    if any(factor is None or not math.isfinite(factor) for factor in factors):
        return None
    with localcontext(prec=100):
        product = math.prod(Decimal(repr(factor)) for factor in factors)
        return float(product.quantize(Decimal(10) ** -places, ROUND_HALF_EVEN))


def assert_payloads_round_trip(messages: list[dict]) -> None:
    for message in messages:
        decoded = json.loads(message.pop("payload"))
        assert decoded["time"].endswith("+00:00")
        assert decoded | {"time": datetime.fromisoformat(decoded["time"])} == message


def test_sensor_messages(spark, as_if_large, data_dir):
    reference = run_sql(
        data_dir,
        """SELECT time, station_id || '-' || upper(reading_type) AS sensor_id, station_id, station_name,
                  reading_type, value, t.unit, quality_flag
           FROM sensor_readings JOIN reading_types t USING (reading_type)
           JOIN grid_stations ON station_id || '-' = regexp_replace(sensor_id, '[^-]*$', '')""",
    )
    expected = [
        tuple((row | {"value": compute_rounded_product(4, row["value"])}).values())
        for row in reference.to_pylist()
    ]
    messages_df = sensor_messages(spark, data_dir)
    assert_close(values(messages_df.drop("payload")), expected)
    assert_payloads_round_trip(collect_dicts(messages_df))


def test_power_messages(spark, as_if_large, data_dir):
    reference = run_sql(
        data_dir,
        """SELECT time, station_id, station_name, station_type,
                  CASE WHEN isfinite(capacity_mw) THEN capacity_mw END AS capacity, capacity_factor
           FROM power_generation JOIN grid_stations USING (station_id) WHERE isfinite(capacity_factor)""",
    )
    expected = [
        (
            *fields,
            compute_rounded_product(2, capacity, factor),
            capacity,
            compute_rounded_product(4, factor),
        )
        for *fields, capacity, factor in (row.values() for row in reference.to_pylist())
    ]
    messages_df = power_messages(spark, data_dir)
    assert_close(values(messages_df.drop("payload")), expected)
    assert_payloads_round_trip(collect_dicts(messages_df))


def test_decimal_product_matches_exact_decimal_rounding(spark):
    pairs = [
        (1.0, 2.675),
        (0.1, 0.05),
        (33.3, 0.45),
        (1340.0, 0.1 + 0.2),
        (100 / 3, 0.75),
        (1e30, 0.5),
        (-1.0, 0.125),
    ]
    df = make_df(spark, "a double, b double", [{"a": a, "b": b} for a, b in pairs])
    for a, b, product in values(df.select("*", decimal_product(df.a, df.b, places=2))):
        assert product == compute_rounded_product(2, a, b)


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = make_df(
        spark,
        "topic string, payload string",
        [{"topic": "t", "payload": '{"name":"Ø😀"}'}],
    )
    metadata_exprs = (
        "3 AS partition",
        "7L AS offset",
        "TIMESTAMP '2024-03-14 12:00:00Z' AS timestamp",
    )
    consumed_df = from_kafka_records(
        to_kafka_records(messages_df).selectExpr("*", *metadata_exprs)
    )
    assert values(consumed_df) == [("t", 3, 7, march_utc("12:00"), '{"name":"Ø😀"}')]
