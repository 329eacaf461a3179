"""Tests that physical plans scale to large tables: shuffle counts, pushdown and broadcast limits."""

import re

import pytest

from tests.support import get_sample_data_dir
from wattshed.plans.catalog import get_all_queries
from wattshed.session import changed_settings

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        QUERIES[name](spark, get_sample_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tolerance_check", 0),
        ("enrich_readings", 0),
        ("generation_check", 0),
        ("control_limits", 1),
        ("run_rule_patterns", 1),
        ("excursion_episodes", 1),
        ("stuck_sensors", 1),
        ("dashboard_downsample", 1),
        ("cusum_drift", 1),
    ],
)
def test_shuffle_count(spark, plan_of, name, shuffles):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert steps(plan_of(name)).count("Exchange") == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("anomaly_count")
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quality_flag,0\).*GreaterThan\(time,", plan
    )
    assert "ReadSchema: struct<time:timestamp,quality_flag:int>" in plan


def test_latest_readings_apply_window_group_limit_before_shuffle(plan_of):
    operators = steps(plan_of("latest_readings_per_type"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_dimension_table_above_threshold_is_not_broadcast(plan_of, as_if_large):
    assert "BroadcastExchange" not in steps(plan_of("enrich_readings"))
