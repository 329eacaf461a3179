"""Tests for the maximum trading profit in hindsight and the day-ahead trading plan."""

import math
from datetime import timedelta
from random import Random

import pytest

from tests.support import (
    assert_close,
    march_utc,
    make_df,
    collect_dicts,
    run_sql,
    values,
)
from wattshed.models.trading_plan import derate_stations, build_trading_plan
from wattshed.operators.market import PRICES_PER_STEP, best_trading_profit
from wattshed.plans.market import queries

PRICE_HISTORIES_SQL = """
    SELECT node, list(price ORDER BY time)
    FROM (SELECT * FROM market_prices WHERE isfinite(price)
          QUALIFY row_number() OVER (PARTITION BY node, time ORDER BY published_at DESC, price DESC) = 1)
    GROUP BY node
"""


def best_profit(prices: list[float]) -> float:
    cash = [0.0] + [-math.inf] * 4
    for price in prices:
        padded_cash = [-math.inf, *cash, -math.inf]
        cash = [
            max(
                padded_cash[n + 1],
                padded_cash[n] - price,
                padded_cash[n + 2] + price - 5,
            )
            for n in range(5)
        ]
    return cash[0]


def test_best_trading_profit(spark, either_scale, data_dir):
    histories = (
        row.values() for row in run_sql(data_dir, PRICE_HISTORIES_SQL).to_pylist()
    )
    expected = [(node, len(prices), best_profit(prices)) for node, prices in histories]
    assert_close(values(queries.best_trading_profit(spark, data_dir)), expected)


def test_best_trading_profit_with_history_spanning_multiple_steps(spark):
    rng = Random(0)
    prices = [rng.uniform(-10, 40) for _ in range(2 * PRICES_PER_STEP + 3)]
    rows = [
        {"node": "N", "time": march_utc("00:00") + timedelta(minutes=n), "price": p}
        for n, p in enumerate(prices)
    ]
    result_df = best_trading_profit(make_df(spark, "market_prices", rows))
    assert_close(values(result_df), [("N", len(prices), best_profit(prices))])


def test_trading_plan_meets_demand_at_minimum_cost(spark, either_scale):
    fleet = [(10.0, 30), (22.0, 20), (40.0, 25)]
    unit_costs = [cost for cost, capacity in fleet for _ in range(capacity)]
    stations = [
        {
            "station_id": str(cost),
            "region": "R",
            "cost_per_mwh": cost,
            "capacity_mw": mw,
        }
        for cost, mw in fleet
    ]
    cases = [
        (demand, price)
        for demand in (0, 10, 45, 90)
        for price in (None, -5, 12, 25, 30, 70)
    ]
    hourly_rows = [
        {
            "region": "R",
            "hour": march_utc(f"{hour:02}:00"),
            "demand_mw": demand,
            "price": price,
        }
        for hour, (demand, price) in enumerate(cases)
    ]
    plan_df = build_trading_plan(
        make_df(spark, "region string, hour timestamp, demand_mw double", hourly_rows),
        make_df(
            spark, "region string, hour timestamp, price double", hourly_rows
        ).dropna(),
        make_df(spark, "grid_stations", stations),
    )
    for row, (demand, price) in zip(
        collect_dicts(plan_df.orderBy("hour")), cases, strict=True
    ):
        assert (
            row["output_mw"] + row["purchase_mw"] + row["unserved_mw"] - row["sale_mw"]
            == demand
        )
        if price is None:
            assert (row["unserved_mw"], row["net_cost"]) == (
                max(demand - 75, 0),
                sum(unit_costs[:demand]),
            )
        else:
            candidate_costs = [
                sum(unit_costs[:mw]) + (demand - mw) * (price - 5 * (mw > demand))
                for mw in range(76)
            ]
            assert row["net_cost"] == pytest.approx(min(candidate_costs))


def test_derate_stations_discounts_capacity_by_risk_and_excludes_active_outages(spark):
    stations_df = make_df(
        spark,
        "grid_stations",
        [{"station_id": name, "capacity_mw": 100} for name in "abc"],
    )
    outages_df = make_df(
        spark, "outages", [{"station_id": "c", "start_time": march_utc("10:00")}]
    )
    risks = [
        {"station_id": "a", "day": march_utc("00:00", day).date(), "probability": p}
        for day, p in [(1, 0.5), (2, 0.25)]
    ]
    risks = make_df(spark, "station_id string, day date, probability double", risks)
    derated_df = derate_stations(stations_df, outages_df, risks, march_utc("12:00"))
    assert values(derated_df, "station_id", "capacity_mw") == [("a", 75.0), ("b", 75.0)]
