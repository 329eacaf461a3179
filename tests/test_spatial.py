"""Tests for nearest-neighbour search and connected components on dense, skewed and long-chain inputs."""

from random import Random

from tests.support import (
    assert_same_rows,
    march_utc,
    make_df,
    run_sql,
    values,
    write_input,
)
from wattshed.functions.times import MINUTE
from wattshed.operators.components import connected_components
from wattshed.plans.assets.queries import nearest_stations, outage_incidents
from wattshed.plans.catalog import get_sql_statements

DEGREES_PER_KM = 1 / 111.19492664


def make_stations(coordinates: list[tuple[float, float]]) -> list[dict]:
    return [
        {"station_id": f"S{n}", "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coordinates)
    ]


def test_nearest_stations_in_clusters_of_varying_density(spark, tmp_path):
    rng = Random(0)
    coordinates = [(10.0, 20.0)] * 40 + [
        (90.0, 0.0),
        (89.9, 170.0),
        (0.0, 180.0),
        (0.0, -179.99),
        (-45.0, 0.0),
    ]
    for width in (1e-5, 1e-3, 0.1, 3):
        coordinates += [
            (10 + rng.uniform(0, width), 20 + rng.uniform(0, width)) for _ in range(120)
        ]
    write_input(
        tmp_path,
        "grid_stations",
        make_stations(rng.sample(coordinates, len(coordinates))),
    )
    assert_same_rows(
        nearest_stations(spark, str(tmp_path)),
        run_sql(tmp_path, get_sql_statements()["nearest_stations"]),
    )


def test_outage_incidents_for_dense_station_lines_near_distance_threshold(
    spark, either_scale, tmp_path
):
    """Bounding-box checks are inconclusive for diagonal lines of stations, which forces repeated splitting."""
    rng = Random(0)
    offsets_km = [0, 19.99, 40.01, 59.98, 80.3]
    coordinates = [
        (
            (along_km + across_km) * DEGREES_PER_KM / 2**0.5,
            (along_km - across_km) * DEGREES_PER_KM / 2**0.5,
        )
        for across_km in offsets_km
        for along_km in (rng.uniform(0, 8) for _ in range(120))
    ]
    stations = make_stations(coordinates)
    outages = [
        {
            **station,
            "outage_id": n,
            "kind": "forced",
            "start_time": march_utc("10:20") + rng.randrange(15) * MINUTE,
        }
        for n, station in enumerate(stations)
    ]
    write_input(tmp_path, "grid_stations", stations)
    write_input(tmp_path, "outages", outages)
    expected = run_sql(tmp_path, get_sql_statements()["outage_incidents"])
    assert len(expected["incident_id"].unique()) == 3
    assert_same_rows(outage_incidents(spark, str(tmp_path)), expected)


def test_connected_components_of_long_chain_star_and_pairs(spark, either_scale):
    chain = Random(0).sample(range(600), 600)
    groups = [chain, list(range(1000, 1200)), *([n, -n] for n in range(2000, 2050))]
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((group[0], node) for group in groups[1:] for node in group),
    ]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in pairs]
    )
    component_by_node = dict(values(connected_components(edges_df)))
    assert all(
        len({component_by_node[node] for node in group}) == 1 for group in groups
    )
    assert len(set(component_by_node.values())) == len(groups)
