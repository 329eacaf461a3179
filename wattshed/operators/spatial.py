"""Geospatial neighbour search and clustering that avoid all-pairs comparison, even for densely clustered points."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column
from wattshed.functions.geo import (
    AXES,
    chord_distance,
    arc_to_chord_length,
    great_circle_distance,
    has_valid_coordinates,
    position,
    vector_length,
)
from wattshed.functions.times import bucket_index, shift_timestamp
from wattshed.operators.components import connected_components
from wattshed.operators.ranking import top_n_per_key
from wattshed.sources.folders import materialize
from wattshed.sources.frames import union_all

# The sites of two bounding boxes are compared pairwise once either box has at most this many.
SMALL_BOX_MAX_SITES = 16


def _struct_per_axis(axis_expr) -> Column:
    return F.struct(*(axis_expr(axis).alias(axis) for axis in AXES))


def _grid_cell(site: ColumnOrName, cell_size: Column | float) -> Column:
    """Return the index of the 3D grid cell that contains ``site``."""
    return _struct_per_axis(lambda axis: F.floor(as_column(site)[axis] / cell_size))


def _explode_neighbor_cells(
    df: DataFrame,
    site_col: str,
    search_radius: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``search_radius`` of ``site_col`` along every axis."""
    for axis in AXES:
        min_cell, max_cell = (
            F.floor((F.col(site_col)[axis] + sign * search_radius) / cell_size)
            for sign in (-1, 1)
        )
        df = df.withColumn(axis, F.explode(F.sequence(min_cell, max_cell)))
    return df.withColumn("cell", F.struct(*AXES)).drop(*AXES)


def _bounding_box() -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        _struct_per_axis(lambda axis: F.min(f"site.{axis}")).alias("low"),
        _struct_per_axis(lambda axis: F.max(f"site.{axis}")).alias("high"),
    ]


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return vector_length(
        [
            F.greatest(a.low[i] - b.high[i], b.low[i] - a.high[i], F.lit(0.0))
            for i in AXES
        ]
    )


def _max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between two bounding boxes."""
    return vector_length(
        [F.greatest(a.high[i] - b.low[i], b.high[i] - a.low[i]) for i in AXES]
    )


def station_sites(stations: DataFrame) -> DataFrame:
    """Return (station_id, site) for stations with valid coordinates."""
    return stations.where(has_valid_coordinates()).select(
        "station_id", position().alias("site")
    )


def nearest_stations(
    stations: DataFrame, k: int = 3, radius_m: int = 50_000
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_m``, ranked by distance in whole metres, then ID.

    Stations without valid coordinates are excluded. Sites are counted in grids of doubling cell size. The smallest
    cell containing a site and ``k`` other stations bounds its search radius, so the radius is small in dense areas and
    large only in sparse ones. Among co-located stations, only the first ``k + 1`` can be selected as neighbours.
    """
    sites = station_sites(stations)
    cell_sizes = [
        2**level for level in range(1, math.ceil(math.log2(radius_m + 2)) + 1)
    ]
    candidates = (
        materialize(top_n_per_key(sites, ["site"], ["station_id"], k + 1))
        .withColumn("side", F.explode(F.lit(cell_sizes)))
        .withColumn("cell", _grid_cell("site", F.col("side")))
    )
    dense_cells = (
        candidates.groupBy("side", "cell")
        .agg(F.count("*").alias("n"), *_bounding_box())
        .where(F.col("n") > k)
    )

    # Pad the search radius by a metre to include stations that tie after distances are rounded.
    point_box = F.struct(F.col("site").alias("low"), F.col("site").alias("high"))
    search_radius = (
        F.least(
            F.min(_max_box_distance(point_box, F.struct("low", "high"))),
            F.lit(radius_m),
        )
        + 1.001
    )
    query_points = (
        candidates.where("position = 1")
        .join(dense_cells, ["side", "cell"], "left")
        .groupBy(F.col("site").alias("origin"))
        .agg(search_radius.alias("reach"))
        .withColumn(
            "side",
            F.array_min(
                F.filter(
                    F.lit(cell_sizes), lambda cell_size: cell_size >= F.col("reach")
                )
            ),
        )
    )
    matches = (
        _explode_neighbor_cells(query_points, "origin", F.col("reach"), F.col("side"))
        .join(candidates, ["side", "cell"])
        .select(
            F.col("origin").alias("site"),
            F.col("station_id").alias("neighbour_id"),
            F.floor(great_circle_distance("origin", "site") + 0.5).alias("distance_m"),
        )
        .where(F.col("distance_m") <= radius_m)
    )
    order_by = ["distance_m", "neighbour_id"]
    neighbours = sites.join(
        top_n_per_key(matches, ["site"], order_by, k + 1), "site"
    ).where("station_id != neighbour_id")
    return top_n_per_key(neighbours, ["station_id"], order_by, k).select(
        "station_id", "position", "neighbour_id", "distance_m"
    )


def cluster_events(
    events: DataFrame, radius_m: float, max_delay: timedelta
) -> DataFrame:
    """Label events (id, time, realm, site) with a ``cluster`` ID that identifies their connected component.

    Two events are linked if they share a ``realm`` and are at most ``radius_m`` and ``max_delay`` apart. Space and
    time are bucketed into cells small enough that the events in each cell form a clique. Each clique becomes a
    single graph node with a bounded number of neighbours.
    """
    chord_radius = arc_to_chord_length(radius_m)
    cell_size = chord_radius / math.sqrt(3)
    clique_key = ["realm", "period", "cell"]
    events = materialize(
        events.withColumns(
            {
                "period": bucket_index("time", max_delay),
                "cell": _grid_cell("site", cell_size),
            }
        )
    )
    cliques = events.groupBy(*clique_key).agg(F.min("id").alias("clique"))
    sites = events.groupBy(*clique_key, "site").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    edges = _find_linked_cliques(
        materialize(sites.join(cliques, clique_key).drop("cell")),
        cell_size,
        chord_radius,
        max_delay,
    )
    clusters = cliques.join(
        connected_components(edges).toDF("clique", "component"), "clique", "left"
    )
    labels = clusters.select(
        *clique_key, F.coalesce("component", "clique").alias("cluster")
    )
    return events.join(labels, clique_key).drop("period", "cell")


def _aggregate_boxes(sites: DataFrame, cell_size: float, output_col: str) -> DataFrame:
    """Aggregate each clique's sites per grid cell into a struct of their bounding box, time range and count."""
    cell_cols = [
        _grid_cell("site", cell_size).alias("cell"),
        _grid_cell("site", 2 * cell_size).alias("parent"),
    ]
    boxes = sites.groupBy("realm", "period", "clique", *cell_cols).agg(
        *_bounding_box(),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count("*").alias("size"),
    )
    return boxes.select(F.struct("*").alias(output_col))


def _find_linked_cliques(
    sites: DataFrame, cell_size: float, radius: float, max_delay: timedelta
) -> DataFrame:
    """Return an edge (a, b) for each pair of linked cliques.

    Most pairs are accepted or pruned by their bounding boxes. For the rest, sites are compared pairwise if either box
    is small; otherwise the boxes are subdivided at half the cell size and rechecked. Box ``a`` is never in a later
    period than box ``b``.
    """
    a, b = F.col("a"), F.col("b")
    within_delay = b["first"] <= shift_timestamp(a["last"], max_delay)
    pairs = _join_adjacent_boxes(sites, cell_size, radius)
    edge_dfs = []
    while True:
        pairs = materialize(
            pairs.where(within_delay & (_min_box_distance(a, b) <= radius))
        )
        all_in_radius = _max_box_distance(a, b) <= radius
        has_small_box = F.least(a["size"], b["size"]) <= SMALL_BOX_MAX_SITES
        site_pairs = pairs.where(~all_in_radius & has_small_box)
        for box_col in ("a", "b"):
            member_sites = sites.select(
                F.struct("*", _grid_cell("site", cell_size).alias("parent")).alias(
                    "part"
                )
            )
            site_pairs = _subdivide_boxes(site_pairs, box_col, member_sites)
        for linked in (
            pairs.where(all_in_radius),
            site_pairs.where(within_delay & (chord_distance(a.site, b.site) <= radius)),
        ):
            edge_dfs.append(linked.select(a.clique.alias("a"), b.clique.alias("b")))

        pairs = pairs.where(~all_in_radius & ~has_small_box)
        if pairs.isEmpty():
            return union_all(edge_dfs)
        edge_dfs = [materialize(union_all(edge_dfs).distinct())]
        is_known_edge = (a.clique == F.col("known_a")) & (b.clique == F.col("known_b"))
        pairs = pairs.join(
            edge_dfs[0].toDF("known_a", "known_b"), is_known_edge, "left_anti"
        )
        cell_size = cell_size / 2
        for box_col in ("a", "b"):
            pairs = _subdivide_boxes(
                pairs, box_col, _aggregate_boxes(sites, cell_size, "part")
            )


def _join_adjacent_boxes(
    sites: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Join each clique's bounding box to nearby boxes in the same or next period, returning each pair once."""
    a, b = F.col("a"), F.col("b")
    search_radius = radius + cell_size
    probes = _explode_neighbor_cells(
        _aggregate_boxes(sites, cell_size, "a"),
        "a.low",
        search_radius,
        2 * search_radius,
    )
    probes = probes.withColumn("period", F.explode(F.array(a.period, a.period + 1)))
    join_condition = (
        (a.realm == b.realm)
        & (F.col("period") == b.period)
        & (F.col("cell") == _grid_cell(b.low, 2 * search_radius))
    )
    pairs = probes.join(_aggregate_boxes(sites, cell_size, "b"), join_condition)
    return pairs.where((a.period < b.period) | (a.clique < b.clique)).select(a, b)


def _subdivide_boxes(pairs: DataFrame, box_col: str, children: DataFrame) -> DataFrame:
    """Replace the box in ``box_col`` with its children (sub-boxes or sites), producing one row per child."""
    box, child = F.col(box_col), F.col("part")
    joined = pairs.join(
        children, (box.clique == child.clique) & (box.cell == child.parent)
    )
    return joined.withColumn(box_col, child).drop("part")
