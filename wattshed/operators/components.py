"""Connected components of a graph."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.session import BLOCK_ROWS
from wattshed.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for the undirected edges in the bigint columns ``a`` and ``b``.

    The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, 2020), which takes a logarithmic
    number of iterations even on long chains. Once the remaining edges fit in one block, a single task runs union-find.
    """
    max_local_edges = BLOCK_ROWS.get(edges.sparkSession)
    contractions: list[DataFrame] = []
    while (edges := materialize(_normalize_edges(edges))).count() > max_local_edges:
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )

    components = edges.coalesce(1).mapInPandas(
        _union_find, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where("a != b").distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the node with the lowest seeded hash among itself and its neighbours."""
    hash_a = F.xxhash64("a", F.lit(seed))
    hash_b = F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("first", "rank").alias("leader"))


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            parents[find_root(a)] = find_root(b)
    yield pd.DataFrame(
        {"node": list(parents), "component": [find_root(node) for node in parents]},
        dtype="int64",
    )
