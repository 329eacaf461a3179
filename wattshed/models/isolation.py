"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are scored as anomalies."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.columns import all_of
from wattshed.functions.numbers import is_finite
from wattshed.functions.sensors import has_station_id, extract_station_id
from wattshed.functions.times import utc_hour
from wattshed.operators.bands import collect_reading_types
from wattshed.sources.folders import materialize

# Each tree is a perfect binary tree in heap layout: node i splits ``features[i]`` at threshold ``cuts[i]`` and has
# children 2i + 1 and 2i + 2. Unsplit nodes route every row left, so all rows reach the leaf level, which stores
# the path lengths.
TREE_SCHEMA = (
    "tree bigint, features array<int>, cuts array<double>, path_lengths array<double>"
)


def station_hour_features(readings: DataFrame, reading_types: DataFrame) -> DataFrame:
    """Return ``features`` (the mean of each reading type) and ``worst_deviation`` per station and hour.

    Station-hours that are missing any known reading type are dropped.
    """
    type_specs = collect_reading_types(reading_types)
    means = [
        F.avg(F.when(F.col("reading_type") == spec.reading_type, F.col("value")))
        for spec in type_specs
    ]
    deviations = [
        F.try_divide(F.abs(mean - spec.base), F.lit(spec.half_width))
        for mean, spec in zip(means, type_specs, strict=True)
    ]
    is_known_type = F.col("reading_type").isin(
        [spec.reading_type for spec in type_specs]
    )
    return (
        readings.where(is_known_type & has_station_id() & is_finite("value"))
        .groupBy(extract_station_id(), utc_hour())
        .agg(
            F.array(*means).alias("features"),
            F.array_max(F.array(*deviations)).cast("double").alias("worst_deviation"),
            all_of(mean.isNotNull() for mean in means).alias("complete"),
        )
        .where("complete")
        .drop("complete")
    )


def isolation_scores(
    df: DataFrame,
    keys: Sequence[str],
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Replace the array column ``features`` with an anomaly ``score`` between 0 and 1; higher is more anomalous.

    ``keys`` uniquely identify a row and determine the sampling. Trees are built in parallel on the executors. The
    forest, whose size depends only on ``num_trees`` and ``sample_size``, then scores every row without a shuffle.
    """
    # Cast to single precision to drop the last digits of each mean, which depend on summation order.
    df = materialize(df.withColumn("features", F.col("features").cast("array<float>")))
    row_count = df.count()
    sample_size = min(sample_size, row_count)

    def fit_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample_pdf["tree"].iloc[0])
        return pd.DataFrame(
            [
                (
                    tree_id,
                    *_build_tree(
                        _as_matrix(sample_pdf["features"]), seed=(seed, tree_id)
                    ),
                )
            ]
        )

    samples = _sample_per_tree(df, keys, row_count, num_trees, sample_size, seed)
    fitted_trees = (
        samples.repartition(math.isqrt(num_trees), "tree")
        .groupBy("tree")
        .applyInPandas(fit_tree, TREE_SCHEMA)
    )
    forest = [tuple(map(np.array, tree[1:])) for tree in sorted(fitted_trees.collect())]

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        points = _as_matrix(features)
        mean_path_length = sum(_path_lengths(points, *tree) for tree in forest) / len(
            forest
        )
        return pd.Series(
            2.0 ** (-mean_path_length / max(_expected_path_length(sample_size), 1.0))
        )

    return df.withColumn("score", score("features")).drop("features")


def _sample_per_tree(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    num_trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Order rows by hash and assign each ``tree`` the next ``sample_size`` rows, wrapping around if they run out."""
    total_samples = num_trees * sample_size
    hash_order = [F.xxhash64(*keys, F.lit(seed)), *keys]
    sampled = (
        df.orderBy(*hash_order)
        .limit(total_samples)
        .withColumn("rank", F.row_number().over(Window.orderBy(*hash_order)))
    )
    sample_index = F.explode(
        F.sequence(
            F.col("rank") - 1, F.lit(total_samples - 1), F.lit(max(row_count, 1))
        )
    )
    return sampled.withColumn("place", sample_index).select(
        F.floor(F.col("place") / sample_size).alias("tree"), "features"
    )


def _as_matrix(features: pd.Series) -> np.ndarray:
    return np.nan_to_num(np.stack(features.to_numpy())).astype(np.float64)


def _expected_path_length(num_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / n for n in range(2, num_points + 1))


def _build_tree(
    points: np.ndarray, seed: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    height = max(1, math.ceil(math.log2(len(points))))
    num_internal_nodes = 2**height - 1
    split_features = np.zeros(num_internal_nodes, np.int32)
    thresholds = np.full(num_internal_nodes, np.inf)
    path_lengths = np.zeros(num_internal_nodes + 1)
    stack = [(0, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == height or len(splittable_features) == 0:
            leftmost_leaf = (node + 1) * 2 ** (height - depth) - 1
            path_lengths[leftmost_leaf - num_internal_nodes] = (
                depth + _expected_path_length(len(node_points))
            )
            continue
        feature = split_features[node] = rng.choice(splittable_features)
        thresholds[node] = min(
            rng.uniform(mins[feature], maxs[feature]),
            np.nextafter(maxs[feature], -np.inf),
        )
        right_mask = node_points[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, node_points[~right_mask]),
            (2 * node + 2, depth + 1, node_points[right_mask]),
        ]
    return split_features, thresholds, path_lengths


def _path_lengths(
    points: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaf_path_lengths: np.ndarray,
) -> np.ndarray:
    row_indices = np.arange(len(points))
    nodes = np.zeros(len(points), np.intp)
    for _ in range(len(split_features).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (points[row_indices, split_features[nodes]] > thresholds[nodes])
        )
    return leaf_path_lengths[nodes - len(split_features)]
