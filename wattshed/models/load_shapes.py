"""Cluster daily demand curves into typical load shapes with k-means."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import utc_day
from wattshed.models.training import in_fixed_order
from wattshed.operators.demand import hourly_region_demand
from wattshed.operators.joins import join_dimension
from wattshed.sources.folders import materialize
from wattshed.sources.frames import cached

HOURS_PER_DAY = 24
SHAPES_PER_TASK = 20_000
MAX_ITERATIONS = 2_000


class LoadShapes(NamedTuple):
    days: DataFrame
    centres: DataFrame


def daily_shapes(demand: DataFrame) -> DataFrame:
    """Return ``mean_mw`` and ``shape`` (the 24 hourly means divided by ``mean_mw``) per region and complete UTC day."""
    curve = F.sort_array(F.collect_list(F.struct("hour", "demand_mw")))["demand_mw"]
    return (
        hourly_region_demand(demand)
        .groupBy("region", utc_day("hour"))
        .agg(curve.alias("curve"), F.avg("demand_mw").alias("mean_mw"))
        .where((F.size("curve") == HOURS_PER_DAY) & (F.col("mean_mw") > 0))
        .select(
            "region",
            "day",
            "mean_mw",
            F.transform("curve", lambda mw: mw / F.col("mean_mw")).alias("shape"),
        )
    )


def cluster_load_shapes(demand: DataFrame, k: int = 4, starts: int = 3) -> LoadShapes:
    """Group daily shapes into ``k`` clusters, keeping the best of ``starts`` seeded k-means runs.

    In the result, ``days`` has each day's ``cluster`` and Euclidean ``distance`` to its centroid, and ``centres`` has
    the centroids.
    """
    assignments = _assign_clusters(materialize(daily_shapes(demand)), k, starts)
    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = materialize(
        assignments.groupBy("cluster").agg(
            F.count("*").alias("day_count"), centroid.alias("centre")
        )
    )
    squared_diffs = F.zip_with("shape", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    days = join_dimension(assignments, centroids, "cluster").select(
        "region", "day", "mean_mw", "cluster", distance
    )
    return LoadShapes(days, centroids)


def _assign_clusters(shapes: DataFrame, k: int, starts: int) -> DataFrame:
    shape_count = shapes.count()
    if shape_count == 0:
        return shapes.withColumn("cluster", F.lit(None).cast("int"))
    points = shapes.withColumn("features", array_to_vector(F.col("shape")))
    with cached(
        in_fixed_order(points, ["region", "day"], shape_count, SHAPES_PER_TASK).select(
            "features"
        )
    ) as training:
        # With zero tolerance, k-means converges only when no cluster assignment changes.
        kmeans = KMeans(
            k=k, initSteps=k, tol=0.0, maxIter=MAX_ITERATIONS, predictionCol="cluster"
        )
        models = [kmeans.setSeed(seed).fit(training) for seed in range(starts)]
        converged_models = [
            model for model in models if model.summary.numIter < MAX_ITERATIONS
        ]
        if not converged_models:
            raise RuntimeError(
                f"the clusters did not settle within {MAX_ITERATIONS} iterations"
            )
        best_model = min(
            converged_models,
            key=lambda model: (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
            ),
        )
    return best_model.transform(points).drop("features")
