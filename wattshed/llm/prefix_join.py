"""A sort-merge range join of keys with the prefixes that they start with, from built-in functions only.

In byte order, the keys that start with a prefix form an interval, and two such intervals are nested or apart. A
sweep over the sorted keys and interval ends can therefore keep the open intervals as a stack.

The sweep runs in many tasks. The key space is cut into segments with a bounded number of prefixes, and an interval
is repeated in every segment that it reaches. The rows of a segment are dealt out over as many lanes as their share
calls for, whatever their keys, and each lane gets the segment's intervals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.session import BLOCK_ROWS, SHUFFLE_PARTITIONS

# No UTF-8 text has this byte, so a prefix followed by it sorts after all keys that start with the prefix.
UPPER_BOUND_SENTINEL = b"\xff"
MAX_SEGMENTS = 1024
SALTS_PER_PARTITION = 4


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Give each ``point`` the ``stack`` of the ``entry`` of every prefix of its ``key``, shortest first.

    Both sides have a non-null text ``key``, and no two prefixes the same one. Both are read more than once.
    """
    key = F.col("key").cast("binary")
    end = F.concat(key, F.lit(UPPER_BOUND_SENTINEL))
    splitters = _sample_range_bounds(prefixes.select(key))

    ends = F.array(
        *(
            F.struct(at.alias("key"), F.lit(step).alias("step"))
            for at, step in ((key, 1), (end, -1))
        )
    )
    reached = F.explode(
        F.sequence(_segment_index(key, splitters), _segment_index(end, splitters))
    )
    events = prefixes.withColumn("segment", reached).select(
        "segment", F.inline(ends), "entry"
    )
    (max_depth,) = (
        events.select(F.sum("step").over(_sweep_window("segment")).alias("depth"))
        .agg(F.max("depth"))
        .first()
    )

    points = points.select(
        _segment_index(key, splitters).alias("segment"),
        key,
        F.lit(0).alias("step"),
        "point",
    )
    lanes = _segment_salt_count(points, len(splitters) + 1)
    merged = points.withColumn("lane", F.pmod(F.hash("point"), lanes)).unionByName(
        events.withColumn("lane", F.explode(F.sequence(F.lit(0), lanes - 1))),
        allowMissingColumns=True,
    )

    sweep = _sweep_window("segment", "lane")
    pushed_to = F.when(F.col("step") == 1, F.col("depth"))
    levels = [
        F.last(F.when(pushed_to == level + 1, F.col("entry")), ignorenulls=True).over(
            sweep
        )
        for level in range(max_depth or 1)
    ]
    swept = merged.withColumn("depth", F.sum("step").over(sweep).cast("int"))
    swept = swept.withColumn("stack", F.slice(F.array(*levels), 1, F.col("depth")))
    return swept.where("step = 0").select("point", "stack")


def _sweep_window(*within: str) -> WindowSpec:
    """All events up to the current one. An interval opens ahead of a key that equals its prefix."""
    in_order = Window.partitionBy(*within).orderBy("key", F.desc("step"))
    return in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sorted keys, drawn at random, that divide all of them into about one segment per block."""
    segments = min(MAX_SEGMENTS, keys.count() // BLOCK_ROWS.get(keys.sparkSession) + 1)
    return sorted(
        bytes(key)
        for (key,) in keys.orderBy(F.xxhash64("key")).limit(segments - 1).collect()
    )


def _segment_index(key: Column, splitters: Sequence[bytes], first: int = 0) -> Column:
    """The number of splitters at or below ``key``, found by bisection."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    below = _segment_index(key, splitters[:middle], first)
    above = _segment_index(key, splitters[middle + 1 :], first + middle + 1)
    return F.when(key < F.lit(splitters[middle]), below).otherwise(above)


def _segment_salt_count(points: DataFrame, segments: int) -> Column:
    """The number of lanes of a row's segment."""
    sizes = dict(points.groupBy("segment").count().collect())
    lane_size = max(
        1,
        sum(sizes.values())
        / (SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.get(points.sparkSession)),
    )
    return F.lit(
        [math.ceil(sizes.get(segment, 1) / lane_size) for segment in range(segments)]
    )[F.col("segment")]
