"""Ordered window operations that stay parallel under key skew.

A plain window sends all rows of a key to one task. A :class:`Series` splits skewed keys into consecutive blocks,
evaluates windows within each block, and corrects the results across block boundaries using a few rows or one
aggregate per block. Results match those of a plain window, which is used when no key is skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column, is_true
from wattshed.functions.times import HOUR, floor_divide, micros, utc_hour
from wattshed.operators.joins import join_dimension
from wattshed.operators.ranking import first_per_key
from wattshed.session import BLOCK_ROWS, SHUFFLE_PARTITIONS
from wattshed.sources.folders import materialize
from wattshed.sources.frames import cached

# Block ID, non-decreasing in each key's sort order. Null for keys that are not split.
BLOCK_COLUMN = "_block"
# A key larger than this many blocks is split even if it fits in an average-sized shuffle partition.
MAX_UNSPLIT_BLOCKS = 40
SAMPLES_PER_BLOCK = 500


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``. ``combine`` merges a block's result with that of the preceding blocks."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda current, prefix: F.coalesce(current + prefix, current, prefix),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


@dataclass(frozen=True)
class Series:
    """A DataFrame partitioned by ``key`` and ordered within each key. The key must not be null."""

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def by_time(
        cls, df: DataFrame, key: str, prefer: Sequence[ColumnOrName] = ()
    ) -> "Series":
        """Build a series ordered by ``time``. Eagerly scans the key and time columns to detect skewed keys.

        If ``prefer`` is given, rows are deduplicated on key and time, keeping the first in that sort order.
        Otherwise, (key, time) must be unique.
        """
        skewed_keys = find_skewed_keys(df, key)
        if skewed_keys is None:
            blocks = df.withColumn(BLOCK_COLUMN, F.lit(None).cast("bigint"))
        else:
            blocks = _split_skewed_keys_by_time(df, key, skewed_keys, prefer)
        series = cls(blocks, key, ("time",), is_cut=skewed_keys is not None)
        if not prefer:
            return series
        previous_time = F.lag("time").over(
            series._within_block().orderBy("time", *prefer)
        )
        deduplicated = blocks.withColumn(
            "_repeat", previous_time.eqNullSafe(F.col("time"))
        ).where("NOT _repeat")
        return replace(series, rows=deduplicated.drop("_repeat"))

    @classmethod
    def by_rank(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "Series":
        """Build a series ordered by arbitrary columns, using range partitioning to get evenly sized blocks.

        Range bounds are sampled, so the blocks are materialized to keep them stable. The sort columns must be
        deterministic across task retries; materialize floating-point sums first.
        """
        blocks = df.repartitionByRange(key, *order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id().cast("bigint")
        )
        return cls(materialize(blocks), key, tuple(order_by), is_cut=True)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(BLOCK_COLUMN)

    def where(self, condition: Column | str) -> "Series":
        return replace(self, rows=self.rows.where(condition))

    def where_rare(self, condition: Column) -> "Series":
        """Apply a highly selective filter. A split series is materialized, as each later step reads its input twice."""
        filtered = self.rows.where(condition)
        return replace(self, rows=materialize(filtered) if self.is_cut else filtered)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a DataFrame transformation, which must preserve the key, order and block columns."""
        return replace(self, rows=func(self.rows))

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that read at most ``before`` preceding rows and ``after`` following rows.

        ``columns`` takes the ordered window and returns the new columns by name. Rows near a block boundary are
        computed in a second, small window over just the edges of the key's blocks, which contain all their neighbours.
        """
        block_window = self._within_block().orderBy(*self.order)
        if not self.is_cut:
            return replace(self, rows=self.rows.withColumns(columns(block_window)))

        def is_block_edge(head_rows: int, tail_rows: int) -> Column:
            in_head = F.row_number().over(block_window) <= head_rows
            in_tail = F.lead(self.key, tail_rows).over(block_window).isNull()
            return F.col(BLOCK_COLUMN).isNotNull() & (in_head | in_tail)

        margin = before + after
        marked = self.rows.withColumns(
            {
                "_at_border": is_block_edge(before, after),
                "_in_reach": is_block_edge(margin, margin),
            }
        )
        interior_rows = marked.withColumns(columns(block_window)).where(
            "NOT _at_border"
        )
        key_window = Window.partitionBy(self.key).orderBy(*self.order)
        edge_rows = marked.where(F.col(BLOCK_COLUMN).isNotNull() & F.col("_in_reach"))
        boundary_rows = edge_rows.withColumns(columns(key_window)).where("_at_border")
        return replace(
            self,
            rows=interior_rows.unionByName(boundary_rows).drop(
                "_at_border", "_in_reach"
            ),
        )

    def accumulate(
        self, backwards: bool = False, **columns: RunningAggregate
    ) -> "Series":
        """Add cumulative aggregates per key, including the current row. ``backwards`` accumulates from the last row."""
        direction = F.desc if backwards else F.asc
        running_window = (
            self._within_block()
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        df = self.rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in columns.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=df)

        prefix_window = (
            Window.partitionBy(self.key)
            .orderBy(direction(BLOCK_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            agg.aggregate(F.col(name)).over(prefix_window).alias(name)
            for name, agg in columns.items()
        ]
        block_prefixes = (
            self.rows.where(F.col(BLOCK_COLUMN).isNotNull())
            .groupBy(self.key, BLOCK_COLUMN)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
            )
            .select(self.key, BLOCK_COLUMN, F.struct(*prefix_cols).alias("_carried"))
        )
        combined_cols = {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in columns.items()
        }
        df = df.join(block_prefixes, [self.key, BLOCK_COLUMN], "left").withColumns(
            combined_cols
        )
        return replace(self, rows=df.drop("_carried"))

    def _within_block(self) -> WindowSpec:
        return (
            Window.partitionBy(self.key, BLOCK_COLUMN)
            if self.is_cut
            else Window.partitionBy(self.key)
        )


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the skewed keys with their total ``row_count`` and peak hourly count (``busiest_hour``), or None.

    A key is skewed if it exceeds both one block and the average shuffle partition size, capped at
    ``MAX_UNSPLIT_BLOCKS`` blocks. Counts are estimated from a sample, as they affect only partitioning, not results.
    """
    num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
    block_rows = BLOCK_ROWS.get(df.sparkSession)
    sample_weight = max(1, block_rows // SAMPLES_PER_BLOCK)
    key_sizes = (
        df.select(key, utc_hour())
        .sample(1 / sample_weight, seed=0)
        .groupBy(key, "hour")
        .agg((F.count("*") * sample_weight).alias("rows"))
        .groupBy(key)
        .agg(F.sum("rows").alias("row_count"), F.max("rows").alias("busiest_hour"))
    )
    with cached(key_sizes):
        total_rows, max_key_rows = key_sizes.agg(
            F.zeroifnull(F.sum("row_count")), F.zeroifnull(F.max("row_count"))
        ).first()
        threshold = max(
            block_rows,
            min(total_rows / num_partitions, MAX_UNSPLIT_BLOCKS * block_rows),
        )
        return (
            materialize(key_sizes.where(F.col("row_count") > threshold))
            if max_key_rows > threshold
            else None
        )


def _split_skewed_keys_by_time(
    df: DataFrame, key: str, skewed_keys: DataFrame, prefer: Sequence[ColumnOrName]
) -> DataFrame:
    """Split each skewed key into fixed-duration blocks, sized to reach the target row count at the key's peak rate."""
    block_rows = BLOCK_ROWS.get(df.sparkSession)
    busiest_hour = F.col("busiest_hour")
    # For very large keys, use sqrt(row_count) rows per block so the block count does not far exceed the block size.
    target_rows = F.greatest(F.lit(block_rows), F.sqrt("row_count"))
    span_micros = F.ceil(micros(HOUR) * target_rows / busiest_hour)
    block_spans = skewed_keys.select(
        key, span_micros.alias("_span"), (busiest_hour > block_rows).alias("_dense")
    )
    blocks = join_dimension(df, block_spans, key).withColumn(
        BLOCK_COLUMN, floor_divide(F.unix_micros("time"), F.col("_span"))
    )
    if prefer and not block_spans.where("_dense").isEmpty():
        # Duplicates share a timestamp, so splitting by time cannot spread them out. Deduplicate map-side instead.
        deduplicated = first_per_key(blocks.where("_dense"), [key, "time"], prefer)
        blocks = blocks.where(~is_true("_dense")).unionByName(deduplicated)
    return blocks.drop("_span", "_dense")
