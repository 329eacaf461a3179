"""Top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName
from wattshed.session import IntSetting

# Up to this rank, Spark applies the per-group limit map-side, before the shuffle.
MAP_SIDE_RANK_LIMIT = IntSetting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``position``.

    The final window receives at most ``n`` rows per key from each input partition, regardless of key skew.
    """

    def limit_per_group(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", row_number).where(F.col("position") <= n)

    if n > MAP_SIDE_RANK_LIMIT.get(df.sparkSession):
        df = limit_per_group(
            df.withColumn("_split", F.spark_partition_id()), *keys, "_split"
        ).drop("_split")
    return limit_per_group(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row as sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")
