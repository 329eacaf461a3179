"""Joins to dimension tables."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wattshed.session import BROADCAST_BYTES
from wattshed.sources.folders import Folder

# Per-row and per-field overhead of a broadcast hash table, excluding variable-length content.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 8
MAX_REMEMBERED_FILES = 16
MAX_REMEMBERED_VERDICTS = 256
NUM_PROBES = 100
_broadcast_decision_cache: dict[tuple, bool] = {}


def _content_bytes(column: StructField) -> Column | None:
    if isinstance(column.dataType, StringType | BinaryType):
        return F.octet_length(column.name)
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        return F.octet_length(F.to_json(column.name))
    return None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is within the broadcast threshold.

    The data is measured because compressed file sizes are a poor estimate. For inputs with few files, the
    result is cached by query plan and file versions, so micro-batches do not repeat the measurement.
    """
    max_bytes = BROADCAST_BYTES.get(df.sparkSession)
    files = df.inputFiles()
    if len(files) > MAX_REMEMBERED_FILES and _has_far_more_rows(
        df, than=max_bytes // _fixed_row_bytes(df)
    ):
        return False
    if not 0 < len(files) <= MAX_REMEMBERED_FILES:
        return measure_size_bytes(df) <= max_bytes
    file_versions = frozenset(
        (file, Folder(df.sparkSession, unquote(file)).modified_at()) for file in files
    )
    cache_key = df.semanticHash(), file_versions, max_bytes
    if (fits := _broadcast_decision_cache.get(cache_key)) is None:
        if len(_broadcast_decision_cache) >= MAX_REMEMBERED_VERDICTS:
            _broadcast_decision_cache.clear()
        fits = _broadcast_decision_cache[cache_key] = (
            measure_size_bytes(df) <= max_bytes
        )
    return fits


def _fixed_row_bytes(df: DataFrame) -> int:
    return ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in a single pass."""
    size_aggs = [
        F.sum(size) for size in map(_content_bytes, df.schema) if size is not None
    ]
    row_count, *content_bytes = df.agg(F.count("*"), *size_aggs).first()
    return row_count * _fixed_row_bytes(df) + sum(filter(None, content_bytes))


def _has_far_more_rows(df: DataFrame, than: int) -> bool:
    """Estimate by sampling whether ``df`` has at least ``2 * than`` rows, stopping the scan early if it does."""
    sample = df.select().sample(min(1.0, NUM_PROBES / (2 * than + 1)), seed=0)
    return len(sample.take(NUM_PROBES)) == NUM_PROBES


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``dimension`` if its measured size is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(dimension) if fits_broadcast(dimension) else dimension


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a dimension table that is unique on the join key ``on``."""
    return facts.join(
        broadcast_if_small(dimension), on if isinstance(on, str) else list(on), how
    )
