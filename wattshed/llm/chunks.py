"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded chunks, and for handling ragged arrays.

A ragged array is a flat array of values plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 4 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    Spark's default is 16 times larger, and in every task both the JVM and the Python worker hold several copies of a
    batch that Spark's memory manager does not track.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        # Leave headroom, because a batch includes the row that exceeds the limit.
        spark.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES * 7 // 8)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split ``texts`` into slices of similar byte size. A slice can exceed ``chunk_bytes`` by less than its last text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.linspace(
        0, byte_offsets[-1], math.ceil(byte_offsets[-1] / chunk_bytes) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(byte_offsets, split_points)).tolist()
        )
    ]


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch[text_col], chunk_bytes)
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to chunks of ``df``, sized by the non-null ``text`` column. It returns one array per column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches)), schema_ddl
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields any number of results, each with one array per column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def filter_offsets(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the offsets for the filtered array ``values[mask]``."""
    return sizes_to_offsets(mask)[offsets]


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each item to a byte string, which Spark transfers much faster than a list. ``values`` may be 2-D."""
    byte_offsets = pa.array(
        offsets * values.itemsize * math.prod(values.shape[1:]), pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``pack`` into values and offsets."""
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, 8 * packed.offset
    )
    return (
        np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )
