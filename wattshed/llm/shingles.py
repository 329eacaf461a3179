"""Build word shingle sets and count how many shingles each set shares with any other.

Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer words than the shingle width produces a
single shingle containing all its words. Shingles are compared by their 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.chunks import (
    to_list_array,
    filter_offsets,
    map_chunks,
    map_partitions,
    sizes_to_offsets,
    offsets_to_positions,
    find_run_offsets,
)
from wattshed.llm.words import mix64, split_words, window_hashes
from wattshed.session import SHUFFLE_PARTITIONS

# Target input text size per partition. Each task sorts its partition's shingles in memory.
TEXT_BYTES_PER_PARTITION = 16 * 1024 * 1024
# Sentinel owner for a shingle that occurs in multiple distinct sets.
MULTIPLE_OWNERS = 0


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as flat values and offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    offsets = sizes_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], width - 1), 0
    )
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    positions = offsets_to_positions(offsets)
    shingles = window_hashes(padded_hashes, width)[
        np.repeat(text_starts, np.diff(offsets)) + positions
    ]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = (shingles != np.roll(shingles, 1)) | (positions == 0)
    return shingles[is_first_occurrence], filter_offsets(offsets, is_first_occurrence)


def compute_set_digests(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each row's key, shingle set ``size`` and 128-bit set digest, split into ``owner`` and ``check``."""

    def digest_batch(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        digests = _compute_digests(shingles, offsets), _compute_digests(
            mix64(shingles), offsets
        )
        return batch["doc_id"], batch["text_hash"], np.diff(offsets), *digests

    return map_chunks(
        texts_df,
        digest_batch,
        "doc_id bigint, text_hash bigint, size bigint, owner bigint, check bigint",
    )


def count_shared_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return an upper bound, ``shared``, on the number of shingles each ``owner`` (set digest) shares with other owners.

    Owners with no shared shingles are omitted. This is the only step that shuffles every shingle, so shingles are
    truncated to 32 bits and packed into arrays keyed by partition ID. Hash collisions can only cause overcounting.
    """
    (text_bytes,) = texts_df.agg(F.sum(F.octet_length("text"))).first()
    num_partitions = max(
        SHUFFLE_PARTITIONS.get(texts_df.sparkSession),
        math.ceil((text_bytes or 0) / TEXT_BYTES_PER_PARTITION),
    )

    def emit_shingles(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        shingles, owners, is_shared = _flag_shared_shingles(
            shingles, np.repeat(_compute_digests(shingles, offsets), np.diff(offsets))
        )
        # Salt shingles shared within the chunk to avoid skew. The original partition receives each one only once per
        # chunk, however frequent it is.
        shared_shingles = np.unique(shingles[is_shared])
        shingles[is_shared] = mix64(shingles[is_shared] + shingles.sum())
        shingles = np.append(shingles, shared_shingles)
        owners = np.append(owners, np.full(len(shared_shingles), MULTIPLE_OWNERS))
        return _pack_by_partition(
            (shingles >> 32) % num_partitions, shingles.astype(np.int32), owners
        )

    def emit_partial_counts(shingles: np.ndarray, owners: np.ndarray) -> tuple:
        _, owners, is_shared = _flag_shared_shingles(shingles, owners)
        owners, counts = np.unique(owners[is_shared], return_counts=True)
        return _pack_by_partition(
            owners % num_partitions, owners, counts.astype(np.int32)
        )

    def sum_counts(owners: np.ndarray, counts: np.ndarray) -> tuple:
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return owners, np.bincount(owner_indices, counts).astype(np.int64)

    packed_df = map_chunks(
        texts_df.select("text"),
        emit_shingles,
        "part int, shingles array<int>, owners array<bigint>",
    )
    packed_df = _reduce_by_partition(
        packed_df,
        num_partitions,
        emit_partial_counts,
        "part int, owners array<bigint>, counts array<int>",
    )
    return _reduce_by_partition(
        packed_df, num_partitions, sum_counts, "owner bigint, shared bigint"
    )


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.insert(np.cumsum(shingles), 0, 0)[offsets]).view(np.int64)


def _flag_shared_shingles(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate (shingle, owner) pairs and flag those whose shingle also belongs to another owner.

    Input order is preserved so that runs of the same owner compress well.
    """

    def filter_repeated(sorted_indices: np.ndarray) -> np.ndarray:
        run_lengths = np.diff(find_run_offsets(shingles[sorted_indices]))
        return sorted_indices[np.repeat(run_lengths > 1, run_lengths)]

    repeated_indices = filter_repeated(np.argsort(shingles))
    repeated_indices = repeated_indices[
        np.lexsort((owners[repeated_indices], shingles[repeated_indices]))
    ]
    duplicate_positions = np.flatnonzero(
        (np.diff(shingles[repeated_indices]) == 0)
        & (np.diff(owners[repeated_indices]) == 0)
    )
    is_shared = np.zeros(len(shingles), bool)
    is_shared[filter_repeated(np.delete(repeated_indices, duplicate_positions))] = True
    return tuple(
        np.delete(column, repeated_indices[duplicate_positions])
        for column in (shingles, owners, is_shared)
    )


def _pack_by_partition(partition_ids: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return one row per partition ID, with that partition's values from each column packed into a list."""
    sort_order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[sort_order]
    offsets = find_run_offsets(partition_ids)
    return partition_ids[offsets[:-1]], *(
        to_list_array(column[sort_order], offsets) for column in columns
    )


def _reduce_by_partition(
    packed_df: DataFrame,
    num_partitions: int,
    reduce_fn: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Repartition the packed rows by partition ID and call ``reduce_fn`` on each partition's flattened columns."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if partition_batches := list(batches):
            list_columns = (
                pa.Table.from_batches(partition_batches).drop_columns("part").columns
            )
            yield reduce_fn(
                *(pc.list_flatten(column).to_numpy() for column in list_columns)
            )

    return map_partitions(
        packed_df.repartitionById(num_partitions, "part"), reduce_partition, schema
    )
