"""Benchmark decontamination: detect benchmark items in documents, even with changed numbers, names or units.

Items and documents are canonicalised into templates, and their token windows (n-grams) are joined by hash. Matches
that place an item at about the same offset in a document form an alignment. An alignment is a leak if enough of it is
verbatim, or if it covers most of the item and its slot substitutions are consistent, meaning that each name or number
in the item always maps to the same replacement.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.chunks import iter_chunks, map_partitions
from wattshed.llm.corpus import (
    ROW_KEY,
    row_key_join_condition,
    select_keyed_texts,
    null_to_empty,
    materialize_and_free_shuffle,
)
from wattshed.llm.templates import canonicalise
from wattshed.operators.joins import broadcast_if_small

# Tasks prefilter windows with a bitmap of benchmark hashes. A saturated bitmap only sends more rows to the join.
BITS_PER_WINDOW, MAX_BITMAP_BITS = 1024, 2**27


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Lengths are in tokens.

    Items shorter than ``window`` must match in full, and items shorter than ``min_item_length`` are ignored. A match
    is a leak if at least ``min_verbatim`` tokens, or the entire item, are unchanged. It is also a leak if it covers at
    least ``min_coverage`` of the template and at least ``min_consistency`` of the slots with a repeated value follow a
    one-to-one substitution.
    """

    window: int = 8
    min_item_length: int = 5
    min_verbatim: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark ``item_id`` whose ``text`` it leaks.

    Each row has the row key and describes the best alignment: its ``coverage`` of the item, whether it is
    ``reparameterised``, and its token ``position`` in the document. Ids may be null or duplicated in both inputs.
    """
    item_windows = materialize_and_free_shuffle(
        _build_item_windows(benchmark, criteria)
    )
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    matches = _build_document_windows(
        docs, widths, _build_hash_bitmap(item_windows)
    ).join(broadcast_if_small(item_windows), ["hash", "width"])
    match_struct = F.struct("position", "fillers", "item_position", "item_fillers")
    matches_by_item = matches.groupBy(
        *ROW_KEY, "item_id", "spelling", "item_length"
    ).agg(F.collect_set(match_struct).alias("matches"))

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            candidates = zip(
                batch["matches"], batch["item_length"].to_pylist(), strict=True
            )
            leaks = [
                max(
                    _iter_leaking_alignments(item_matches.as_py(), length, criteria),
                    default=None,
                )
                for item_matches, length in candidates
            ]
            yield batch["doc_id"], batch["text_hash"], batch["item_id"], leaks

    leak_type = "struct<coverage: double, verbatim: boolean, position: bigint>"
    scored_df = map_partitions(
        matches_by_item,
        score_candidates,
        f"doc_id bigint, text_hash bigint, item_id bigint, leak {leak_type}",
    )
    best_leaks = (
        scored_df.where("leak IS NOT NULL")
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max("leak").alias("leak"))
    )
    reparameterised = (~F.col("leak.verbatim")).alias("reparameterised")
    return materialize_and_free_shuffle(
        best_leaks.select(
            *ROW_KEY, "item_id", "leak.coverage", reparameterised, "leak.position"
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count ``n_items`` and maximum ``coverage``."""
    leaks = find_leaks(docs, benchmark, criteria)
    leaks = leaks.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    keys_df = select_keyed_texts(docs).select(F.struct(*ROW_KEY).alias("key"))
    return keys_df.join(
        leaks.withColumn("key", F.struct(*ROW_KEY)), "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("coverage").alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, criteria).select(*ROW_KEY)
    return docs.join(
        broadcast_if_small(leaks), row_key_join_condition(docs, leaks), "left_anti"
    )


def _build_item_windows(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Build windows for each item's original and lowercased text, as names are undetectable in a single-case copy."""
    text = null_to_empty("text")
    case_variants = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.explode(F.array(text, F.lower(text))).alias("text"),
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            templates = canonicalise(chunk["text"])
            lengths = np.diff(templates.offsets)
            widths = np.where(
                lengths >= criteria.min_item_length,
                np.minimum(lengths, criteria.window),
                0,
            )
            for width in np.unique(widths[widths > 0]).tolist():
                starts, item_indices = templates.locate(
                    np.flatnonzero(np.repeat(widths, lengths) == width), width
                )
                yield (
                    *chunk.select(["item_id", "spelling"]).take(item_indices).columns,
                    lengths[item_indices],
                    widths[item_indices],
                    templates.window_hashes(width)[starts].view(np.int64),
                    starts - templates.offsets[item_indices],
                    templates.packed_fillers(starts, width),
                )

    item_schema = "item_id bigint, spelling bigint, item_length bigint"
    window_schema = "width int, hash bigint, item_position bigint, item_fillers binary"
    return map_partitions(
        case_variants.distinct().withColumn("spelling", F.xxhash64("text")),
        extract_windows,
        f"{item_schema}, {window_schema}",
    )


def _build_hash_bitmap(windows: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each window's hash, stored as a power-of-two number of 64-bit words."""
    num_bits = min(MAX_BITMAP_BITS, BITS_PER_WINDOW << windows.count().bit_length())
    word_index = F.shiftright(F.col("hash").bitwiseAND(num_bits - 1), 6)
    nonzero_words = (
        windows.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _build_document_windows(
    docs: DataFrame, widths: Sequence[int], bitmap: np.ndarray
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            templates = canonicalise(chunk["text"])
            for width in widths:
                hashes = templates.window_hashes(width).view(np.int64)
                in_bitmap = (
                    bitmap.take((hashes >> 6) & (len(bitmap) - 1)) >> (hashes & 63) & 1
                )
                starts, doc_indices = templates.locate(np.flatnonzero(in_bitmap), width)
                yield (
                    *chunk.select(ROW_KEY).take(doc_indices).columns,
                    np.full(len(starts), width),
                    hashes[starts],
                    starts - templates.offsets[doc_indices],
                    templates.packed_fillers(starts, width),
                )

    schema = "doc_id bigint, text_hash bigint, width int, hash bigint, position bigint, fillers binary"
    return map_partitions(select_keyed_texts(docs), extract_windows, schema)


def _group_alignments(matches: list[dict], max_shift: int) -> list[list[dict]]:
    """Group matched windows by the item start offset they imply, tolerating a few inserted or deleted tokens."""

    def get_item_start(match: dict) -> int:
        return match["position"] - match["item_position"]

    alignments: list[list[dict]] = []
    for match in sorted(matches, key=get_item_start):
        if (
            not alignments
            or get_item_start(match) - get_item_start(alignments[-1][-1]) > max_shift
        ):
            alignments.append([])
        alignments[-1].append(match)
    return alignments


def _iter_leaking_alignments(
    matches: list[dict], item_length: int, criteria: LeakCriteria
) -> Iterator[tuple[float, bool, int]]:
    """Yield (coverage, verbatim, position) for each alignment of one item and document that meets the leak criteria."""
    for alignment in _group_alignments(matches, min(criteria.window, item_length) // 2):
        pairs_by_position: dict[int, tuple[int, int]] = {}
        verbatim_positions: set[int] = set()
        for match in alignment:
            pairs = zip(
                *(
                    memoryview(match[key]).cast("Q")
                    for key in ("item_fillers", "fillers")
                ),
                strict=True,
            )
            window_pairs = dict(enumerate(pairs, match["item_position"]))
            pairs_by_position |= window_pairs
            if match["item_fillers"] == match["fillers"]:
                verbatim_positions.update(window_pairs)
        coverage = len(pairs_by_position) / item_length
        is_verbatim_leak = len(verbatim_positions) >= min(
            criteria.min_verbatim, item_length
        )
        if is_verbatim_leak or (
            coverage >= criteria.min_coverage
            and _compute_substitution_consistency(pairs_by_position.values())
            >= criteria.min_consistency
        ):
            yield coverage, len(verbatim_positions) == len(pairs_by_position), min(
                match["position"] for match in alignment
            )


def _compute_substitution_consistency(pairs: Iterable[tuple[int, int]]) -> float:
    """Return the fraction of slots that fit a one-to-one substitution built greedily from the most frequent pairs.

    Only slots whose value repeats in the item or in the document are counted.
    """
    slots = [(old, new) for old, new in pairs if old]
    old_counts = Counter(old for old, _ in slots)
    new_counts = Counter(new for _, new in slots)
    pair_counts = Counter(
        sorted(
            (old, new)
            for old, new in slots
            if old_counts[old] > 1 or new_counts[new] > 1
        )
    )
    num_consistent = 0
    for (old, new), count in pair_counts.most_common():
        if old in old_counts and new in new_counts:
            del old_counts[old], new_counts[new]
            num_consistent += count
    return num_consistent / pair_counts.total() if pair_counts else 1.0
