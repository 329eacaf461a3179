"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root stores the count of every token in the corpus. Deeper levels include every sequence seen at least
``MIN_COUNT`` times, and a context is retained if a divergence test shows that its next-token distribution differs
from that of its suffix. All levels grow with the corpus, so they are stored as distributed tables. Their most
frequent entries are also shipped in the task closure, and the rest are joined at scoring time.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Tokens and token
sequences are compared by their 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.chunks import (
    CHUNK_BYTES,
    iter_chunks,
    map_chunks,
    map_partitions,
    offsets_to_parent_indices,
    pack,
    offsets_to_positions,
    find_run_offsets,
    unpack,
)
from wattshed.llm.corpus import materialize_and_free_shuffle, select_texts
from wattshed.llm.words import GOLDEN_GAMMA, mix64, split_words
from wattshed.session import BROADCAST_BYTES, SHUFFLE_PARTITIONS, changed_settings
from wattshed.sources.folders import Folder, get_run_scratch_folder
from wattshed.sources.frames import union_all

END_OF_TEXT = 0
# Pseudocount added to every token at the root. Also used as the count of an unknown token.
SMOOTHING_PSEUDOCOUNT = 0.1
# Each context's distribution is smoothed with this many pseudo-observations from its suffix's distribution.
SUFFIX_WEIGHT = 10
MIN_COUNT = 3
# Target number of sequences per bucket for aggregation and lookups.
BUCKET_SEQUENCES = 400_000
# A sequence is a hot key if it would fill this fraction of a bucket, detected by this many occurrences in a sample.
CROWDED_SHARE, CROWDED_SAMPLES = 1 / 8, 50
# Number of token-count buckets per input partition.
BUCKETS_PER_PARTITION = 4
# The most common tokens are shuffled as 16-bit IDs. This sentinel marks any other token, whose full hash is sent.
UNINDEXED_TOKEN_ID = 2**16 - 1
# Keys are looked up in this many sequential slices, so only one slice's shuffle data is on disk at a time.
NUM_LOOKUP_SLICES = 3
# Spark uses a shuffled hash join, with no sort, if every partition of the smaller side is within this runtime size.
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
# Packed hashes do not benefit from dictionary encoding or compression.
UNCOMPRESSED_PARQUET_CONF = {
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "uncompressed",
}
# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within a single word.
FILTER_WORDS, FILTER_BITS = 2**21, 3


@dataclass(frozen=True)
class TreeLevel:
    """The frequent sequences of one length, each consisting of a context and its next token.

    ``gains`` holds the change in the token's log10 probability due to the context. ``other_gains`` holds the backoff
    gain for each entry of the previous level used as a context, which applies to tokens that followed it fewer than
    ``MIN_COUNT`` times. Both are 0 for a context that failed the divergence test.
    """

    keys: np.ndarray
    gains: np.ndarray
    other_gains: np.ndarray


@dataclass(frozen=True)
class FrequentSubtree:
    """The size-bounded, in-memory part of the tree: frequent tokens, their counts, and the levels below the root."""

    tokens: np.ndarray
    counts: np.ndarray
    levels: tuple[TreeLevel, ...] = ()

    @cached_property
    def indexes(self) -> list[pd.Index]:
        return [pd.Index(self.tokens), *(pd.Index(level.keys) for level in self.levels)]

    @cached_property
    def lifts(self) -> np.ndarray:
        """Lifts indexed by token ID. The 0 appended here and in ``gains`` is the default for ID -1 (not found)."""
        return np.append(np.log10(1 + self.counts / SMOOTHING_PSEUDOCOUNT), 0)

    @cached_property
    def gains(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (np.append(level.gains, 0), np.append(level.other_gains, 0))
            for level in self.levels
        ]

    def walk(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, yield the key, ID (-1 if not found) and rare flag of the sequence ending at each token."""
        may_be_frequent = np.ones(len(tokens), bool)
        for index, (keys, in_text) in zip(
            self.indexes, _iter_sequence_keys(tokens, offsets), strict=False
        ):
            ids = np.full(len(tokens), -1)
            candidates = np.flatnonzero(may_be_frequent & in_text)
            ids[candidates] = index.get_indexer(keys[candidates])
            yield keys, ids, in_text & (ids < 0)
            may_be_frequent = (ids >= 0) & np.roll(ids >= 0, 1)

    def predict(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log10 lift and gain, using only the frequent sequences.

        The lift is the token's probability at the root relative to an unknown token, or 0 if the token is not
        frequent. The gain is the further change in probability given its longest retained context.
        """
        return self.weigh([ids for _, ids, _ in self.walk(tokens, offsets)])

    def weigh(
        self, ids_by_level: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lifts and gains for the IDs from ``walk``. A sequence that ends a text is never a retained context."""
        gains = np.zeros(len(ids_by_level[0]))
        for (level_gains, backoff_gains), (parent_ids, ids) in zip(
            self.gains, pairwise(ids_by_level), strict=True
        ):
            gains += level_gains[ids] + backoff_gains[np.roll(parent_ids, 1)] * (
                ids < 0
            )
        return self.lifts[ids_by_level[0]], gains


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over a table's keys. It has no false negatives; false positives increase as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> "KeyFilter":
        words = np.zeros(min(2 ** rows.count().bit_length(), FILTER_WORDS), np.int64)
        word_index = (
            F.shiftright("key", 6 * FILTER_BITS)
            .bitwiseAND(len(words) - 1)
            .cast("int")
            .alias("place")
        )
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))"
                for n in range(FILTER_BITS)
            )
        )
        word_masks = (
            rows.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 6 * FILTER_BITS) & (len(self.words) - 1)]
        all_bits_set = 1
        for n in range(FILTER_BITS):
            all_bits_set &= words >> (keys >> 6 * n & 63)
        return all_bits_set == 1


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree model. ``vocabulary`` maps each token's ``key`` to its ``count``.

    ``twigs`` holds the infrequent entries below the root that are not in ``branches``. Wherever a row's ``key``
    occurs, either as a retained context or as such a context plus its next token, the row's ``gain`` is added to the
    prediction from ``branches``.
    """

    vocabulary: DataFrame
    total_tokens: int
    distinct_tokens: int
    branches: FrequentSubtree
    twigs: DataFrame
    twig_filter: KeyFilter

    @property
    def root_mass(self) -> float:
        return _smoothed_token_total(self.total_tokens, self.distinct_tokens)


def train_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_probability: float = 1e-6
) -> SuffixTree:
    """Train a suffix tree on all rows, counting tokens first and then sequences of all lengths together.

    Sequences whose count is at least ``min_probability`` of the total token count are shipped in the task closure,
    at most ``1 / min_probability`` per length. This setting affects only speed and memory, never scores.
    """
    texts = select_texts(docs).select("text")
    vocabulary = materialize_and_free_shuffle(_count_tokens(texts))
    total, distinct = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_frequent = F.col("count") >= max(MIN_COUNT, min_probability * total)

    tokens, counts = _collect_key_value_arrays(vocabulary.where(is_frequent), "count")
    probability = (F.col("count") + SMOOTHING_PSEUDOCOUNT) / _smoothed_token_total(
        total, distinct
    )
    sequences = vocabulary.where(F.col("count") >= MIN_COUNT).withColumn(
        "probability", probability
    )
    keys = tokens
    levels = []
    rare_gains = vocabulary.select("key", F.lit(0.0).alias("gain")).limit(0)
    scratch = get_run_scratch_folder(docs.sparkSession).new_scratch("sequences")
    top_tokens = tokens[np.argsort(-counts)[:UNINDEXED_TOKEN_ID]]
    sequence_counts = (
        _count_sequences(texts, max_depth + 1, total, top_tokens, scratch)
        if max_depth > 0
        else None
    )
    hash_join_conf = {
        HASH_JOIN_THRESHOLD_KEY: str(BROADCAST_BYTES.get(docs.sparkSession))
    }
    while len(levels) < max_depth and not sequences.isEmpty():
        level_counts = sequence_counts.where(F.col("length") == len(levels) + 2).drop(
            "length"
        )
        with changed_settings(docs.sparkSession, hash_join_conf):
            contexts, sequences = _fit_level(
                level_counts, sequences, math.log(total) / 2, scratch
            )

        context_keys, backoff_gains = _collect_key_value_arrays(
            contexts.where(is_frequent), "other_gain"
        )
        backoff_gains = np.append(backoff_gains, 0)[
            pd.Index(context_keys).get_indexer(keys)
        ]
        keys, gains = _collect_key_value_arrays(sequences.where(is_frequent), "gain")
        levels.append(TreeLevel(keys, gains, backoff_gains))

        # A context's backoff gain is applied to every next token, so subtract it from sequences with their own gain.
        rare_sequences = sequences.where(~is_frequent & F.col("other_gain").isNotNull())
        rare_gains = rare_gains.union(
            rare_sequences.select("key", F.col("gain") - F.col("other_gain"))
        )
        rare_gains = rare_gains.union(
            contexts.where(~is_frequent).select("key", "other_gain")
        )
    rare_gains = materialize_and_free_shuffle(rare_gains)
    scratch.discard()
    return SuffixTree(
        vocabulary,
        total,
        distinct,
        FrequentSubtree(tokens, counts, tuple(levels)),
        rare_gains,
        KeyFilter.of(rare_gains),
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the text's log10 probability, with each token predicted from the longest retained context preceding
    it. ``base_score`` is the log10 probability under the root (unigram) model alone. An empty text contains only the
    end-of-text token, and all out-of-vocabulary tokens have the same probability. IDs may be null or duplicated.
    """
    subtree = tree.branches
    bloom_filter = tree.twig_filter

    def score_batch(rows: pa.RecordBatch) -> tuple:
        tokens, offsets = tokenize(rows["text"])
        keys, ids, is_rare = zip(*subtree.walk(tokens, offsets), strict=True)
        sums = (
            np.add.reduceat(values, offsets[:-1])
            for values in (is_rare[0].astype(np.int64), *subtree.weigh(ids))
        )
        lookup_masks = (
            rare & bloom_filter.may_hold(column)
            for column, rare in zip(keys[1:], is_rare[1:], strict=True)
        )
        return (
            rows["doc_id"],
            np.diff(offsets),
            *sums,
            *_pack_key_slices(keys, [is_rare[0], *lookup_masks], offsets),
        )

    totals_schema = (
        "doc_id bigint, n_tokens bigint, n_rare bigint, lift double, gain double"
    )
    schema = ", ".join(
        [
            totals_schema,
            *(f"rare_{slice_id} binary" for slice_id in range(NUM_LOOKUP_SLICES)),
        ]
    )
    scored = _map_small_chunks(select_texts(docs), score_batch, schema)
    with changed_settings(docs.sparkSession, UNCOMPRESSED_PARQUET_CONF):
        scored = materialize_and_free_shuffle(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
    lifts = tree.vocabulary.select(
        "key", F.log10(1 + F.col("count") / SMOOTHING_PSEUDOCOUNT).alias("lift")
    )
    entries = lifts.unionByName(tree.twigs, allowMissingColumns=True)
    buckets = _bucket_count(docs.sparkSession, entries.count() / NUM_LOOKUP_SLICES)
    slice_totals = union_all(
        materialize_and_free_shuffle(
            _lookup_rare_keys(scored, entries, buckets, slice_id)
        )
        for slice_id in range(NUM_LOOKUP_SLICES)
    )
    rare_totals = slice_totals.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in slice_totals.columns[1:])
    )

    base_score = (
        F.col("n_tokens") * math.log10(SMOOTHING_PSEUDOCOUNT / tree.root_mass)
        + F.col("lift")
        + F.zeroifnull("rare_lift")
    )
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("n_found")).alias(
            "n_known"
        ),
        base_score.alias("base_score"),
        (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _smoothed_token_total(total_tokens: int, distinct_tokens: int) -> float:
    return total_tokens + SMOOTHING_PSEUDOCOUNT * (distinct_tokens + 1)


def _pack_key_slices(
    keys: Sequence[np.ndarray], masks: Sequence[np.ndarray], offsets: np.ndarray
) -> Iterator[pa.Array]:
    """Pack each text's selected keys of all lengths into one column per slice, so each lookup reads only its own."""
    positions = [np.flatnonzero(mask) for mask in masks]
    keys = np.concatenate(list(map(np.take, keys, positions)))
    positions = np.concatenate(positions)
    slice_ids = keys.astype(np.uint32) % NUM_LOOKUP_SLICES
    for slice_id in range(NUM_LOOKUP_SLICES):
        selected = np.flatnonzero(slice_ids == slice_id)
        selected = selected[np.argsort(positions[selected], kind="stable")]
        yield pack(keys[selected], np.searchsorted(positions[selected], offsets))


def _map_small_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], tuple], columns: str
) -> DataFrame:
    """Like ``map_chunks`` but with smaller chunks, for functions that hold arrays for several sequence lengths."""
    return map_partitions(
        rows,
        lambda batches: map(func, iter_chunks(batches, chunk_bytes=CHUNK_BYTES // 4)),
        columns,
    )


def _iter_sequence_keys(
    tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1, 2, ..., yield the key of the sequence ending at each token and whether it is within one text."""
    keys, in_text = tokens, np.ones(len(tokens), bool)
    while True:
        yield keys, in_text
        keys = _combine_sequence_keys(np.roll(keys, 1), keys)
        in_text = np.roll(in_text, 1)
        in_text[offsets[:-1]] = False


def _combine_sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute sequence keys from their context keys (last token dropped) and suffix keys (first token dropped)."""
    return mix64(
        contexts.view(np.uint64) * GOLDEN_GAMMA + suffixes.view(np.uint64)
    ).view(np.int64)


def _count_tokens(texts: DataFrame) -> DataFrame:
    buckets = max(
        BUCKETS_PER_PARTITION * texts.rdd.getNumPartitions(),
        SHUFFLE_PARTITIONS.get(texts.sparkSession),
    )

    def count_and_bucket(rows: pa.RecordBatch) -> tuple:
        keys, counts = np.unique(tokenize(rows["text"])[0], return_counts=True)
        bucket_ids, order, bucket_offsets = _assign_buckets(keys, buckets)
        return (
            bucket_ids,
            pack(keys[order], bucket_offsets),
            pack(counts[order], bucket_offsets),
        )

    def merge_counts(packed: pa.Table) -> pa.Table:
        keys, counts = (
            unpack(packed[name].combine_chunks(), np.int64)[0]
            for name in ("keys", "counts")
        )
        codes, keys = pd.factorize(keys)
        return pa.table(
            [keys, np.bincount(codes, counts).astype(np.int64)], ["key", "count"]
        )

    bucketed = _repartition_by_bucket(
        map_chunks(texts, count_and_bucket, "bucket int, keys binary, counts binary")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        merge_counts, "key bigint, count bigint"
    )


def _bucket_count(spark: SparkSession, sequences: float) -> int:
    return max(math.ceil(sequences / BUCKET_SEQUENCES), SHUFFLE_PARTITIONS.get(spark))


def _assign_buckets(
    keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty bucket IDs, the indices that sort the keys by bucket, and the bucket offsets into them."""
    bucket_ids = ((keys.view(np.uint64) >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = find_run_offsets(bucket_ids[order])
    return (
        bucket_ids[order[bucket_offsets[:-1]]].astype(np.int32),
        order,
        bucket_offsets,
    )


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Distribute buckets evenly across partitions. Hash partitioning on so few distinct IDs would cause skew."""
    return rows.repartitionById(SHUFFLE_PARTITIONS.get(rows.sparkSession), "bucket")


def _find_hot_sequences(texts: DataFrame, width: int) -> np.ndarray:
    """Return the keys of hot sequences, estimated from a sample. They affect only partitioning, never results."""

    def count_batch(rows: pa.RecordBatch) -> tuple:
        keys_by_length = [
            keys[in_text]
            for keys, in_text in islice(
                _iter_sequence_keys(*tokenize(rows["text"])), 1, width
            )
        ]
        return np.unique(np.concatenate(keys_by_length), return_counts=True)

    sample = texts.sample(
        min(1.0, CROWDED_SAMPLES / (CROWDED_SHARE * BUCKET_SEQUENCES)), seed=0
    )
    counts = (
        _map_small_chunks(sample, count_batch, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("n"))
    )
    return _collect_key_value_arrays(counts.where(F.col("n") >= CROWDED_SAMPLES), "n")[
        0
    ]


def _extend_suffix_keys(
    suffix_keys: list[np.ndarray], tokens: np.ndarray
) -> list[np.ndarray]:
    """Given the keys of all suffixes of each sequence, shortest first, return those after appending one token."""
    extended = [tokens]
    for context in suffix_keys:
        extended.append(_combine_sequence_keys(context, extended[-1]))
    return extended


def _pack_windows(
    tokens: np.ndarray,
    starts: np.ndarray,
    run_offsets: np.ndarray,
    width: int,
    token_index: pd.Index,
) -> tuple[pa.Array, pa.Array]:
    """For each run of ``starts``, pack the token IDs of its windows and the full hashes of any unindexed tokens."""
    token_ids = token_index.get_indexer(tokens).astype(np.uint16)
    windows = np.column_stack([token_ids[shift:][starts] for shift in range(width)])
    rows, shifts = np.divmod(np.flatnonzero(windows == UNINDEXED_TOKEN_ID), width)
    return pack(windows, run_offsets), pack(
        tokens[starts[rows] + shifts], np.searchsorted(rows, run_offsets)
    )


def _unpack_windows(
    token_ids: pa.Array, unindexed: pa.Array, width: int, token_index: pd.Index
) -> tuple[np.ndarray, ...]:
    """Decode packed windows into a token matrix with one window per row, and return it with the run offsets."""
    token_ids, offsets = unpack(token_ids, np.uint16)
    tokens = np.pad(
        token_index.to_numpy(), (0, UNINDEXED_TOKEN_ID + 1 - len(token_index))
    )[token_ids]
    tokens[np.flatnonzero(token_ids == UNINDEXED_TOKEN_ID)] = unpack(
        unindexed, np.int64
    )[0]
    return tokens.reshape(-1, width), offsets // width


def _count_sequences(
    texts: DataFrame,
    width: int,
    total_tokens: int,
    top_tokens: np.ndarray,
    scratch: Folder,
) -> DataFrame:
    """Count the sequences of 2 to ``width`` tokens that occur at least ``MIN_COUNT`` times.

    Returns ``length``, ``key``, ``context``, ``suffix`` and ``count``. The window of ``width`` tokens starting at
    each word is shuffled once, in packed arrays, and counts towards each of its prefixes. It is bucketed by its
    shortest prefix that is not a hot key, so only hot keys need their counts merged across buckets.
    """
    buckets = _bucket_count(texts.sparkSession, total_tokens)
    hot_keys = pd.Index(_find_hot_sequences(texts, width))
    token_index = pd.Index(top_tokens)
    key_columns = ["length", "key", "context", "suffix"]

    def bucket_windows(rows: pa.RecordBatch) -> tuple:
        tokens = np.append(tokenize(rows["text"])[0], [END_OF_TEXT] * width)
        starts = np.flatnonzero(tokens != END_OF_TEXT)
        suffix_keys = _extend_suffix_keys([tokens[starts]], tokens[1:][starts])
        shuffle_keys = suffix_keys[-1].copy()
        is_hot = hot_keys.get_indexer(suffix_keys[-1]) >= 0
        pending = to_extend = np.flatnonzero(is_hot & (suffix_keys[0] != END_OF_TEXT))
        for shift in range(2, width):
            suffix_keys = _extend_suffix_keys(
                [keys[to_extend] for keys in suffix_keys],
                tokens[starts[pending] + shift],
            )
            shuffle_keys[pending], is_hot[pending] = (
                suffix_keys[-1],
                hot_keys.get_indexer(suffix_keys[-1]) >= 0,
            )
            to_extend = np.flatnonzero(
                is_hot[pending] & (suffix_keys[0] != END_OF_TEXT)
            )
            pending = pending[to_extend]

        # If the whole window is hot, no shuffle key can spread its duplicates, so send it once with a count.
        hot_indices = np.flatnonzero(is_hot)
        _, first_indices, counts = np.unique(
            shuffle_keys[hot_indices], return_index=True, return_counts=True
        )
        selected = np.append(hot_indices[first_indices], np.flatnonzero(~is_hot))
        bucket_ids, order, bucket_offsets = _assign_buckets(
            shuffle_keys[selected], buckets
        )
        # The deduplicated hot windows come first in each bucket and are the only ones that need a count.
        hot_positions = np.flatnonzero(order < len(counts))
        packed_counts = pack(
            counts[order[hot_positions]], np.searchsorted(hot_positions, bucket_offsets)
        )
        return (
            bucket_ids,
            packed_counts,
            *_pack_windows(
                tokens, starts[selected[order]], bucket_offsets, width, token_index
            ),
        )

    def count_prefixes(packed: pa.Table) -> pa.Table:
        packed_counts, token_ids, unindexed = (
            packed[name].combine_chunks() for name in ("copies", "numbers", "others")
        )
        windows, offsets = _unpack_windows(token_ids, unindexed, width, token_index)
        (counts, run_offsets), window_counts = unpack(packed_counts, np.int64), np.ones(
            len(windows), np.int64
        )
        window_counts[
            offsets[offsets_to_parent_indices(run_offsets)]
            + offsets_to_positions(run_offsets)
        ] = counts
        first_tokens, *next_tokens = windows.T
        active, suffix_keys, tables = np.arange(len(first_tokens)), [first_tokens], []
        for length, tokens in enumerate(next_tokens, start=2):
            contexts, suffix_keys = suffix_keys[-1], _extend_suffix_keys(
                suffix_keys, tokens[active]
            )
            order = np.argsort(suffix_keys[-1])
            run_offsets = find_run_offsets(suffix_keys[-1][order])
            first_indices, counts = order[run_offsets[:-1]], np.add.reduceat(
                window_counts[active[order]], run_offsets[:-1]
            )
            is_partial = hot_keys.get_indexer(suffix_keys[-1][first_indices]) >= 0
            keep_mask = is_partial | (counts >= MIN_COUNT)
            selected = np.flatnonzero(keep_mask)
            keys = (
                column[first_indices[selected]]
                for column in (suffix_keys[-1], contexts, suffix_keys[-2])
            )
            columns = [
                np.full(len(selected), length),
                *keys,
                counts[selected],
                is_partial[selected],
            ]
            tables.append(pa.table(columns, [*key_columns, "count", "is_partial"]))
            # Prune infrequent prefixes: a sequence is never more frequent than its prefix.
            to_extend = order.compress(np.repeat(keep_mask, np.diff(run_offsets)))
            to_extend = to_extend[suffix_keys[0][to_extend] != END_OF_TEXT]
            active, suffix_keys = active[to_extend], [
                keys[to_extend] for keys in suffix_keys
            ]
        return pa.concat_tables(tables)

    bucketed = _repartition_by_bucket(
        _map_small_chunks(
            texts,
            bucket_windows,
            "bucket int, copies binary, numbers binary, others binary",
        )
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in [*key_columns, "count"]), "is_partial boolean"]
    )
    sequence_counts = materialize_and_free_shuffle(
        bucketed.groupBy("bucket").applyInArrow(count_prefixes, schema), scratch
    )
    hot_counts = (
        sequence_counts.where("is_partial")
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("count"))
    )
    hot_counts = materialize_and_free_shuffle(
        hot_counts.where(F.col("count") >= MIN_COUNT), scratch
    )
    return sequence_counts.where("NOT is_partial").drop("is_partial").union(hot_counts)


def _lookup_rare_keys(
    scored: DataFrame, entries: DataFrame, buckets: int, slice_id: int
) -> DataFrame:
    """Look up one slice of rare keys and return ``n_found``, ``rare_lift`` and ``rare_gain`` per ``row``.

    This is a hash join over packed arrays. Keys are shuffled to the same bucket as their entries, and matches are
    then grouped by the block of rows they came from. A task keeps one bucket's entries in memory (the build side)
    and streams the probe side, regardless of its size.
    """

    def bucket_entries(rows: pa.RecordBatch) -> tuple:
        keys, *values = (
            column.to_numpy(zero_copy_only=False) for column in rows.columns
        )
        bucket_ids, order, bucket_offsets = _assign_buckets(keys, buckets)
        return (
            bucket_ids,
            np.full(len(bucket_ids), -1),
            pack(keys[order], bucket_offsets),
            pack(np.column_stack(values)[order], bucket_offsets),
        )

    def bucket_probe_keys(rows: pa.RecordBatch) -> tuple:
        (keys, offsets), row_ids = (
            unpack(rows["rare"], np.int64),
            rows["row"].to_numpy(),
        )
        bucket_ids, order, bucket_offsets = _assign_buckets(keys, buckets)
        row_indices = np.repeat(row_ids - row_ids[0], np.diff(offsets))[order]
        return (
            bucket_ids,
            np.full(len(bucket_ids), row_ids[0]),
            pack(keys[order], bucket_offsets),
            pack(row_indices, bucket_offsets),
        )

    def hash_join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def encode_bucket_side(rows: pa.RecordBatch) -> np.ndarray:
            return 2 * rows["bucket"].to_numpy() + (rows["block"].to_numpy() >= 0)

        segments = (
            rows[start:end]
            for rows in batches
            for start, end in pairwise(find_run_offsets(encode_bucket_side(rows)))
        )
        build_bucket = None
        for (bucket, is_probe_side), group in groupby(
            segments, lambda rows: divmod(encode_bucket_side(rows[:1])[0], 2)
        ):
            if not is_probe_side:
                table = pa.Table.from_batches(group)
                # A sequence may have two entries: one as a context, and one as a context plus its next token.
                codes, keys = pd.factorize(
                    unpack(table["keys"].combine_chunks(), np.int64)[0]
                )
                values = unpack(table["values"].combine_chunks(), np.float64)[
                    0
                ].reshape(-1, 2)
                build_bucket, index, (lifts, gains) = (
                    bucket,
                    pd.Index(keys),
                    (np.bincount(codes, v) for v in values.T),
                )
            elif bucket == build_bucket:
                for rows in group:
                    (keys, offsets), (row_indices, _) = unpack(
                        rows["keys"], np.int64
                    ), unpack(rows["values"], np.int64)
                    entry_indices = index.get_indexer(keys)
                    matched = np.flatnonzero(entry_indices >= 0)
                    columns = (
                        row_indices[matched],
                        lifts[entry_indices[matched]],
                        gains[entry_indices[matched]],
                    )
                    yield rows["block"], *map(
                        partial(pack, offsets=np.searchsorted(matched, offsets)),
                        columns,
                    )

    def sum_by_row(packed: pa.Table) -> pa.Table:
        codes, row_indices = pd.factorize(
            unpack(packed["askers"].combine_chunks(), np.int64)[0]
        )
        lifts, gains = (
            unpack(packed[name].combine_chunks(), np.float64)[0]
            for name in ("lifts", "gains")
        )
        sums = [
            np.bincount(codes, values).astype(np.float64) for values in (lifts, gains)
        ]
        columns = [
            row_indices + packed["block"][0].as_py(),
            np.bincount(codes[lifts > 0], minlength=len(row_indices)),
            *sums,
        ]
        return pa.table(columns, ["row", "n_found", "rare_lift", "rare_gain"])

    shuffle_schema = "bucket int, block bigint, keys binary, values binary"
    slice_entries = entries.where(
        F.col("key").bitwiseAND(2**32 - 1) % NUM_LOOKUP_SLICES == slice_id
    )
    build_side = slice_entries.select(
        "key", F.zeroifnull("lift").alias("lift"), F.zeroifnull("gain").alias("gain")
    )
    probe_side = scored.select("row", F.col(f"rare_{slice_id}").alias("rare"))
    bucketed = map_partitions(
        build_side, partial(map, bucket_entries), shuffle_schema
    ).union(map_partitions(probe_side, partial(map, bucket_probe_keys), shuffle_schema))
    build_side_first = _repartition_by_bucket(bucketed).sortWithinPartitions(
        "bucket", "block"
    )
    matches = map_partitions(
        build_side_first,
        hash_join,
        "block bigint, askers binary, lifts binary, gains binary",
    )
    totals_schema = "row bigint, n_found bigint, rare_lift double, rare_gain double"
    return matches.groupBy("block").applyInArrow(sum_by_row, totals_schema)


def _collect_key_value_arrays(
    rows: DataFrame, value: str
) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("key", value).toArrow().sort_by("key")
    return table["key"].to_numpy(), table[value].to_numpy()


def _fit_level(
    level_counts: DataFrame, parent_level: DataFrame, cost: float, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Prune and smooth the contexts of one length. Return the retained contexts and all sequences with their gains.

    The returned sequences, like those in ``parent_level``, include the ``probability`` of their last token. A context
    is retained if its count times its Kullback-Leibler divergence from its suffix exceeds ``cost`` per stored
    probability. ``other_gain`` (the backoff gain) is null for sequences whose context was pruned.
    """
    count = F.col("count")
    suffix_prob = F.col("inherited")
    suffixes = parent_level.select(
        F.col("key").alias("suffix"), F.col("probability").alias("inherited")
    )
    sequences = materialize_and_free_shuffle(
        level_counts.join(suffixes, "suffix").drop("suffix"), scratch
    )
    context_stats = sequences.groupBy(F.col("context").alias("key")).agg(
        F.count("*").alias("stored"),
        F.sum(count).alias("own_count"),
        F.sum(suffix_prob).alias("own_inherited"),
        F.sum(count * F.log(count / suffix_prob)).alias("own_evidence"),
    )

    backoff_count = count - F.col("own_count")
    backoff_mass = F.greatest(1 - F.col("own_inherited"), F.lit(math.ulp(1)))
    divergence = F.col("own_evidence") - F.col("own_count") * F.log(count)
    divergence += backoff_count * F.log(
        F.greatest(backoff_count, F.lit(1)) / (count * backoff_mass)
    )
    backoff_gain = F.log10(
        (backoff_count / backoff_mass + SUFFIX_WEIGHT) / (count + SUFFIX_WEIGHT)
    )
    retained = context_stats.join(parent_level.select("key", "count"), "key").where(
        divergence > cost * F.col("stored")
    )
    contexts = materialize_and_free_shuffle(
        retained.select("key", "count", backoff_gain.alias("other_gain")), scratch
    )

    weights = contexts.select(
        F.col("key").alias("context"),
        (count + SUFFIX_WEIGHT).alias("weight"),
        "other_gain",
    )
    ratio = F.coalesce(
        (count / suffix_prob + SUFFIX_WEIGHT) / F.col("weight"), F.lit(1.0)
    )
    smoothed = sequences.join(weights, "context", "left").select(
        "key",
        "count",
        (suffix_prob * ratio).alias("probability"),
        F.log10(ratio).alias("gain"),
        "other_gain",
    )
    return contexts, materialize_and_free_shuffle(smoothed, scratch)
