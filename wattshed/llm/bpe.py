"""Byte-pair encoding (BPE) and decoding using an inverted index of pair occurrences.

Merges are vectorised rather than applied word by word. For each chunk of a partition, a task concatenates the
distinct words, indexes pair positions by merge rank, and processes the ranks in ascending order. Each step merges all
occurrences of one pair at once and indexes the new pairs formed with the left and right neighbours under later ranks.
"""

import heapq
import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from wattshed.llm.chunks import (
    to_list_array,
    filter_offsets,
    map_chunks,
    map_partitions,
    sizes_to_offsets,
    find_run_offsets,
)
from wattshed.llm.corpus import select_texts
from wattshed.llm.words import split_words

NO_SYMBOL = -1
MAX_LATIN_1_CHAR = "\xff"


@dataclass(frozen=True)
class BytePairModel:
    """A byte-level BPE tokenizer that uses an end-of-word suffix, lowercases its input and drops whitespace.

    ``merges`` has one (left id, right id, merged id) row per rank. ``byte_ids`` maps each byte to its token id: row 0
    within a word, row 1 at the end of a word. ``specials`` are special tokens, matched literally anywhere in a text.
    """

    tokens: pa.StringArray
    merges: np.ndarray
    byte_ids: np.ndarray
    specials: dict[str, int]
    word_pattern: str

    @staticmethod
    def from_file(path: str) -> "BytePairModel":
        """Load a model from a JSON file in the ``tokenizers`` library's format."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if (
            not model.get("end_of_word_suffix")
            or normalizer_types != ["NFC", "Replace", "Lowercase"]
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends and no decoder"
            )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"] | special_tokens
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return BytePairModel(
            tokens=pa.array(sorted(vocab, key=vocab.get)),
            merges=np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            byte_ids=np.array(
                [
                    [vocab[c + suffix] for c in _build_byte_alphabet()]
                    for suffix in ("", model["end_of_word_suffix"])
                ]
            ),
            specials=special_tokens,
            word_pattern=config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
                "Regex"
            ],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        for special_token in self.specials:
            texts = pc.replace_substring(texts, special_token, f" {special_token} ")
        spans = split_words(texts)
        distinct_spans, span_indices = spans.distinct()
        words_by_span = list(
            map(self._word_splitter(), distinct_spans.cast(pa.string()).to_numpy(False))
        )

        words = pa.array(
            [*self.specials, *chain.from_iterable(words_by_span)], pa.string()
        ).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], pa.list_(pa.int32())
        )
        ids_by_word = pa.concat_arrays(
            [special_ids, self._encode_words(words.dictionary[len(self.specials) :])]
        )

        word_offsets = sizes_to_offsets(np.fromiter(map(len, words_by_span), np.int64))
        ids_by_span = _concat_lists(
            ids_by_word.take(words.indices[len(self.specials) :]), word_offsets
        )
        return _concat_lists(ids_by_span.take(span_indices), spans.offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Map ids to their raw vocabulary tokens and join them with spaces. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(NO_SYMBOL).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(
                self.tokens.take(flat_ids[in_vocab]), filter_offsets(offsets, in_vocab)
            ),
            " ",
        )

    def _word_splitter(self) -> Callable[[str], list[str]]:
        """Return a pre-tokenizer that splits a span containing no ASCII whitespace into normalised words."""
        find_words = regex.compile(self.word_pattern).findall
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        split = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        ).pre_tokenize_str

        def pre_tokenize(span: str) -> list[str]:
            if span in self.specials:
                return [span]
            if span.isascii() or max(span) <= MAX_LATIN_1_CHAR:
                return find_words(span.lower())
            # Unicode versions differ beyond Latin-1, so matching the ids of ``tokenizers`` requires its own tables.
            return [word for word, _ in split(normalize(span))]

        return pre_tokenize

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer("".join(words.to_numpy(False)).encode(), np.uint8)
        symbols = self.byte_ids[0][word_bytes]
        symbols[offsets[1:] - 1] = self.byte_ids[1][word_bytes[offsets[1:] - 1]]
        symbols = PairIndex(self.merges, symbols, offsets).merge_all()
        has_symbol = symbols != NO_SYMBOL
        return to_list_array(
            symbols[has_symbol].astype(np.int32), filter_offsets(offsets, has_symbol)
        )


class PairIndex:
    """Stores words as doubly linked lists of symbols and indexes the positions of mergeable pairs by rank.

    Uses lazy deletion: entries invalidated by a merge stay in the index and are skipped when their rank is processed.
    """

    def __init__(
        self, merges: np.ndarray, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        self._merges = merges
        self._ranks = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        # Append an empty sentinel node that serves as the neighbour at both ends of every word.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, NO_SYMBOL)
        self._before = np.arange(-1, sentinel)
        self._after = np.arange(1, sentinel + 2)
        self._before[word_offsets] = self._after[word_offsets - 1] = sentinel
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with ``NO_SYMBOL`` at positions merged into their left neighbour."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[:-1]

    def _merge(self, rank: int) -> None:
        left, right, merged = self._merges[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._after[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, NO_SYMBOL
        self._after[positions] = self._after[right_positions]
        self._before[self._after[positions]] = positions
        self._enter(np.concatenate([self._before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run of identical symbols by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._ranks.get_indexer(
            self._symbols[positions] << 32 | self._symbols[self._after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        positions, ranks = positions[order], ranks[order]
        offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start:end])


def encode_texts(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, without a shuffle. ``doc_id`` may be null or duplicated."""
    schema = "doc_id bigint, ids array<int>"
    return map_chunks(
        select_texts(docs),
        lambda batch: (batch["doc_id"], model.encode(batch["text"])),
        schema,
    )


def decode_ids(encoded_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text`` for every row. Null ``ids`` decode to an empty string."""
    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    schema = "doc_id bigint, text string"
    return map_partitions(
        ids_df,
        lambda batches: (
            (batch["doc_id"], model.decode(batch["ids"])) for batch in batches
        ),
        schema,
    )


def encode_and_decode(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Encode and then decode every row in a single pass.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` as little-endian 32-bit integers, and the ``decoded`` text.
    """

    def round_trip(batch: pa.RecordBatch) -> tuple:
        ids = model.encode(batch["text"])
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        packed_ids = [
            flat_ids[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_pylist())
        ]
        return batch["doc_id"], ids.value_lengths(), packed_ids, model.decode(ids)

    schema = "doc_id bigint, n_tokens bigint, packed_ids binary, decoded string"
    return map_chunks(select_texts(docs), round_trip, schema)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from 256."""
    unused_code_points = iter(range(256, 512))
    return [
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in map(chr, range(256))
    ]
