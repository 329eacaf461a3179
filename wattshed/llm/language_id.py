"""Language identification with unigram models that marginalise over all segmentations (based on Kudo, 2018).

Each language has its own distribution over a fixed vocabulary of subword pieces, trained with expectation
maximisation. A word's probability is the sum over all its segmentations, computed in one pass with the forward
algorithm. Pieces never cross word boundaries, so each distinct word in a chunk is scored only once.

An extra unknown language with a uniform piece distribution acts as a background model. Without it, a long text in
an unseen language would be classified as the closest trained language with full confidence.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName
from wattshed.llm.chunks import (
    chunk_slices,
    iter_chunks,
    map_chunks,
    map_partitions,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from wattshed.llm.corpus import is_sampled, null_to_empty, materialize_and_free_shuffle
from wattshed.llm.words import LETTERS, Words, split_words
from wattshed.sources.folders import create_scratch_folder

UNDETERMINED_LANGUAGE = "und"
# Limits the size of the model, which is sent to every task and holds one probability per language and piece.
MAX_LANGUAGES = 512
# Probability mass spread uniformly over all pieces. Prevents underflow even for words of MAX_WORD_BYTES.
SMOOTHING = 0.01
MAX_WORD_BYTES = 40
# Fraction of words assumed to be names or quotations from any language, so no single word dominates a prediction.
FOREIGN_WORD_RATE = 0.02
# Prior odds of the unknown language versus a trained one, low enough that a few unusual words cannot outweigh them.
UNKNOWN_ODDS = 1e-9
# This byte never occurs in valid UTF-8.
WORD_END_MARKER = b"\xff"
LATTICE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie rooted at node 0. ``edges[i]`` encodes ``parent * 256 + byte`` and leads to node ``i + 1``."""

    edges: np.ndarray
    piece_at_node: np.ndarray
    size: int

    @staticmethod
    def of(pieces: Iterable[bytes]) -> "PieceTrie":
        """Build a trie from ``pieces``, adding all single bytes so that every word can be segmented."""
        vocabulary = sorted(
            piece
            for piece in {*pieces, *(bytes([byte]) for byte in range(256))}
            if WORD_END_MARKER not in piece
        )
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at_node = np.full(len(nodes) + 1, -1, np.int32)
        piece_at_node[terminal_nodes] = np.arange(len(vocabulary))
        return PieceTrie(np.fromiter(nodes, np.int64), piece_at_node, len(vocabulary))

    @staticmethod
    def from_file(path: str) -> "PieceTrie":
        """Read a byte-level vocabulary from a ``tiktoken`` rank file."""
        with open(path, "rb") as lines:
            return PieceTrie.of(
                filter(None, (base64.b64decode(line.split()[0]) for line in lines))
            )


class SegmentationLattice:
    """A lattice of all segmentations for a batch of words, each prefixed with a space.

    ``_steps`` holds arrays of start positions, end positions and piece ids, ordered by start offset within the word.
    """

    def __init__(self, trie: PieceTrie, words: pa.BinaryArray):
        lengths = pc.binary_length(words).to_numpy() + 1
        data = np.frombuffer(
            b" "
            + (WORD_END_MARKER + b" ").join(words.to_numpy(False))
            + WORD_END_MARKER,
            np.uint8,
        )
        self._cells = len(data)
        self._firsts = sizes_to_offsets(lengths + 1)[:-1].astype(np.int32)
        self._lasts = self._firsts + lengths
        self._steps = []
        edges = pd.Index(trie.edges)
        for offset in range(lengths.max(initial=0)):
            starts = self._firsts[lengths > offset] + offset
            nodes, length = np.zeros(len(starts), np.int64), 0
            while len(starts):
                nodes = edges.get_indexer(nodes << 8 | data[starts + length]) + 1
                starts = starts[nodes > 0]
                nodes = nodes[nodes > 0]
                length = length + 1
                pieces = trie.piece_at_node[nodes]
                if len(match_starts := starts[pieces >= 0]):
                    self._steps.append(
                        (match_starts, match_starts + length, pieces[pieces >= 0])
                    )

    def word_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        return self._forward(probabilities)[self._lasts]

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations with the forward-backward algorithm."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._cells)
        backward[self._lasts] = word_counts / forward[self._lasts]
        expected_counts = np.zeros(len(probabilities))
        for starts, ends, pieces in reversed(self._steps):
            edge_weights = probabilities.take(pieces) * backward.take(ends)
            np.add.at(backward, starts, edge_weights)
            np.add.at(expected_counts, pieces, forward.take(starts) * edge_weights)
        return expected_counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._cells)
        forward[self._firsts] = 1
        for starts, ends, pieces in self._steps:
            np.add.at(forward, ends, forward.take(starts) * probabilities.take(pieces))
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``. ``probabilities`` has a row per language and a column per piece."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def prediction(self, text: ColumnOrName) -> Column:
        """Return a struct column of the most likely language, ``lang_pred``, and its posterior probability, ``score``.

        Ties are broken by language name. Text in an unseen language gets the closest trained one, with a score near
        0. The result is ``und`` and 0 if the text is null, the text has no letters, or the model has no languages.
        Letter sequences longer than ``MAX_WORD_BYTES`` are scored as multiple words.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._predict(texts[chunk_slice])
                    for chunk_slice in chunk_slices(texts)
                ]
            )

        return predict(null_to_empty(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
            log_likelihoods = self._log_likelihoods(texts)[:, has_letter]
            known = log_likelihoods[:-1]
            unknown = log_likelihoods[-1] + np.log(UNKNOWN_ODDS)
            label_ids[has_letter] = known.argmax(axis=0)
            scores[has_letter] = np.exp(
                known.max(axis=0) - np.logaddexp(np.logaddexp.reduce(known), unknown)
            )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with a row per language and a column per text. The unknown language is last."""
        words = _extract_words(texts)
        distinct_words, word_ids = words.distinct()
        lattice = SegmentationLattice(self.trie, distinct_words)
        text_indices = offsets_to_parent_indices(words.offsets)
        uniform = np.full(self.trie.size, 1 / self.trie.size)
        native_probs = np.array(
            [lattice.word_probabilities(row) for row in (*self.probabilities, uniform)]
        )
        foreign_probs = FOREIGN_WORD_RATE * native_probs.mean(axis=0)
        word_log_probs = (
            np.log((1 - FOREIGN_WORD_RATE) * row + foreign_probs)
            for row in native_probs
        )
        return np.array(
            [
                np.bincount(text_indices, row.take(word_ids), len(texts))
                for row in word_log_probs
            ]
        )


def train_language_model(
    docs: DataFrame, trie: PieceTrie, max_documents: int = 10_000, iterations: int = 3
) -> LanguageModel:
    """Train on the ``text`` of rows with a non-null ``lang``, sampling up to about ``max_documents`` per language."""
    labelled = docs.where(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    probabilities = np.full((len(languages), trie.size), 1 / trie.size)
    if not languages:
        return LanguageModel(trie, languages, probabilities)

    language_id = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample = labelled.where(
        is_sampled(
            F.lit([max_documents / doc_counts[lang] for lang in languages])[language_id]
        )
    )
    texts = sample.select(
        language_id.alias("language"), null_to_empty("text").alias("text")
    )
    partial_counts = map_chunks(
        texts, _count_words, "language int, word binary, count bigint"
    )
    with create_scratch_folder(docs.sparkSession, "languages") as scratch:
        word_counts = materialize_and_free_shuffle(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            ),
            scratch,
        )
        for _ in range(iterations):
            expected_counts = _compute_expected_counts(word_counts, trie, probabilities)
            probabilities = (1 - SMOOTHING) * expected_counts / expected_counts.sum(
                axis=1, keepdims=True
            ).clip(1) + SMOOTHING / trie.size
    return LanguageModel(trie, languages, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, without a shuffle. Ids may be null or duplicated."""
    return docs.select("doc_id", model.prediction("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``. If the model has no languages, drop only texts without letters."""
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.prediction("text")["score"] >= min_score)


def _extract_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS).cut(MAX_WORD_BYTES)


def _count_words(rows: pa.RecordBatch) -> tuple:
    words = _extract_words(rows["text"])
    distinct_words, word_ids = words.distinct()
    language_ids = np.repeat(
        rows["language"].to_numpy().astype(np.int64), np.diff(words.offsets)
    )
    packed_keys, counts = np.unique(language_ids << 32 | word_ids, return_counts=True)
    return packed_keys >> 32, distinct_words.take(packed_keys & 0xFFFFFFFF), counts


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step over ``word_counts`` and return expected piece counts with the shape of ``probabilities``."""

    def compute_partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        expected_counts = np.zeros_like(probabilities)
        for chunk in iter_chunks(batches, "word", LATTICE_BYTES):
            for language_id in chunk["language"].unique().to_pylist():
                language_rows = chunk.filter(pc.equal(chunk["language"], language_id))
                lattice = SegmentationLattice(trie, language_rows["word"])
                expected_counts[language_id] += lattice.expected_uses(
                    probabilities[language_id], language_rows["count"].to_numpy()
                )
        yield np.flatnonzero(expected_counts), expected_counts[expected_counts > 0]

    totals = (
        map_partitions(
            word_counts, compute_partition_counts, "cell bigint, uses double"
        )
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    flat_indices, sums = (column.to_numpy() for column in totals.columns)
    return np.bincount(flat_indices, sums, probabilities.size).reshape(
        probabilities.shape
    )
