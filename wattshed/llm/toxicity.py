"""Toxicity classification based on compression distance.

Each window of a text is compressed with two Zstandard dictionaries, one built from toxic text and one from ordinary
text. A window is a hit if the toxic dictionary saves at least a calibrated number of bytes over the ordinary one.
A logistic regression maps the hit and window counts to a score.

Toxic texts consist mostly of ordinary words, so training on each class separately would fill both dictionaries with
those words. Training is therefore contrastive. The toxic dictionary contains the words whose stems distinguish toxic
documents. The ordinary dictionary contains, at the same offsets, the prefix of each word that also occurs in
ordinary text, so a benign word with a similar prefix compresses equally well with both.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.chunks import (
    to_list_array,
    map_chunks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    offsets_to_positions,
)
from wattshed.llm.corpus import is_sampled, materialize_and_free_shuffle, select_texts
from wattshed.llm.words import (
    GOLDEN_GAMMA,
    LETTERS_AND_DIGITS,
    Words,
    mix64,
    split_words,
)
from wattshed.operators.joins import join_dimension
from wattshed.operators.ranking import first_per_key, top_n_per_key
from wattshed.sources.folders import Folder, create_scratch_folder

WINDOW_BYTES, OVERLAP_BYTES = 128, 12
# Zstandard stores a block raw unless compression saves several bytes. This padding makes every saved byte measurable.
FILLER = b"\xff" * 40
# Candidate thresholds for calibration, in bytes saved. Ties go to the earliest entry.
THRESHOLDS = (4, 3, 5, 2, 6, 1, 7, 8)
CALIBRATION_FOLDS = 3
# Prior weights for the intercept, log(1 + hits) and log(1 + windows), and the strength of the L2 penalty towards them.
PRIOR_WEIGHTS = (-1.0, 3.0, -1.0)
PRIOR_STRENGTH = 0.1

MAX_WORD_LENGTH = 24
MAX_DICTIONARY_WORDS = 10_000
# Minimum toxic-to-ordinary frequency ratio and log-likelihood ratio (evidence) for a stem to be discriminative.
MIN_LIFT, MIN_EVIDENCE = 20, 4
# Maximum stems selected per toxic document, and the minimum evidence as a fraction of that document's best stem.
# This excludes stems that near-duplicates share by chance, provided those documents contain a stronger stem.
NOMINATIONS, MIN_SHARE_OF_BEST = 3, 1 / 3

# A pseudo-random 16-bit code for each word byte. All other bytes share a single code.
_ALNUM_BYTE_VALUES = np.arange(256, dtype=np.uint64) * np.frombuffer(
    LETTERS_AND_DIGITS, np.uint8
)
BYTE_CODES = mix64(_ALNUM_BYTE_VALUES + GOLDEN_GAMMA).astype("<u2")


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def count_hits(
        self, texts: pa.Array, thresholds: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count, and a hit count matrix with a row per text and a column per threshold."""
        words = _tokenize(texts)
        window_counts = -(-(np.diff(words.bounds) - 1) // WINDOW_BYTES)
        offsets = sizes_to_offsets(window_counts)
        text_indices = offsets_to_parent_indices(offsets)
        starts = (
            words.bounds[text_indices] + offsets_to_positions(offsets) * WINDOW_BYTES
        )
        ends = np.minimum(
            starts + WINDOW_BYTES + OVERLAP_BYTES, words.bounds[text_indices + 1]
        )

        encoded = _encode_word_prefixes(words).tobytes()
        spans = np.column_stack([starts, ends]) * BYTE_CODES.itemsize
        blocks = [encoded[start:end] + FILLER for start, end in spans.tolist()]
        bytes_saved = _compressed_lengths(blocks, self.ordinary) - _compressed_lengths(
            blocks, self.toxic
        )
        hit_counts = [
            np.bincount(text_indices[bytes_saved >= threshold], minlength=len(texts))
            for threshold in thresholds
        ]
        return window_counts, np.column_stack(hit_counts)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 5_000
) -> ToxicityModel:
    """Train on documents labelled ``toxic`` 0 or 1 in ``labels``, sampling up to about ``max_documents`` per class.

    Other labels and null IDs are ignored. Texts are deduplicated, and a text is toxic if any of its duplicates is
    labelled toxic. The threshold and logistic regression are fitted on a holdout fold, using dictionaries trained on
    the other folds; the final dictionaries are then trained on all folds. Without toxic examples, every text scores
    below 0.5.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sample_rates = [
        min(1.0, max_documents / class_counts.get(label, 1)) for label in (0, 1)
    ]
    sample = join_dimension(
        select_texts(docs),
        valid_labels.where(is_sampled(F.lit(sample_rates)[F.col("toxic")])),
        "doc_id",
        "inner",
    )

    with create_scratch_folder(docs.sparkSession, "toxicity") as scratch:
        examples = (
            sample.groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("example", F.xxhash64("text"))
        )
        examples = materialize_and_free_shuffle(examples, scratch)
        is_holdout = F.pmod("example", F.lit(CALIBRATION_FOLDS)) == 0
        calibration_dictionaries = _train_dictionaries(
            examples.where(~is_holdout), scratch
        )
        threshold, weights = _calibrate_threshold(
            examples.where(is_holdout), calibration_dictionaries, sample_rates
        )
        return ToxicityModel(_train_dictionaries(examples, scratch), threshold, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_windows`` and ``n_hits`` for every row, without a shuffle.

    An empty text has no windows and scores 0. IDs may be null or duplicated.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple:
        window_counts, hit_counts = model.dictionaries.count_hits(
            batch["text"], (model.threshold,)
        )
        scores = _sigmoid(
            _build_features(window_counts, hit_counts[:, 0]) @ model.weights
        )
        return (
            batch["doc_id"],
            np.where(window_counts > 0, scores, 0),
            window_counts,
            hit_counts[:, 0],
        )

    return map_chunks(
        select_texts(docs),
        score_batch,
        "doc_id bigint, score double, n_windows bigint, n_hits bigint",
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _encode_word_prefixes(words: Words) -> np.ndarray:
    """Encode each byte as the cumulative sum of codes within its word, so the compressor matches only word prefixes."""
    cumulative_sums = np.cumsum(
        BYTE_CODES.take(np.frombuffer(words.data, np.uint8)), dtype=BYTE_CODES.dtype
    )
    sums_before_word = np.insert(cumulative_sums[words.starts - 1], 0, 0)
    return cumulative_sums - np.repeat(
        sums_before_word, np.diff(words.starts, prepend=0, append=len(cumulative_sums))
    )


def _compressed_lengths(blocks: list[bytes], dictionary_content: bytes) -> np.ndarray:
    # Setting target_length disables literal compression in the fast strategy, so a matched byte saves exactly one byte.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=18,
        window_log=21,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, blocks)), np.int64)


def _train_dictionaries(
    examples: DataFrame, scratch: Folder
) -> CompressionDictionaries:
    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        words = _tokenize(batch["text"])
        return (
            batch["example"],
            batch["toxic"],
            to_list_array(words.values().cast(pa.string()), words.offsets),
        )

    tokenized = map_chunks(
        examples, tokenize_batch, "example bigint, toxic int, words array<string>"
    )
    doc_words = tokenized.select(
        "example", "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    doc_words = doc_words.withColumn(
        "word", F.substring(F.concat("word", F.lit(" ")), 1, MAX_WORD_LENGTH)
    )
    counts = doc_words.groupBy("word").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_ordinary")
    )
    candidates = materialize_and_free_shuffle(
        _with_best_stem(materialize_and_free_shuffle(counts, scratch)), scratch
    )

    stems = (
        doc_words.where("toxic = 1")
        .join(candidates, "word")
        .select("example", "stem", "evidence")
        .distinct()
    )
    top_stems = top_n_per_key(
        stems, ["example"], [F.desc("evidence"), "stem"], NOMINATIONS
    )
    relative_evidence = F.col("evidence") / F.max("evidence").over(
        Window.partitionBy("example")
    )
    selected_stems = top_stems.withColumn("share", relative_evidence).where(
        F.col("share") >= MIN_SHARE_OF_BEST
    )
    selected_words = candidates.join(selected_stems.select("stem").distinct(), "stem")
    entries = (
        selected_words.orderBy(F.desc("in_toxic"), "word")
        .limit(MAX_DICTIONARY_WORDS)
        .collect()
    )

    words = split_words(
        pa.array([entry.word for entry in entries], pa.string()), LETTERS_AND_DIGITS
    )
    toxic_codes = _encode_word_prefixes(words)
    ordinary_codes = toxic_codes.copy()
    for entry, start, end in zip(entries, words.bounds, words.bounds[1:], strict=False):
        ordinary_codes[start + len(entry.stem[:-1].encode()) : end] = 0
    return CompressionDictionaries(toxic_codes.tobytes(), ordinary_codes.tobytes())


def _with_best_stem(counts: DataFrame) -> DataFrame:
    """Return the words in toxic documents that have a discriminative prefix, with the strongest prefix as ``stem``."""
    toxic_total, ordinary_total = (
        total or 1
        for total in counts.agg(F.sum("in_toxic"), F.sum("in_ordinary")).first()
    )
    toxic_share = toxic_total / (toxic_total + ordinary_total)
    prefixes = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("word")))
    )
    prefixes = prefixes.withColumn("stem", F.left("word", "length"))

    toxic_count = F.sum("in_toxic")
    ordinary_count = F.sum("in_ordinary")
    log_likelihood_ratio = sum(
        observed
        * F.log(
            F.greatest(observed, F.lit(1)) / ((toxic_count + ordinary_count) * share)
        )
        for observed, share in (
            (toxic_count, toxic_share),
            (ordinary_count, 1 - toxic_share),
        )
    )
    meets_min_lift = (
        toxic_count / toxic_total >= MIN_LIFT * ordinary_count / ordinary_total
    )
    stems = prefixes.groupBy("stem").agg(
        F.when(meets_min_lift, log_likelihood_ratio).alias("evidence")
    )
    discriminative_stems = prefixes.where("in_toxic > 0").join(
        stems.where(F.col("evidence") >= MIN_EVIDENCE), "stem"
    )
    best_stems = first_per_key(
        discriminative_stems, ["word"], [F.desc("evidence"), "length"]
    )
    return best_stems.select("word", "in_toxic", "stem", "evidence")


def _calibrate_threshold(
    examples: DataFrame,
    dictionaries: CompressionDictionaries,
    sample_rates: list[float],
) -> tuple[int, np.ndarray]:
    """Return the lowest-loss threshold and its regression weights. ``sample_rates`` gives the fraction per class."""

    def count_batch_hits(batch: pa.RecordBatch) -> tuple:
        window_counts, hit_counts = dictionaries.count_hits(batch["text"], THRESHOLDS)
        return batch["example"], batch["toxic"], window_counts, hit_counts.tolist()

    counts = map_chunks(
        examples,
        count_batch_hits,
        "example bigint, toxic int, windows bigint, hits array<bigint>",
    ).toArrow()
    counts = counts.sort_by("example")
    labels = counts["toxic"].to_numpy()
    window_counts = counts["windows"].to_numpy()
    hit_counts = pc.list_flatten(counts["hits"]).to_numpy().reshape(-1, len(THRESHOLDS))
    sample_weights = max(sample_rates) / np.array(sample_rates)[labels]
    fits = [
        _fit_logistic_regression(
            _build_features(window_counts, column), labels, sample_weights
        )
        for column in hit_counts.T
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return THRESHOLDS[best_index], fits[best_index][1]


def _build_features(window_counts: np.ndarray, hit_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(window_counts)), np.log1p(hit_counts), np.log1p(window_counts)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression using Newton's method with a line search. Return the loss and the weights."""

    def loss(weights: np.ndarray) -> float:
        log_loss = sample_weights @ np.logaddexp(
            0, (1 - 2 * labels) * (features @ weights)
        )
        return log_loss + PRIOR_STRENGTH / 2 * np.sum((weights - PRIOR_WEIGHTS) ** 2)

    weights, improved = np.array(PRIOR_WEIGHTS), True
    while improved:
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (scores - labels)
        ) + PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(16)), key=loss
        )
        weights, improved = new_weights, loss(new_weights) < loss(weights) - 1e-9
    return loss(weights), weights
