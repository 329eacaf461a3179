"""Tests for text scoring with a probabilistic suffix tree."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import assert_close, get_sample_data_dir, values
from wattshed.llm import suffix_tree
from wattshed.llm.queries import lm_scoring
from wattshed.llm.suffix_tree import score_texts, tokenize, train_suffix_tree

WORDS = list("abcdef")


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def compute_reference_base_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )


def compute_reference_scores(texts, training_texts):
    """Yield the expected score of each text under a depth-3 tree built from all n-grams seen at least three times."""
    counts = Counter()
    next_token_counts = defaultdict(dict)
    for tokens in map(tokens_of, training_texts):
        counts.update(
            tuple(tokens[pos : pos + n])
            for n in range(1, 5)
            for pos in range(len(tokens) - n + 1)
        )
    for ngram, count in counts.items():
        if count >= 3 or len(ngram) == 1:
            next_token_counts[ngram[:-1]][ngram[-1]] = count
    total_tokens = sum(next_token_counts[()].values())

    @cache
    def compute_ratios(context):
        token_stats = {
            token: (count, compute_probability(context[1:], token))
            for token, count in next_token_counts[context].items()
        }
        context_count = counts[context]
        num_next_tokens = len(token_stats)
        token_stats["other"] = context_count - sum(
            n for n, _ in token_stats.values()
        ), 1 - sum(p for _, p in token_stats.values())
        if sum(
            n * math.log(n / context_count / p) for n, p in token_stats.values() if n
        ) <= math.log(total_tokens) / 2 * max(num_next_tokens, 1):
            return {"other": 1}
        return {
            token: (n / p + 10) / (context_count + 10)
            for token, (n, p) in token_stats.items()
        }

    def compute_probability(context, token):
        if not context:
            return (counts[(token,)] + 0.1) / (
                total_tokens + 0.1 * (len(next_token_counts[()]) + 1)
            )
        return compute_probability(context[1:], token) * compute_ratios(context).get(
            token, compute_ratios(context)["other"]
        )

    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        probabilities = (
            compute_probability(tuple(tokens[max(0, pos - 3) : pos]), token)
            for pos, token in enumerate(tokens)
        )
        yield doc_id, sum(map(math.log10, probabilities))


def make_markov_text(rng):
    """Generate a text of independently sampled words, except that "a b" is always followed by "c"."""
    words = []
    while len(words) < 200:
        words.append("c" if words[-2:] == ["a", "b"] else rng.choice(WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def chain_tree(spark):
    rng = Random(3)
    return train_suffix_tree(
        documents(spark, [make_markov_text(rng) for _ in range(100)])
    )


def next_token_probabilities(tree, history):
    """Return the probability of each word, an unknown word and the end-of-text token, given ``history``."""
    texts = [*(f"{history} {word}" for word in [*WORDS, "unknown"]), history]
    tokens, offsets = tokenize(pa.array(texts))
    lifts, gains = tree.branches.predict(tokens, offsets)
    return (
        10 ** (lifts + gains)[offsets[:-1] + len(history.split())]
        * 0.1
        / tree.root_mass
    )


def test_base_scores_match_reference_on_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "The cat THE the é É"), (2, "the unseen words")]
    training_texts = [text for doc_id, text in rows if doc_id != 2]
    scores_df = score_texts(
        documents(spark, rows), train_suffix_tree(documents(spark, training_texts))
    )
    assert_close(
        values(scores_df.drop("score")),
        list(compute_reference_base_scores(rows, training_texts)),
    )
    assert all(
        math.isfinite(score) and score < 0 for (score,) in values(scores_df, "score")
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scores_df = lm_scoring(spark, get_sample_data_dir("sf0.01"))
    assert_close(
        values(scores_df, "doc_id", "n_tokens", "n_known", "base_score"),
        list(compute_reference_base_scores(rows, training_texts)),
    )
    ((base_score, model_score),) = values(
        scores_df.where("held_out").groupBy().sum("base_score", "score")
    )
    assert model_score > base_score


def test_predicts_from_longest_informative_context(spark, chain_tree):
    texts = ["d a b c d", "d a b e d", "d f b c d", "d f b e d"]
    scores = [
        score
        for _, score in values(
            score_texts(documents(spark, texts), chain_tree), "doc_id", "score"
        )
    ]
    assert scores[0] - scores[1] > 2
    assert abs(scores[2] - scores[3]) < 0.4


def test_prunes_uninformative_contexts(spark):
    rng = Random(4)
    tree = train_suffix_tree(
        documents(spark, [" ".join(rng.choices(WORDS, k=200)) for _ in range(100)])
    )
    assert all(
        len(level.keys) and not level.gains.any() for level in tree.branches.levels
    )


@pytest.mark.parametrize(
    "history", ["", "a", "b", "a b", "e a b", "f b", "a b c", "unknown b"]
)
def test_next_token_probabilities_sum_to_one(chain_tree, history):
    assert sum(next_token_probabilities(chain_tree, history)) == pytest.approx(1)


@pytest.mark.parametrize("min_probability", [1e-6, 0.004, 1])
def test_scores_include_rare_contexts_regardless_of_broadcast_cutoff(
    spark, as_if_large, min_probability
):
    # Synthetic corpus: one large source, plus a small one that repeats a passage.
    rng, passage = Random(5), prose("passage", 30)
    training_texts = [
        *(make_markov_text(rng) for _ in range(50)),
        *[f"a b {passage}"] * 5,
        *["p a q r", "s a q t"] * 30,
    ]
    texts = [
        *training_texts[45:57],
        passage,
        f"{passage[:70]} a b e",
        "p a q t",
        make_markov_text(rng),
        "unseen",
        "",
    ]
    tree = train_suffix_tree(
        documents(spark, training_texts), min_probability=min_probability
    )
    scores_df = score_texts(documents(spark, texts), tree)
    assert_close(
        values(scores_df, "doc_id", "score"),
        list(compute_reference_scores(texts, training_texts)),
    )
    assert_close(
        values(scores_df.drop("score")),
        list(compute_reference_base_scores(enumerate(texts), training_texts)),
    )


@pytest.mark.parametrize("training", [[], [""] * 4, ["a"] * 4])
def test_handles_texts_shorter_than_context_length(spark, training):
    scores_df = score_texts(
        documents(spark, ["", "a a a a a"]),
        train_suffix_tree(documents(spark, training)),
    )
    assert [math.isfinite(score) for (score,) in values(scores_df, "score")] == [
        True,
        True,
    ]


def test_counts_skewed_ngrams_exactly_across_buckets(spark, monkeypatch):
    # Synthetic corpus: many duplicates, a frequent bigram followed by rare words, and rare passages.
    rng = Random(6)
    training_texts = [
        *(make_markov_text(rng) for _ in range(20)),
        *["x y z w v"] * 70,
        *(f"x y n{n % 30}" for n in range(80)),
    ]
    training_texts += [prose("passage", 30)] * 3 + [prose("twice", 30)] * 2
    texts = [*training_texts[15:25], *training_texts[-40:], "unseen " * 500, ""]
    monkeypatch.setattr(suffix_tree, "BUCKET_SEQUENCES", 20)
    tree = train_suffix_tree(
        documents(spark, training_texts).repartition(3), min_probability=1
    )
    scores_df = score_texts(documents(spark, texts), tree)
    assert_close(
        values(scores_df, "doc_id", "score"),
        list(compute_reference_scores(texts, training_texts)),
    )


def test_scan_count_is_independent_of_tree_depth(spark):
    def count_rows_read(max_depth):
        row_counter = spark.sparkContext.accumulator(0)
        docs_df = documents(spark, ["a b c d e"] * 4)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        train_suffix_tree(docs_df.mapInArrow(count_rows, docs_df.schema), max_depth)
        return row_counter.value

    assert count_rows_read(max_depth=2) == count_rows_read(max_depth=1)


def test_training_scans_input_once_each_for_tokens_sample_and_ngrams(spark):
    row_counter = spark.sparkContext.accumulator(0)
    docs_df = documents(spark, ["a b c d e"] * 4)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    train_suffix_tree(docs_df.mapInArrow(count_rows, docs_df.schema), max_depth=1)
    assert row_counter.value == 3 * 4


@pytest.mark.parametrize("numbered", [0, 1000, suffix_tree.UNINDEXED_TOKEN_ID])
def test_window_packing_is_lossless_and_uses_two_bytes_per_common_token(numbered):
    tokens = np.random.default_rng(7).permutation(70_000)
    width = 4
    starts = np.arange(69_000)[::-1]
    run_offsets = np.array([0, 1, 500, 69_000])
    index = pd.Index(np.arange(numbered))
    token_ids, unindexed_tokens = suffix_tree._pack_windows(
        tokens, starts, run_offsets, width, index
    )
    windows, offsets = suffix_tree._unpack_windows(
        token_ids, unindexed_tokens, width, index
    )
    assert np.array_equal(
        windows, tokens[starts[:, None] + np.arange(width)]
    ) and np.array_equal(offsets, run_offsets)
    byte_sizes = [
        sum(map(len, column.to_pylist())) for column in (token_ids, unindexed_tokens)
    ]
    assert byte_sizes == [2 * windows.size, 8 * (windows >= numbered).sum()]
