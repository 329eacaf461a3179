"""Tests for the grouped prefix join, using a brute-force all-pairs comparison as the reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import assert_close, values
from wattshed.llm import jaccard_join
from wattshed.llm.jaccard_join import (
    GroupedPrefixJoin,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_sets,
)


def compute_reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def is_link(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def make_near_duplicate_rows(seed):
    """Generate text clusters with similarities above and below the threshold, transitive chains and exact duplicates."""
    rng, texts = Random(seed), []
    for cluster_id in range(12):
        variants = [prose((seed, cluster_id), rng.choice([3, 8, 12, 40, 90])).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[start : start + rng.randrange(3)] = rng.choices(
                ["new", "NEW", "other"], k=rng.randrange(4)
            )
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.6, 1)])
def test_connected_components_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    monkeypatch.setattr(jaccard_join, "MAX_EXPANSION", 1)
    rows = [*make_near_duplicate_rows(width), *make_edge_case_rows()]
    shingle_sets = [compute_reference_shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if is_link(shingle_sets[left], shingle_sets[right], threshold):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    expected = [
        (
            doc_id,
            len(shingles),
            min({rows[member][0] for member in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, components, strict=True
        )
    ]
    result_df = find_near_duplicates(documents(spark, rows), threshold, width)
    assert_close(values(result_df, "doc_id", "n_shingles", "component_id"), expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, as_if_large):
    rows = make_near_duplicate_rows(7)
    edges_df, membership_df = find_similar_sets(documents(spark, rows))
    shingle_sets = {
        set_id: compute_reference_shingles(rows[doc_id][1], 5)
        for doc_id, set_id in values(membership_df)
    }
    assert len(shingle_sets) == len(
        {compute_reference_shingles(text, 5) for _, text in rows}
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if is_link(shingle_sets[a], shingle_sets[b], 0.75)
    ]
    assert values(edges_df, "a", "b") == expected
    assert min(values(edges_df, "similarity")) == (0.75,)


def test_deduplicates_large_cluster_with_few_verifications(spark, monkeypatch):
    original_verify = GroupedPrefixJoin._verified
    candidate_counts = []

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(GroupedPrefixJoin, "_verified", count_and_verify)
    words = prose("family", 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(600)
    ]
    docs = documents(spark, [*near_duplicates, "", None, "alone"])
    assert values(drop_near_duplicates(docs)) == values(
        docs.where("doc_id = 0 OR doc_id >= 600")
    )
    assert sum(candidate_counts) < 20 * len(near_duplicates)
