import random
from collections import defaultdict

import numpy as np
import pytest

from regvault.llm import crowds
from regvault.llm.shingles import shingle_bags, weighted_jaccard_matrix
from regvault.operators.graphs import label_components
from tests.llm.support import replace_random_words, random_words
from tests.support.tables import create_df


def count_pair_comparisons(
    spark, texts: list[str], groups: np.ndarray, tile_cost: int
) -> np.ndarray:
    """Count how often each pair of texts in a skewed bucket is compared after it is split."""
    bags = shingle_bags(texts, 5)
    weights = np.bincount(bags.owner, bags.weights).astype(int).tolist()
    nodes = [
        (0, node, *attrs) for node, attrs in enumerate(zip(groups.tolist(), weights))
    ]
    skewed_df = create_df(
        spark, "crowd long, node long, group_id long, weight long", nodes
    )
    texts_df = create_df(spark, "node long, text string", list(enumerate(texts)))
    buckets = defaultdict(list)
    counts = np.zeros((len(texts), len(texts)), np.int16)
    for row in crowds.split_skewed_buckets(
        skewed_df, texts_df, 0.8, 5, tile_cost
    ).collect():
        buckets[row.bucket].append(row)
    for rows in buckets.values():
        counts[
            np.ix_(
                [row.node for row in rows if row.is_probe], [row.node for row in rows]
            )
        ] += 1
    return counts


def classes(adjacency: np.ndarray) -> list[int]:
    return label_components(np.stack(np.nonzero(adjacency)))[1].tolist()


def assert_connectivity_preserved(
    texts: list[str], groups: np.ndarray, counts: np.ndarray
) -> None:
    full_mask = np.ones(len(texts), bool)
    is_same_group = groups[:, None] == groups
    is_similar = (
        weighted_jaccard_matrix(shingle_bags(texts, 5), full_mask, full_mask) >= 0.8
    )
    expected = classes(is_similar | is_same_group)
    assert classes(is_similar & (counts > 0) | is_same_group) == expected
    assert 100 < len(set(expected)) < len(set(groups)) - 20


def test_prunes_most_pairs_just_below_similarity_threshold(spark):
    # Synthetic variants of a single template.
    variants = [
        replace_random_words(random_words(1, 200), 4, seed) for seed in range(1500)
    ]
    variants += [
        replace_random_words(words, 3, -seed)
        for seed, words in enumerate(variants[:60], 2000)
    ]
    texts = list(map(" ".join, variants))
    groups = np.arange(len(variants))
    counts = count_pair_comparisons(spark, texts, groups, 60_000)
    assert_connectivity_preserved(texts, groups, counts)
    assert counts.sum() < len(texts) ** 2 / 3


@pytest.mark.parametrize("worth_splitting", [0.75, 0.0])
def test_mixed_bucket_preserves_connectivity_at_any_split_depth(
    spark, monkeypatch, worth_splitting
):
    monkeypatch.setattr(crowds, "_WORTH_SPLITTING", worth_splitting)
    rng = random.Random(1)
    base = random_words(1, 120)
    other = random_words(2, 60)
    # Synthetic data: edited, truncated and repeated texts, and templates with low-cardinality fields.
    variants = [
        replace_random_words(base, rng.choice([0, 1, 2, 3, 3, 4, 4, 4]), seed)
        for seed in range(150)
    ]
    variants += [
        replace_random_words(base, 4, seed)[rng.randrange(25) :]
        for seed in range(150, 450)
    ]
    variants += [
        replace_random_words(base[:60] + other, 3, seed) for seed in range(450, 600)
    ]
    for _ in range(200):
        variants.append(
            [word + rng.choice("abc") * (i % 9 == 4) for i, word in enumerate(other)]
        )
    variants += [other[:7] * n for n in range(1, 12)]
    texts = sorted(set(map(" ".join, variants)))
    groups = np.array(
        [node if node % 7 else node // 70 * 70 for node in range(len(texts))]
    )
    assert_connectivity_preserved(
        texts, groups, count_pair_comparisons(spark, texts, groups, 5_000)
    )
