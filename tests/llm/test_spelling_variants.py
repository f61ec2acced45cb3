"""Test spelling variants against a brute-force pairwise comparison. The words are synthetic."""

import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regvault.llm import queries, spelling_variants
from regvault.llm.count_trie import CountTrie, EncodedWords, search_trie
from regvault.llm.spelling_variants import (
    group_spellings,
    build_vocabulary,
    extract_words,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, to_multiset, dicts, create_df

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("ezaß😀", max_size=5), min_size=1, max_size=60),
    st.sampled_from([0, 14]),
)
def test_trie_finds_exactly_the_words_at_edit_distance_one(suffixes, prefix_length):
    words = ["e" * prefix_length + suffix for suffix in suffixes]
    matches = [
        pair for batch in CountTrie(words).near_words(words) for pair in zip(*batch)
    ]
    pairs = product(range(len(words)), repeat=2)
    assert sorted(matches) == [
        (a, b) for a, b in pairs if is_one_edit_apart(words[a], words[b])
    ]


def test_trie_search_allows_one_extra_and_one_missing_character():
    words = ["tea", "eat", "tee", "teas", "te", "tin", "tease", "t", "teen"]
    paths = EncodedWords(words).paths()
    leaves = np.unique(paths)
    matched_leaves = {
        leaves[start]
        for _, starts, ends in search_trie(leaves, paths[:1])
        for start, end in zip(starts, ends)
        if start < end
    }
    assert [
        word for word, path in zip(words, paths) if path in matched_leaves
    ] == words[:5]


@pytest.mark.parametrize("words_per_shard", [40, 100_000])
def test_groups_match_brute_force_regardless_of_shard_size(spark, words_per_shard):
    rng = random.Random(1)
    words = {"".join(rng.choices("etaonzqé", k=rng.randint(3, 5))) for _ in range(900)}
    counts = {word: 2 ** rng.randint(0, 12) for word in sorted(words)}
    result_df = group_spellings(
        create_df(spark, VOCABULARY_SCHEMA, list(counts.items())), 2, words_per_shard
    )
    expected = brute_force_variants(counts)
    assert_same_rows(to_multiset(result_df), expected)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 100


def test_skewed_leaf_is_split_across_shards(spark):
    anagrams = ["".join(letters) for letters in permutations("etaoin")]
    counts = {word: 3 for word in anagrams} | {word[1:]: 9 for word in anagrams[::9]}
    vocabulary_df = create_df(spark, VOCABULARY_SCHEMA, list(counts.items()))
    assert_same_rows(
        to_multiset(group_spellings(vocabulary_df, words_per_shard=100)),
        brute_force_variants(counts),
    )

    paths = EncodedWords(anagrams).paths()
    batch = pa.record_batch({"word": anagrams, "n": [3] * len(anagrams), "path": paths})
    indexed_words, _ = spelling_variants._assign_to_shards(paths[:7], [batch])
    assert max(Counter(indexed_words["shard"].to_pylist()).values()) < 130


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 60)}
    result_df = group_spellings(
        create_df(spark, VOCABULARY_SCHEMA, list(counts.items()))
    )
    assert to_multiset(result_df, "root") == {("a" * 59,): 59}


def test_handles_edge_case_vocabularies(spark):
    long_word = "ab" * 3000
    rows = [
        ("", 9),
        ("a", 1),
        ("a", 1),
        (None, 5),
        ("b", None),
        ("c", 0),
        (long_word, 1),
        (long_word[1:], 2),
    ]
    vocabulary_df = with_conflicting_columns(
        create_df(spark, VOCABULARY_SCHEMA, rows)
    ).selectExpr("*", "1 AS form")
    assert_same_rows(
        to_multiset(group_spellings(vocabulary_df)),
        brute_force_variants({"": 9, "a": 2} | dict(rows[-2:])),
    )
    assert group_spellings(create_df(spark, VOCABULARY_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(vocabulary_df, min_ratio=1)


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    corpus = documents(
        spark, {1: "ÉCOLE école 3Straße×x_Łódź", 2: "Alpha ALPHA alpha beta " * 3}
    )
    assert {
        word
        for (word,) in to_multiset(extract_words(corpus).where("doc_id = 1"), "word")
    } == {*("École", "école", "straße×x", "ód")}
    assert to_multiset(build_vocabulary(extract_words(corpus))) == {("alpha", 9): 1}
    counts = to_multiset(extract_words(make_edge_case_documents(spark)), "doc_id")
    assert (counts[6,], counts[7,], counts[None,], counts[1,]) == (120_000, 80, 40, 0)


def test_sample_words_resolve_to_canonical_roots(spark, sample_dir):
    rows_by_word = {
        row["word"]: row for row in dicts(queries.spelling_groups(spark, sample_dir))
    }
    variants = [row for row in rows_by_word.values() if row["form"]]
    assert len(variants) > 1000
    assert all(is_one_edit_apart(row["word"], row["form"]) for row in variants)
    assert all(
        rows_by_word[row["root"]]["form"] is None for row in rows_by_word.values()
    )
