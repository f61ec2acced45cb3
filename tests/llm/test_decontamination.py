import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from regvault.llm import queries, quote_screen, simhash
from regvault.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from regvault.llm.simhash import MAX_WEIGHT, HammingIndex, span_fingerprints
from regvault.llm.words import hash_words
from tests.llm.support import (
    LONG_TEXT,
    documents,
    replace_random_words,
    count_ids,
    jaccard,
    make_edge_case_documents,
    random_words,
    random_text,
    random_cjk_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows, to_multiset, create_df, read_table

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("sizes", [[1, 7, 63], [64, 300, 500]])
@pytest.mark.parametrize("stride, words_at_once", [(1, 2**15), (1, 50), (9, 50)])
def test_sliding_fingerprints_match_per_window_simhash(
    monkeypatch, sizes, stride, words_at_once
):
    monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", words_at_once)
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 400, np.uint64)
    weights = rng.integers(1, 5, 400)
    votes = (np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1) * weights[
        :, None
    ]
    for size in sizes:
        starts = np.arange(0, 401 - size, stride)
        actual = span_fingerprints(hashes, weights, starts, starts + size)
        expected_bits = (votes[i : i + size].sum(axis=0) > 0 for i in starts)
        assert actual.tolist() == [
            np.packbits(bits).view(np.uint64)[0] for bits in expected_bits
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((8000, 64)) < rng.random((8000, 1)) / 4).view(
        np.uint64
    )
    probes = indexed.repeat(40) ^ noise
    probe_indices, entry_indices, _ = HammingIndex(indexed, radius).search(probes)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        set(zip(probe_indices, entry_indices)) == set(zip(*expected))
        and len(expected[0]) > 100
    )


def test_query_finds_all_exact_quotes_and_no_unrelated_documents(spark, sample_dir):
    def read_normalized_texts(table: str, key: str) -> dict:
        return {
            r[key]: f" {' '.join(tokenize_words(r['text']))} "
            for r in read_table(sample_dir, table)
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    exact_pairs = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    matches = queries.benchmark_quotes(spark, sample_dir).collect()
    assert (
        exact_pairs
        and {row[:2] for row in matches if row.similarity == 1} == exact_pairs
    )
    for row in matches:
        words = items[row.item_id].split()
        assert sum(f" {word} " in texts[row.doc_id] for word in words) > 0.7 * len(
            words
        )


@pytest.mark.parametrize("block_bytes", [2**20, 9000])
def test_locates_items_of_any_length_regardless_of_block_size(spark, block_bytes):
    items = {n: random_text(n, n) + " straße" for n in [*range(4, 70), 400]}
    reformatted = {n: item.upper().replace(" ", ",\n") for n, item in items.items()}
    texts = {n: f"{random_text(-n, n % 5)} «{item}»" for n, item in reformatted.items()}
    texts |= {1000 + n: random_text(1000 + n, 300) for n in range(30)}
    corpus = documents(spark, texts)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, list(items.items()))
    settings = MatchSettings(block_bytes=block_bytes)
    expected = [(n, n, n % 5, n + 1, 0, 1.0) for n in items]
    assert_same_rows(
        to_multiset(find_contamination(corpus, benchmark, settings)), expected
    )
    assert set(count_ids(drop_contaminated(corpus, benchmark, settings))) == set(
        range(1000, 1030)
    )


def test_matches_lightly_edited_quotes_but_not_reordered_or_split_ones(spark):
    items = {i: random_words(i, 41) for i in range(1, 61)}
    texts = {
        i: " ".join(random_words(100 + i, 30) + replace_random_words(item, 1, i))
        for i, item in items.items()
    }
    texts |= dict(
        enumerate(map(" ".join, [sorted(items[1]), items[2][:20], items[2][20:]]), -3)
    )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(i, " ".join(item)) for i, item in items.items()]
    )
    matches = find_contamination(
        documents(spark, texts).coalesce(1), benchmark
    ).collect()
    assert all(
        row.doc_id == row.item_id and 0.6 < row.similarity < 1 for row in matches
    )
    assert len(matches) >= 48


@cache
def voted_bits(text: str) -> np.ndarray:
    words = hash_words([text])
    votes = np.unpackbits(words.hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    return np.clip(words.lengths - 1, 1, MAX_WEIGHT) @ votes > 0


def brute_force_matches(
    texts: dict, items: dict, settings: MatchSettings
) -> list[tuple]:
    """Scan all windows and return the best match per text and item, taking the earliest on ties."""

    def build_weighted_shingles(words: list[str]) -> Counter:
        weights, size = Counter(), settings.shingle_words
        for i in range(max(len(words) - size, 0) + 1):
            weights[tuple(words[i : i + size])] += sum(map(len, words[i : i + size]))
        return weights

    rows = []
    for item_id, item in items.items():
        item_shingles = build_weighted_shingles(item)
        for doc_id, words in texts.items():
            scores = []
            for start in range(1 - len(item), len(words)):
                window = words[max(start, 0) : start + len(item)]
                if (
                    similarity := jaccard(
                        build_weighted_shingles(window), item_shingles
                    )
                ) >= settings.min_similarity:
                    distance = sum(
                        voted_bits(" ".join(window)) != voted_bits(" ".join(item))
                    )
                    if settings.radius is None or distance <= settings.radius:
                        scores.append(
                            (max(start, 0), len(window), distance, similarity)
                        )
            if scores:
                rows.append(
                    (doc_id, item_id, *max(scores, key=lambda score: score[-1]))
                )
    return rows


def assert_matches_brute_force(
    spark, texts: dict, items: dict, settings: MatchSettings
) -> None:
    corpus = documents(spark, {i: " ".join(words) for i, words in texts.items()})
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(i, " ".join(item)) for i, item in items.items()]
    )
    actual = find_contamination(corpus, benchmark, settings).collect()
    expected = brute_force_matches(texts, items, settings)
    assert sorted(map(tuple, actual)) == sorted(expected) and len(expected) > 30


def test_finds_all_edited_or_partial_quotes_meeting_similarity_threshold(spark):
    items = {i: random_words(i, 20 + 6 * i) for i in range(6)}
    texts = []
    for i, item in items.items():
        # Synthetic quotes with substitutions, truncations, deletions and insertions.
        partial_len = len(item) * 4 // 5
        quotes = [replace_random_words(item, n_edits, i) for n_edits in range(1, 5)]
        quotes += [
            item[:partial_len],
            item[-partial_len:],
            item[:9] + item[11:],
            [*item[:9], "so", *item[9:]],
        ]
        texts += [
            random_words(100 + i, 12) + quote + random_words(200 + i, 12)
            for quote in quotes
        ]
        texts += [item[:partial_len], item[-partial_len:], item[3:-3]]
    texts = dict(enumerate(texts))
    exact = MatchSettings(radius=None)
    approximate = MatchSettings()
    for settings in (exact, approximate, MatchSettings(radius=7, block_bytes=4000)):
        assert_matches_brute_force(spark, texts, items, settings)
    assert len(brute_force_matches(texts, items, approximate)) >= 0.95 * len(
        brute_force_matches(texts, items, exact)
    )


@pytest.mark.parametrize("similarity, size", [(0.6, 3), (0.2, 4), (0.9, 1)])
@pytest.mark.parametrize("radius", [15, None])
def test_repetitive_and_short_texts_match_brute_force(spark, similarity, size, radius):
    rng = random.Random(1)
    words = ["a", "a", "bb", "cccc"]
    items = {n: rng.choices(words, k=n) for n in range(1, 14)}
    texts = {n: rng.choices(words, k=n) for n in range(1, 40)}
    settings = MatchSettings(
        min_similarity=similarity, shingle_words=size, radius=radius
    )
    assert_matches_brute_force(spark, texts, items, settings)


@pytest.mark.parametrize("max_bits", [64, quote_screen.MAX_BITS])
def test_blocks_share_one_scan_and_saturated_prefilter_keeps_all_matches(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(quote_screen, "MAX_BITS", max_bits)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    corpus = documents(
        spark, {i: f"{random_text(-i, 9)} {random_text(i, 30)}" for i in range(1, 201)}
    )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(i, random_text(i, 30)) for i in range(181, 241)]
    )
    matches = find_contamination(
        corpus.mapInArrow(count_rows, corpus.schema),
        benchmark,
        MatchSettings(block_bytes=10_000),
    )
    assert_same_rows(
        to_multiset(matches), [(i, i, 9, 30, 0, 1.0) for i in range(181, 201)]
    )
    assert n_rows_read.value == 200


def test_prefilter_keeps_only_texts_with_enough_local_benchmark_overlap(spark):
    item = random_words(1, 40)
    scattered = " ".join(
        [
            *item[:14],
            *random_words(2, 60),
            *item[14:28],
            *random_words(3, 60),
            *item[28:],
        ]
    )
    texts = [
        f"{random_text(4, 50)} {' '.join(replace_random_words(item, 2, 1))}",
        scattered,
        random_text(5, 900),
        "",
    ]
    prefilter = quote_screen.build_prefilter(
        create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))]), 200, 3, 0.6
    )
    assert prefilter.may_quote(pa.array(texts)).to_pylist() == [
        True,
        False,
        False,
        False,
    ]


def test_finds_short_items_and_items_without_spaces(spark):
    items = [(1, "Who wrote Don Quixote?"), (2, random_cjk_text(2, 62))]
    texts = {
        1: f"{random_text(1, 30)} who wrote don quixote {random_text(2, 30)}",
        2: random_cjk_text(3, 200) + items[1][1] + random_cjk_text(4, 200),
        3: f"Who wrote that Don is no Quixote? {random_cjk_text(5, 400)}",
    }
    matches = find_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(
        to_multiset(matches, "doc_id", "item_id", "first_word"),
        [(1, 1, 30), (2, 2, 200)],
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [(1, None), (2, ""), (3, "one"), (4, suffix), (4, suffix), (5, suffix)]
    items += [(None, random_text(9, 40)), (6, random_text(7, 40))]
    corpus = make_edge_case_documents(spark)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    benchmark = with_conflicting_columns(
        benchmark.withColumnRenamed("item_id", "id")
    ).drop("item_id")
    benchmark = benchmark.withColumnRenamed("id", "item_id")
    assert_same_rows(
        to_multiset(
            find_contamination(corpus, benchmark), "doc_id", "item_id", "first_word"
        ),
        [
            (4, 3, 0),
            (6, 4, 119_970),
            (6, 5, 119_970),
            (None, None, 0),
            *[(7, 6, 0)] * 2,
            (8, 6, 0),
        ],
    )
    assert_same_rows(
        to_multiset(drop_contaminated(corpus, benchmark)),
        to_multiset(corpus.where("doc_id IN (1, 2, 3, 5)")),
    )
    assert_same_rows(
        to_multiset(drop_contaminated(corpus, create_df(spark, BENCHMARK_SCHEMA, []))),
        to_multiset(corpus),
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []
