import re
from collections import Counter
from statistics import fmean
from functools import reduce
from struct import pack

import pytest
import xxhash

from regvault.llm import queries
from regvault.llm.fingerprints import (
    OnePermutationHash,
    fingerprint_to_hex,
    fingerprint_documents,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    count_ids,
    jaccard,
    make_edge_case_documents,
    random_words,
    count_shingles,
    random_text,
    random_cjk_text,
)
from tests.support.tables import create_df, get_physical_plan


def estimate_similarities(spark, hasher, pairs) -> list[float]:
    fingerprints = create_df(spark, "a string, b string", pairs).selectExpr(
        f"{hasher.fingerprint('a')} AS a", f"{hasher.fingerprint('b')} AS b"
    )
    return [
        row[0] for row in fingerprints.selectExpr(hasher.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    ("scheme", "n_words"),
    [
        (OnePermutationHash(), 12),
        (OnePermutationHash(), 60),
        (OnePermutationHash(), 1500),
        (OnePermutationHash(n_bins=512, bits=1), 300),
        (OnePermutationHash(n_bins=256, bits=2), 300),
    ],
)
def test_similarity_estimate_is_unbiased_with_empty_or_full_bins(
    spark, scheme, n_words
):
    originals = [random_words(seed, n_words) for seed in range(100)]
    pairs = [
        (a, replace_random_words(a, 1 + seed % (n_words // 12), seed))
        for seed, a in enumerate(originals)
    ]
    exact = [
        jaccard(*(Counter(set(count_shingles(words))) for words in pair))
        for pair in pairs
    ]
    estimated = estimate_similarities(
        spark, scheme, [tuple(map(" ".join, pair)) for pair in pairs]
    )
    errors = [estimate - expected for estimate, expected in zip(estimated, exact)]
    assert abs(fmean(errors)) < 0.015
    assert fmean(error**2 for error in errors) ** 0.5 < 0.06


def test_distinguishes_short_texts_and_does_not_truncate_long_ones(spark):
    short_pairs = [(f"word{i}", f"word{i + 1}") for i in range(400)]
    half_replaced = LONG_TEXT[: len(LONG_TEXT) // 2] + random_text(3, 60_000)
    pairs = [("A  b\nC", "a b c"), (None, ""), (LONG_TEXT, half_replaced), *short_pairs]
    same, empty, partial, *dissimilar = estimate_similarities(
        spark, OnePermutationHash(), pairs
    )
    assert (
        same == empty == 1
        and partial == pytest.approx(1 / 3, abs=0.15)
        and max(dissimilar) < 0.06
    )


def test_handles_edge_case_rows(spark):
    fingerprints = fingerprint_documents(make_edge_case_documents(spark))
    assert count_ids(fingerprints) == count_ids(EDGE_CASE_ROWS)
    hex_by_id = dict(
        fingerprints.selectExpr("doc_id", fingerprint_to_hex("fingerprint")).collect()
    )
    assert all(re.fullmatch("[0-9A-F]{256}", digits) for digits in hex_by_id.values())
    assert (
        hex_by_id[1] == hex_by_id[2]
        and hex_by_id[7] == hex_by_id[8]
        and len(set(hex_by_id.values())) == 7
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    fingerprints = fingerprint_documents(
        queries.read_table(spark, sample_dir, "documents")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints))


@pytest.mark.parametrize(
    "shape", [{"n_bins": 100}, {"bits": 3}, {"n_bins": 16, "bits": 2}]
)
def test_rejects_shapes_that_cannot_be_bit_packed(shape):
    with pytest.raises(ValueError):
        OnePermutationHash(**shape)


def murmur3(number: int) -> int:
    """Return the 32-bit MurmurHash3 of an integer, using Spark's seed."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    mixed = (
        rotate_left(42 ^ rotate_left(number * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
        + 0xE6546B64
    ) ^ 4
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        mixed = (mixed ^ mixed % 2**32 >> shift) * factor % 2**32
    return mixed


def reference_fingerprint(text: str) -> str:
    def spark_xxhash64(*parts: bytes) -> int:
        digest = reduce(
            lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
        )
        return digest - (digest >> 63 << 64)

    words = text.lower().encode().split()
    min_hashes = {}
    for shingle_hash in sorted(
        spark_xxhash64(*words[i : i + 5]) for i in range(max(len(words) - 5, 0) + 1)
    ):
        min_hashes.setdefault((shingle_hash >> 57) + 64, shingle_hash)
    low_bytes = []
    for bin_id in range(128):
        probes = [
            bin_id,
            *(murmur3(bin_id + attempt * 128) % 128 for attempt in range(12)),
        ]
        fallback_bins = sorted(
            min_hashes,
            key=lambda other_bin: spark_xxhash64(
                pack("<i", bin_id), pack("<i", other_bin)
            ),
        )
        source_bin = next(
            candidate for candidate in probes + fallback_bins if candidate in min_hashes
        )
        low_bytes.append(
            spark_xxhash64(pack("<q", min_hashes[source_bin]), pack("<i", bin_id)) % 256
        )
    return bytes(low_bytes).hex().upper()


def test_fingerprints_match_reference_implementation(spark):
    texts = {n: random_text(n, n) for n in (0, 3, 7, 40, 2000)}
    fingerprints = fingerprint_documents(documents(spark, texts))
    assert dict(
        fingerprints.selectExpr("doc_id", fingerprint_to_hex("fingerprint")).collect()
    ) == {n: reference_fingerprint(text) for n, text in texts.items()}


def test_cjk_text_stays_similar_after_single_character_edit(spark):
    hasher = OnePermutationHash()
    text = random_cjk_text(1, 2100)
    pair_df = documents(spark, [(1, text, f"{text[:900]}好{text[901:]}")])
    similarity_expr = hasher.likeness(*map(hasher.fingerprint, ("text", "source")))
    assert pair_df.selectExpr(similarity_expr).first()[0] > 0.95
