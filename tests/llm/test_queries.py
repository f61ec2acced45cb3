"""Test that the built-in queries return a row per sample document and detect the known cases."""

from collections import defaultdict

import pytest

from regvault.llm import queries
from tests.llm.support import collect_by_id
from tests.support.tables import read_table


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}


def test_median_perplexity_is_well_below_uniform_baseline(spark, sample_dir, texts):
    scores = collect_by_id(queries.masked_scores(spark, sample_dir))
    vocab_size = len({word for text in texts.values() for word in text.lower().split()})
    perplexities = sorted(
        row.pseudo_perplexity for row in scores.values() if row.n_words
    )
    assert scores.keys() == texts.keys()
    assert (
        1 < perplexities[0] and perplexities[len(perplexities) // 2] < vocab_size / 10
    )


def test_detects_family_of_declared_license(spark, sample_dir, texts):
    results = collect_by_id(queries.license_families(spark, sample_dir))
    apache_ids = {
        doc_id for doc_id, text in texts.items() if "under the Apache License" in text
    }
    assert results.keys() == texts.keys() and apache_ids
    assert apache_ids <= {
        doc_id for doc_id, row in results.items() if row.family == "apache"
    }
    assert sum(row.family == "unknown" for row in results.values()) > 0.9 * len(texts)


def test_exact_duplicates_share_class_id(spark, sample_dir, texts):
    results = collect_by_id(queries.duplicate_classes(spark, sample_dir))
    classes_by_text = defaultdict(set)
    for doc_id, text in texts.items():
        classes_by_text[text].add(results[doc_id].class_id)
    assert len(classes_by_text) < len(texts) and all(
        len(class_ids) == 1 for class_ids in classes_by_text.values()
    )
    assert len({row.class_id for row in results.values()}) > 0.8 * len(classes_by_text)


def test_toxicity_predictions_mostly_match_labels(spark, sample_dir, texts):
    results = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = read_table(sample_dir, "labels")
    n_errors = sum(
        results[row["doc_id"]].is_toxic != bool(row["toxic"]) for row in labels
    )
    assert (
        results.keys() == texts.keys()
        and n_errors < sum(row["toxic"] for row in labels) / 4
    )
