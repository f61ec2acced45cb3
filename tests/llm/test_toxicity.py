"""All abusive text in this file is synthetic test data."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from regvault.llm import toxicity
from regvault.llm.classifier_chain import (
    Features,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from regvault.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from regvault.llm.words import hash_words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    count_ids,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows, to_multiset, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = {
    "insult": ["idiot", "moron"],
    "threat": ["kill", "stab"],
    "foreign": ["zorg", "blarg"],
}


def get_toxicity_category(doc_id: int) -> str | None:
    return dict(enumerate(TOXIC_WORDS)).get(doc_id % 12)


def make_document_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = random_words(doc_id, rng.randint(5, 300)) + rng.choices(
        TOXIC_WORDS.get(get_toxicity_category(doc_id), "a"), k=3
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, {i: make_document_text(i) for i in range(1200)})


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(bool(get_toxicity_category(i)))) for i in range(800)],
    )
    return train_toxicity_model(corpus, labels_df, max_examples=600)


def test_predicts_toxicity_and_category_for_held_out_documents(corpus, model):
    for doc_id, row in collect_by_id(
        score_toxicity(corpus.where("doc_id >= 800"), model)
    ).items():
        category = get_toxicity_category(doc_id)
        assert row.is_toxic == bool(category)
        assert (row.p_insult > 0.5, row.p_threat > 0.5) == (
            category == "insult",
            category == "threat",
        )
        assert row.p_obscene < 0.05
    assert set(count_ids(drop_toxic(corpus, model))) == {
        i for i in range(1200) if not get_toxicity_category(i)
    }


def test_detects_unseen_toxic_word_variants_by_stem(spark):
    texts = {
        i: " ".join(random_words(i, 30) + [f"blarg{i}"] * 2 * (i % 5 == 0))
        for i in range(400)
    }
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(300)]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert set(count_ids(drop_toxic(documents(spark, texts), model))) == {
        i for i in texts if i % 5
    }


def test_max_examples_is_enforced_with_duplicate_doc_ids(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_chain", Mock(wraps=fit_chain))
    corpus = documents(spark, [(i % 2, make_document_text(i)) for i in range(400)])
    train_toxicity_model(
        corpus, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)]), max_examples=50
    )
    _, targets, _ = toxicity.fit_chain.call_args.args
    assert 40 <= len(targets) <= 50


def test_low_max_cells_downsamples_examples_instead_of_vocabulary(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit_chain", Mock(wraps=fit_chain))
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(bool(get_toxicity_category(i)))) for i in range(1200)],
    )
    model = train_toxicity_model(corpus, labels_df, max_cells=300)
    features, targets, _ = toxicity.fit_chain.call_args.args
    assert len(features.values) <= 300 and len(targets) < 600
    assert set(count_ids(drop_toxic(corpus, model))) == {
        i for i in range(1200) if not get_toxicity_category(i)
    }


def test_scores_match_reference_classifier_chain(corpus, model):
    vocab_index = {
        word: index for index, word in enumerate(model.vocabulary.to_pylist())
    }
    for row in score_toxicity(corpus.where("doc_id < 24"), model).collect():
        words = tokenize_words(make_document_text(row.doc_id))
        stems = [word[:size] for word in words for size in (4, 5) if len(word) > size]
        counts = Counter(hash_words(words + stems).hashes.view(np.int64).tolist())
        inputs = [*(math.log2(1 + counts[word]) for word in vocab_index), 1]
        for weights in model.chain:
            inputs.append(1 / (1 + math.exp(-math.sumprod(inputs, weights.tolist()))))
        assert row[2:] == pytest.approx(inputs[len(vocab_index) + 1 :], abs=1e-9)


def test_out_of_fold_predictions_have_no_label_leakage():
    rows, target = np.arange(200), np.arange(200) % 2
    row_id_features = Features(rows, rows, np.full(200, 20.0), (200, 200))
    (in_sample_probs,) = predict_chain(
        row_id_features, fit_chain(row_id_features, target[:, None], rows % 3)
    )
    assert np.array_equal(in_sample_probs > 0.5, target)
    assert predict_out_of_fold(row_id_features, target, rows % 3) == pytest.approx(0.5)


def test_chained_classifier_uses_previous_prediction():
    rows = np.arange(3000)
    features = Features(rows, rows % 100, np.ones(3000), (3000, 100))
    target = rows % 100 < 40
    _, second_weights = fit_chain(features, np.column_stack([target, target]), rows % 7)
    assert (
        second_weights[-1] > 4
        and second_weights[-1] > 4 * np.abs(second_weights[:100]).max()
    )


def test_handles_edge_case_rows(spark, model):
    edge_case_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, LONG_TEXT + " IDIOT, moron!", "a")])
    )
    expected = [(row[0], False) for row in EDGE_CASE_ROWS] + [(9, True)]
    assert_same_rows(
        to_multiset(score_toxicity(edge_case_df, model), "doc_id", "is_toxic"), expected
    )
    assert_same_rows(
        to_multiset(drop_toxic(edge_case_df, model)),
        to_multiset(make_edge_case_documents(spark)),
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0), (4, None), (None, 1), (6, 0), (7, 0), (7, 0), (99, 1)]],
)
def test_drops_no_rows_without_positive_training_examples(spark, labels):
    edge_case_df = make_edge_case_documents(spark)
    model = train_toxicity_model(
        edge_case_df, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    )
    assert count_ids(drop_toxic(edge_case_df, model)) == count_ids(EDGE_CASE_ROWS)
