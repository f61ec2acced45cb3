import math
import random
from collections import Counter

import numpy as np
import pytest

from regvault.llm.pseudo_likelihood import score_documents, train_masked_model
from regvault.llm.window_network import N_TOKENS, WindowNetwork
from regvault.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    count_ids,
    make_edge_case_documents,
    random_text,
    tokenize_words,
)


@pytest.fixture
def network() -> WindowNetwork:
    rng = np.random.default_rng(1)
    network = WindowNetwork(rng.integers(1, 50, 5000), radius=2, width=4, n_inputs=10)
    network.parameters += rng.normal(0, 0.5, network.parameters.shape)
    return network


def test_conditional_probabilities_sum_to_one(network):
    context = network.contexts(np.arange(5), np.zeros(5, int))[:, [2]]
    log_probs = network.log_probabilities(context.repeat(5000, axis=1), np.arange(5000))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_context_is_bidirectional_and_excludes_target_and_other_documents(network):
    def get_fourth_token_context(*tokens):
        return network.contexts(np.array(tokens), np.array([0, 0, 1, 1, 1, 1, 1]))[
            :, 3
        ].tolist()

    baseline = get_fourth_token_context(1, 1, 2, 3, 4, 5, 6)
    assert get_fourth_token_context(7, 7, 2, 7, 4, 5, 7) == baseline
    assert get_fourth_token_context(1, 1, 7, 3, 4, 5, 6) != baseline
    assert get_fourth_token_context(1, 1, 2, 3, 4, 7, 6) != baseline


def test_gradient_matches_finite_differences(network):
    tokens = np.array([3, 4000, 1, 17, 3, 300])
    contexts = network.contexts(tokens, np.zeros(6, int))
    gradient = network.gradient(contexts, tokens)
    for index in np.ndindex(gradient.shape):
        losses = []
        for step in (0.01, -0.02, 0.01):
            network.parameters[index] += step
            losses.append(-network.log_probabilities(contexts, tokens).sum())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(
            gradient[index], abs=0.005
        )


@pytest.mark.parametrize("n_outputs", [N_TOKENS, 30, 1])
def test_untrained_scores_match_unigram_log_likelihood(spark, n_outputs):
    texts = {i: random_text(i, 60) for i in range(40)}
    corpus = documents(spark, texts).repartition(3)
    counts = Counter(word for text in texts.values() for word in tokenize_words(text))
    model = train_masked_model(corpus, passes=0, n_outputs=n_outputs)
    scores = collect_by_id(score_documents(corpus, model))
    assert len(model.tokens.vocabulary) < n_outputs
    for i, text in texts.items():
        expected = sum(
            math.log(counts[word] / (counts.total() + 1))
            for word in tokenize_words(text)
        )
        assert scores[i].log_likelihood == pytest.approx(expected, rel=1e-5)


def test_scores_are_independent_of_partitioning(spark):
    corpus = documents(spark, {i: random_text(i % 150, 60) for i in range(200)})
    scores = []
    for n_partitions in (1, 4, 64):
        model = train_masked_model(corpus.repartition(n_partitions), shard_tokens=2100)
        rows = sorted(score_documents(corpus, model).collect())
        scores.append([row.log_likelihood for row in rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) == scores[2]


def test_trained_scores_match_reference_forward_pass(spark):
    texts = {i: random_text(i % 5, 40) for i in range(10)}
    model = train_masked_model(
        documents(spark, texts), n_inputs=50, passes=2, batch_tokens=16
    )
    network = model.tokens.network
    vocabulary = model.tokens.vocabulary.to_pylist()
    hashes = {
        i: hash_words([text]).hashes.view(np.int64).tolist()
        for i, text in texts.items()
    }
    counts = Counter(
        vocabulary.index(word) + 1
        for doc_hashes in hashes.values()
        for word in doc_hashes
    ) + Counter([0])

    def reference_log_probability(words: list[int], position: int) -> float:
        embedding_sum = 0
        for slot, context_position in enumerate(
            [position - 2, position - 1, position + 1, position + 2]
        ):
            row = network.n_inputs
            if 0 <= context_position < len(words):
                row = vocabulary.index(words[context_position]) + 1
                row = row if row < 50 else 50 + words[context_position] % 1024
            embedding_sum = (
                embedding_sum + network.parameters[slot * (network.n_inputs + 1) + row]
            )
        logits = (
            network.parameters[network.n_rows :] @ np.tanh(embedding_sum)
        ).reshape(4, 16)
        token = vocabulary.index(words[position]) + 1
        log_prob = 0
        for level, place_value in enumerate([1, 16, 256, 4096]):
            weights = np.zeros(16)
            for other_token, count in counts.items():
                weights[other_token // place_value % 16] += count * (
                    other_token % place_value == token % place_value
                )
            weights *= np.exp(logits[level])
            log_prob += math.log(weights[token // place_value % 16] / weights.sum())
        return log_prob

    for i, row in collect_by_id(
        score_documents(documents(spark, texts), model)
    ).items():
        expected = sum(
            reference_log_probability(hashes[i], position) for position in range(40)
        )
        assert row.log_likelihood == pytest.approx(expected, rel=1e-4)


def test_held_out_perplexity_is_much_lower_for_ordered_than_shuffled_text(spark):
    rng = random.Random(1)

    def generate_paired_words() -> list[str]:
        return [
            f"{prefix}{n}"
            for n in rng.choices(range(20), k=30)
            for prefix in ("head", "tail")
        ]

    corpus = documents(
        spark, {i: " ".join(generate_paired_words()) for i in range(300)}
    ).repartition(3)
    model = train_masked_model(corpus, passes=3, batch_tokens=64)
    held_out = {
        i: " ".join(
            rng.sample(generate_paired_words(), 60)
            if i % 2
            else generate_paired_words()
        )
        for i in range(20)
    }
    scores = collect_by_id(score_documents(documents(spark, held_out), model))
    # With left context only, each "head" word has 20 candidates, so perplexity would exceed 4.
    assert max(scores[i].pseudo_perplexity for i in range(0, 20, 2)) < 2
    assert min(scores[i].pseudo_perplexity for i in range(1, 20, 2)) > 40


@pytest.mark.parametrize(
    ("training_rows", "n_outputs"),
    [(EDGE_CASE_ROWS, N_TOKENS), (EDGE_CASE_ROWS, 30), ([], N_TOKENS)],
    ids=["odd corpus", "mostly rare words", "empty corpus"],
)
def test_handles_edge_case_rows(spark, training_rows, n_outputs):
    model = train_masked_model(documents(spark, training_rows), n_outputs=n_outputs)
    scored_df = score_documents(make_edge_case_documents(spark), model)
    assert count_ids(scored_df) == count_ids(EDGE_CASE_ROWS)
    scores = collect_by_id(scored_df)
    assert {scores[i][1:] for i in (1, 2, 3)} == {(0, 0.0, None)}
    assert scores[6].n_words == 120_000 and math.isfinite(scores[6].log_likelihood)
    assert scores[7].log_likelihood == pytest.approx(scores[8].log_likelihood)
    assert score_documents(documents(spark, []), model).collect() == []
