"""Score documents by toxicity category with a classifier chain trained on labelled documents."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regvault.llm.arrays import apply_text_udf, to_list_array, to_struct_array
from regvault.llm.classifier_chain import Features, fit_chain, predict_chain
from regvault.llm.frames import bounded_sample
from regvault.llm.words import count_hashes, hash_stems
from regvault.runtime.frames import aggregate_by, sum_column
from regvault.runtime.scratch import materialize

# Keywords that assign a category to a text already labelled toxic.
_SEED_WORDS = {
    "obscene": "fuck fucking shit bitch asshole bastard",
    "threat": "kill murder stab strangle",
    "insult": "idiot moron stupid imbecile dumb fool clown",
    "contempt": "worthless pathetic loser disgusting scum trash vermin filth",
}

# Categories for data with only a binary `toxic` label: subcategories first, then the label itself.
SEEDED_CATEGORIES = {
    category: rf"boolean(toxic) AND lower(text) RLIKE r'\b(?:{'|'.join(words.split())})\b'"
    for category, words in _SEED_WORDS.items()
} | {"toxic": "boolean(toxic)"}

_MIN_ODDS_RATIO = 3
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Stems are counted as words, so rare inflections share features with more common ones.
_STEM_SIZES = (4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """One linear model per category, using counts of the words in `vocabulary` as features."""

    categories: list[str]
    vocabulary: pa.Array
    chain: list[np.ndarray]

    def probabilities(self) -> Column:
        """Return a struct column of per-category probabilities for the `text` column."""

        def predict(texts: pa.Array) -> pa.Array:
            predictions = predict_chain(
                _extract_features(texts, self.vocabulary), self.chain
            )
            return to_struct_array(**dict(zip(self.categories, predictions)))

        fields = ", ".join(f"`{name}` double" for name in self.categories)
        return apply_text_udf(predict, f"struct<{fields}>")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, str] = SEEDED_CATEGORIES,
    max_examples: int = 30_000,
    max_cells: int = 1_000_000,
    n_folds: int = 3,
) -> ToxicityModel:
    """Fit the classifier chain on at most `max_examples` labelled documents.

    `categories` maps names to SQL conditions on `text` and the columns of `labels`, in chain order;
    the last is the overall label. Spark selects all words strongly associated with being in any
    category, and only their per-example counts are collected to the driver. If there are more than
    `max_cells` nonzero counts, the examples are downsampled; the vocabulary is never truncated.

    Labels with no matching document, and examples whose last condition is null, are dropped.
    Duplicate texts are merged into one example, which is positive for a category if any duplicate
    is. Texts that share an id share its labels, and each counts towards `max_examples`. With no
    examples, all probabilities are 0.5, so nothing is rejected.
    """
    sampled_labels = bounded_sample(labels.drop("text"), "doc_id", max_examples)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    conditions = list(categories.values())
    target_cols = [f"target_{i}" for i in range(len(conditions))]
    examples = materialize(
        aggregate_by(
            labelled.where(f"({conditions[-1]}) IS NOT NULL"),
            ["text"],
            *(
                f"max(IF({condition}, 1, 0)) AS {name}"
                for name, condition in zip(target_cols, conditions)
            ),
        )
    )
    if examples.count() > max_examples:
        examples = materialize(bounded_sample(examples, "text", max_examples))
    while (
        n_cells := sum_column(
            selected_words := _select_predictive_words(examples, target_cols), "n"
        )
    ) > max_cells:
        sample_size = int(0.9 * examples.count() * max_cells / n_cells)
        examples = materialize(
            bounded_sample(examples, f"text, {sample_size}", sample_size)
        )
    vocabulary = selected_words.toArrow()["word"].combine_chunks().sort()

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        rows, columns, values, _ = _extract_features(texts, vocabulary)
        return to_list_array(
            rows, to_struct_array(word=columns, value=values), len(texts)
        )

    training_data = examples.select(
        *target_cols,
        F.xxhash64("text").alias("key"),
        apply_text_udf(to_sparse_rows, "array<struct<word int, value double>>").alias(
            "cells"
        ),
    ).toArrow()
    training_data = training_data.sort_by("key")
    cells = training_data["cells"].combine_chunks()
    features = Features(
        cells.value_parent_indices().to_numpy(),
        *(field.to_numpy() for field in cells.flatten().flatten()),
        (len(cells), len(vocabulary)),
    )
    targets = np.column_stack([training_data[name].to_numpy() for name in target_cols])
    chain = fit_chain(features, targets, training_data["key"].to_numpy() % n_folds)
    return ToxicityModel(list(categories), vocabulary, chain)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `p_CATEGORY` probabilities, with `is_toxic` set if the last exceeds `threshold`.

    Texts are never truncated. A null or empty text is scored like one with no vocabulary words.
    Each input row yields one row, including duplicates and null ids; other columns are ignored.
    """
    return documents.select("doc_id", model.probabilities().alias("p")).selectExpr(
        "doc_id",
        f"p.`{model.categories[-1]}` > {threshold} AS is_toxic",
        *(f"p.`{name}` AS `p_{name}`" for name in model.categories),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out documents that `score_toxicity` flags as toxic, leaving the rest unchanged."""
    return documents.where(model.probabilities()[model.categories[-1]] <= threshold)


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> Features:
    text_ids, word_hashes = hash_stems(texts.to_pylist(), _STEM_SIZES)
    vocab_idx = (
        pc.index_in(word_hashes.view(np.int64), vocabulary).fill_null(-1).to_numpy()
    )
    rows, columns, counts = count_hashes(
        text_ids[vocab_idx >= 0], vocab_idx[vocab_idx >= 0]
    )
    return Features(rows, columns, np.log2(1 + counts), (len(texts), len(vocabulary)))


def _distinct_words(texts: pa.Array) -> pa.Array:
    bags = count_hashes(*hash_stems(texts.to_pylist(), _STEM_SIZES))
    return to_list_array(bags.owner, bags.elements.view(np.int64), len(texts))


def _select_predictive_words(examples: DataFrame, target_cols: list[str]) -> DataFrame:
    """Select words that predict being in any category, by odds ratio and G-test significance."""
    is_positive = f"greatest(0, {', '.join(target_cols)})"
    base_rate = examples.selectExpr(f"coalesce(avg({is_positive}), 0D)").first()[0]
    words = examples.select(
        *target_cols,
        F.explode(apply_text_udf(_distinct_words, "array<long>")).alias("word"),
    )
    counts = aggregate_by(
        words, ["word"], "count(*) AS n", f"sum({is_positive}) AS hits"
    )
    has_high_odds = (
        f"hits * {1 - base_rate}D > (n - hits) * {_MIN_ODDS_RATIO * base_rate}D"
    )
    g_statistic = f"""IF({has_high_odds}, 2 * hits * ln(hits / (n * {base_rate}D))
        + 2 * (n - hits) * ln(greatest(n - hits, 1) / (n * {1 - base_rate}D)), 0)"""
    return materialize(counts.where(f"{g_statistic} >= {_CHI_SQUARED_THRESHOLD}"))
