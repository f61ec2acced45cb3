"""Pseudo-likelihood scoring of documents, predicting each word from its left and right context.

The model is trained on the full corpus. A first pass computes word counts. Documents are then
hash-partitioned into fixed-size shards, so the model is independent of the storage layout. Shards
are trained in waves using iterative parameter mixing: each trains a copy of the network, and Spark
averages the copies before the next wave (McDonald, Hall and Mann, "Distributed training strategies
for the structured perceptron", 2010).

The network has a fixed size and predicts only the most frequent words directly. Counts for all
other words are stored in a table that grows with the corpus and is joined at scoring time.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.llm.arrays import (
    apply_text_udf,
    to_list_array,
    iter_text_slices,
    to_struct_array,
)
from regvault.llm.window_network import N_TOKENS, WindowNetwork
from regvault.llm.words import TokenizedTexts, count_hashes, hash_words
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_on_derived_keys

RARE_TOKEN_ID = 0

_SCORE_TYPE = "struct<n_words long, log_likelihood double, rare array<struct<word long, uses long>>>"
_SLICES_PER_COUNT = 64
_TOKENS_PER_PREDICTION = 2048


@dataclass(frozen=True)
class TokenModel:
    """A network over token ids: 1-based indices into `vocabulary`, or `RARE_TOKEN_ID` if absent.

    In the context, rare words and words with id >= `n_own` are hashed into the remaining inputs.
    """

    vocabulary: pa.Array
    network: WindowNetwork
    n_own: int

    def examples(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, context and token id of each word."""
        vocab_idx = pc.index_in(words.hashes.view(np.int64), self.vocabulary)
        text_idx = words.owner()
        tokens = vocab_idx.fill_null(-1).to_numpy().astype(np.intp) + 1
        buckets = (words.hashes % np.uint64(self.network.n_inputs - self.n_own)).astype(
            np.intp
        )
        inputs = np.where(
            (tokens != RARE_TOKEN_ID) & (tokens < self.n_own),
            tokens,
            self.n_own + buckets,
        )
        return text_idx, self.network.contexts(inputs, text_idx), tokens


@dataclass(frozen=True)
class MaskedModel:
    """A token model, plus the counts that split `RARE_TOKEN_ID`'s probability among rare words.

    Each rare word gets a fraction `n / n_rare`, where `n` is its count in `rare_words`
    (`word`, `n`), or 1 if it occurs at most once in the corpus.
    """

    tokens: TokenModel
    rare_words: DataFrame
    n_rare: int


def train_masked_model(
    documents: DataFrame,
    radius: int = 2,
    width: int = 16,
    n_inputs: int = 4096,
    passes: int = 1,
    batch_tokens: int = 8192,
    n_outputs: int = N_TOKENS,
    n_buckets: int = 1024,
    shard_tokens: int = 1_500_000,
    n_waves: int = 3,
) -> MaskedModel:
    """Train a masked language model on every word of the corpus, in `passes` passes.

    The context is `radius` words on each side. The `n_inputs` most frequent words get dedicated
    inputs, and the rest are hashed into `n_buckets` buckets. The network has `width` hidden units
    and predicts up to `n_outputs` tokens, capped at 65,536. Each pass runs up to `n_waves` waves of
    shards, with about `shard_tokens` words per shard.

    Duplicate rows are counted each time; a corpus with no words yields a uniform model. Apart from
    rounding, the result is independent of input partitioning and row order.
    """
    texts = documents.selectExpr("text", "xxhash64(doc_id, text) AS key")
    vocabulary, counts, rare_words = _build_vocabulary(
        texts.drop("key"), min(n_outputs, N_TOKENS)
    )
    network = WindowNetwork(counts, radius, width, n_inputs + n_buckets)
    model = TokenModel(vocabulary, network, n_inputs)
    n_shards = counts.sum() // shard_tokens + 1
    n_waves = min(n_waves, n_shards)
    n_tasks = math.ceil(n_shards / n_waves)
    for wave in [*range(n_waves)] * passes:
        deltas = (
            texts.where(f"pmod(key, {n_waves}) = {wave}")
            .repartitionById(
                n_tasks, F.expr(f"int(pmod(shiftright(key, 32), {n_tasks}))")
            )
            .sortWithinPartitions("key")
            .mapInArrow(
                partial(_train_shard, model, batch_tokens), "place int, change double"
            )
        )
        update = aggregate_by(
            deltas, ["place"], f"sum(change) / {n_tasks} AS mean"
        ).toArrow()
        network.parameters.reshape(-1)[update["place"].to_numpy()] += update[
            "mean"
        ].to_numpy()
    return MaskedModel(model, rare_words, int(counts[RARE_TOKEN_ID]))


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute `n_words`, `log_likelihood` and `pseudo_perplexity` for each document.

    The log-likelihood is the sum of each word's log-probability given its context window. Lower
    perplexity means more typical text. A text that is null or has no words gets log-likelihood 0
    and null perplexity. Texts are never truncated. Returns one row per input row, including
    duplicates and null ids; other columns are ignored.
    """
    score_col = apply_text_udf(
        partial(_score_texts, model.tokens, model.n_rare), _SCORE_TYPE
    )
    # Row ids are nondeterministic, so materialize them before using them as a join key.
    scored = materialize(
        documents.select("doc_id", score_col.alias("score")).selectExpr(
            "doc_id", "score.*", "monotonically_increasing_id() AS row"
        )
    )
    rare_counts = join_on_derived_keys(
        scored.selectExpr("row", "inline(rare)"), model.rare_words, ["word"]
    )
    corrections = aggregate_by(rare_counts, ["row"], "sum(uses * ln(n)) AS gain")
    totals = scored.join(corrections, "row", "left").selectExpr(
        "doc_id", "n_words", "log_likelihood + coalesce(gain, 0) AS log_likelihood"
    )
    return totals.selectExpr(
        "*", "exp(-try_divide(log_likelihood, n_words)) AS pseudo_perplexity"
    )


def _score_texts(model: TokenModel, n_rare: int, texts: pa.Array) -> pa.Array:
    """Score each text and list its rare words, assuming a corpus count of 1 for each of them."""
    words = hash_words(texts.to_pylist())
    text_idx, contexts, tokens = model.examples(words)
    is_rare = tokens == RARE_TOKEN_ID
    log_probs = np.where(is_rare, -math.log(n_rare), 0.0)
    for start in range(0, len(tokens), _TOKENS_PER_PREDICTION):
        batch = slice(start, start + _TOKENS_PER_PREDICTION)
        log_probs[batch] += model.network.log_probabilities(
            contexts[:, batch], tokens[batch]
        )
    rare = count_hashes(text_idx[is_rare], words.hashes[is_rare].view(np.int64))
    return to_struct_array(
        n_words=np.bincount(text_idx, minlength=len(texts)),
        log_likelihood=np.bincount(text_idx, log_probs, len(texts)).astype(np.float64),
        rare=to_list_array(
            rare.owner,
            to_struct_array(word=rare.elements, uses=rare.weights),
            len(texts),
        ),
    )


def _build_vocabulary(
    texts: DataFrame, n_tokens: int
) -> tuple[pa.Array, np.ndarray, DataFrame]:
    """Return the most frequent words, the token counts, and the rare words seen more than once."""
    partial_counts = texts.mapInArrow(_count_words, "word long, n long")
    counts = materialize(aggregate_by(partial_counts, ["word"], "sum(n) AS n"))
    # Find the frequency cutoff from a histogram of at most 1,024 bands to avoid a global sort.
    banded = counts.selectExpr("*", "floor(16 * log2(n)) AS band")
    histogram = aggregate_by(
        banded, ["band"], "count(*) AS n_words", "sum(n) AS n"
    ).collect()
    n_words, rare_bands = 0, []
    for band in sorted(histogram, reverse=True):
        n_words += band.n_words
        if n_words >= n_tokens or band.band == 0:
            rare_bands.append(band)
    is_common = f"band > {rare_bands[0].band if rare_bands else 0}"
    vocabulary = (
        banded.where(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return (
        vocabulary["word"].combine_chunks(),
        np.array(
            [1 + sum(band.n for band in rare_bands), *vocabulary["n"].to_pylist()]
        ),
        banded.where(f"n > 1 AND NOT {is_common}").drop("band"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slices in batched(
        iter_text_slices(batch["text"] for batch in batches), _SLICES_PER_COUNT
    ):
        hashes = np.concatenate(
            [hash_words(texts.to_pylist()).hashes for texts in slices]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _train_shard(
    model: TokenModel, batch_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the network on one shard and yield the nonzero parameter deltas."""
    network = copy.deepcopy(model.network)
    squared_grads = np.zeros(len(network.parameters), np.float32)
    for texts in iter_text_slices(batch["text"] for batch in batches):
        _, contexts, tokens = model.examples(hash_words(texts.to_pylist()))
        n_steps = math.ceil(len(tokens) / batch_tokens)
        # Strided slicing spreads each text evenly across the mini-batches.
        for step in range(n_steps):
            network.learn(
                contexts[:, step::n_steps].copy(),
                tokens[step::n_steps].copy(),
                squared_grads,
            )
    delta = (network.parameters - model.network.parameters).ravel().astype(np.float64)
    indices = np.flatnonzero(delta)
    yield pa.record_batch({"place": indices.astype(np.int32), "change": delta[indices]})
