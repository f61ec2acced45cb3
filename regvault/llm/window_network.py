"""A small neural network that predicts a masked token from its surrounding context window.

Each window position has its own embeddings, and the hidden layer is the tanh of their sum. The
output is a hierarchical softmax over the four hexadecimal digits of the token id, so 65,536
tokens need only 64 logits. Each branch is biased by the corpus counts of its subtree, so the
untrained network equals the unigram model and only has to learn the effect of context.
"""

import numpy as np

DIGITS, RADIX = 4, 16
N_TOKENS = RADIX**DIGITS

_SUM_BY_DIGIT = np.repeat(np.eye(DIGITS, dtype=np.float32), RADIX, axis=0)
_EMBEDDING_RATE, _OUTPUT_RATE = 0.15, 0.03


class WindowNetwork:
    """Model with `radius` context tokens per side. Ids >= `n_inputs - 1` share one embedding."""

    def __init__(self, counts: np.ndarray, radius: int, width: int, n_inputs: int):
        self.radius = radius
        self.width = width
        self.n_inputs = n_inputs
        self.n_rows = 2 * radius * (n_inputs + 1)
        self.parameters = np.zeros((self.n_rows + DIGITS * RADIX, width), np.float32)
        self.parameters[self.n_rows :] = np.random.default_rng(0).normal(
            0, width**-0.5, (DIGITS * RADIX, width)
        )

        ids = np.arange(len(counts))[:, None]
        powers = RADIX ** np.arange(DIGITS)
        self._nodes = ((powers - 1) // (RADIX - 1) + ids % powers).astype(np.uint16)
        self._digits = (ids // powers % RADIX).astype(np.uint8)
        totals = np.zeros(((N_TOKENS - 1) // (RADIX - 1), RADIX))
        np.add.at(totals, (self._nodes, self._digits), counts[:, None])
        self._priors = (totals / totals.sum(axis=1, keepdims=True).clip(1)).astype(
            np.float32
        )

    def contexts(self, tokens: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return context embedding indices, one row per position. Windows never span texts."""
        positions = np.arange(len(tokens)) + self.radius * (text_ids + 1)
        padded = np.full(positions.max(initial=0) + self.radius + 1, self.n_inputs)
        padded[positions] = np.minimum(tokens, self.n_inputs - 1)
        shifts = [shift for shift in range(-self.radius, self.radius + 1) if shift]
        return np.stack(
            [
                padded[positions + shift] + i * (self.n_inputs + 1)
                for i, shift in enumerate(shifts)
            ]
        )

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        _, scores, target_indices = self._forward(contexts, tokens)
        return np.log(scores.take(target_indices) / (scores @ _SUM_BY_DIGIT)) @ np.ones(
            DIGITS
        )

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, shaped like `parameters`."""
        hidden, errors, target_indices = self._forward(contexts, tokens)
        errors *= (1 / (errors @ _SUM_BY_DIGIT)) @ _SUM_BY_DIGIT.T
        errors.reshape(-1)[target_indices] -= 1
        hidden_errors = (errors @ self.parameters[self.n_rows :]) * (
            1 - hidden * hidden
        )
        gradient = np.empty_like(self.parameters, order="F")
        gradient[self.n_rows :] = errors.T @ hidden
        rows = contexts.ravel()
        for unit, values in enumerate(hidden_errors.T.astype(np.float64, order="C")):
            tiled_errors = np.tile(values, len(contexts))
            gradient[: self.n_rows, unit] = np.bincount(rows, tiled_errors, self.n_rows)
        return gradient

    def learn(
        self, contexts: np.ndarray, tokens: np.ndarray, accumulator: np.ndarray
    ) -> None:
        """Run one AdaGrad step. `accumulator` holds each row's accumulated squared gradients."""
        gradient = self.gradient(contexts, tokens)
        accumulator += np.square(gradient).mean(axis=1)
        rates = np.repeat(
            [_EMBEDDING_RATE, _OUTPUT_RATE], [self.n_rows, DIGITS * RADIX]
        )
        gradient *= (rates / np.sqrt(accumulator + 1)).astype(np.float32)[:, None]
        self.parameters -= gradient

    def _forward(
        self, contexts: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = np.tanh(self.parameters.take(contexts, axis=0).sum(axis=0))
        scores = hidden @ self.parameters[self.n_rows :].T
        np.exp(scores, out=scores)
        scores *= self._priors.take(self._nodes.take(tokens, axis=0), axis=0).reshape(
            scores.shape
        )
        offsets = np.arange(0, scores.size, RADIX).reshape(-1, DIGITS)
        return hidden, scores, offsets + self._digits.take(tokens, axis=0)
