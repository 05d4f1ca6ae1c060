"""A small causal self-attention network that predicts the class of the next token.

One attention head and one tanh layer follow the token and position embeddings. With a single head,
the query and key matrices are only used as a product, as are the value and output matrices, so each
pair is fused into one matrix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np

from pigeonhole.llm.arrays import lengths_to_offsets, split_segments

# Logits are capped at this value, so softmax can skip the usual max-subtraction pass.
_MAX_EXPONENT = 60.0
_EPSILON = 1e-30


@dataclass(frozen=True)
class AttentionNetwork:
    """The network architecture. Weights are passed to the methods as one flat array.

    A window has `context` input tokens. Only the last `stride` produce predictions; the rest overlap
    the previous window. Each prediction therefore attends to more than `context - stride` tokens.
    """

    inputs: int = 2048
    classes: int = 32
    width: int = 8
    context: int = 32
    stride: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("the stride must be positive and at most the context")

    @cached_property
    def _shapes(self) -> dict[str, tuple[int, int]]:
        square_shape = self.width, self.width
        return {
            "tokens": (self.inputs, self.width),
            "places": (self.context, self.width),
            "match": square_shape,
            "own": square_shape,
            "attended": square_shape,
            "output": (self.width, self.classes),
        }

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets([math.prod(shape) for shape in self._shapes.values()])

    @cached_property
    def _ceiling(self) -> np.ndarray:
        """The causal mask, as an upper bound on the attention score of each query-key pair."""
        causal_mask = np.tri(self.context, dtype=bool)[-self.stride :]
        return np.where(causal_mask, _MAX_EXPONENT, -np.inf).astype(np.float32)

    @cached_property
    def _token_places(self) -> np.ndarray:
        """The index of each token embedding element in the flat weight array."""
        return self._layers(np.arange(self._bounds[-1])).tokens

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        parts = zip(self._shapes.items(), split_segments(weights, self._bounds))
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in parts}
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights that give uniform attention and uniform class probabilities.

        Attention that starts out sharply peaked tends to get stuck on arbitrary positions.
        """
        weights = np.random.default_rng(seed).normal(
            0, self.width**-0.5, self._bounds[-1]
        )
        layers = self._layers(weights)
        layers.places[:] = layers.match[:] = layers.output[:] = 0
        return weights.astype(np.float32)

    def _forward(self, layers: SimpleNamespace, windows: np.ndarray) -> SimpleNamespace:
        """Return all activations. Both softmaxes are stored unnormalized, with their normalizers."""
        embeddings = layers.tokens.take(windows, axis=0)
        embeddings += layers.places
        query_inputs = embeddings[:, -self.stride :].reshape(-1, self.width)
        queries = self._by_window(query_inputs @ (layers.match * self.width**-0.5))
        keys_t = np.ascontiguousarray(embeddings.swapaxes(1, 2))
        attention = queries @ keys_t
        np.exp(np.minimum(attention, self._ceiling, out=attention), out=attention)
        inv_attention_sum = 1 / (_row_sums(attention) + _EPSILON)
        attended = (attention @ embeddings).reshape(
            query_inputs.shape
        ) * inv_attention_sum
        hidden = query_inputs @ layers.own
        hidden += attended @ layers.attended
        class_scores = np.tanh(hidden, out=hidden) @ layers.output
        if np.abs(layers.output).sum(axis=0).max() > _MAX_EXPONENT:
            np.clip(class_scores, -_MAX_EXPONENT, _MAX_EXPONENT, out=class_scores)
        np.exp(class_scores, out=class_scores)
        return SimpleNamespace(
            seen=embeddings,
            across=keys_t,
            own=query_inputs,
            queries=queries,
            focus=attention,
            share=inv_attention_sum,
            attended=attended,
            hidden=hidden,
            odds=class_scores,
            total=_row_sums(class_scores)[:, 0],
        )

    def _by_window(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.stride, self.width)

    def _picked(self, targets: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, targets.size * self.classes, self.classes)
        return row_offsets + np.maximum(targets.ravel(), 0)

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target class, or 0 where the target is -1."""
        state = self._forward(self._layers(weights), windows)
        log_probs = np.log(state.odds.take(self._picked(targets))) - np.log(state.total)
        return log_probs.reshape(targets.shape) * (targets >= 0)

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean of `-log_probabilities` by backpropagation."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        layer_grads = self._layers(gradient)
        state = self._forward(layers, windows)

        errors = state.odds
        errors.reshape(-1)[self._picked(targets)] -= state.total
        scale = ((targets.ravel() >= 0) / (state.total * targets.size))[:, None]
        scaled_hidden = state.hidden * scale
        layer_grads.output[:] = scaled_hidden.T @ errors
        grad_hidden = errors @ np.ascontiguousarray(layers.output.T)
        grad_hidden *= scale - scaled_hidden * state.hidden
        layer_grads.own[:] = state.own.T @ grad_hidden
        layer_grads.attended[:] = state.attended.T @ grad_hidden

        grad_attended = grad_hidden @ layers.attended.T
        grad_attended *= state.share
        grad_scores = self._by_window(grad_attended) @ state.across
        grad_scores -= _row_sums(grad_attended * state.attended).reshape(
            -1, self.stride, 1
        )
        grad_scores *= state.focus
        grad_queries = (grad_scores @ state.seen).reshape(state.own.shape)
        layer_grads.match[:] = state.own.T @ grad_queries * self.width**-0.5

        grad_embeddings = state.focus.swapaxes(1, 2) @ self._by_window(grad_attended)
        grad_embeddings += grad_scores.swapaxes(1, 2) @ state.queries
        grad_query_inputs = grad_hidden @ layers.own.T + grad_queries @ (
            layers.match.T * self.width**-0.5
        )
        grad_embeddings[:, -self.stride :] += self._by_window(grad_query_inputs)
        layer_grads.places[:] = grad_embeddings.sum(axis=0)
        np.add.at(
            gradient,
            self._token_places.take(windows, axis=0).ravel(),
            grad_embeddings.ravel(),
        )
        return gradient


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis into a column vector. A matrix product is much faster than `sum` here."""
    rows = values.reshape(-1, values.shape[-1])
    return (rows @ np.ones(rows.shape[1], rows.dtype))[:, None]
