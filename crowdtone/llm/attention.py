"""A small causal self-attention network in NumPy, with backpropagation and an optimizer.

Each token window is embedded and passed through one masked attention layer with a residual connection,
producing a softmax over next-token classes at every position. Token order is encoded by a learned relative
position bias. With a single head, the query and key projections only appear as a product, so they are
stored as one matrix. The first hidden unit is constant and provides the output bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crowdtone.llm.batches import positions_within_lists

Weights = dict[str, np.ndarray]

# Values are clipped to these magnitudes to keep every exponential within the normal float32 range.
_MAX_ATTENTION_SCORE = 12.0
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Defaults suit one epoch over a full corpus on CPUs; larger values trade speed for fit."""

    window: int = 16
    overlap: int = 4
    width: int = 16
    n_classes: int = 32
    n_embeddings: int = 4096
    windows_per_batch: int = 384

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("Windows must overlap by less than their length.")


class Windows(NamedTuple):
    """A batch of windows: token indices (``places``) and a mask of the prediction targets (``predicted``)."""

    places: np.ndarray
    predicted: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def windows(
    offsets: np.ndarray,
    window_size: int,
    overlap: int,
    batch_sizes: Iterator[int],
    shuffle: bool = False,
) -> Iterator[Windows]:
    """Yield batches of sliding windows over texts delimited by ``offsets``, making each token a target exactly once.

    Except for a text's first window, the leading ``overlap`` tokens serve only as context. A text's last window
    is padded by repeating its final token; the causal mask hides this padding from all real tokens.
    """
    stride = window_size - overlap
    window_counts = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
    window_indices = positions_within_lists(window_counts)
    starts = np.repeat(offsets[:-1], window_counts) + stride * window_indices
    ends = np.repeat(offsets[1:], window_counts)
    order = (
        np.random.default_rng(len(starts)).permutation(len(starts))
        if shuffle
        else np.arange(len(starts))
    )
    positions = np.arange(window_size)
    while len(order):
        batch_size = next(batch_sizes)
        batch = order[:batch_size, None]
        order = order[batch_size:]
        token_indices = starts[batch] + positions
        target_mask = (token_indices < ends[batch]) & (
            (positions >= overlap) | (window_indices[batch] == 0)
        )
        yield Windows(np.minimum(token_indices, ends[batch] - 1), target_mask)


def init_weights(config: ModelConfig, class_priors: np.ndarray) -> Weights:
    """Initialize weights so that the model predicts the corpus class priors regardless of context."""
    sample_normal = np.random.default_rng(0).normal
    weights = {
        "tokens": sample_normal(0, 0.3, (config.n_embeddings, config.width)),
        "distances": -0.5 * np.arange(config.window),
        "query_key": sample_normal(0, config.width**-0.5, (config.width, config.width)),
        "value": sample_normal(0, config.width**-0.5, (config.width, config.width)),
        "classes": np.pad(
            np.log(class_priors)[:, None], ((0, 0), (0, config.width - 1))
        ),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_class_probabilities(
    weights: Weights, tokens: np.ndarray, target_classes: np.ndarray
) -> np.ndarray:
    """Return the probability of the next token's class at each window position, given the tokens so far."""
    exp_logits = _forward(weights, tokens).odds
    return (
        exp_logits.take(_flat_indices(exp_logits, target_classes))
        / _row_sums(exp_logits).ravel()
    ).reshape(tokens.shape)


def compute_gradients(
    weights: Weights,
    tokens: np.ndarray,
    target_classes: np.ndarray,
    target_mask: np.ndarray,
) -> Weights:
    """Compute gradients of the mean cross-entropy loss over the positions selected by ``target_mask``."""
    inputs, keys, queries, attention, context, hidden, d_logits = _forward(
        weights, tokens
    )
    # The full logit gradient is ``d_logits * scale``. It is cheaper to scale the narrower factor of each product.
    normalizers = _row_sums(d_logits)
    width = hidden.shape[1]
    d_logits.ravel()[_flat_indices(d_logits, target_classes)] -= normalizers.ravel()
    scale = (
        target_mask.reshape(-1, 1) / (normalizers * np.count_nonzero(target_mask))
    ).astype(hidden.dtype)
    scale = scale.repeat(width).reshape(hidden.shape)

    d_preactivation = d_logits @ weights["classes"]
    d_preactivation *= scale * (1 - hidden * hidden)
    d_context = (d_preactivation @ weights["value"].T).reshape(inputs.shape)
    d_scores = d_context @ keys
    d_scores -= _row_sums(d_context * context)
    d_scores *= attention
    d_queries = _flatten_batch(d_scores @ inputs)
    d_inputs = (d_preactivation + d_queries @ (weights["query_key"].T / width)).reshape(
        inputs.shape
    )
    d_inputs += _transpose_batch(attention) @ d_context
    d_inputs += _transpose_batch(d_scores) @ queries

    d_embeddings = np.zeros_like(weights["tokens"])
    embedding_indices = (
        np.arange(d_embeddings.size).reshape(d_embeddings.shape).take(tokens, axis=0)
    )
    np.add.at(d_embeddings.ravel(), embedding_indices.ravel(), d_inputs.ravel())
    return {
        "tokens": d_embeddings,
        "distances": np.bincount(
            _position_distances(tokens.shape[1]).ravel(), d_scores.sum(axis=0).ravel()
        ),
        "query_key": _flatten_batch(inputs).T @ d_queries / width,
        "value": _flatten_batch(context).T @ d_preactivation,
        "classes": d_logits.T @ (hidden * scale),
    }


class Adam:
    """Adam optimizer that updates its own copy of the weights with each batch of gradients."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._rate, self._n_steps = learning_rate, 0

    def step(self, gradients: Weights) -> None:
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            # Keep the moment estimates of unused embeddings from decaying to subnormal floats, which are very slow.
            gradient += 1e-15
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _forward(weights: Weights, tokens: np.ndarray) -> _Activations:
    inputs = weights["tokens"].take(tokens, axis=0)
    queries = (
        _flatten_batch(inputs) @ (weights["query_key"] / inputs.shape[2])
    ).reshape(inputs.shape)
    keys = _transpose_batch(inputs).copy()
    attention = queries @ keys
    np.exp(
        attention.clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=attention),
        out=attention,
    )
    exp_position_bias = np.exp(
        weights["distances"].clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE)
    )
    attention *= np.tril(exp_position_bias[_position_distances(tokens.shape[1])])
    attention /= _row_sums(attention)
    context = attention @ inputs
    hidden = _flatten_batch(context) @ weights["value"]
    hidden += _flatten_batch(inputs)
    np.tanh(hidden, out=hidden)
    hidden[:, 0] = 1
    logits = hidden @ weights["classes"].T.copy()
    # Hidden activations are in [-1, 1], so the L1 norms of the output weights show whether clipping may be needed.
    if np.abs(weights["classes"]).sum(axis=1).max() > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return _Activations(
        inputs, keys, queries, attention, context, hidden, np.exp(logits, out=logits)
    )


def _position_distances(window_size: int) -> np.ndarray:
    return np.abs(np.arange(window_size) - np.arange(window_size)[:, None])


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns.ravel()


def _row_sums(tensor: np.ndarray) -> np.ndarray:
    return (_flatten_batch(tensor) @ np.ones(tensor.shape[-1], tensor.dtype)).reshape(
        *tensor.shape[:-1], 1
    )


def _flatten_batch(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def _transpose_batch(tensor: np.ndarray) -> np.ndarray:
    return tensor.transpose(0, 2, 1)
