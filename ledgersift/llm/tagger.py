"""A character-level bidirectional LSTM-CRF (Huang, Xu and Yu, 2015), with training and inference in NumPy.

The model is small and uses piecewise linear activations, so it is cheap enough to run on every character of a corpus.
Arrays have time steps on the first axis and windows on the last. Each step processes both directions of all windows
in one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgersift.llm.batches import find_key_runs
from ledgersift.llm.spans import Span

OUTSIDE_TAG = 0

_VOCAB_SIZE = 128
# The vocabulary is ASCII. All digits share one symbol, and non-ASCII characters map to the last symbol.
_SYMBOL_LOOKUP = np.arange(_VOCAB_SIZE, dtype=np.uint8)
_SYMBOL_LOOKUP[ord("0") : ord("9") + 1] = ord("0")

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for training with Adam."""

    hidden: int = 10
    embedded: int = 5
    steps: int = 1_200
    batch: int = 48
    window: int = 64
    learning_rate: float = 0.02
    seed: int = 42


class Weights(NamedTuple):
    """Model parameters.

    ``gates`` maps each direction's hidden state, the symbol embedding and a constant 1 (for the bias) to its input,
    forget, output and cell gates.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    transition: np.ndarray


class DecodedSpan(NamedTuple):
    """A run of one tag in a window. ``margin`` is its total emission score minus that of the outside tag."""

    window: int
    start: int
    end: int
    kind: str
    margin: float


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger. Tag 0 is outside any span, and tag ``n`` is inside a span of ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    weights: Weights

    def decode(self, symbols: np.ndarray) -> Iterator[DecodedSpan]:
        """Yield the spans on each window's Viterbi path. ``symbols`` has shape (steps, windows)."""
        scores = _emissions(self.weights, _run_lstm(self.weights, symbols))
        windows, paths = viterbi_decode(scores, self.weights.transition)
        for window, path in zip(windows.tolist(), paths.T):
            for start, size in zip(*(part.tolist() for part in find_key_runs(path))):
                if (tag := path[start]) != OUTSIDE_TAG:
                    totals = scores[start : start + size, :, window].sum(axis=0)
                    yield DecodedSpan(
                        window,
                        start,
                        start + size,
                        self.kinds[tag - 1],
                        float(totals[tag] - totals[OUTSIDE_TAG]),
                    )


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to its symbol in the model's vocabulary."""
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def train_tagger(
    examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on texts with labelled spans by maximizing the CRF likelihood of sampled windows."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    if not kinds:
        raise ValueError("no example has a labelled span")
    rng = np.random.default_rng(config.seed)
    weights = init_weights(len(kinds) + 1, config, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch = [
            examples[index] for index in rng.integers(len(examples), size=config.batch)
        ]
        symbols, tags = np.stack(
            [_sample_window(*example, kinds, config.window, rng) for example in batch],
            axis=-1,
        )
        _, gradients = loss_and_gradients(weights, symbols, tags)
        norm = max(
            1.0,
            float(np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))),
        )
        learning_rate = config.learning_rate * min(
            1.0, 2 * (1 - step / (config.steps + 1))
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * (np.square(gradient / norm) - v)
            param -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return Tagger(kinds, weights)


def init_weights(
    num_tags: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights, with every gate starting in the middle of its linear range."""
    hidden_dim = config.hidden
    embedding_dim = config.embedded
    gates = rng.normal(0, 0.1, (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1))
    gates[:, : 3 * hidden_dim, -1] = 0.5
    params = (
        rng.normal(0, 1, (embedding_dim, _VOCAB_SIZE)),
        gates,
        rng.normal(0, 0.5, (2, num_tags, hidden_dim)),
    )
    return Weights(*[param.astype(np.float32) for param in (*params, np.eye(num_tags))])


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean negative log-likelihood per window and its gradients by backpropagation through time."""
    tape: list[tuple[np.ndarray, ...]] = []
    inputs = _run_lstm(weights, symbols, tape)
    loss, d_scores, d_transition = _crf_gradients(
        _emissions(weights, inputs), weights.transition, tags
    )

    hidden_dim = weights.emission.shape[2]
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)
    d_states = weights.emission.mT @ d_scores
    gates, prev_cells, clipped_cells = map(np.array, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    unsaturated = (np.abs(gates) < 1) & (
        (gates > 0) | (np.arange(4 * hidden_dim) >= 3 * hidden_dim)[:, None]
    )
    d_gates = (
        np.concatenate([candidate, prev_cells, clipped_cells, input_gate], axis=2)
        * unsaturated
    )
    d_state_d_cell = output_gate * (np.abs(clipped_cells) < 1)
    d_inputs, d_cell = np.zeros_like(inputs), 0
    for step in reversed(range(len(symbols))):
        d_state = d_states[step] + d_inputs[step + 1, :, :hidden_dim]
        d_cell = d_cell + d_state * d_state_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(weights.gates.mT, d_gates[step], out=d_inputs[step])
        d_cell *= forget_gate[step]

    d_embedded = d_inputs[:-1, 0, hidden_dim:-1] + d_inputs[-2::-1, 1, hidden_dim:-1]
    d_embedding = [
        np.bincount(symbols.ravel(), grad.ravel(), _VOCAB_SIZE)
        for grad in d_embedded.swapaxes(0, 1)
    ]
    d_emission = (d_scores @ inputs[1:, :, :hidden_dim].mT).sum(axis=0)
    return loss, Weights(
        np.array(d_embedding),
        (d_gates @ inputs[:-1].mT).sum(axis=0),
        d_emission,
        d_transition,
    )


def viterbi_decode(
    scores: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows whose best path contains a span, and those paths with shape (steps, windows)."""
    best = np.empty_like(scores)
    outside_score = scores[0, OUTSIDE_TAG]
    best[0] = scores[0]
    for step in range(1, len(scores)):
        np.add(
            (best[step - 1][:, None] + transition[:, :, None]).max(axis=0),
            scores[step],
            out=best[step],
        )
        outside_score = (
            outside_score
            + transition[OUTSIDE_TAG, OUTSIDE_TAG]
            + scores[step, OUTSIDE_TAG]
        )

    windows = np.flatnonzero(best[-1].max(axis=0) > outside_score)
    best = best[:, :, windows]
    paths = np.empty((len(scores), len(windows)), np.int64)
    paths[-1] = best[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        paths[step] = (best[step] + transition[:, paths[step + 1]]).argmax(axis=0)
    return windows, paths


def _sample_window(
    text: str,
    spans: Sequence[Span],
    kinds: tuple[str, ...],
    size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a window of symbols and tags. For long texts, half of the samples are centred on a span."""
    symbols_and_tags = np.zeros((2, max(len(text), size)), np.uint8)
    symbols_and_tags[0] = encode_symbols(text.ljust(size))
    for span in spans:
        symbols_and_tags[1, span.start : span.end] = kinds.index(span.kind) + 1
    max_start = symbols_and_tags.shape[1] - size
    start = rng.integers(max_start + 1)
    if spans and max_start and rng.random() < 0.5:
        span = spans[rng.integers(len(spans))]
        start = min(max((span.start + span.end - size) // 2, 0), max_start)
    return symbols_and_tags[:, start : start + size]


def _run_lstm(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass and return the LSTM inputs for each step and direction.

    Each step's hidden state is stored in the leading rows of the next step's input.
    """
    (num_steps, num_windows), hidden_dim = symbols.shape, weights.emission.shape[2]
    inputs = np.empty(
        (num_steps + 1, 2, weights.gates.shape[2], num_windows), weights.gates.dtype
    )
    embedded = weights.embedding.take(symbols, axis=1, mode="clip").swapaxes(0, 1)
    inputs[:-1, 0, hidden_dim:-1], inputs[:-1, 1, hidden_dim:-1] = (
        embedded,
        embedded[::-1],
    )
    inputs[0, :, :hidden_dim], inputs[:, :, -1] = 0, 1

    gates = np.empty((2, 4 * hidden_dim, num_windows), inputs.dtype)
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, : 3 * hidden_dim
    ], np.split(gates, 4, axis=1)
    cell = np.zeros_like(candidate)
    for step in range(num_steps):
        np.matmul(weights.gates, inputs[step], out=gates)
        sigmoid_gates.clip(0.0, 1.0, out=sigmoid_gates)
        candidate.clip(-1.0, 1.0, out=candidate)
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        clipped_cell = cell.clip(-1.0, 1.0)
        np.multiply(output_gate, clipped_cell, out=inputs[step + 1, :, :hidden_dim])
        if tape is not None:
            tape.append((gates.copy(), prev_cell, clipped_cell))
    return inputs


def _emissions(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Compute emission scores with shape (steps, tags, windows)."""
    (forward, backward), hidden_dim = weights.emission, weights.emission.shape[2]
    return (
        forward @ inputs[1:, 0, :hidden_dim] + backward @ inputs[:0:-1, 1, :hidden_dim]
    )


def _crf_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients with respect to the scores and transitions.

    Each gradient is the expected counts from the forward-backward algorithm minus the observed counts.
    """
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transition = np.exp(transition, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty((len(tags), 1, tags.shape[1]))
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transition.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_scores /= scale
    for step in reversed(range(1, len(tags))):
        backward[step - 1] = exp_transition @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transition))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transition).sum()
    )
    num_windows = tags.shape[1]
    return (
        loss / num_windows,
        (forward * backward - one_hot) / num_windows,
        (expected_counts - observed_counts) / num_windows,
    )
