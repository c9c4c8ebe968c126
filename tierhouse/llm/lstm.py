"""A bidirectional LSTM that predicts a probability for each element of a sequence.

Sequences are concatenated into one matrix, with ``offsets`` marking their boundaries. Each timestep
advances all sequences in both directions at once, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tierhouse.llm.training import Weights, init_weight_matrix

_DIRECTIONS = np.array([[0], [1]])


@dataclass(frozen=True)
class BiLSTM:
    """An embedding layer, one LSTM per direction, and a logistic layer over all three outputs."""

    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator, features: int, size: int) -> BiLSTM:
        """Initialise a network with ``size`` units per layer and a forget gate bias of 1."""

        def init_gate_weights() -> np.ndarray:
            return np.stack(
                [init_weight_matrix(rng, size, 4 * size) for _ in _DIRECTIONS]
            )

        weights = {
            "embedding": 2 * init_weight_matrix(rng, features, size),
            "embedding_bias": np.zeros(size, np.float32),
            "input": init_gate_weights(),
            "recurrent": init_gate_weights(),
            "gate_bias": np.tile(np.repeat(np.float32([0, 1, 0, 0]), size), (2, 1, 1)),
            "output": init_weight_matrix(rng, 3 * size, 1)[:, 0],
            "output_bias": np.zeros(1, np.float32),
        }
        return cls(weights)

    def predict(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each element's probability, conditioned on its whole sequence."""
        return self._forward(vectors, offsets, None)[1]

    def _forward(self, vectors: np.ndarray, offsets: np.ndarray, tape: list | None):
        weights = self.weights
        embedded = np.tanh(vectors @ weights["embedding"] + weights["embedding_bias"])
        input_proj = embedded @ weights["input"] + weights["gate_bias"]
        size = embedded.shape[1]
        outputs = np.zeros((2, *embedded.shape), embedded.dtype)
        hidden = cell = np.zeros((2, len(offsets) - 1, size), embedded.dtype)
        for rows in _timestep_indices(offsets):
            hidden = hidden[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preactivations = (
                input_proj[_DIRECTIONS, rows] + hidden @ weights["recurrent"]
            )
            gates = _sigmoid(preactivations[..., :-size])
            candidate = np.tanh(preactivations[..., -size:])
            input_gate, forget_gate, output_gate = _split_into_thirds(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            if tape is not None:
                tape.append((rows, hidden, prev_cell, gates, candidate, cell_tanh))
            hidden = outputs[_DIRECTIONS, rows] = output_gate * cell_tanh
        states = np.hstack([embedded, *outputs])
        return states, _sigmoid(states @ weights["output"] + weights["output_bias"])

    def gradients(
        self, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss. Negative labels contribute no loss."""
        weights, tape = self.weights, []
        states, probs = self._forward(vectors, offsets, tape)
        d_logits = ((probs - labels) * (labels >= 0) / len(labels)).astype(states.dtype)
        embedded = _split_into_thirds(states)[0]
        d_embedded, *d_outputs = _split_into_thirds(
            d_logits[:, None] * weights["output"]
        )
        d_outputs = np.stack(d_outputs)
        size = embedded.shape[1]

        d_input_proj = np.zeros((2, len(vectors), 4 * size), states.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(offsets) - 1, size), states.dtype
        )
        for rows, hidden, prev_cell, gates, candidate, cell_tanh in reversed(tape):
            num_active = rows.shape[1]
            input_gate, forget_gate, output_gate = _split_into_thirds(gates)
            d_hidden = d_outputs[_DIRECTIONS, rows] + d_hidden_next[:, :num_active]
            d_cell = (
                d_hidden * output_gate * (1 - cell_tanh**2)
                + d_cell_next[:, :num_active]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh], axis=2
            )
            d_candidate = d_cell * input_gate * (1 - candidate**2)
            d_preactivations = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate], axis=2
            )
            d_input_proj[_DIRECTIONS, rows] = d_preactivations
            d_recurrent += hidden.mT @ d_preactivations
            d_hidden_next[:, :num_active] = d_preactivations @ weights["recurrent"].mT
            d_cell_next[:, :num_active] = d_cell * forget_gate

        d_embedded = (d_embedded + (d_input_proj @ weights["input"].mT).sum(axis=0)) * (
            1 - embedded**2
        )
        return {
            "embedding": vectors.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": embedded.T @ d_input_proj,
            "recurrent": d_recurrent,
            "gate_bias": d_input_proj.sum(axis=1, keepdims=True),
            "output": states.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def _timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices by direction and active sequence, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = np.stack([offsets[order], offsets[order + 1] - 1])
    for step in range(lengths.max(initial=0)):
        yield start_rows[:, : np.count_nonzero(lengths > step)] + [[step], [-step]]


def _split_into_thirds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = values.shape[-1] // 3
    return values[..., :size], values[..., size:-size], values[..., -size:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
