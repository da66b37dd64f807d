"""The gated recurrent unit (GRU) network that each task uses for training and inference.

The output layer is a hierarchical softmax. Symbol s is member ``s % class_size`` of class ``s // class_size``,
and its probability is P(class) * P(member | class), so a step costs two small softmaxes instead of one large
one. Hidden states have one column per sequence, which keeps every gate a contiguous slice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

# Backpropagation is truncated to this many steps. The hidden state still carries over to the next window.
BPTT_STEPS = 16
# Each text block is split into a batch of parallel streams, sized to give about this many optimizer updates.
UPDATES_PER_BLOCK = 96
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    embedding: int = 8
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size


class Network:
    """GRU weights or gradients, stored as views of a flat ``vector``. Each output layer's last column is its bias."""

    def __init__(self, shape: NetworkShape, vector: np.ndarray | None = None):
        gate_dim = 3 * shape.hidden
        feature_dim = shape.hidden + 1
        param_shapes = [
            (shape.symbols, shape.embedding),
            (gate_dim, shape.embedding),
            (gate_dim, shape.hidden),
            (gate_dim, 1),
            (shape.classes, feature_dim),
            (shape.classes, shape.class_size, feature_dim),
        ]
        end_offsets = np.cumsum([math.prod(dims) for dims in param_shapes])
        self.shape = shape
        self.vector = (
            np.zeros(end_offsets[-1], np.float32)
            if vector is None
            else vector.astype(np.float32)
        )
        views = (
            chunk.reshape(dims)
            for chunk, dims in zip(
                np.split(self.vector, end_offsets[:-1]), param_shapes
            )
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_member,
        ) = views

    def __reduce__(self):
        return Network, (self.shape, self.vector)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> Network:
        """Initialize a network that predicts each symbol in proportion to its frequency, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        # Bias the update gate so that it initially retains most of the hidden state.
        network.bias[: shape.hidden] = 1
        frequencies = np.maximum(frequencies, 1e-12).reshape(
            shape.classes, shape.class_size
        )
        network.to_class[:, -1] = np.log(frequencies.sum(axis=1) / frequencies.sum())
        network.to_member[:, :, -1] = np.log(
            frequencies / frequencies.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols in its sequence.

        Each sequence ends with the end symbol, which is also the first input of the next. Sequences are batched
        in order of decreasing length, so the active ones are always the leading columns of the hidden state.
        """
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        log_probs = np.empty(len(symbols), np.float32)
        state = np.zeros((self.shape.hidden, len(lengths)), np.float32)
        for window in bounded_slices(active_counts, _SCORING_BATCH_SIZE):
            batch_sizes = active_counts[window]
            positions = (
                starts[concat_ranges(0, batch_sizes)]
                + window.start
                + sizes_to_segment_ids(batch_sizes)
            )
            input_proj = (
                self.from_input @ self.embedding.take(symbols[positions - 1], axis=0).T
                + self.bias
            )
            states = np.ones((len(positions), self.shape.hidden + 1), np.float32)
            for start, batch_size in zip(
                sizes_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()
            ):
                state, *_ = self._advance(
                    input_proj[:, start : start + batch_size], state[:, :batch_size]
                )
                states[start : start + batch_size, :-1] = state.T
            log_probs[positions] = _HierarchicalSoftmax(
                self, states, symbols[positions]
            ).log_probabilities()
        return log_probs

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state_mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Network, np.ndarray]:
        """Return the gradients of the summed loss over one (steps, batch_size) window, and the final hidden state.

        A 0 in ``state_mask`` marks the start of a new sequence and resets the hidden state to zero.
        """
        hidden_size = self.shape.hidden
        grads = Network(self.shape)
        embedded = self.embedding.take(inputs, axis=0)
        states = np.ones((*targets.shape, hidden_size + 1), np.float32)
        activations = []
        for step, step_embeddings in enumerate(embedded):
            prev_state = state * state_mask[step]
            state, *step_activations = self._advance(
                self.from_input @ step_embeddings.T + self.bias, prev_state
            )
            states[step, :, :-1] = state.T
            activations.append((prev_state, *step_activations))

        softmax = _HierarchicalSoftmax(
            self, states.reshape(-1, hidden_size + 1), targets.ravel()
        )
        d_states = softmax.backpropagate(grads).reshape(states.shape)
        d_embedded = np.empty((self.shape.embedding, *targets.shape))
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * hidden_size, state.shape[1]), np.float32)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step, (prev_state, gates, candidate_proj, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state += d_states[step, :, :-1].T
            d_carry = d_state * gates[:hidden_size]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, candidate_proj, out=d_reset)
            d_gates[: 2 * hidden_size] *= gates * (2 - 2 * gates)
            grads.from_input += d_gates @ embedded[step]
            grads.bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[:, step] = self.from_input.T @ d_gates
            d_candidate *= gates[hidden_size:]
            grads.from_state += d_gates @ prev_state.T
            d_state = (d_carry + self.from_state.T @ d_gates) * state_mask[step]
        for dim, dim_grads in enumerate(d_embedded):
            grads.embedding[:, dim] = np.bincount(
                inputs.ravel(), dim_grads.ravel(), self.shape.symbols
            )
        return grads, state

    def _advance(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step and return the next state, followed by the activations needed for backpropagation.

        These are the update and reset gates, the candidate's recurrent projection and the candidate state.
        """
        hidden_size = self.shape.hidden
        state_proj = self.from_state @ state
        gates = state_proj[: 2 * hidden_size]
        candidate_proj = state_proj[2 * hidden_size :]
        gates += input_proj[: 2 * hidden_size]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + gates[hidden_size:] * candidate_proj
        )
        return (
            candidate + gates[:hidden_size] * (state - candidate),
            gates,
            candidate_proj,
            candidate,
        )


class _HierarchicalSoftmax:
    """Class and member softmaxes over hidden states, sorted by target class so each class needs only one matmul."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        shape = network.shape
        self.network = network
        self.order = np.argsort(
            (targets // shape.class_size).astype(np.uint16), kind="stable"
        )
        self.states = states.take(self.order, axis=0)
        class_ids, member_ids = np.divmod(targets[self.order], shape.class_size)
        class_offsets = np.searchsorted(
            class_ids, np.arange(shape.classes + 1)
        ).tolist()
        self.class_rows = list(map(slice, class_offsets, class_offsets[1:]))
        member_logits = np.empty((shape.class_size, len(targets)), np.float32)
        for weights, rows in zip(network.to_member, self.class_rows):
            np.matmul(weights, self.states[rows].T, out=member_logits[:, rows])
        self.of_class = _Softmax(network.to_class @ self.states.T, class_ids)
        self.of_member = _Softmax(member_logits, member_ids)

    def log_probabilities(self) -> np.ndarray:
        return self._unsorted(
            self.of_class.log_probabilities() + self.of_member.log_probabilities()
        )

    def backpropagate(self, grads: Network) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        d_classes = self.of_class.gradient()
        d_members = self.of_member.gradient()
        grads.to_class[:] = d_classes @ self.states
        d_states = d_classes.T @ self.network.to_class
        for class_id, rows in enumerate(self.class_rows):
            grads.to_member[class_id] = d_members[:, rows] @ self.states[rows]
            d_states[rows] += d_members[:, rows].T @ self.network.to_member[class_id]
        return self._unsorted(d_states)

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self.order] = values
        return result


class _Softmax:
    """Column-wise softmax with one target row per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self.cells = targets * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        self.chosen_scores = logits.take(self.cells)
        self.weights = np.exp(logits, out=logits)
        self.totals = self.weights.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self.chosen_scores - np.log(self.totals)

    def gradient(self) -> np.ndarray:
        d_logits = self.weights / self.totals
        d_logits.ravel()[self.cells] -= 1
        return d_logits


class Trainer:
    """Trains a private copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = Network(network.shape, network.vector)
        self.rate = learning_rate
        self.updates = 0
        self._mean, self._square = np.zeros((2, len(network.vector)))

    def learn(self, symbols: np.ndarray, end_symbol: int) -> None:
        """Train for one pass over concatenated sequences, each terminated by ``end_symbol``.

        The last stream in the batch is padded by wrapping around to the start of the input.
        """
        batch_size = math.ceil(len(symbols) / (BPTT_STEPS * UPDATES_PER_BLOCK))
        batch_shape = (batch_size, math.ceil(len(symbols) / batch_size))
        inputs, targets = (
            np.resize(sequence, batch_shape).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state_mask = (inputs != end_symbol).astype(np.float32)
        state = np.zeros((self.network.shape.hidden, batch_size), np.float32)
        for start in range(0, len(targets), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            grads, state = self.network.gradient(
                inputs[window], targets[window], state_mask[window], state
            )
            self._update(grads.vector / (BPTT_STEPS * batch_size))

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient, dtype=np.float64) - self._square)
        step_size = (
            self.rate * math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        )
        self.network.vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
