"""Linear-chain conditional random fields over hashed features.

A batch of texts is concatenated into one chain, with transitions masked at text boundaries. Scores
have shape (tag, token) so that NumPy can vectorize over tokens.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from roadrisk.llm.kernels.arrays import chunk_row_ranges
from roadrisk.llm.kernels.words import mix64

_SLOT_BITS = 18
_LANE_TOKENS = 128
_TOKENS_PER_UPDATE = 2048
# Initial log-odds in favor of tag 0, so that tokens default to non-entity before training.
_INITIAL_BIAS = 8.0


@dataclass(frozen=True)
class Chains:
    """Weight indices (`slots`) with shape (feature, token), and each text's token `offsets`."""

    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, features: list[np.ndarray], offsets: np.ndarray) -> "Chains":
        """Hash per-token 64-bit features to weight slots, adding slot 0 as a bias term."""
        multipliers = mix64(np.arange(len(features), dtype=np.uint64)) | 1
        slots = [
            (values + 1) * multiplier >> (64 - _SLOT_BITS)
            for values, multiplier in zip(features, multipliers)
        ]
        return cls(np.stack([np.zeros_like(slots[0]), *slots]).view(np.int64), offsets)

    def borders(self) -> np.ndarray:
        """Return a text boundary mask over the positions before each token and after the last."""
        is_boundary = np.zeros(self.offsets[-1] + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary


def shift_tokens(values: np.ndarray, offsets: np.ndarray, step: int) -> np.ndarray:
    """Return the value `step` tokens ahead of each token, or 0 if that is outside its text."""
    shifted = np.roll(values, -step)
    out_of_bounds = offsets[:, None] + np.arange(min(0, -step), max(0, -step))
    shifted[out_of_bounds[(out_of_bounds >= 0) & (out_of_bounds < values.size)]] = 0
    return shifted


@dataclass
class Crf:
    """A CRF with (slot, tag) `weights` and (tag, next tag) `transitions`. Tag 0 is non-entity."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        tags: np.ndarray,
        tag_count: int,
        epochs: int = 8,
        learning_rate: float = 0.5,
    ) -> "Crf":
        """Maximize the likelihood of `tags` using mini-batch AdaGrad."""
        shapes = (1 << _SLOT_BITS, tag_count), (tag_count, tag_count)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        sq_grad_sums = cls(*(np.ones(shape, np.float32) for shape in shapes))
        model.weights[0, 0] = _INITIAL_BIAS
        for lo, hi in (
            list(chunk_row_ranges(chains.offsets, _TOKENS_PER_UPDATE)) * epochs
        ):
            start, end = chains.offsets[[lo, hi]]
            batch = Chains(
                chains.slots[:, start:end], chains.offsets[lo : hi + 1] - start
            )
            slots, weight_grad, transition_grad = model.gradient(batch, tags[start:end])
            sq_grad_sums.weights[slots] += weight_grad**2
            sq_grad_sums.transitions += transition_grad**2
            model.weights[slots] += (
                learning_rate * weight_grad / np.sqrt(sq_grad_sums.weights[slots])
            )
            model.transitions += (
                learning_rate * transition_grad / np.sqrt(sq_grad_sums.transitions)
            )
        return model

    def gradient(self, chains: Chains, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the active slots and the log-likelihood gradients for them and the transitions."""
        alpha, emissions, beta = self._forward_backward(chains)
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[:, tags]
        residuals = np.tile(
            one_hot - _normalize(alpha * emissions * beta), len(chains.slots)
        )
        slots, inverse = np.unique(chains.slots.ravel(), return_inverse=True)
        weight_grad = np.stack(
            [np.bincount(inverse, row, slots.size) for row in residuals], axis=1
        )

        edges = np.flatnonzero(~chains.borders())
        exp_transitions = np.exp(self.transitions)
        left = (alpha * emissions)[:, edges - 1]
        right = (emissions * beta)[:, edges]
        expected_counts = exp_transitions * (
            left / (left * (exp_transitions @ right)).sum(axis=0) @ right.T
        )
        return (
            slots,
            weight_grad,
            one_hot[:, edges - 1] @ one_hot[:, edges].T - expected_counts,
        )

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each (tag, token), conditioned on the full text."""
        alpha, emissions, beta = self._forward_backward(chains)
        return _normalize(alpha * emissions * beta)

    def viterbi(self, chains: Chains) -> np.ndarray:
        """Decode the most likely tag sequence for each text, returning one tag per token."""
        scores = self._scores(chains)
        has_next = ~chains.borders()[1:]

        def forward_step(
            best: np.ndarray, emission_scores: np.ndarray, mask: np.ndarray
        ) -> np.ndarray:
            best = (
                (best + emission_scores)[:, None] + self.transitions[:, :, None]
            ).max(axis=0)
            return (best - best.max(axis=0)) * mask

        def backtrack_step(
            next_tags: np.ndarray, best: np.ndarray, mask: np.ndarray
        ) -> np.ndarray:
            return (best + self.transitions.take(next_tags, axis=1) * mask).argmax(
                axis=0
            )

        initial_state = np.zeros(len(self.transitions), np.float32)
        scores[:, 1:] += _parallel_scan(forward_step, initial_state, scores, has_next)[
            :, :-1
        ]
        return _parallel_scan(
            backtrack_step, np.array(0), scores[:, ::-1], has_next[::-1]
        )[::-1]

    def _scores(self, chains: Chains) -> np.ndarray:
        return sum(self.weights.take(slots, axis=0) for slots in chains.slots).T.copy()

    def _forward_backward(self, chains: Chains) -> tuple[np.ndarray, ...]:
        """Return forward messages, emission potentials and backward messages per (tag, token)."""
        scores = self._scores(chains)
        is_boundary = chains.borders()
        exp_transitions = np.exp(self.transitions)
        emissions = np.exp(scores - scores.max(axis=0))
        beta = _incoming_messages(
            exp_transitions, emissions[:, ::-1], is_boundary[-2::-1]
        )[:, ::-1]
        return (
            _incoming_messages(exp_transitions.T, emissions, is_boundary[1:]),
            emissions,
            beta,
        )


def _incoming_messages(
    exp_transitions: np.ndarray, emissions: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    def propagate(
        message: np.ndarray, emissions: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        return np.where(
            is_last, np.float32(1), _normalize(exp_transitions @ (message * emissions))
        )

    incoming = np.ones_like(emissions)
    incoming[:, 1:] = _parallel_scan(
        propagate, np.ones(len(exp_transitions), np.float32), emissions, is_last
    )[:, :-1]
    return incoming


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _parallel_scan(
    step: Callable[..., np.ndarray], initial_state: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Apply `state = step(state, *token_inputs)` along the chain and return each token's state.

    The chain is split into lanes that are processed in parallel, each from a guessed state. Each
    later pass restarts every lane from the final state of the preceding lane, until the states
    match the previous pass. The influence of the initial state decays quickly, so this converges
    in a few steps even for very long texts.
    """
    num_tokens = inputs[0].shape[-1]
    lane_length = min(_LANE_TOKENS, math.isqrt(num_tokens) // 2 + 1)
    num_lanes = num_tokens // lane_length + 1

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.ones((*values.shape[:-1], num_lanes * lane_length), values.dtype)
        padded[..., :num_tokens] = values
        return np.moveaxis(
            padded.reshape(*values.shape[:-1], num_lanes, lane_length), -1, 0
        ).copy()

    columns = list(zip(*map(split_into_lanes, inputs)))
    states = np.tile(
        initial_state[..., None], (lane_length, *(1,) * initial_state.ndim, num_lanes)
    )

    def run_pass(is_first: bool) -> bool:
        """Update `states` in place and return whether they have converged."""
        state = np.concatenate(
            [initial_state[..., None], states[-1, ..., :-1]], axis=-1
        )
        for i, column in enumerate(columns):
            state = step(state, *column)
            if not is_first and (abs(state - states[i]) <= 1e-5 * abs(state)).all():
                return True
            states[i] = state
        return False

    for iteration in range(num_lanes):
        if run_pass(is_first=iteration == 0):
            break
    return np.moveaxis(states, 0, -1).reshape(*initial_state.shape, -1)[
        ..., :num_tokens
    ]
