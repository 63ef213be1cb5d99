from itertools import pairwise, product

import numpy as np
import pytest

from roadrisk.llm.kernels.arrays import lengths_to_offsets
from roadrisk.llm.kernels.crf import Chains, Crf, shift_tokens


def make_random_crf(lengths, spread=1.0):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, spread, (20, 3))
    transitions = rng.normal(size=(3, 3))
    chains = Chains(
        rng.integers(20, size=(2, sum(lengths))), lengths_to_offsets(lengths)
    )
    return Crf(weights.astype(np.float32), transitions.astype(np.float32)), chains


def enumerate_paths(model, chains):
    """Yield all tag paths and their probabilities for each non-empty sequence."""
    emission_scores = model.weights[chains.slots].sum(axis=0, dtype=float)
    for start, end in pairwise(np.unique(chains.offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1, dtype=float
        )
        weights = np.exp(
            emission_scores[np.arange(start, end), paths].sum(axis=1)
            + transition_scores
        )
        yield paths, weights / weights.sum()


def test_inference_matches_brute_force():
    model, chains = make_random_crf([0, 1, 7, 0, 2, 6, 7, 5, 0])
    distributions = list(enumerate_paths(model, chains))
    marginals = [
        np.tensordot(probs, np.eye(3)[paths], 1) for paths, probs in distributions
    ]
    assert model.marginals(chains).T == pytest.approx(
        np.concatenate(marginals), abs=1e-4
    )
    assert (
        model.viterbi(chains)
        == np.concatenate([paths[probs.argmax()] for paths, probs in distributions])
    ).all()


def test_evidence_propagates_across_long_sequence():
    # Transitions strongly favor keeping the same tag, and only the middle token has a tag preference.
    model, chains = make_random_crf([2000], spread=0)
    model.transitions[:] = 25 * np.eye(3)
    chains.slots[:], chains.slots[:, 1000], model.weights[1, 2] = 0, 1, 5
    assert (model.viterbi(chains) == 2).all()
    assert (model.marginals(chains)[2] > 0.99).all()


def test_gradient_matches_finite_differences():
    model, chains = make_random_crf([4, 1, 5])

    def estimate_gradient(params, index):
        log_likelihoods = []
        for step in (0.01, -0.02, 0.01):
            params[index] += step
            log_likelihoods.append(
                sum(np.log(probs[1]) for _, probs in enumerate_paths(model, chains))
            )
        return (log_likelihoods[0] - log_likelihoods[1]) / 0.02

    tags = np.concatenate([paths[1] for paths, _ in enumerate_paths(model, chains)])
    slots, weight_grad, transition_grad = model.gradient(chains, tags)
    for i, j in product(range(3), repeat=2):
        assert weight_grad[i, j] == pytest.approx(
            estimate_gradient(model.weights, (slots[i], j)), abs=1e-3
        )
        assert transition_grad[i, j] == pytest.approx(
            estimate_gradient(model.transitions, (i, j)), abs=1e-3
        )


def test_shift_tokens_respects_sequence_boundaries():
    values = np.arange(1, 7)
    offsets = lengths_to_offsets([1, 0, 3, 2])
    assert shift_tokens(values, offsets, 1).tolist() == [0, 3, 4, 0, 6, 0]
    assert shift_tokens(values, offsets, -2).tolist() == [0, 0, 0, 2, 0, 0]
