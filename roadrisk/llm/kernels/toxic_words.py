"""Feature extraction and the model for tagging and scoring toxic language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadrisk.llm.kernels.arrays import (
    find,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from roadrisk.llm.kernels.crf import Chains, Crf, shift_tokens
from roadrisk.llm.kernels.tagging import spans_from_tags
from roadrisk.llm.kernels.words import LOW_BYTE_MASKS, Words, mix64

KINDS = ("toxic",)

_STEM_BYTES = (4, 5, 6, 7, 8)
_EXAMPLE_TOKENS = 16
# The prior gives a low score when nothing is detected, and over 0.5 for two high-confidence words.
_PRIOR_WEIGHTS = np.array([-3.0, 4.0, 0.0])


def extract_cues(words: Words) -> list[np.ndarray]:
    """Return each token's lexical features (cues): its word hash and stems of several lengths."""
    prefixes = words.heads()
    return [
        words.hashes(),
        *((prefixes & LOW_BYTE_MASKS[n]) + np.uint64(n << 60) for n in _STEM_BYTES),
    ]


def build_feature_chains(words: Words) -> Chains:
    """Build the CRF features for each token: its cues and the hashes of the adjacent words."""
    word_hashes, *stems = extract_cues(words)
    neighbors = [shift_tokens(word_hashes, words.offsets, step) for step in (-1, 1)]
    return Chains.of([word_hashes, *stems, *neighbors], words.offsets)


def count_cues(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
    """Count each cue's occurrences in toxic and clean texts, with a bitmap of its toxic contexts."""
    words = Words.folded(texts)
    cues = extract_cues(words)
    in_toxic_text = is_toxic[offsets_to_row_indices(words.offsets)]
    before, after = (shift_tokens(cues[0], words.offsets, step) for step in (-1, 1))
    context_bits = in_toxic_text.astype(np.uint64) << (
        mix64(mix64(before) + after) >> 58
    )
    all_cues = np.concatenate(cues)
    order = np.argsort(all_cues)
    runs = run_offsets(all_cues[order])
    token_indices = order % max(in_toxic_text.size, 1)
    toxic_counts = np.add.reduceat(
        in_toxic_text[token_indices], runs[:-1], dtype=np.int64
    )
    return pa.record_batch(
        {
            "cue": all_cues[order[runs[:-1]]].view(np.int64),
            "toxic": toxic_counts,
            "clean": np.diff(runs) - toxic_counts,
            "contexts": np.bitwise_or.reduceat(
                context_bits[token_indices], runs[:-1]
            ).view(np.int64),
        }
    )


def extract_excerpts(
    texts: pa.Array, is_toxic: np.ndarray, toxic_cues: np.ndarray
) -> pa.RecordBatch:
    """Extract short training examples from the start of each text and around its `toxic_cues`.

    `toxic_cues` must be sorted. A matching token is labelled as a span in a toxic text, and serves
    as a negative example in a clean one.
    """
    words = Words.folded(texts)
    has_cue = np.any(
        [find(toxic_cues, cue) >= 0 for cue in extract_cues(words)], axis=0
    )
    is_toxic_token = has_cue & is_toxic[offsets_to_row_indices(words.offsets)]
    positions = concat_ranges(0, np.diff(words.offsets))
    chunk_offsets = np.append(
        np.flatnonzero(positions % _EXAMPLE_TOKENS == 0), positions.size
    )
    selected = np.flatnonzero(
        np.logical_or.reduceat(has_cue | (positions == 0), chunk_offsets[:-1])
    )
    starts = chunk_offsets[selected]
    ends = chunk_offsets[selected + 1]
    raw = words.data.tobytes()
    excerpts = [
        raw[lo:hi] for lo, hi in zip(words.starts[starts], words.ends[ends - 1])
    ]
    excerpts = pa.array(excerpts, pa.string())
    tags = is_toxic_token[concat_ranges(starts, ends - starts)].astype(int)
    spans = spans_from_tags(Words.folded(excerpts), tags, KINDS)
    return pa.record_batch({"text": excerpts, "spans": spans})


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression `weights` that map its output to a document score."""

    tagger: Crf
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's `score`, its inputs `evidence` and `n_words`, and the toxic `spans`."""
        words = Words.folded(texts)
        toxic_probs = self.tagger.marginals(build_feature_chains(words))[1].astype(
            np.float64
        )
        n_words = np.diff(words.offsets)
        # Square the probabilities so that small values over thousands of benign words do not add up.
        evidence = np.bincount(
            offsets_to_row_indices(words.offsets), toxic_probs**2, n_words.size
        ).astype(float)
        score = _sigmoid(_document_features(evidence, n_words) @ self.weights)
        spans = spans_from_tags(words, (toxic_probs > 0.5).astype(int), KINDS)
        field_names = ["score", "evidence", "n_words", "spans"]
        return pa.StructArray.from_arrays(
            [score, evidence, n_words, spans], field_names
        )

    def calibrated(self, assessments: pa.Table) -> "ToxicityModel":
        """Return a model with the same tagger and weights fitted to the `is_toxic` labels."""
        features = _document_features(
            assessments["evidence"].to_numpy(), assessments["n_words"].to_numpy()
        )
        labels = assessments["is_toxic"].to_numpy()
        weights = _PRIOR_WEIGHTS
        step = np.ones_like(weights)
        while np.abs(step).max() > 1e-8:
            scores = _sigmoid(features @ weights)
            gradient = features.T @ (labels - scores) - (weights - _PRIOR_WEIGHTS)
            hessian = (features.T * scores * (1 - scores)) @ features + np.eye(
                weights.size
            )
            step = np.linalg.solve(hessian, gradient)
            # Damped Newton update: limiting each logit's change to 1 ensures global convergence.
            weights = weights + step / max(1, np.abs(features @ step).max(initial=0))
        return ToxicityModel(self.tagger, tuple(weights))


def _document_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * evidence / (n_words + 100)
    return np.stack(
        [np.ones_like(evidence), np.log1p(evidence), np.log1p(per_hundred_words)], 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
