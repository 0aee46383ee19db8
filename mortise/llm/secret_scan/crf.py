"""A linear-chain conditional random field (CRF) over BIO (begin, inside, outside) tags.

Each line of text is one sequence. Training lines are short, so all sequences in a batch are
processed together, one time step at a time: all second tokens, then all third tokens, and so on.

At inference time, a single line may be an entire file. The Viterbi recursion is a max-plus matrix
product, so it is vectorised across blocks of tokens and evaluated for each tag that could precede
a block. A short pass over the blocks then combines their paths into the globally optimal path.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

BLOCK_TOKENS = 256

_N_TAGS = 3
_IMPOSSIBLE_SCORE = -1e4


class LabelledTokens(NamedTuple):
    """A training batch of token features, sequence-start flags and ground-truth tags."""

    features: Sequence[np.ndarray]
    starts: np.ndarray
    tags: np.ndarray


def _group_by_time_step(starts: np.ndarray) -> list[np.ndarray]:
    is_continuation = np.append(~starts, False)
    time_steps = []
    indices = np.flatnonzero(starts)
    while len(indices := indices[is_continuation[indices + 1]] + 1):
        time_steps.append(indices)
    return time_steps


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _run_block_viterbi(
    scores: np.ndarray, has_previous: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best scores by ``[preceding tag, last tag, block]`` and per-step backpointers."""
    best = np.where(np.eye(_N_TAGS), 0, -np.inf).astype(scores.dtype)[:, :, None]
    backpointers = np.empty((len(scores), _N_TAGS, *scores.shape[1:]), np.int8)
    for step, emissions in enumerate(scores):
        step_transitions = transitions[:, :, None] * has_previous[step]
        outside, begin, inside = (
            best[:, tag, None] + step_transitions[tag] for tag in range(_N_TAGS)
        )
        partial_max = np.maximum(outside, begin)
        backpointers[step] = np.maximum(
            begin > outside, (inside > partial_max) * np.int8(INSIDE)
        )
        best = np.maximum(partial_max, inside) + emissions
    return best, backpointers


def _find_best_boundary_tags(block_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's preceding tag and last tag on the globally optimal path."""
    best, backpointers = np.zeros(_N_TAGS), []
    for matrix in block_scores.transpose(2, 0, 1):
        path_scores = best[:, None] + matrix
        backpointers.append(path_scores.argmax(axis=0))
        best = path_scores.max(axis=0)
    boundary_tags = [best.argmax()]
    for previous_tags in reversed(backpointers):
        boundary_tags.append(previous_tags[boundary_tags[-1]])
    boundary_tags = np.array(boundary_tags[::-1])
    return boundary_tags[:-1], boundary_tags[1:]


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with feature-to-tag emission weights and tag-to-tag transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(
        self, features: Sequence[np.ndarray], starts: np.ndarray
    ) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = np.zeros((len(starts), _N_TAGS), self.weights.dtype)
        for column in features:
            scores += self.weights.take(column, axis=0)
        scores[:, INSIDE] += starts * scores.dtype.type(_IMPOSSIBLE_SCORE)
        return scores

    def decode(
        self,
        features: Sequence[np.ndarray],
        starts: np.ndarray,
        block_size: int = BLOCK_TOKENS,
    ) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding."""
        n_blocks = -(-len(starts) // block_size)
        padding = n_blocks * block_size - len(starts)
        # Score relative to the all-OUTSIDE path to keep cumulative sums small.
        scores = self.emissions(features, starts)
        scores = np.pad(scores - scores[:, :1], [(0, padding), (0, 0)])
        scores = np.ascontiguousarray(
            scores.reshape(n_blocks, block_size, _N_TAGS).transpose(1, 2, 0)
        )
        has_previous = np.pad(~starts, (0, padding)).reshape(n_blocks, block_size).T
        block_scores, backpointers = _run_block_viterbi(
            scores, has_previous, self.transitions - self.transitions[0, 0]
        )

        entry_tags, current_tags = _find_best_boundary_tags(block_scores)
        tags = np.empty((block_size, n_blocks), np.int8)
        block_indices = np.arange(n_blocks)
        for step in reversed(range(block_size)):
            tags[step] = current_tags
            current_tags = backpointers[step, entry_tags, current_tags, block_indices]
        return tags.T.ravel()[: len(starts)]

    def gradients(self, batch: LabelledTokens) -> tuple[np.ndarray, np.ndarray]:
        """Compute negative log-likelihood gradients using the forward-backward algorithm."""
        scores = self.emissions(batch.features, batch.starts)
        time_steps = _group_by_time_step(batch.starts)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in time_steps:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp.reduce(path_scores, axis=1)
        for indices in reversed(time_steps):
            path_scores = (
                self.transitions + (scores[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp.reduce(path_scores, axis=2)

        errors = _softmax(forward + backward) - np.eye(_N_TAGS)[batch.tags]
        feature_ids = np.concatenate(batch.features)
        n_features = len(self.weights)
        weight_grads = [
            np.bincount(feature_ids, np.tile(e, len(batch.features)), n_features)
            for e in errors.T
        ]

        non_starts = np.flatnonzero(~batch.starts)
        pair_scores = (
            forward[non_starts - 1, :, None]
            + self.transitions
            + (scores + backward)[non_starts, None, :]
        )
        expected = _softmax(pair_scores.reshape(-1, _N_TAGS**2)).sum(axis=0)
        observed = np.bincount(
            batch.tags[non_starts - 1] * _N_TAGS + batch.tags[non_starts],
            None,
            _N_TAGS**2,
        )
        return np.column_stack(weight_grads), (expected - observed).reshape(
            _N_TAGS, _N_TAGS
        )


def fit_tagger(
    batches: Sequence[LabelledTokens],
    n_features: int,
    epochs: int = 8,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.02,
) -> Tagger:
    """Fit a tagger by maximum likelihood using AdaGrad, with L2-regularised feature weights."""
    tagger = Tagger(np.zeros((n_features, _N_TAGS)), np.zeros((_N_TAGS, _N_TAGS)))
    tagger.transitions[OUTSIDE, INSIDE] = _IMPOSSIBLE_SCORE
    parameters = tagger.weights, tagger.transitions
    squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
    for batch in list(batches) * epochs:
        weight_grad, transition_grad = tagger.gradients(batch)
        grads = weight_grad + l2_penalty * tagger.weights, transition_grad
        for parameter, squared_grad_sum, grad in zip(
            parameters, squared_grad_sums, grads
        ):
            squared_grad_sum += grad * grad
            parameter -= learning_rate * grad / np.sqrt(squared_grad_sum)
    return Tagger(*(parameter.astype(np.float32) for parameter in parameters))
