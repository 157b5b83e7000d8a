"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A batch is a matrix of feature ids, with one row per feature template and one column per token, plus the
sequence lengths. Each timestep is a single NumPy operation across all sequences. A very long sequence
would not benefit from this, so it is decoded in segments after computing the best tags at their boundaries.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from swellmark.llm.batches import run_positions, run_starts

SEGMENT_TOKENS = 128
# Computing boundary tags is only worth the overhead for sequences with more segments than this.
LONG_CHAIN_SEGMENTS = 64


@dataclass(frozen=True)
class ChainCRF:
    """Linear-chain CRF with parameters ``weights[feature, tag]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def fit(
        self,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        epochs: int = 6,
        batch_size: int = 128,
        learning_rate: float = 0.3,
    ) -> "ChainCRF":
        """Return a new model, initialized from this one, trained with AdaGrad to maximize the likelihood of ``tags``."""
        model = ChainCRF(
            self.weights.astype(np.float64), self.transitions.astype(np.float64)
        )
        parameters = (model.weights, model.transitions)
        squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
        starts = run_starts(lengths)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            shuffled_ids = rng.permutation(len(lengths))
            for batch_start in range(0, len(lengths), batch_size):
                batch_ids = shuffled_ids[batch_start : batch_start + batch_size]
                token_indices = np.repeat(
                    starts[batch_ids], lengths[batch_ids]
                ) + run_positions(lengths[batch_ids])
                gradients = model.gradients(
                    features[:, token_indices], tags[token_indices], lengths[batch_ids]
                )
                for parameter, squared_grad_sum, gradient in zip(
                    parameters, squared_grad_sums, gradients
                ):
                    squared_grad_sum += gradient**2
                    parameter += learning_rate * gradient / np.sqrt(squared_grad_sum)
        # Make scores relative to tag 0, so that long runs of that tag score zero and lose no precision.
        weights = model.weights - model.weights[:, :1]
        transitions = model.transitions - model.transitions[0, 0]
        return ChainCRF(weights.astype(np.float32), transitions.astype(np.float32))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's tag on the Viterbi path, breaking ties in favour of the lower tag."""
        emissions = self._emissions(features)
        starts = run_starts(lengths)
        is_long = lengths > LONG_CHAIN_SEGMENTS * SEGMENT_TOKENS
        splits = [
            start + self._cut(emissions[start : start + n])
            for start, n in zip(starts[is_long], lengths[is_long])
        ]
        order, steps = _pack_by_timestep(
            np.diff(np.sort(np.concatenate([starts, *splits])), append=len(emissions))
        )
        scores = np.ascontiguousarray(emissions[order].T)
        for prev, curr in pairwise(steps):
            scores[:, curr] += (
                scores[:, None, _continuing_slice(prev, curr)]
                + self.transitions[:, :, None]
            ).max(axis=0)
        tags = np.empty(len(order), np.intp)
        next_tags = np.empty(0, np.intp)
        for curr in reversed(steps):
            scores[:, curr.start : curr.start + len(next_tags)] += self.transitions[
                :, next_tags
            ]
            tags[order[curr]] = next_tags = scores[:, curr].argmax(axis=0)
        return tags

    def gradients(
        self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients: observed counts minus expected counts from forward-backward."""
        order, steps = _pack_by_timestep(lengths)
        features, observed = (
            features[:, order],
            np.eye(len(self.transitions))[tags[order]],
        )
        scores = self._emissions(features)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(potentials)
        backward = np.ones_like(potentials)
        step_pairs = [
            (_continuing_slice(prev, curr), curr) for prev, curr in pairwise(steps)
        ]
        for prev, curr in step_pairs:
            forward[curr] = _normalize_rows(
                forward[prev] @ exp_transitions * potentials[curr]
            )
        transition_grads = np.zeros_like(exp_transitions)
        for prev, curr in reversed(step_pairs):
            weighted_backward = _normalize_rows(potentials[curr] * backward[curr])
            backward[prev] = weighted_backward @ exp_transitions.T
            scaled_forward = forward[prev] / (forward[prev] * backward[prev]).sum(
                axis=1, keepdims=True
            )
            transition_grads += (
                observed[prev].T @ observed[curr]
                - scaled_forward.T @ weighted_backward * exp_transitions
            )
        errors = np.tile(
            observed - _normalize_rows(forward * backward), (len(features), 1)
        )
        weight_grads = [
            np.bincount(features.ravel(), error, len(self.weights))
            for error in errors.T
        ]
        return np.stack(weight_grads, axis=1), transition_grads

    def _cut(self, emissions: np.ndarray) -> np.ndarray:
        """Constrain boundary tags in ``emissions`` in place to make segments independent. Return the split offsets."""
        boundaries = np.arange(
            (len(emissions) - 1) % SEGMENT_TOKENS, len(emissions) - 1, SEGMENT_TOKENS
        )
        tags = self._seam_tags(
            emissions[: boundaries[0] + 1], emissions[boundaries[0] + 1 :]
        )
        emissions[boundaries] = -np.inf
        emissions[boundaries, tags] = 0
        emissions[boundaries + 1] += self.transitions[tags]
        return boundaries + 1

    def _seam_tags(self, head: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Return the Viterbi tag preceding each full segment, using its best score for each entry/exit tag pair."""
        best_scores = head[0].astype(np.float64)
        transitions = self.transitions[:, :, None]
        for emissions in head[1:]:
            best_scores = (best_scores[:, None] + self.transitions).max(
                axis=0
            ) + emissions
        step_emissions = np.ascontiguousarray(
            segments.reshape(-1, SEGMENT_TOKENS, len(best_scores)).transpose(1, 2, 0)
        )
        segment_scores = transitions + step_emissions[0]
        for emissions in step_emissions[1:]:
            segment_scores = (segment_scores[:, :, None] + transitions).max(
                axis=1
            ) + emissions
        backpointers = []
        for tag_pair_scores in segment_scores.transpose(2, 0, 1):
            path_scores = best_scores[:, None] + tag_pair_scores
            best_scores = path_scores.max(axis=0)
            backpointers.append(path_scores.argmax(axis=0))
        reversed_tags = accumulate(
            reversed(backpointers),
            lambda tag, pointers: pointers[tag],
            initial=best_scores.argmax(),
        )
        return np.array(list(reversed_tags))[:0:-1]

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores


def _pack_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices in time-major order, longest sequences first, and the slice for each timestep."""
    n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    sequence_starts = run_starts(lengths)[np.argsort(-lengths, kind="stable")]
    order = sequence_starts[run_positions(n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    return order, [
        slice(*bounds) for bounds in pairwise([0, *np.cumsum(n_active).tolist()])
    ]


def _continuing_slice(before: slice, current: slice) -> slice:
    """Return the part of timestep ``before`` whose sequences are still active at ``current``."""
    return slice(before.start, before.start + current.stop - current.start)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
