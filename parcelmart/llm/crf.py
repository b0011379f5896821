"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """Binary CRF that scores `features @ weights` per content line and `transitions[a, b]` per transition from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to content."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        boilerplate = 0.0
        content = first_emission
        backpointers = []
        for emission in emissions:
            backpointers.append(
                (
                    content + trans_10 >= boilerplate + trans_00,
                    content + trans_11 >= boilerplate + trans_01,
                )
            )
            boilerplate, content = (
                max(boilerplate + trans_00, content + trans_10),
                max(boilerplate + trans_01, content + trans_11) + emission,
            )
        labels = [content >= boilerplate]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def pair_marginals(self, features: np.ndarray) -> np.ndarray:
        """Return P(label a at t, b at t + 1) as [sequence, t, a, b], using forward-backward on equal-length sequences."""
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        log_potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(log_potentials.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + log_potentials[:, t], axis=1
            )
            backward[:, -t - 2] = np.logaddexp.reduce(
                log_potentials[:, -t - 1] + backward[:, -t - 1, None, :], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None, None]
        return np.exp(
            forward[:, :-1, :, None]
            + log_potentials
            + backward[:, 1:, None, :]
            - log_partition
        )

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        prior_std: float = 1.0,
        num_iterations: int = 120,
    ) -> LinearChainCRF:
        """Return the MAP estimate for labelled, equal-length sequences, using this model as the Gaussian prior mean.

        Uses Rprop: each parameter follows the sign of its gradient, with a step size that grows until the sign flips.
        """
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate([np.tensordot(labels, features), transition_counts])
        parameters = prior_mean
        step_sizes = np.full(len(prior_mean), 0.1)
        grad_sign = np.zeros(len(prior_mean))
        model = self
        for _ in range(num_iterations):
            marginals = model.pair_marginals(features)
            content_probs = np.hstack(
                [marginals[:, :1, 1, :].sum(axis=2), marginals[:, :, :, 1].sum(axis=2)]
            )
            expected = np.concatenate(
                [
                    np.tensordot(content_probs, features),
                    marginals.sum(axis=(0, 1)).ravel(),
                ]
            )
            grad_sign, prev_grad_sign = (
                np.sign(observed - expected - (parameters - prior_mean) / prior_std**2),
                grad_sign,
            )
            step_sizes = np.minimum(
                step_sizes * np.where(grad_sign * prev_grad_sign < 0, 0.5, 1.2), 1
            )
            parameters = parameters + step_sizes * grad_sign
            model = LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model
