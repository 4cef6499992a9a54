"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission score ``features @ weights`` for label 1 and score ``transitions[a, b]`` for ``a`` to ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences whose first positions are marked by ``is_start``. Ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, each step only needs the score margin of the best path ending in 1 over the best ending in 0.
        margins, margin = [], 0.0
        for emission, is_first in zip(
            (features @ self.weights).tolist(), is_start.tolist()
        ):
            margin = (
                emission
                if is_first
                else emission
                + max(trans_01, margin + trans_11)
                - max(trans_00, margin + trans_10)
            )
            margins.append(margin)
        labels, label = [], False
        for margin, is_last in zip(
            reversed(margins), reversed(np.roll(is_start, -1).tolist())
        ):
            label = margin > (
                0.0
                if is_last
                else trans_01 - trans_11 if label else trans_00 - trans_10
            )
            labels.append(label)
        return np.array(labels[::-1], bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on equal-length sequences. Return P(label = 1) per step and expected transition counts."""
        odds = np.exp((features @ self.weights).clip(-50, 50))
        emissions = np.stack([np.ones_like(odds), odds], axis=2)
        exp_trans = np.exp(self.transitions)
        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, features.shape[1]):
            forward[:, step] *= (
                forward[:, step - 1]
                @ exp_trans
                / forward[:, step - 1].sum(axis=1, keepdims=True)
            )
            backward[:, -step - 1] *= (
                backward[:, -step]
                @ exp_trans.T
                / backward[:, -step].sum(axis=1, keepdims=True)
            )
        unary = forward * backward / emissions
        pairwise = forward[:, :-1, :, None] * exp_trans * backward[:, 1:, None, :]
        return unary[..., 1] / unary.sum(axis=2), (
            pairwise / pairwise.sum(axis=(2, 3), keepdims=True)
        ).sum(axis=(0, 1))


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float = 0.5,
    n_steps: int = 150,
) -> LinearChainCRF:
    """Maximise the likelihood of ``labels[sequence, step]`` under a Gaussian prior centred on ``prior``, using Adam."""
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    prior_mean = np.append(prior.weights, prior.transitions)
    params = prior_mean.copy()
    first_moment = np.zeros_like(prior_mean)
    second_moment = np.zeros_like(prior_mean)
    for step in range(1, n_steps + 1):
        probs, expected_counts = LinearChainCRF(
            params[:-4], params[-4:].reshape(2, 2)
        ).marginals(features)
        gradient = np.append(
            np.tensordot(labels - probs, features),
            observed_counts - expected_counts.ravel(),
        )
        gradient -= l2_penalty * (params - prior_mean)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = 0.3 * (1 - step / (n_steps + 1))
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
