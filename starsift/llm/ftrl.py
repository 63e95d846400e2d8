"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013). Runs on executors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(g**2)))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = (
        0.1  # scaled by the epoch count, so that weights stay sparse over more epochs
    )
    l2: float = 0.0
    passes: int = 8
    dropout: float = (
        0.5  # fraction of features dropped in each step to prevent co-adaptation
    )

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit one weight per feature. A weight stays 0 unless its gradients have a consistent sign.

        Each example is an array of indices into ``feature_values``, with the bias first.
        """
        z_accum = np.zeros(len(feature_values))
        grad_norms = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for epoch in range(1, self.passes + 1):
            for i in rng.permutation(len(examples)):
                keep_mask = rng.random(len(examples[i])) >= self.dropout
                keep_mask[0] = True
                features = examples[i][keep_mask]
                z = z_accum[features]
                norm = grad_norms[features]
                x = feature_values[features]
                weights = self._weights(z, norm, epoch)
                gradient = (0.5 + 0.5 * math.tanh(weights @ x / 2) - labels[i]) * x
                grad_norms[features] = new_norm = np.sqrt(
                    norm * norm + gradient * gradient
                )
                z_accum[features] = (
                    z + gradient - (new_norm - norm) / self.alpha * weights
                )
        return self._weights(z_accum, grad_norms, self.passes)

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, epochs: int
    ) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1 * epochs, self.l1 * epochs)
        return -soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
