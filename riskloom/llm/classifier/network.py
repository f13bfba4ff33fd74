"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from riskloom.functions.draws import SEED
from riskloom.llm.odds import log_loss, sigmoid

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logit for each row of features, before temperature scaling."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        return sigmoid(self.logits(features) / self.temperature)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises log loss on this holdout set, or ``self`` if it is empty."""
        if not len(features):
            return self
        logits = self.logits(features)
        return replace(
            self,
            temperature=float(
                min(_TEMPERATURES, key=lambda t: log_loss(logits / t, labels))
            ),
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by parameter name."""
        inputs, hidden, logits = self._forward(features)
        output_grad = (sigmoid(logits) - labels) / len(features)
        hidden_grad = np.outer(output_grad, self.output_weights) * (hidden > 0)
        return {
            "hidden_weights": np.einsum("ri,rh->ih", inputs, hidden_grad),
            "hidden_bias": hidden_grad.sum(axis=0),
            "output_weights": np.einsum("rh,r->h", hidden, output_grad),
            "output_bias": output_grad.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unlike matmul, einsum does not spawn threads that would compete with other Spark tasks.
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            np.einsum("ri,ih->rh", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return (
            inputs,
            hidden,
            np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias,
        )


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, n_steps: int = 2500
) -> Network:
    """Minimise log loss with Adam on random mini-batches. With no training data, the network always predicts 0.5."""
    rng = np.random.default_rng(SEED)
    n_features = features.shape[1]
    network = Network(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, 1 / np.sqrt(n_features), (n_features, n_hidden)),
        hidden_bias=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.zeros(1),
    )
    if not len(features):
        return network

    std = features.std(axis=0)
    network = replace(
        network, centre=features.mean(axis=0), scale=np.where(std > 1e-9, std, 1)
    )
    first_moments, second_moments = {}, {}
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(features), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(features[batch], labels[batch]).items():
            weights = getattr(network, name)
            gradient += _WEIGHT_DECAY * weights
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.999 * second_moments.get(name, 0) + 0.001 * gradient**2
            )
            weights -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network
