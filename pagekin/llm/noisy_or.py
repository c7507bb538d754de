"""Multiple-instance logistic regression: a bag is positive if any of its instances is."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pagekin.llm.boosted_trees import sigmoid


class InstanceBags(NamedTuple):
    """Sparse instances grouped into bags. Featureless instances are never positive and are omitted.

    Attributes:
        n_bags: the number of bags, including empty ones.
        owners: the bag index of each instance.
        instances, features: the instance index and feature index of each feature occurrence.
    """

    n_bags: int
    owners: np.ndarray
    instances: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class NoisyOrModel:
    """A noisy-OR model in which an instance's logit is ``bias`` plus its feature weights.

    A bag is negative only if all its instances are negative and the leak term does not fire.
    ``leak`` is the log odds of a bag being positive for unmodeled reasons, and absorbs label noise.
    """

    weights: np.ndarray
    bias: float
    leak: float

    def logits(self, bags: InstanceBags) -> np.ndarray:
        """Return the log odds of each instance."""
        feature_weights = self.weights[bags.features]
        return self.bias + np.bincount(
            bags.instances, feature_weights, len(bags.owners)
        )

    def hazards(self, bags: InstanceBags, logits: np.ndarray) -> np.ndarray:
        """Return ``-log P(bag is negative)`` for each bag."""
        summed_hazards = np.bincount(bags.owners, np.logaddexp(0, logits), bags.n_bags)
        return summed_hazards + np.logaddexp(0, self.leak)


@dataclass(frozen=True)
class NoisyOrTrainer:
    """Minimize bag-level log loss by projected gradient descent with Adam step sizes.

    Weights are non-negative, so adding text never lowers a bag's score. They are regularized by a
    concave ``sparsity`` penalty that grows slowly with the number of positive bags, as spurious
    correlations do. Each step masks a ``dropout`` fraction of the instances, so that a feature
    learns to predict the label on its own even if it usually co-occurs with others. The nonzero
    weights and the leak are then refitted for ``n_free_steps`` without penalty or dropout.
    """

    n_steps: int = 300
    step_size: float = 0.3
    bias: float = -10.0
    sparsity: float = 0.035
    dropout: float = 0.3
    n_free_steps: int = 30
    seed: int = 0

    def fit(
        self, bags: InstanceBags, labels: np.ndarray, costs: np.ndarray
    ) -> NoisyOrModel:
        """Fit the leak and the feature weights, scaling each feature's penalty by its cost."""
        rng = np.random.default_rng(self.seed)
        penalties = costs * self.sparsity * np.log1p(labels.sum()) ** 2
        params = np.append(-self.bias / 4 / costs, -4.0)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(self.n_steps + self.n_free_steps):
            is_refit = step >= self.n_steps
            keep_mask = is_refit | (rng.random(len(bags.owners)) >= self.dropout)
            grad = _compute_gradient(
                NoisyOrModel(params[:-1], self.bias, params[-1]),
                bags,
                labels,
                keep_mask,
            )
            if is_refit:
                grad[:-1] *= params[:-1] > 0
            else:
                grad[:-1] += penalties / (1 + params[:-1])
            first_moment = 0.8 * first_moment + 0.2 * grad
            second_moment = 0.9 * second_moment + 0.1 * grad**2
            params -= self.step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
            np.maximum(params[:-1], 0, out=params[:-1])
        return NoisyOrModel(params[:-1], self.bias, float(params[-1]))


def _compute_gradient(
    model: NoisyOrModel, bags: InstanceBags, labels: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    """Return the log loss gradient for the weights and leak, using instances in ``keep_mask``."""
    logits = np.where(keep_mask, model.logits(bags), -np.inf)
    grad_hazards = np.where(
        labels, -1 / np.expm1(np.minimum(model.hazards(bags, logits), 50)), 1
    )
    grad_logits = grad_hazards[bags.owners] * sigmoid(logits)
    grad_weights = np.bincount(
        bags.features, grad_logits[bags.instances], len(model.weights)
    )
    # A pseudocount of 0.5 per class keeps the leak finite.
    return np.append(grad_weights, (grad_hazards.sum() + 1) * sigmoid(model.leak) - 0.5)
