"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Votes are +1, -1 or 0 for an abstention, in a matrix with one column per labeler.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Votes = Features = list[int]

NUM_FEATURE_BUCKETS = 2**16

# The prior's weight is a fixed pseudo-count plus a fraction of the observed items. Otherwise, a
# large single-class corpus would leave the other class's parameters unconstrained.
_PRIOR_PSEUDO_COUNT = 20
_PRIOR_FRACTION = 0.02

_ITERATIONS = 100
_L2_PENALTY = 1.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A label model that assumes independent labeler errors (Dawid and Skene, 1979).

    Attributes:
        prevalence: The fraction of positive items.
        sensitivity, specificity: Each labeler's vote accuracy on positive and on negative items.
    """

    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log odds that items with these votes are positive."""
        positive_weights = np.log(self.sensitivity / (1 - self.specificity))
        negative_weights = np.log((1 - self.sensitivity) / self.specificity)
        prior = np.log(self.prevalence / (1 - self.prevalence))
        return prior + (votes > 0) @ positive_weights + (votes < 0) @ negative_weights

    def refined(self, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on vote patterns and counts, with this model as prior."""
        prior_weight = _PRIOR_PSEUDO_COUNT + _PRIOR_FRACTION * counts.sum()

        def estimate(
            successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
        ) -> np.ndarray:
            return (successes + prior_weight * prior) / (trials + prior_weight)

        model, has_voted = self, votes != 0
        for _ in range(_ITERATIONS):
            positive = counts * logistic(model.log_odds(votes))
            negative = counts - positive
            sensitivity = estimate(
                positive @ (votes > 0), positive @ has_voted, self.sensitivity
            )
            specificity = estimate(
                negative @ (votes < 0), negative @ has_voted, self.specificity
            )
            prevalence = estimate(positive.sum(), counts.sum(), self.prevalence)
            # Clamp at chance level: a labeler may be uninformative, but its vote is never inverted.
            model = LabelModel(
                prevalence, sensitivity, np.maximum(specificity, 1 - sensitivity)
            )
        return model


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on hashed features, with the label model's log odds as an offset."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls, label_model: LabelModel, items: Sequence[tuple[Votes, Features]]
    ) -> "Classifier":
        """Fit to the label model's probabilities, masking one labeler at a time.

        This forces the features to compensate for the masked labeler and cover cases it would miss.
        """
        weights = np.zeros(NUM_FEATURE_BUCKETS, np.float32)
        if not items:
            return cls(label_model, weights)
        votes, features = map(np.array, zip(*items))
        targets = logistic(label_model.log_odds(votes))
        masked_logits = np.array(
            [label_model.log_odds(votes * mask) for mask in 1 - np.eye(votes.shape[1])]
        )
        buckets = features.ravel()
        n_features = features.shape[1]
        curvature = (
            np.bincount(buckets, minlength=NUM_FEATURE_BUCKETS) * n_features / 4
            + _L2_PENALTY
        )
        for _ in range(_ITERATIONS):
            errors = (
                logistic(masked_logits + weights[features].sum(axis=1)).mean(axis=0)
                - targets
            )
            gradient = (
                np.bincount(buckets, np.repeat(errors, n_features), NUM_FEATURE_BUCKETS)
                + _L2_PENALTY * weights
            )
            weights -= gradient / curvature
        return cls(label_model, weights)

    def probability(self, votes: Votes, features: Features) -> float:
        """Return the probability that an item is positive."""
        return float(
            logistic(
                self.labels.log_odds(np.array(votes)) + self.weights[features].sum()
            )
        )
