"""Linear support vector machines (SVMs) with one-versus-one multiclass voting."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from forgepulse.llm.training import logistic

_COST = 1.0
_TOLERANCE = 0.1
_MAX_PASSES = 50

# Scale decision values so that a document on the SVM margin gets a confidence of 0.95.
_MARGIN_LOGIT = 3.0


def fit_svm(features: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and bias with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Targets are 1 or -1; rows with a target of 0 are ignored.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    bias = 0.0
    ridge = 1 / (2 * _COST)
    hessian_diag = (np.einsum("ij,ij->i", features, features) + 1 + ridge).tolist()
    duals = [0.0] * len(targets)
    labels = targets.tolist()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(np.flatnonzero(targets)).tolist():
            grad = (
                labels[row] * (float(features[row] @ weights) + bias)
                - 1
                + ridge * duals[row]
            )
            if duals[row] or grad < 0:
                max_violation = max(max_violation, abs(grad))
                delta = max(-grad / hessian_diag[row], -duals[row])
                duals[row] += delta
                weights += delta * labels[row] * features[row]
                bias += delta * labels[row]
        if max_violation < _TOLERANCE:
            break
    return weights, bias


@dataclass(frozen=True)
class OneVersusOne:
    """Multiclass classifier with one SVM per class pair, in ``itertools.combinations`` order."""

    classes: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "OneVersusOne":
        classes = np.unique(labels)
        classifiers = [
            fit_svm(features, (labels == pos_class).astype(int) - (labels == neg_class))
            for pos_class, neg_class in combinations(classes, 2)
        ]
        weights = np.array([weights for weights, _ in classifiers], features.dtype)
        biases = np.array([bias for _, bias in classifiers])
        return cls(classes, weights.reshape(-1, features.shape[1]), biases)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its confidence for each row.

        Confidence is derived from the class's minimum pairwise margin and is used to break ties.
        """
        margins = features @ self.weights.T + self.biases
        n_classes = len(self.classes)
        pos_idx, neg_idx = np.triu_indices(n_classes, 1)
        pair_margins = np.full((len(features), n_classes, n_classes), np.inf)
        pair_margins[:, pos_idx, neg_idx], pair_margins[:, neg_idx, pos_idx] = (
            margins,
            -margins,
        )
        confidence = logistic(_MARGIN_LOGIT * pair_margins.min(axis=2))
        best_idx = ((pair_margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return self.classes[best_idx], confidence[np.arange(len(features)), best_idx]
