"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model has a
fixed size. The normal equations are aggregated per partition, so training can use every labelled
row. Isotonic regression then calibrates the ridge scores into probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.corpus import sanitize_text, workspace
from forgepulse.llm.ragged import lists_to_matrix, matrix_to_lists
from forgepulse.llm.sums import sum_over_batches
from forgepulse.llm.text_statistics import STATISTICS, compute_text_statistics
from forgepulse.llm.training import get_valid_labels

FOURIER_FEATURES = 256
RIDGE = 0.1

# Kernel bandwidth, in standard deviations of the statistics.
BANDWIDTH = 4.0

# Z-scores are clipped to this limit, so outliers resemble the most extreme training examples.
_MAX_DEVIATIONS = 5.0

# Bin width of the ridge score histogram used for calibration, which spans -1 to 2.
_SCORE_STEP = 0.01

_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot product approximates a Gaussian kernel, plus a bias term."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        z_scores = (
            lists_to_matrix(statistics, len(self.mean)) - self.mean
        ) / self.deviation
        angles = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression model with a monotonic calibration curve from scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def predict(self, statistics: pa.Array) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, *self.curve)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every row. Null or empty text yields all zeros.

    Training and scoring both use this DataFrame, so persist it to scan the text only once.
    """

    def compute_chunk_statistics(chunk):
        statistics = matrix_to_lists(
            compute_text_statistics(chunk["text"]).astype(np.float32)
        )
        return {"doc_id": chunk["doc_id"], "statistics": statistics}

    texts = docs.select("doc_id", sanitize_text())
    return map_chunks(
        texts, compute_chunk_statistics, "doc_id long, statistics array<float>"
    )


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    fourier_features: int = FOURIER_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Train a model on all documents that have a ``quality`` of 0 or 1 in ``labels``.

    Null labels are ignored, duplicates are dropped, and conflicting labels are both kept. If the
    training set is empty, the model predicts 0.5 for every document.
    """
    label = (F.col("quality").cast("int") == 1).cast("double")
    with workspace(statistics.sparkSession) as ws:
        valid_labels = get_valid_labels(labels, label).distinct()
        examples = ws.store(
            statistics.select("doc_id", "statistics").join(valid_labels, "doc_id")
        )
        num_examples, features = _fit_fourier_map(
            examples, fourier_features, bandwidth, seed
        )
        # Coalesce to avoid small tasks, since each one writes a full matrix to the shuffle.
        examples = examples.coalesce(num_examples // _EXAMPLES_PER_TASK + 1)
        gram_inv, weights = _solve_ridge(examples, features, ridge)
        return QualityModel(
            features, weights, _calibrate(examples, features, gram_inv, weights)
        )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of good quality) per row, keeping duplicates."""

    def score_batches(batches):
        for batch in batches:
            scores = model.predict(batch["statistics"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    inputs = statistics.select(F.col("doc_id").cast("long"), "statistics")
    return inputs.mapInArrow(score_batches, "doc_id long, score double")


def fit_isotonic(scores, positives, counts) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-decreasing positive rates to ascending scores with pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, pool_sizes = np.transpose(pools)
    return scores, np.repeat(pooled_positives / pooled_counts, pool_sizes.astype(int))


def _fit_fourier_map(
    examples: DataFrame, size: int, bandwidth: float, seed: int
) -> tuple[int, FourierMap]:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    num_examples, mean, stddev = examples.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
        F.array(*(F.greatest(F.stddev_pop(column), F.lit(0.01)) for column in columns)),
    ).first()
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(columns), size // 2)
    )
    return num_examples, FourierMap(np.array(mean), np.array(stddev), frequencies)


def _solve_ridge(
    examples: DataFrame, features: FourierMap, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse of the regularised Gram matrix and the ridge weights."""

    def compute_normal_equations(batch):
        x = features(batch["statistics"])
        return x.T @ np.column_stack([x, batch["label"]])

    dim = 2 * features.frequencies.shape[1] + 1
    equations = sum_over_batches(examples, compute_normal_equations, (dim, dim + 1))
    gram_inv = np.linalg.inv(equations[:, :-1] + ridge * np.eye(dim))
    return gram_inv, gram_inv @ equations[:, -1]


def _calibrate(
    examples: DataFrame, features: FourierMap, gram_inv: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve to leave-one-out ridge scores, computed in closed form."""
    bin_centers = np.arange(-1, 2, _SCORE_STEP)

    def compute_histograms(batch):
        x = features(batch["statistics"])
        y = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", x @ gram_inv, x)
        loo_scores = (x @ weights - leverage * y) / (1 - leverage)
        bin_indices = np.searchsorted(bin_centers[1:] - _SCORE_STEP / 2, loo_scores)
        return np.stack(
            [np.bincount(bin_indices, w, len(bin_centers)) for w in (y, None)]
        )

    positives, counts = sum_over_batches(
        examples, compute_histograms, (2, len(bin_centers))
    )
    if not (non_empty := counts > 0).any():
        return np.zeros(1), np.full(1, 0.5)
    return fit_isotonic(bin_centers[non_empty], positives[non_empty], counts[non_empty])
