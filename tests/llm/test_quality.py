from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm import quality
from forgepulse.llm.quality import (
    FourierMap,
    compute_document_statistics,
    fit_isotonic,
    score_quality,
    train_quality_model,
)
from forgepulse.llm.ragged import matrix_to_lists
from forgepulse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents, labels

# Text corruptions. Including both too-short and too-long words makes the classes not linearly separable.
LOW_QUALITY_TRANSFORMS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join("".join(words[n : n + 5]) for n in range(len(words))),
    lambda words: " ".join(word[:2] for word in words),
]


def corpus(seed, count):
    generator = TextGenerator(seed)
    word_lists = (generator.words(generator.randint(20, 200)) for _ in range(count))
    transforms = [
        " ".join if n % 4 else generator.choice(LOW_QUALITY_TRANSFORMS)
        for n in range(count)
    ]
    return [(n, transforms[n](words)) for n, words in enumerate(word_lists)]


def train_model(spark, rows, label_rows):
    return train_quality_model(
        compute_document_statistics(documents(spark, rows)), labels(spark, label_rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (None, 0),
        (9001, None),
    ]
    return train_model(spark, [*corpus(1, 400), *EDGE_CASE_ROWS], label_rows)


def test_text_statistics_match_known_values():
    text_stats, empty_stats = compute_text_statistics(
        pa.array(["A b c a b c c\n12345!", ""])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "log_words": np.log(9),
            "log_word_length": np.log1p(13 / 8),
            "short_words": 7 / 8,
            "stuttered_words": 1 / 8,
            "repeated_words": 4 / 8,
            "repeated_trigrams": 1 / 8,
            "capitals": 1 / 20,
            "digits": 5 / 20,
            "line_ends": 1 / 20,
            "full_stops": 0,
            "other_punctuation": 0,
            "symbols": 1 / 20,
        }
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    frequencies = rng.normal(size=(3, 9_000))
    features = FourierMap(np.zeros(3), np.ones(3), frequencies)(matrix_to_lists(points))
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel + 1, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    _, probabilities = fit_isotonic(
        np.arange(4), positives=[0, 3, 1, 5], counts=[2, 4, 6, 5]
    )
    assert probabilities.tolist() == [0, 0.4, 0.4, 1]


def test_aggregated_normal_equations_match_closed_form_ridge_solution(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 10)
    rows = corpus(1, 60)
    label_rows = [(n, int(n % 4 > 0)) for n in range(60)]
    model = train_model(spark, rows, label_rows)
    features = model.features(
        matrix_to_lists(compute_text_statistics(pa.array([text for _, text in rows])))
    )
    gram = features.T @ features + quality.RIDGE * np.eye(features.shape[1])
    expected = np.linalg.solve(gram, features.T @ [label for _, label in label_rows])
    assert model.weights == pytest.approx(expected, abs=1e-4)


def test_unseen_corrupted_text_scores_low_and_clean_text_scores_high(spark, model):
    scores = collect_rows(
        score_quality(
            compute_document_statistics(documents(spark, corpus(2, 200))), model
        )
    )
    assert sum((score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores) >= 198


def test_scores_edge_cases_and_very_long_texts(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, TextGenerator(1).text(100) + " SPAM!!" * 200_000)]
    scores = collect_rows(
        score_quality(compute_document_statistics(documents(spark, rows)), model)
    )
    assert Counter(row[0] for row in scores) == Counter(row[0] for row in rows)
    assert all(0 <= score <= 1 for _, score in scores) and dict(scores)[1] < 0.3


def test_score_defaults_to_half_without_training_examples(spark):
    model = train_model(spark, [], [])
    for rows in ([], [(1, "text")]):
        scores_df = score_quality(
            compute_document_statistics(documents(spark, rows)), model
        )
        assert collect_rows(scores_df) == [(1, 0.5)] * len(rows)
