from collections import Counter

import numpy as np
import pytest

from forgepulse.llm.language import identify_languages, train_language_model
from forgepulse.llm.svm import OneVersusOne, fit_svm
from forgepulse.llm.training import balanced_sample
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, TextGenerator, documents

LANGUAGE_FAMILIES = {
    "en": "germanic",
    "de": "germanic",
    "fr": "romance",
    "es": "romance",
    "xx": "xx",
}


def generate_multilingual_texts(seed, count):
    generator = TextGenerator(seed)
    languages = generator.choices(list(SYLLABLES), [20, 3, 3, 2, 1], k=count)
    return [
        (n, generator.text(generator.randint(8, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_multilingual_texts(1, 900),
        *EDGE_CASE_ROWS,
        (9100, "1234", "zz"),
        (9101, None, "zz"),
    ]
    return train_language_model(documents(spark, rows), max_examples=250)


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 3)) / 2
    labels = np.sign(features @ [1, -2, 0] + rng.normal(size=200) / 4).astype(int)

    def objective(parameters):
        slack = np.maximum(0, 1 - labels * (features @ parameters[:3] + parameters[3]))
        return parameters @ parameters / 2 + slack @ slack

    solution = np.append(*fit_svm(features, labels))
    min_perturbed_loss = min(
        objective(solution + noise) for noise in rng.normal(size=(500, 4)) / 10
    )
    assert objective(solution) < 1.01 * min_perturbed_loss


def test_exact_tie_resolves_to_first_class():
    classifier = OneVersusOne(np.array(["a", "b", "c"]), np.zeros((3, 2)), np.zeros(3))
    assert [output.tolist() for output in classifier.predict(np.ones((1, 2)))] == [
        ["a"],
        [0.5],
    ]


def test_sample_is_bounded_balanced_and_reweighted(spark):
    df = spark.range(5_000).selectExpr(
        "id", "least(id div 10, 1) + int(id >= 900) AS label"
    )
    sample = collect_rows(balanced_sample(df, ["id"], 210), "label", "weight")
    counts = Counter(label for label, _ in sample)
    assert (len(sample), counts[0]) == (210, 10) and 70 < counts[1] < 130
    assert sum(weight for _, weight in sample) == pytest.approx(5_000)


def test_predicts_family_and_language_of_unseen_texts_without_shuffle(spark, model):
    rows = generate_multilingual_texts(2, 300)
    mixed_case_rows = [(n, text.upper() if n % 2 else text) for n, text, _ in rows]
    predictions_df = identify_languages(documents(spark, mixed_case_rows), model)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert_rows_equal(
        predictions_df.drop("score"),
        [(n, LANGUAGE_FAMILIES[lang], lang) for n, _, lang in rows],
    )
    assert all(0.25 < score <= 1 for (score,) in collect_rows(predictions_df, "score"))
    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "xx": ["xx"],
    }


def test_handles_edge_cases_and_long_spanish_text_with_english_prefix(spark, model):
    generator = TextGenerator(3)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generator.text(2_000)} {generator.text(150_000, 'es')}"),
        (2, "12 ?! 🙂"),
    ]
    predictions = collect_rows(
        identify_languages(documents(spark, rows), model).drop("family")
    )
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in rows)
    assert {row[0] for row in predictions if row[1:] == ("und", 0)} == {
        2,
        9001,
        9002,
        9003,
    }
    assert (1, "es") in [row[:2] for row in predictions]


def test_handles_empty_input_and_single_language(spark):
    empty_df = documents(spark, [])
    english_df = documents(spark, [(1, "the thing", "en")])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert collect_rows(identify_languages(english_df, empty_model), "lang_pred") == [
        ("und",)
    ]
    assert collect_rows(
        identify_languages(english_df, train_language_model(english_df)), "lang_pred"
    ) == [("en",)]
