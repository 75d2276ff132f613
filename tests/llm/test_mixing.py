from collections import Counter

import pytest

from forgepulse.llm.domains import UNLABELLED, labels_from_column, train_domain_model
from forgepulse.llm.mixing import MixtureConfig, apply_plan, build_mixing_plan
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents, labels


@pytest.fixture(scope="module")
def docs(spark):
    """Create a mostly English corpus, with some texts that are half French and half Spanish."""
    generator = TextGenerator(1)
    languages = generator.choices(["en", "fr", "es"], [7, 2, 1], k=900)
    rows = [
        (n, generator.text(generator.randint(20, 99), lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (-n, f"{generator.text(20, 'fr')} {generator.text(20, 'es')}")
        for n in range(1, 60)
    ]
    return documents(spark, [*rows, *EDGE_CASE_ROWS, (5000, "ing " * 50_000)])


@pytest.fixture(scope="module")
def model(spark, docs):
    trusted_df = labels(
        spark, [(n, 1) for n in [*range(0, 900, 2), 2, None, 9001, 77_777]]
    )
    return train_domain_model(
        docs, labels_from_column(docs, trusted_df, "lang"), max_examples=300
    )


def expected_tokens(plan):
    posteriors_df = plan.selectExpr("explode(posteriors)", "rate * n_tokens AS tokens")
    return dict(
        collect_rows(
            posteriors_df.selectExpr("key", "value * tokens").groupBy("key").sum()
        )
    )


def test_expected_tokens_match_targets_and_copy_counts_are_applied(docs, model):
    plan = build_mixing_plan(
        docs, model, MixtureConfig({"en": 2, "fr": 1, "es": 1}, total_tokens=60_000)
    )
    targets = {"en": 30_000, "fr": 15_000, "es": 15_000}
    assert expected_tokens(plan) == pytest.approx(targets, rel=1e-3)

    rows = collect_rows(plan, "doc_id", "rate", "copies", "posteriors.fr", "n_tokens")
    assert len(rows) == docs.count()
    assert all(abs(copies - rate) < 1 for _, rate, copies, _, _ in rows)
    assert sum(row[2] for row in rows) == pytest.approx(
        sum(row[1] for row in rows), rel=0.05
    )
    assert any(
        0.1 < fr_posterior < 0.9
        for doc_id, _, _, fr_posterior, _ in rows
        if doc_id and doc_id < 0
    )
    assert {row[4] for row in rows if row[0] in (9001, 9002, 9003, 5000)} == {0, 50_000}

    mixed_df = apply_plan(docs, plan)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.select("doc_id"), [(row[0],) for row in rows for _ in range(row[2])]
    )


def test_unlabelled_documents_are_assigned_to_correct_domain(docs, model):
    plan = build_mixing_plan(docs.filter("doc_id % 2 = 1 AND lang IS NOT NULL"), model)
    is_correct_df = plan.join(docs.select("doc_id", "lang"), "doc_id").selectExpr(
        "posteriors[lang] > 0.9"
    )
    assert Counter(collect_rows(is_correct_df)) == {(True,): 450}


def test_sampling_rates_stay_in_bounds_when_targets_are_unreachable(docs, model):
    plan = build_mixing_plan(
        docs, model, MixtureConfig({"es": 1, "unknown": 5}, max_rate=3)
    )
    rates_df = (
        plan.join(docs.select("doc_id", "lang"), "doc_id")
        .groupBy("lang")
        .avg("rate")
        .dropna()
    )
    assert dict(collect_rows(rates_df)) == pytest.approx(
        {"en": 0, "fr": 0, "es": 3}, abs=0.02
    )
    assert collect_rows(plan.selectExpr("min(rate)", "max(rate)")) == [(0, 3)]


@pytest.mark.filterwarnings("error:the mixture misses")
def test_rare_domain_is_upsampled_to_target(spark):
    generator = TextGenerator(2)
    languages = ["en", "de", "fr", "es"] * 199 + ["xx"] * 4
    docs = documents(
        spark, [(n, generator.text(50, lang), lang) for n, lang in enumerate(languages)]
    )
    plan = build_mixing_plan(
        docs, train_domain_model(docs, labels_from_column(docs, docs, "lang"))
    )
    sizes = expected_tokens(plan.selectExpr("posteriors", "n_tokens", "1 AS rate"))
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    targets = {domain: scale * size**0.5 for domain, size in sizes.items()}
    assert expected_tokens(plan) == pytest.approx(targets, rel=5e-3)
    assert apply_plan(docs, plan).filter("lang = 'xx'").count() >= 6 * languages.count(
        "xx"
    )


def test_warns_when_target_is_missed(docs, model):
    config = MixtureConfig({"es": 1}, total_tokens=900_000, max_rate=3)
    with pytest.warns(UserWarning, match=r"es gets [\d,]+ tokens instead of 900,000"):
        build_mixing_plan(docs, model, config)


def test_mixing_is_noop_without_training_examples_and_handles_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    model = train_domain_model(docs, labels_from_column(docs, docs, "lang"))
    assert model.domains == (UNLABELLED,)
    assert_rows_equal(apply_plan(docs, build_mixing_plan(docs, model)), docs)
    assert apply_plan(empty_df, build_mixing_plan(empty_df, model)).isEmpty()
