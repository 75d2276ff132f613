"""Validate the built-in corpus queries on sample data against reference SQL and held-out labels."""

import html
import re

import pytest
from pyspark.sql import functions as F

from forgepulse.llm import queries
from forgepulse.llm.corpus import DOCUMENTS, LABELS, PAGES
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.benchmark_overlap, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_matches_sql(spark, query, sample_data)


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "held_out_share", "least"),
    [
        (queries.languages, DOCUMENTS, "lang_pred = lang", 1 / 4, 0.98),
        (queries.toxic_spans, LABELS, "predicted = toxic", 1 / 3, 0.95),
        (queries.quality_scores, LABELS, "predicted = quality", 1 / 5, 0.95),
    ],
)
def test_held_out_accuracy(
    spark, sample_data, query, truth, is_right, held_out_share, least
):
    evaluation_df = query(spark, sample_data).join(
        truth.read(spark, sample_data), "doc_id"
    )
    actual_held_out_share, accuracy = evaluation_df.agg(
        F.expr("avg(int(held_out))"),
        F.expr(f"avg(int({is_right})) FILTER (WHERE held_out)"),
    ).first()
    assert actual_held_out_share == pytest.approx(held_out_share, abs=0.06)
    assert accuracy >= least


def test_mixture_preserves_token_count_and_flattens_language_distribution(
    spark, sample_data
):
    plan = queries.domain_mixture(spark, sample_data)
    totals = collect_rows(
        plan.groupBy("domain").agg(F.sum("n_tokens"), F.expr("sum(n_tokens * rate)"))
    )
    scale = sum(size for _, size, _ in totals) / sum(size**0.5 for _, size, _ in totals)
    for _, size, expected_tokens in totals:
        assert expected_tokens == pytest.approx(scale * size**0.5, rel=0.02)


def test_main_texts_match_article_content(spark, sample_data):
    def extract_article(markup):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    rows = collect_rows(PAGES.read(spark, sample_data))
    expected = [
        (*page, extract_article(markup), len(extract_article(markup)))
        for *page, markup in rows
    ]
    assert_rows_equal(queries.main_texts(spark, sample_data), expected)
