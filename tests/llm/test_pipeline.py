import pytest

import corpus_pipeline
from forgepulse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from forgepulse.llm.token_files import read_token_files
from forgepulse.scratch import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    benchmark,
    documents,
    labels,
)

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def write_datasets(spark, folder, document_rows, label_rows, benchmark_rows):
    documents(spark, document_rows).write.parquet(DOCUMENTS.path(folder))
    labels(spark, label_rows).write.parquet(LABELS.path(folder))
    benchmark(spark, benchmark_rows).write.parquet(BENCHMARK.path(folder))


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    generator = TextGenerator(1)
    folder = str(tmp_path)
    languages = generator.choices(["en", "fr"], [9, 1], k=300)
    clean = [(n, generator.text(120, lang), lang) for n, lang in enumerate(languages)]
    clean.append((300, generator.text(30_000), None))
    # "grobnak" is a synthetic insult.
    toxic = [
        (1_000 + n, f"{generator.text(60)} grobnak {generator.text(9)}", "en")
        for n in range(40)
    ]
    near_duplicates = [
        (2_000 + n, generator.edited(clean[n][1], n % 2), clean[n][2])
        for n in range(20)
    ]
    benchmark_text = generator.text(30, "de")
    contaminated = [
        (3_000 + n, f"{generator.text(100)} {benchmark_text}", "en") for n in range(5)
    ]
    rows = [*clean, *toxic, *near_duplicates, *contaminated, *EDGE_CASE_ROWS]
    label_rows = [(row[0], int(row in toxic)) for row in [*clean, *toxic][1::2]]
    write_datasets(spark, folder, rows, label_rows, [(1, benchmark_text)])

    docs = spark.read.parquet(DOCUMENTS.path(folder))
    stages = dict(corpus_pipeline.STAGES)
    columns = docs.columns
    duplicates = [*near_duplicates, EDGE_CASE_ROWS[4]]
    expected_removals = {
        "toxicity": toxic,
        "near_duplicates": duplicates,
        "decontamination": contaminated,
    }
    for stage_name, removed_rows in expected_removals.items():
        docs = materialize(stages[stage_name](spark, docs, folder))
        for row in removed_rows:
            rows.remove(row)
        assert docs.columns == columns
        assert_rows_equal(docs.select("doc_id", "text"), [row[:2] for row in rows])

    mixed_df = materialize(stages["mixing"](spark, docs, folder))
    assert mixed_df.columns == columns
    assert mixed_df.filter("lang = 'fr'").count() > 2 * languages.count("fr")
    assert mixed_df.filter("lang = 'en'").count() < languages.count("en")

    token_spans = sorted(
        collect_rows(stages["token_ids"](spark, mixed_df, folder), "start", "n_tokens")
    )
    assert len(token_spans) == mixed_df.count()
    assert [start for start, _ in token_spans] == [0, *map(sum, token_spans[:-1])]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_datasets(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens").isEmpty()
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
