"""Queries that run each corpus operator on a full dataset with production settings.

The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so
that their accuracy can be evaluated on the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import (
    block_naming,
    domains,
    jaccard_join,
    language,
    mixing,
    page_archive,
    quality,
    style_tree,
    token_files,
    toxicity,
    winnowing,
)
from forgepulse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from forgepulse.llm.training import in_fold
from forgepulse.scratch import materialize, new_scratch_path


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's location and checksum."""
    docs = DOCUMENTS.read(spark, data_dir)
    return token_files.write_and_checksum_tokens(
        docs, new_scratch_path(spark, "tokens")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return block_naming.find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    return winnowing.detect_contamination(docs, BENCHMARK.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the archived records."""
    path = new_scratch_path(spark, "archives")
    page_archive.archive_pages(PAGES.read(spark, data_dir), path)
    return page_archive.read_archived_pages(spark, path)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count, upweighting low-resource languages."""
    docs = DOCUMENTS.read(spark, data_dir)
    domain_labels = domains.labels_from_column(
        docs, LABELS.read(spark, data_dir), "lang"
    )
    plan = mixing.build_mixing_plan(
        docs, domains.train_domain_model(docs, domain_labels)
    )
    top_domain = F.expr(
        "array_max(transform(map_entries(posteriors), p -> (p.value, p.key)))"
    )
    return plan.select(
        "doc_id",
        top_domain["key"].alias("domain"),
        top_domain["value"].alias("posterior"),
        "n_tokens",
        "rate",
        "copies",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.train_language_model(
        DOCUMENTS.read(spark, data_dir).filter(~held_out)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    return jaccard_join.cluster_near_duplicates(
        docs, shingle_words=3, threshold=0.9
    ).select("doc_id", "n_shingles", "component_id", "n_links")


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training on two thirds of the labels."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    model = toxicity.train_toxicity_model(DOCUMENTS.read(spark, data_dir), labels)
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        *_prediction_columns(held_out, toxicity.THRESHOLD),
        F.to_json("spans").alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on four fifths of the labels."""
    docs = DOCUMENTS.read_for_parsing(spark, data_dir)
    held_out = in_fold(5, 0)
    statistics = materialize(quality.compute_document_statistics(docs))
    model = quality.train_quality_model(
        statistics, LABELS.read(spark, data_dir).filter(~held_out)
    )
    return quality.score_quality(statistics, model).select(
        *_prediction_columns(held_out, 0.3)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = style_tree.extract_main_text(PAGES.read_for_parsing(spark, data_dir))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
