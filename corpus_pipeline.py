"""Pipeline that turns raw documents into token files for training.

Each stage takes the session, the previous stage's output and the dataset directory. Its result is
checkpointed to shared storage, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns.

Every stage treats null text as empty and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import (
    domains,
    jaccard_join,
    mixing,
    token_files,
    toxicity,
    winnowing,
)
from forgepulse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, exclude_documents
from forgepulse.scratch import Snapshot, new_scratch_path
from forgepulse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model and drop all copies of flagged documents. Empty texts are kept."""
    model = toxicity.train_toxicity_model(docs, LABELS.read(spark, sf_dir))
    scores = toxicity.score_toxicity(docs, model)
    return exclude_documents(docs, scores.filter(F.col("score") >= toxicity.THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id.

    Texts without words match nothing, so they are kept unless the entire row is a duplicate.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Empty texts are kept."""
    overlap = winnowing.detect_contamination(docs, BENCHMARK.read(spark, sf_dir))
    return exclude_documents(docs, overlap.filter("contaminated"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so each language's share is proportional to the square root of its size.

    The expected word count is unchanged. Rows with a null ``lang`` are resampled like any others.
    """
    labelled = domains.labels_from_column(docs, LABELS.read(spark, sf_dir), "lang")
    model = domains.train_domain_model(docs, labelled)
    return mixing.apply_plan(docs, mixing.build_mixing_plan(docs, model))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files; return their locations and folder."""
    folder = folder or new_scratch_path(spark, "tokens")
    return token_files.write_and_checksum_tokens(docs, folder).withColumn(
        "folder", F.lit(folder)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Token files are written to ``token_folder``, or to the shared scratch directory by default.
    """
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    snapshot = Snapshot(
        first_stage(spark, DOCUMENTS.read_for_parsing(spark, sf_dir), sf_dir)
    )
    for stage in [
        *middle_stages,
        partial(last_stage, folder=token_folder) if token_folder else last_stage,
    ]:
        snapshot = snapshot.followed_by(stage(spark, snapshot.rows, sf_dir))
    return snapshot.rows


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    args = parser.parse_args()
    manifest_df = run(
        build_session("corpus pipeline"), args.data_dir, args.token_folder
    )
    manifest_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
