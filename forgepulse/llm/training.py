"""Selection and sampling of labelled training data."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.corpus import deterministic_uniform, sanitize_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_col: Column) -> DataFrame:
    """Return the ``doc_id`` and ``label`` pairs in which neither value is null."""
    return labels.select("doc_id", label_col.alias("label")).dropna()


def deduplicate_labels(
    docs: DataFrame, labels: DataFrame, label_col: Column
) -> DataFrame:
    """Deduplicate valid labels of existing documents by text and label, keeping the smallest id."""
    text_hash = F.xxhash64(sanitize_text())
    # Use both min and max so that an id with several texts is not a duplicate of just one of them.
    text_hashes = docs.groupBy("doc_id").agg(
        F.array(F.min(text_hash), F.max(text_hash)).alias("versions")
    )
    return (
        get_valid_labels(labels, label_col)
        .join(text_hashes, "doc_id")
        .groupBy("versions", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
    )


def balanced_sample(
    df: DataFrame, key_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, balanced by ``label`` as far as class sizes allow.

    Sampling is deterministic on ``key_columns``. ``weight`` restores the original class sizes.
    """
    class_counts = df.groupBy("label").count().collect()
    if not class_counts:
        return df.withColumn("weight", F.lit(1.0))
    class_size = F.create_map(*map(F.lit, chain.from_iterable(class_counts)))[
        F.col("label")
    ]
    # About n rows of each class have an approximate rank below n.
    approx_rank = deterministic_uniform(*key_columns) * class_size
    sample = (
        df.filter(approx_rank < max_rows)
        .distinct()
        .orderBy(approx_rank, "label")
        .limit(max_rows)
    )
    return sample.withColumn(
        "weight", class_size / F.count("*").over(Window.partitionBy("label"))
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: Column, max_rows: int
) -> DataFrame:
    """Return a balanced sample of labelled documents: ``doc_id``, ``label``, ``weight``, ``text``.

    At most ``max_rows`` ids are sampled and broadcast, so only the sampled texts are shuffled.
    Labels without a document are ignored. An id with several texts keeps the one that sorts first.
    """
    valid_labels = get_valid_labels(labels, label_col)
    if labels is not docs:
        valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(balanced_sample(valid_labels, ["doc_id"], max_rows)), "doc_id"
        )
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(sanitize_text()).alias("text"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
