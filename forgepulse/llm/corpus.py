"""Corpus dataset definitions and row-level helpers shared by all operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.skew import broadcast_if_small
from forgepulse.schemas import INTEGER, TEXT, record
from forgepulse.scratch import Workspace, materialize
from forgepulse.session import session_settings
from forgepulse.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    record(doc_id=INTEGER, text=TEXT, lang=TEXT, source=TEXT, n_chars=INTEGER),
)
PAGES = Dataset("pages", record(page_id=INTEGER, url=TEXT, html=TEXT))

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Dataset("labels", record(doc_id=INTEGER, quality=INTEGER, toxic=INTEGER))

# Evaluation items that must not leak into training data.
BENCHMARK = Dataset("benchmark", record(item_id=INTEGER, text=TEXT))

DOC_KEY = "doc_key struct<doc_id: long, version: long>"


def sanitize_text(column: str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def doc_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or reused.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    version = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "version"
    )
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), version).alias(
        "doc_key"
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_key``, preserving all document columns."""
    key_col = unique_column_name(docs, "rejected")
    rejected_keys = materialize(rejected.select(F.col("doc_key").alias(key_col)))
    return docs.join(
        broadcast_if_small(rejected_keys), doc_key() == F.col(key_col), "left_anti"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that also cleans up each step's shuffle files once its table is written."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, cleanup_conf), Workspace() as scratch:
        yield scratch
