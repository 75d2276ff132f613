"""Small test corpora. All texts, insults and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.corpus import BENCHMARK, LABELS, PAGES
from forgepulse.schemas import INTEGER, TEXT, record
from forgepulse.session import create_local_df

SYLLABLES = {
    "en": "th ing ed ly wh ou sh er an".split(),
    "de": "sch ung keit ei tz pf ü er an".split(),
    "fr": "eau oi é è aux ment qu re la".split(),
    "es": "ción ñ ll os ado ue ez re la".split(),
    "xx": "жи ша мо кы ду ле".split(),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc_key score label weight count size value position name rejected planned copies start ids "
    "digest statistics domain host layout blocks payload content original kept"
).split()

# Rows that every operator must handle: nulls, blank texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (9004, "delivered twice 🙂\x00"),
    (9004, "delivered twice 🙂\x00"),
    (9005, "one text"),
    (9005, "another under the same id"),
]


class TextGenerator(random.Random):
    def words(self, num_words: int, language: str = "en") -> list[str]:
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int, language: str = "en") -> str:
        return " ".join(self.words(num_words, language))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            position = self.randrange(len(words))
            words[position : position + self.randint(0, 1)] = self.words(1)
        return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (doc_id, text) or (doc_id, text, lang), adding conflicting columns."""
    schema = record(doc_id=INTEGER, text=TEXT, lang=TEXT)
    return with_conflicting_columns(
        _create_coalesced_df(spark, [(*row, None)[:3] for row in rows], schema)
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(_create_coalesced_df(spark, rows, PAGES.schema))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create labels from (doc_id, label), using the same value for quality and toxicity."""
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return with_conflicting_columns(
        _create_coalesced_df(spark, label_rows, LABELS.schema)
    )


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(_create_coalesced_df(spark, rows, BENCHMARK.schema))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _create_coalesced_df(spark, rows, schema):
    return create_local_df(spark, rows, schema).coalesce(3)
