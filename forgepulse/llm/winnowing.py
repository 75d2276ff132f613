"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of each window of ``w`` consecutive ``k``-gram hashes is selected as a fingerprint. Two
texts that share ``w + k - 1`` consecutive words therefore share a fingerprint at the same offset in
that span. Documents and benchmark items are joined on fingerprint, and each candidate match is
verified and extended by comparing the surrounding words. This finds every span of the minimum
length, with no false positives from hash collisions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.corpus import DOC_KEY, doc_key, sanitize_text, workspace
from forgepulse.llm.ragged import concat_ranges, to_lists
from forgepulse.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    compute_ngram_hashes,
    mix64,
)
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import materialize

SPAN_WORDS = 13
GRAM_WORDS = 8
CONTAMINATED_PERCENT = 5

# The Bloom filter uses 256 bits per benchmark fingerprint, capped at 32 MB in total.
_FILTER_WORDS_PER_FINGERPRINT = 4
_MAX_FILTER_WORDS = 1 << 22

# ``before`` holds the words preceding an n-gram, nearest first; ``onward`` starts at the n-gram.
_FINGERPRINT_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint: long, position: long, before: array<string>, onward: array<string>>>"""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Find every run of ``span_words`` words that a document shares with a benchmark item.

    Words are runs of letters and digits, with A-Z lower-cased. Items shorter than ``span_words``
    must match in full. Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (number
    of matched words), ``item_ids`` (sorted strings), ``spans`` (merged word ranges, end exclusive),
    ``contaminated`` (at least ``contaminated_percent`` of the words match) and ``doc_key``.

    Null and empty texts have no words: such documents are clean and such items match nothing.
    Documents are deduplicated on id and text, item ids are deduplicated, and a null item id becomes
    the empty string. If the benchmark is empty, all documents are clean.
    """
    if min(span_words, gram_words) < 1:
        raise ValueError("spans and grams need at least one word")
    winnower = Winnower(span_words, gram_words)
    with workspace(docs.sparkSession) as scratch:
        items = scratch.store(_fingerprint_items(benchmark, winnower))
        probes = scratch.store(_fingerprint_documents(docs, items, winnower))
        matches = skew_aware_join(
            probes.select("doc_key", F.inline("fingerprints")), items, "fingerprint"
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= contaminated_percent * F.col("n_words")
        )
        return materialize(
            probes.select("doc_key", "n_words")
            .dropDuplicates(["doc_key"])
            .join(_merge_overlapping_runs(_extend_matches(matches)), "doc_key", "left")
            .select(
                "doc_key.doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("spans", F.array()).alias("spans"),
                is_contaminated.alias("contaminated"),
                "doc_key",
            )
        )


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hashes in each sliding window of size ``window``."""
    num_windows = max(len(hashes) - window + 1, 0)
    minima = hashes[:num_windows].copy()
    for shift in range(1, window):
        np.minimum(minima, hashes[shift : shift + num_windows], out=minima)
    is_minimum = np.zeros(len(hashes), bool)
    for shift in range(window):
        is_minimum[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == minima
        )
    return np.flatnonzero(is_minimum)


@dataclass(frozen=True)
class Winnower:
    """Selects fingerprints, each with enough context words to verify any span that contains it."""

    span_words: int
    gram_words: int

    def guarantees(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each item's guarantee threshold, rounded down to a power of two for short items."""
        rounded_down = 1 << np.log2(np.maximum(word_counts, 1)).astype(int)
        return np.where(word_counts >= self.span_words, self.span_words, rounded_down)

    def select(
        self, word_hashes: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint positions and values, at least one per span of ``threshold`` words."""
        ngram_size = min(self.gram_words, threshold)
        hashes = compute_ngram_hashes(word_hashes, ngram_size)
        positions = window_minima(hashes, threshold - ngram_size + 1)
        # Minima are biased towards small values, so rehash them to restore a uniform distribution.
        return positions, mix64(hashes[positions])

    def describe(
        self, words: TokenizedTexts, selections: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> dict:
        """Return the word count and fingerprint list of each text."""
        positions, values = map(np.concatenate, zip(*selections))
        order = np.argsort(positions)
        positions = positions[order]
        values = values[order]
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        local_positions = positions - words.offsets[text_indices]
        n_before = np.minimum(local_positions, self.span_words - 1)
        n_onward = np.minimum(
            words.counts[text_indices] - local_positions, self.span_words
        )
        fields = {
            "fingerprint": values.view(np.int64),
            "position": local_positions,
            "before": to_lists(
                words.strings(-concat_ranges(1 - positions, n_before)), n_before
            ),
            "onward": to_lists(
                words.strings(concat_ranges(positions, n_onward)), n_onward
            ),
        }
        fingerprints = pa.record_batch(fields).to_struct_array()
        fingerprint_counts = np.bincount(text_indices, minlength=len(words.counts))
        return {
            "n_words": words.counts,
            "fingerprints": to_lists(fingerprints, fingerprint_counts),
        }


def _fingerprint_items(benchmark: DataFrame, winnower: Winnower) -> DataFrame:
    def fingerprint_chunk(chunk):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        thresholds = winnower.guarantees(words.counts)
        selections = []
        for threshold in np.unique(thresholds):
            positions, values = winnower.select(hashes, threshold)
            uses_threshold = np.repeat(thresholds == threshold, words.counts)[positions]
            selections.append((positions[uses_threshold], values[uses_threshold]))
        return {"item_id": chunk["item_id"], **winnower.describe(words, selections)}

    items = benchmark.select(sanitize_text("item_id"), sanitize_text())
    return (
        map_chunks(items, fingerprint_chunk, f"item_id string, {_FINGERPRINT_SCHEMA}")
        .select("item_id", "n_words", F.inline("fingerprints"))
        .select(
            "fingerprint",
            "item_id",
            F.least("n_words", F.lit(winnower.span_words)).alias("needed"),
            F.col("before").alias("item_before"),
            F.col("onward").alias("item_onward"),
        )
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame, items: DataFrame, winnower: Winnower
) -> DataFrame:
    """Fingerprint all documents, using a Bloom filter to drop definite non-matches before the join."""
    counts = dict(items.groupBy("needed").count().collect())
    thresholds = np.unique(
        winnower.guarantees(np.array([winnower.span_words, *counts]))
    )
    bloom_filter = _build_bloom_filter(items, sum(counts.values()))

    def fingerprint_chunk(chunk):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
        hashes, selections = words.hashes(), []
        for threshold in thresholds:
            positions, values = winnower.select(hashes, threshold)
            may_match = (
                bloom_filter[(values >> 6) % len(bloom_filter)] >> (values & 63)
            ) & 1 == 1
            selections.append((positions[may_match], values[may_match]))
        return {"doc_key": chunk["doc_key"], **winnower.describe(words, selections)}

    return map_chunks(
        docs.select(doc_key(), sanitize_text()),
        fingerprint_chunk,
        f"{DOC_KEY}, {_FINGERPRINT_SCHEMA}",
    )


def _build_bloom_filter(items: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped, single-hash Bloom filter. Saturation only adds false positives."""
    size = min(count * _FILTER_WORDS_PER_FINGERPRINT + 1, _MAX_FILTER_WORDS)
    bitmasks = (
        items.groupBy((F.shiftrightunsigned("fingerprint", 6) % size).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(size, np.uint64)
    bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    return bits


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions and keep those that reach the minimum length."""

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    return matches.select(
        "doc_key",
        "item_id",
        "needed",
        (F.col("position") - common_prefix_length("before")).alias("start"),
        (F.col("position") + common_prefix_length("onward")).alias("end"),
    ).filter(F.col("end") - F.col("start") >= F.col("needed"))


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into spans."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .groupBy("doc_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
