"""Derive weak token-level labels from document-level labels.

A cue is a word or word prefix. In the noisy-OR model used here, each cue of a document's distinct
words has an independent probability of making the document toxic. Cues compete to explain each
toxic document, so a word that only co-occurs with an insult, or appears in a heavily duplicated
toxic text, is assigned no responsibility.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.crf import FEATURE_BITS, extract_token_features
from forgepulse.llm.ragged import from_lists, parent_indices, concat_ranges, to_lists
from forgepulse.llm.sums import sum_over_batches
from forgepulse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, normalize_texts
from forgepulse.scratch import Workspace

SEQUENCE_WORDS = 12

# Minimum fraction of a cue's occurrences that must be in toxic documents.
_MIN_PRECISION = 0.5

# Pseudo-count of non-toxic documents added to each cue, which shrinks rare cues towards zero.
_SMOOTHING = 2.0

# The probability that a document is toxic for a reason that no cue captures.
_LEAK_PROBABILITY = 0.01

_EM_ITERATIONS = 30
_MIN_RESPONSIBILITY = 0.1


def tag_tokens(sample: DataFrame, scratch: Workspace) -> DataFrame:
    """Split ``sample_labelled_texts`` output into short ``tokens`` sequences with boolean ``tags``.

    A token is tagged if its document is toxic and the combined probability of its cues is at least
    ``_MIN_RESPONSIBILITY``.
    """
    cues, cue_probs = _fit_cue_probabilities(
        scratch.store(_extract_document_features(sample)), scratch
    )
    log_nontoxic_probs = np.append(np.log1p(-cue_probs), 0)

    def tag_chunk(chunk):
        words = TokenizedTexts(normalize_texts(chunk["text"]), ALPHANUMERIC_TABLE)
        cue_indices = _find_cue_indices(extract_token_features(words), cues)
        tags = log_nontoxic_probs[cue_indices].sum(axis=0) <= np.log1p(
            -_MIN_RESPONSIBILITY
        )
        tags &= np.repeat(np.asarray(chunk["label"]), words.counts)
        sequence_counts = -(-words.counts // SEQUENCE_WORDS)
        remaining_words = (
            np.repeat(words.counts, sequence_counts)
            - concat_ranges(0, sequence_counts) * SEQUENCE_WORDS
        )
        lengths = np.minimum(remaining_words, SEQUENCE_WORDS)
        tokens = words.strings(np.arange(len(tags)))
        return {"tokens": to_lists(tokens, lengths), "tags": to_lists(tags, lengths)}

    return map_chunks(sample, tag_chunk, "tokens array<string>, tags array<boolean>")


def _extract_document_features(sample: DataFrame) -> DataFrame:
    """Extract the ``features`` of each document's distinct words."""

    def extract_features(chunk):
        words = TokenizedTexts(normalize_texts(chunk["text"]), ALPHANUMERIC_TABLE)
        doc_indices = parent_indices(words.counts)
        features = extract_token_features(words)
        _, unique_indices = np.unique(
            doc_indices << FEATURE_BITS | features[0], return_index=True
        )
        lengths = len(features) * np.bincount(
            doc_indices[unique_indices], minlength=len(chunk)
        )
        feature_lists = to_lists(features[:, unique_indices].T.ravel(), lengths)
        return {name: chunk[name] for name in ("doc_id", "label", "weight")} | {
            "features": feature_lists
        }

    schema = "doc_id long, label boolean, weight double, features array<int>"
    return map_chunks(sample, extract_features, schema)


def _find_cue_indices(features: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Return the index of each feature in the sorted ``cues`` array, or -1 if it is not a cue."""
    is_cue = np.isin(features, cues, kind="table")
    indices = np.full(features.shape, -1)
    indices[is_cue] = np.searchsorted(cues, features[is_cue])
    return indices


def _find_candidate_cues(doc_features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cues in ascending order and the smoothed trial count of each."""

    def when_toxic(column: str) -> Column:
        return F.when(F.col("label"), F.col(column))

    # Safe to collect: at most one row per FEATURE_BITS-bit hash, regardless of the document count.
    table = (
        doc_features.select(
            "doc_id", "label", "weight", F.explode("features").alias("feature")
        )
        .groupBy("feature")
        .agg(
            F.count_if("label").alias("toxic"),
            (F.sum(when_toxic("weight")) / F.sum("weight")).alias("precision"),
            (F.min(when_toxic("doc_id")) < F.max(when_toxic("doc_id"))).alias("recurs"),
        )
        .filter(F.col("recurs") & (F.col("precision") >= _MIN_PRECISION))
        .selectExpr("feature", "toxic / precision AS trials")
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["trials"].to_numpy() + _SMOOTHING


def _fit_cue_probabilities(
    doc_features: DataFrame, scratch: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cues and their probabilities, fitted by expectation maximisation (EM).

    Each iteration is one distributed sum over the toxic documents, producing one value per cue.
    """
    cues, trials = _find_candidate_cues(doc_features)
    cue_probs = np.full(len(cues), _LEAK_PROBABILITY)
    if not len(cues):
        return cues, cue_probs

    def extract_cues(batches):
        for batch in batches:
            features, lengths = from_lists(batch["features"])
            cue_indices = _find_cue_indices(features, cues)
            counts = np.bincount(
                parent_indices(lengths)[cue_indices >= 0], minlength=len(batch)
            )
            yield pa.record_batch(
                {"cues": to_lists(cue_indices[cue_indices >= 0], counts)}
            )

    toxic_features = doc_features.filter("label").select("features")
    doc_cues = scratch.store(
        toxic_features.mapInArrow(extract_cues, "cues array<long>")
    )
    for _ in range(_EM_ITERATIONS):
        cue_probs = (
            sum_over_batches(
                doc_cues, partial(_expected_cue_counts, cue_probs), cues.shape
            )
            / trials
        )
    return cues, cue_probs


def _expected_cue_counts(chances: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the expected number of documents in the batch that each cue made toxic (E-step)."""
    cue_indices, lengths = from_lists(batch["cues"])
    doc_indices = parent_indices(lengths)
    probs = chances[cue_indices]
    no_trigger_probs = np.exp(np.bincount(doc_indices, np.log1p(-probs)))
    toxic_probs = 1 - (1 - _LEAK_PROBABILITY) * no_trigger_probs
    return np.bincount(cue_indices, probs / toxic_probs[doc_indices], len(chances))
