"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. Its forward-backward marginals identify toxic spans and are
aggregated into a few features per document, which a logistic regression turns into the score.
Scoring is one pass over the texts without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.corpus import DOC_KEY, doc_key, sanitize_text, workspace
from forgepulse.llm.crf import (
    Marginals,
    Tagger,
    sequence_start_mask,
    extract_token_features,
)
from forgepulse.llm.ragged import (
    from_lists,
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    reduce_lists,
    to_lists,
)
from forgepulse.llm.training import (
    balanced_sample,
    deduplicate_labels,
    sample_labelled_texts,
    logistic,
)
from forgepulse.llm.weak_labels import tag_tokens
from forgepulse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, normalize_texts

THRESHOLD = 0.7
MAX_EXAMPLES = 4_000
MAX_SEQUENCES = 12_000

_NUM_SUMMARY_FEATURES = 4
_L2_PENALTY = 0.05
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that score its aggregated marginals."""

    tagger: Tagger
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(normalize_texts(texts), ALPHANUMERIC_TABLE)
        marginals = self.tagger.marginals(words)
        score = logistic(_summarise_marginals(words, marginals) @ self.weights) * (
            words.counts > 0
        )
        return {
            "score": score,
            "spans": _extract_toxic_spans(words, marginals.marked >= 0.5),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    tagged_sentences: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    ``tagged_sentences`` holds ``tokens`` with boolean ``tags``; at most ``max_sequences`` sentences
    are used. If omitted, the sentences are derived from the labelled documents.

    Null labels are ignored, duplicate labels count once, and conflicting labels both count.
    Identical texts are treated as one document regardless of id. A model trained without toxic
    examples scores everything as non-toxic.
    """
    with workspace(docs.sparkSession) as scratch:
        unique_labels = scratch.store(
            deduplicate_labels(docs, labels, F.col("toxic").cast("int") == 1)
        )
        sample = scratch.store(
            sample_labelled_texts(docs, unique_labels, F.col("label"), max_examples)
        )
        if tagged_sentences is None:
            tagged_sentences = scratch.store(tag_tokens(sample, scratch))
        tagger = train_tagger(tagged_sentences, max_sequences)
        return ToxicityModel(tagger, _fit_score_weights(sample, tagger))


def train_tagger(
    tagged_sentences: DataFrame, max_sequences: int = MAX_SEQUENCES
) -> Tagger:
    """Fit the CRF to a sample of sentences, half of them with a toxic token if there are enough.

    Sentences with nulls, or with unequal numbers of tokens and tags, are ignored.
    """
    valid_sentences = tagged_sentences.filter(
        "size(array_compact(tokens)) = size(tags) AND size(array_compact(tags)) = size(tokens)"
    ).select("tokens", "tags", F.array_contains("tags", True).alias("label"))
    table = balanced_sample(
        valid_sentences, ["tokens", "tags"], max_sequences
    ).toArrow()
    # An annotated token may split into zero or more words; each word inherits the token's tag.
    words = TokenizedTexts(
        normalize_texts(table["tokens"].combine_chunks().flatten()), ALPHANUMERIC_TABLE
    )
    tags, token_counts = from_lists(table["tags"])
    word_counts = np.diff(words.offsets[lengths_to_offsets(token_counts)])
    return Tagger.fit(
        extract_token_features(words),
        np.repeat(tags, words.counts),
        sequence_start_mask(word_counts),
        np.repeat(table["weight"].to_numpy(), word_counts),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``spans`` and ``doc_key`` per row, keeping duplicates.

    Spans are runs of words with a toxicity probability of at least 0.5, given as zero-based,
    end-exclusive character offsets. A text that is null or has no words scores 0 and has no spans.
    """
    return map_chunks(
        docs.select(doc_key(), sanitize_text()),
        lambda chunk: {"doc_key": chunk["doc_key"], **model.predict(chunk["text"])},
        f"{DOC_KEY}, score double, spans array<struct<start: long, end: long>>",
    ).select("doc_key.doc_id", "score", "spans", "doc_key")


def _summarise_marginals(words: TokenizedTexts, marginals: Marginals) -> np.ndarray:
    """Build per-text features: intercept, max marginal, log sum of squares, and max * log length.

    Marginals are squared so that many low-probability words do not add up to a high score.
    """
    max_marginal = reduce_lists(marginals.marked, words.offsets, np.maximum)
    sum_squares = reduce_lists(np.square(marginals.marked), words.offsets)
    length_interaction = max_marginal * np.log1p(words.counts)
    return np.column_stack(
        [
            np.ones(len(max_marginal)),
            max_marginal,
            np.log1p(sum_squares),
            length_interaction,
        ]
    )


def _fit_score_weights(sample: DataFrame, tagger: Tagger) -> np.ndarray:
    """Fit a logistic regression that predicts document labels from the summary features."""

    def summarise(chunk):
        words = TokenizedTexts(normalize_texts(chunk["text"]), ALPHANUMERIC_TABLE)
        summary = matrix_to_lists(_summarise_marginals(words, tagger.marginals(words)))
        return {"label": chunk["label"], "weight": chunk["weight"], "summary": summary}

    schema = "label boolean, weight double, summary array<double>"
    table = map_chunks(sample, summarise, schema).toArrow()
    features = lists_to_matrix(table["summary"], _NUM_SUMMARY_FEATURES)
    labels = table["label"].to_numpy()
    sample_weights = table["weight"].to_numpy()
    if not labels.any():
        return np.array([-30.0, *[0.0] * (_NUM_SUMMARY_FEATURES - 1)])
    weights = np.zeros(_NUM_SUMMARY_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * weights
        )
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(_NUM_SUMMARY_FEATURES), gradient
        )
    return weights


def _extract_toxic_spans(words: TokenizedTexts, is_toxic: np.ndarray) -> pa.ListArray:
    continues_span = (
        is_toxic & np.roll(is_toxic, 1) & ~sequence_start_mask(words.counts)
    )
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    doc_indices = np.searchsorted(words.offsets, first_words, "right") - 1
    start, end = words.character_offsets(
        np.stack([words.starts[first_words], words.ends[last_words]]), doc_indices
    )
    spans = pa.record_batch({"start": start, "end": end}).to_struct_array()
    return to_lists(spans, np.bincount(doc_indices, minlength=len(words.counts)))
