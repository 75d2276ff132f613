"""Soft assignment of documents to domains, using naive Bayes over hashed tokens."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chunks import iter_chunks, map_chunks
from forgepulse.llm.corpus import DOC_KEY, doc_key, sanitize_text, workspace
from forgepulse.llm.ragged import matrix_to_lists, reduce_lists
from forgepulse.llm.sums import sum_over_batches
from forgepulse.llm.training import sample_labelled_texts
from forgepulse.llm.words import WHITESPACE_TABLE, TokenizedTexts

MAX_EXAMPLES = 10_000

# Fallback domain for a model trained without any labelled examples.
UNLABELLED = "unlabelled"

_BUCKETS = 1 << 16

# Weight of the background token distribution interpolated into each domain's distribution.
_SMOOTHING = 0.2

# Tokens are not independent, so naive Bayes is overconfident on long texts. Scale log-likelihoods
# to cap a text's effective length at this many tokens.
_EVIDENCE_WORDS = 5


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model with a log-likelihood per hash bucket (row) and domain (column)."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def posteriors(self, tokens: TokenizedTexts) -> np.ndarray:
        logits = reduce_lists(
            self.log_likelihoods.take(_hash_to_buckets(tokens), axis=0), tokens.offsets
        )
        logits /= np.maximum(tokens.counts / _EVIDENCE_WORDS, 1)[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def labels_from_column(docs: DataFrame, trusted: DataFrame, column: str) -> DataFrame:
    """Build a label table using ``column`` as the ``domain``, limited to the ids in ``trusted``."""
    labels = docs.select("doc_id", F.col(column).alias("domain"))
    return labels.join(trusted.select("doc_id"), "doc_id", "left_semi")


def train_domain_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train on at most ``max_examples`` documents that have a ``domain`` in ``labels``."""
    domain = F.col("domain").cast("string")
    with workspace(docs.sparkSession) as scratch:
        sample = scratch.store(
            sample_labelled_texts(docs, labels, domain, max_examples)
        )
        domains = tuple(
            sorted(row.label for row in sample.select("label").distinct().collect())
        )
        if not domains:
            return DomainModel((UNLABELLED,), np.zeros((_BUCKETS, 1), np.float32))

        def count_tokens(batch):
            counts = np.zeros((_BUCKETS, len(domains)))
            for chunk in iter_chunks([batch]):
                tokens = TokenizedTexts(chunk["text"], WHITESPACE_TABLE)
                domain_indices = [
                    domains.index(label) for label in chunk["label"].to_pylist()
                ]
                np.add.at(
                    counts,
                    (
                        _hash_to_buckets(tokens),
                        np.repeat(domain_indices, tokens.counts),
                    ),
                    1,
                )
            return counts

        counts = sum_over_batches(sample, count_tokens, (_BUCKETS, len(domains)))
    token_probs = counts / np.maximum(counts.sum(axis=0), 1)
    background_probs = token_probs.mean(axis=1, keepdims=True) + 1 / (counts.sum() + 1)
    smoothed = (1 - _SMOOTHING) * token_probs + _SMOOTHING * background_probs
    return DomainModel(domains, np.log(smoothed, dtype=np.float32))


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``doc_key``, ``n_tokens`` (whitespace-delimited) and ``posteriors`` for every row.

    A text that is null or has no known tokens gets a uniform distribution over the domains.
    """

    def classify(chunk):
        tokens = TokenizedTexts(chunk["text"], WHITESPACE_TABLE)
        posteriors = matrix_to_lists(model.posteriors(tokens))
        return {
            "doc_key": chunk["doc_key"],
            "n_tokens": tokens.counts,
            "posteriors": posteriors,
        }

    texts = docs.select(doc_key(), sanitize_text())
    return map_chunks(
        texts, classify, f"{DOC_KEY}, n_tokens long, posteriors array<double>"
    )


def _hash_to_buckets(tokens: TokenizedTexts) -> np.ndarray:
    return tokens.hashes().view(np.int64) & (_BUCKETS - 1)
