"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over hashed byte trigrams. Each second-stage
classifier is trained on only two languages, so its weights focus on the features that distinguish
closely related languages. Prediction is a single pass over the texts with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.corpus import sanitize_text
from forgepulse.llm.ragged import lists_to_matrix, matrix_to_lists
from forgepulse.llm.svm import OneVersusOne
from forgepulse.llm.training import sample_labelled_texts
from forgepulse.llm.words import (
    ALPHANUMERIC_TABLE,
    normalize_texts,
    concat_texts_to_bytes,
)

UNDETERMINED = "und"

# Each example uses 16 kB of memory during training, regardless of text length.
MAX_EXAMPLES = 4_000

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_BUCKET_BITS = 12
_BUCKETS = 1 << _BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``None`` if untrained) and one language classifier per family."""

    families: OneVersusOne | None
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.families is not None:
            profiles = _compute_trigram_profiles(texts)
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            family[has_letters], score[has_letters] = self.families.predict(
                profiles[has_letters]
            )
            for name in set(family[has_letters]):
                in_family = has_letters & (family == name)
                language[in_family], confidence = self.languages[name].predict(
                    profiles[in_family]
                )
                score[in_family] *= confidence
        return {"family": family, "lang_pred": language, "score": score}


def train_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on at most ``max_examples`` documents, sampled evenly across ``lang`` values.

    Rows with a null ``doc_id`` or ``lang`` and texts without letters are ignored. Duplicate rows
    count once. If no examples remain, the model always predicts ``und``.
    """

    def featurize(chunk):
        profiles = matrix_to_lists(_compute_trigram_profiles(chunk["text"]))
        return {"doc_id": chunk["doc_id"], "label": chunk["label"], "profile": profiles}

    sample = sample_labelled_texts(
        examples, examples, F.col("lang").cast("string"), max_examples
    )
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    table = map_chunks(
        sample, featurize, "doc_id long, label string, profile array<float>"
    ).toArrow()
    if not len(table):
        return LanguageModel(None, {})
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    profiles = lists_to_matrix(table["profile"], _BUCKETS)
    language = table["label"].to_numpy()
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    family = np.array([family_by_code.get(code, code) for code in language], object)
    language_classifiers = {
        name: OneVersusOne.fit(profiles[family == name], language[family == name])
        for name in set(family)
    }
    return LanguageModel(OneVersusOne.fit(profiles, family), language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang_pred`` and ``score`` per row, including duplicates.

    The score, from 0 to 1, is the product of both stages' confidences. Null texts and texts without
    letters get ``und`` with score 0. Exact ties are broken alphabetically.
    """
    return map_chunks(
        docs.select("doc_id", sanitize_text()),
        lambda chunk: {"doc_id": chunk["doc_id"], **model.predict(chunk["text"])},
        "doc_id long, family string, lang_pred string, score double",
    )


def _compute_trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative trigram frequencies."""
    data, starts = concat_texts_to_bytes(normalize_texts(texts), ALPHANUMERIC_TABLE)
    trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) << 8
    # Multiplicative (Fibonacci) hashing with 2**32 divided by the golden ratio.
    buckets = trigrams * np.uint32(2654435761) >> 32 - _BUCKET_BITS
    counts = np.empty((len(texts), _BUCKETS), np.float32)
    for row, (start, next_start) in enumerate(zip(starts, starts[1:])):
        counts[row] = np.bincount(
            buckets[start - 1 : next_start - 2], minlength=_BUCKETS
        )
    whitespace_bucket = buckets[-1]
    counts[:, whitespace_bucket] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
