"""Language-independent surface statistics of text."""

import re

import numpy as np
import pyarrow as pa

from forgepulse.llm.ragged import parent_indices, reduce_lists
from forgepulse.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    compute_ngram_hashes,
    concat_texts_to_bytes,
)

_BYTE_CLASSES = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_ends": rb"\n",
    "full_stops": rb"\.",
    "other_punctuation": rb"[,;:?'\"()-]",
    "symbols": rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
}
_BYTE_CLASS_TABLE = np.array(
    [
        [bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    *_BYTE_CLASSES,
)

_SHORT_WORD = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text: two log-scaled values, then word and byte ratios."""
    data, starts = concat_texts_to_bytes(texts)
    histograms = [
        np.bincount(data[a : b - 1], minlength=256) for a, b in zip(starts, starts[1:])
    ]
    byte_ratios = (
        np.array(histograms)
        @ _BYTE_CLASS_TABLE
        / np.maximum(np.diff(starts) - 1, 1)[:, None]
    )

    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    text_idx = parent_indices(words.counts)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    valid_trigram = text_idx[2:] == text_idx[:-2]
    word_counts = [
        reduce_lists(words.lengths <= _SHORT_WORD, words.offsets),
        np.bincount(text_idx[1:][is_adjacent_repeat], minlength=len(texts)),
        _count_repeats(hashes, text_idx, len(texts)),
        _count_repeats(
            compute_ngram_hashes(hashes, 3)[valid_trigram],
            text_idx[2:][valid_trigram],
            len(texts),
        ),
    ]
    inv_n_words = 1 / np.maximum(words.counts, 1)
    mean_word_len = reduce_lists(words.lengths, words.offsets) * inv_n_words
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_word_len),
            *(word_counts * inv_n_words),
            byte_ratios,
        ]
    )


def _count_repeats(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    hash_bits = 64 - n_texts.bit_length()
    keys = np.sort(text_idx.astype(np.uint64) << hash_bits | hashes >> 64 - hash_bits)
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((duplicates >> hash_bits).astype(int), minlength=n_texts)
