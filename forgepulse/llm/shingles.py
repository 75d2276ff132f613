"""Convert documents to sets of shingles (hashed word n-grams)."""

import numpy as np
import pyarrow as pa

from forgepulse.llm.words import WHITESPACE_TABLE, TokenizedTexts, compute_ngram_hashes

# Reserve the high bits of a long for sorting shingles by frequency.
SHINGLE_BITS = 56


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A non-empty text with fewer than ``shingle_words`` words yields a single shingle.
    """
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    # Zero-pad each text so that shingles never span texts and short texts fill one shingle.
    pad_width = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
    hashes = (compute_ngram_hashes(padded, shingle_words) >> 64 - SHINGLE_BITS).view(
        np.int64
    )
    starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
    counts = np.maximum(words.counts - pad_width, np.minimum(words.counts, 1))
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
