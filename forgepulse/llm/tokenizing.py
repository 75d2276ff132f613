"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each word."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgepulse.llm.ragged import lengths_to_offsets, to_lists

# The library allocates on the order of 100 bytes per token, so limit the input size of each call.
_BYTES_PER_CALL = 1 << 17

# The cache of text segments and their token ids stops growing at this size.
_MEMORY_BYTES = 32 << 20


class Encoder:
    """Matches the tokenizer's output with ``add_special_tokens=False`` and no truncation.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split at
    word boundaries and only uncached segments are encoded, which is many times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _merges_only_within_words(json.loads(tokenizer_json))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[2:-1] = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        ids = self._ids_of(segments.dictionary).take(segments.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), np.diff(token_offsets)

    def _ids_of(self, unique_segments: pa.LargeStringArray) -> pa.ListArray:
        # Build the hash table on this batch's segments, not the much larger cache, to keep it small.
        batch_indices = (
            pc.index_in(self._known, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_segments = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(new_segments)
        )
        # The library's thread-local cache outlives its tokenizer and would leak memory in a reused
        # worker. Encode in a short-lived thread so that the cache is freed when the thread exits.
        with ThreadPoolExecutor(1) as pool:
            new_ids = pool.submit(self._encode_each, new_segments).result()
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if (
            self._cuts_words
            and self._known.nbytes + self._known_ids.nbytes < _MEMORY_BYTES
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_segments]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, segments: pa.LargeStringArray) -> pa.ListArray:
        batch_numbers = (
            lengths_to_offsets(pc.binary_length(segments).to_numpy())[:-1]
            // _BYTES_PER_CALL
        )
        batch_offsets = [0, *np.flatnonzero(np.diff(batch_numbers)) + 1, len(segments)]
        encoded_batches = []
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            texts = segments[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            encoded_batches.append(to_lists(flat_ids, list(map(len, ids))))
        return pa.concat_arrays(encoded_batches)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag the bytes in ``data[2:]`` before which the byte-level pre-tokenizer always splits.

    These are a space or newline after a visible character, and a full stop or comma after a
    letter. Two-byte characters from U+00C0 onwards are never whitespace.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(".")) | (byte == ord(","))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


def _merges_only_within_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_safe = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and set(token["content"]).isdisjoint(" \n.,")
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and added_tokens_are_safe
    )
