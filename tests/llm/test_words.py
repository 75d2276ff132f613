import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.chunks import iter_chunks
from forgepulse.llm.ragged import lengths_to_offsets, reduce_lists
from forgepulse.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    TokenizedTexts,
    normalize_texts,
)
from tests.llm.corpora import lower_ascii

TEXTS = st.lists(st.text("aA9 \t\n\x00-_É🙂", max_size=40), max_size=6)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["between spaces", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(alphabet, pattern, texts):
    expected = [re.findall(pattern, lower_ascii(text)) for text in texts]
    words = TokenizedTexts(pa.array(texts, pa.string()), alphabet)
    actual = words.strings(np.arange(words.counts.sum())).to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert actual == [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_hash_covers_every_byte_of_long_word():
    word = "abcdefgh" * 50_000
    variants = [
        word,
        word + "\x00",
        word[:-1] + "x",
        "12345678" + word,
        word + "12345678",
    ]
    assert len(
        set(TokenizedTexts(pa.array(variants), WHITESPACE_TABLE).hashes())
    ) == len(variants)


def test_normalization_preserves_character_offsets():
    text = "İ ẞ «ÉTÉ» “Ⱥ”…"
    assert normalize_texts(pa.array([text])).to_pylist() == ["i ß  été   ⱥ  "]


def test_chunks_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", "cd", "e" * 99, "", "", "", "", "f"]})
    assert [len(chunk) for chunk in iter_chunks([batch], max_bytes=4, max_rows=3)] == [
        2,
        1,
        3,
        2,
    ]


def test_empty_lists_sum_to_zero():
    assert reduce_lists(np.arange(4), lengths_to_offsets([0, 3, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
