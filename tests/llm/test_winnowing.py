import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import winnowing
from forgepulse.llm.winnowing import detect_contamination, window_minima
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    benchmark,
    documents,
    lower_ascii,
)

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(rows, items, span):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        width = min(span, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + width], set()).add(item_key)
    widths = set(map(len, ngram_index))
    for doc_id, text in set(rows):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 0 < len(
            words
        ) <= 20 * len(hit_positions)


@settings(deadline=None, database=None)
@given(hashes=st.lists(st.integers(0, 9), max_size=30), window=st.integers(1, 6))
def test_fingerprints_match_sliding_window_minima(hashes, window):
    expected = {
        position
        for start in range(len(hashes) - window + 1)
        for position in range(start, start + window)
        if hashes[position] == min(hashes[start : start + window])
    }
    assert window_minima(np.array(hashes, np.uint64), window).tolist() == sorted(
        expected
    )


def test_contamination_matches_brute_force_across_passage_lengths(spark):
    generator = TextGenerator(1)
    items = [
        (n, generator.text(n, "de")) for n in (1, 2, 3, 5, 8, 9, 12, 13, 14, 30, 60)
    ]
    items += [
        (100, items[-1][1]),
        items[-1],
        (None, "twice 🙂"),
        (101, None),
        (102, "?!"),
    ]
    rows = [*EDGE_CASE_ROWS, (-1, f"{generator.text(100_000)} {items[9][1]}")]
    for doc_id in range(300):
        words = generator.choice(items[:11])[1].split()
        passage = words[generator.choice([0, 0, 1, 7]) :][
            : generator.choice([11, 12, 13, 14, 99])
        ]
        excerpt = generator.choice([" ", ", ", "_\n"]).join(passage).replace("er", "ER")
        prefix, suffix = (
            generator.text(generator.choice([0, 3, 200])) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {excerpt} {suffix}"))
    result_df = detect_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(
        result_df.select(COLUMNS), list(brute_force_contamination(rows, items, 13))
    )


@pytest.mark.parametrize(("span", "gram"), [(7, 3), (4, 9)])
def test_two_word_vocabulary_with_saturated_filter_matches_brute_force(
    spark, monkeypatch, span, gram
):
    monkeypatch.setattr(winnowing, "_MAX_FILTER_WORDS", 1)
    generator = TextGenerator(span)
    rows, items = (
        [
            (n, " ".join(generator.choices("ab", [1, 3], k=generator.randint(5, 30))))
            for n in range(count)
        ]
        for count in (80, 5)
    )
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, items), span, gram
    )
    assert_rows_equal(
        result_df.select(COLUMNS), list(brute_force_contamination(rows, items, span))
    )


def test_spans_are_merged_and_five_percent_threshold_is_inclusive(spark):
    item = TextGenerator(3).text(13, "de")
    rows = [
        (1, f"x {item} {item} x x {item}"),
        (2, item + " x" * 247),
        (3, item + " x" * 248),
    ]
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, [(1, item)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "spans.start", "spans.end", "contaminated"),
        [(1, [1, 29], [27, 42], True), (2, [0], [13], True), (3, [0], [13], False)],
    )


def test_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    clean_df = detect_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_rows(clean_df, *COLUMNS) == [(1, 1, 0, [], False)]
