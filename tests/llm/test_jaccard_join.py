from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import jaccard_join
from forgepulse.llm.cliques import find_cliques, build_clique_links
from forgepulse.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from forgepulse.llm.prefix_tree import PrefixTree
from forgepulse.scratch import Workspace
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents, lower_ascii

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_jaccard_components(rows, shingle_words, threshold):
    ids, shingle_sets = [], []
    for doc_id, text in set(rows):
        words = lower_ascii(text).encode().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        ids.append(doc_id)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    degrees = [0] * len(ids)
    components = [{index} for index in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if is_similar(
            shingle_sets[left], shingle_sets[right], Fraction(str(threshold))
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    for index, doc_id in enumerate(ids):
        non_null_ids = [
            ids[member] for member in components[index] if ids[member] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(
            non_null_ids, default=None
        ), degrees[index]


@settings(deadline=None, database=None, max_examples=200)
@given(
    sets=st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    closed=st.sets(st.integers(0, 7), max_size=2),
    threshold=st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_similar_pairs_once_if_first_shared_shingle_is_eligible(
    sets, closed, threshold
):
    indices = np.arange(len(sets))
    sizes = np.array([len(shingles) for shingles in sets])
    tree = PrefixTree([np.array(sorted(shingles)) for shingles in sets], sizes, indices)
    matches = tree.search(indices, threshold, ~np.isin(range(8), list(closed)))
    assert sorted(
        (left, right) for left, neighbors in matches for right in neighbors
    ) == [
        (left, right)
        for left, right in combinations(indices, 2)
        if is_similar(sets[left], sets[right], threshold)
        and min(sets[left] & sets[right]) not in closed
    ]


def corpus(generator):
    """Generate clustered and chained near-duplicates, texts dominated by one passage, and tiny texts."""
    texts = []
    for length in (25, 60, 200):
        original = generator.text(length)
        texts += [generator.edited(original, generator.randrange(5)) for _ in range(40)]
        texts.append(original.upper().replace(" ", "\t\n"))
    for _ in range(40):
        texts.append(generator.edited(texts[-2], 2))
    passage = generator.text(80)
    texts += [f"{passage} {generator.text(generator.randrange(20))}" for _ in range(60)]
    texts += [
        " ".join(generator.choices("ab", k=generator.randrange(9))) for _ in range(60)
    ]
    texts += [generator.text(50) for _ in range(20)]
    generator.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, passage)]


@pytest.mark.parametrize(
    ("length", "threshold", "block_shingles"),
    [(3, 0.9, 2_000), (5, 0.8, 100_000), (1, 0.5, 9_000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, length, threshold, block_shingles
):
    rows = corpus(TextGenerator(length))
    result_df = cluster_near_duplicates(
        documents(spark, rows), length, threshold, block_shingles
    )
    assert_rows_equal(
        result_df.select(COLUMNS),
        list(brute_force_jaccard_components(rows, length, threshold)),
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark):
    rows = corpus(TextGenerator(7))
    result_df = cluster_near_duplicates(
        documents(spark, rows), block_shingles=2_000, count_links=False
    )
    assert "n_links" not in result_df.columns
    assert_rows_equal(
        result_df.select(COLUMNS[:3]),
        [row[:3] for row in brute_force_jaccard_components(rows, 5, 0.8)],
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the number of rows that each join passes to the prefix tree search."""
    row_counts = []
    original_search = jaccard_join._search

    def search_spy(sets_df, threshold):
        row_counts.append(sets_df.count())
        return original_search(sets_df, threshold)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    return row_counts


def test_pages_from_same_template_are_searched_as_one_set(spark, searched):
    template = TextGenerator(1).text(60)
    count = 20_000
    rows = [(n, f"{template} serial{n}") for n in range(count)]
    # The two prefixed texts are similar only to the unmodified template, not to each other.
    rows += [
        (-1, template),
        (count, f"a b c d e f {template}"),
        (-2, f"g h i j k l {template}"),
    ]
    result_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=3, threshold=0.9
    )
    assert_rows_equal(
        result_df.groupBy("component_id", "n_links").count(),
        [(-2, count, count), (-2, count + 2, 1), (-2, 1, 2)],
    )
    assert searched == [3]


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_search_scales_linearly_for_dense_cluster_with_shared_edits(
    spark, searched, count
):
    words = [f"word{n}" for n in range(100)]
    rows = [
        (n, " ".join([f"day{n % 100}", *words, f"page{n // 100}"]))
        for n in range(count)
    ]
    # This document differs too much to be assigned to the clique, but is still similar to every member.
    rows.append((count, " ".join(words[:86])))
    result_df = cluster_near_duplicates(documents(spark, rows), block_shingles=50_000)
    assert_rows_equal(
        result_df.groupBy("component_id", "n_links").count(), [(0, count, count + 1)]
    )
    assert searched[0] < 3.1 * count


def test_near_duplicates_are_connected_via_original_without_search(spark, searched):
    """Each copy is similar to the original, but most pairs of copies fall below the threshold."""
    words, rows = [f"word{n}" for n in range(70)], []
    for doc_id in range(3_000):
        position, variant = divmod(doc_id, 50)
        edited = [
            *words[: position + 5],
            f"variant{variant}",
            *words[position + 6 :],
            f"end{variant}",
        ]
        rows.append((doc_id, " ".join(edited)))
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (3_000, " ".join(words))])
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,)])
    assert searched[0] < len(rows)


def test_clique_excludes_sets_outside_similarity_bound(spark):
    """With 100 shingles and a threshold of 0.8, a member may drop 10, add 12, or replace 5."""
    changes = [(0, 0)] * 7 + [(10, 0), (0, 12), (5, 5), (11, 0), (0, 13), (6, 6)]
    sets = [
        (set_id, 1, 100 - removed + added, 2, list(range(removed, 100)))
        for set_id, (removed, added) in enumerate(changes)
    ]
    schema = "set_id long, crowd long, size long, copies long, shingles array<long>"
    with Workspace() as workspace:
        cliques = find_cliques(
            spark.createDataFrame(sets, schema), Fraction(4, 5), workspace
        )
        assert_rows_equal(
            build_clique_links(cliques), [(set_id, 0, 18) for set_id in range(10)]
        )


def test_keeps_one_row_per_component_and_compares_long_texts_in_full(spark):
    generator = TextGenerator(1)
    long_text = generator.text(60_000)
    rows = [
        (3, long_text),
        (2, generator.edited(long_text, 20)),
        (1, f"{long_text} {generator.text(30_000)}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), list(set(rows[1:])))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
