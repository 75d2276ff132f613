import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from forgepulse.llm import block_naming
from forgepulse.llm.block_naming import find_exact_duplicates
from forgepulse.scratch import Workspace
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents, lower_ascii

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in set(rows):
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def test_texts_are_duplicates_iff_all_blocks_match(spark):
    generator = TextGenerator(1)
    texts = [
        "".join(generator.choices(["abab", "ABab", "baba", "a"], k=n % 7))
        for n in range(300)
    ]
    rows = [
        *enumerate([*texts, "École", "école", "ÉCOLE", "aaaé", "aaaè"]),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert_rows_equal(result_df.select(COLUMNS), list(reference_exact_dedup(rows)))


def test_distinguishes_long_texts_by_last_byte_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(block_naming, "_bucket", lambda: F.lit(0) * F.xxhash64("value"))
    long_text = TextGenerator(2).text(200_000)
    rows = [(1, long_text + "a"), (2, long_text + "b"), (3, long_text.upper() + "A")]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=400_000)
    assert_rows_equal(result_df.select(COLUMNS), list(reference_exact_dedup(rows)))


def test_skewed_duplicates_are_sorted_in_slices_without_python_udfs(spark, monkeypatch):
    rows = [
        (n, "copy of mine" if n % 3 else f"copy of {n // 6:04}") for n in range(3_000)
    ]
    plans = []
    slices = set()
    original_store = Workspace.store

    def store_spy(workspace, df):
        plans.append(get_physical_plan(df))
        stored_df = original_store(workspace, df)
        if "slice" in stored_df.columns:
            slices.update(collect_rows(stored_df.select("slice").dropna().distinct()))
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert_rows_equal(result_df.select(COLUMNS), list(reference_exact_dedup(rows)))
    assert len(slices) == 8
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_keeps_one_row_for_tied_ids_and_handles_empty_input(spark):
    tied_df = find_exact_duplicates(documents(spark, [(1, "a"), (1, "A"), (None, "a")]))
    assert_rows_equal(
        tied_df.select(COLUMNS[:4]),
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False)],
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
