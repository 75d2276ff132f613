"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical shingle sets.
2. Prune sets with too many unshared shingles (those found in no other set). This removes most
   sets in a typical corpus and needs only part of each set.
3. Sort the remaining sets' shingles in one global order, rarest first. The first common shingle
   of two similar sets falls within a short prefix of both (prefix filtering).
4. Merge *equivalent sets*, which have the same size and differ only in unshared shingles. Any
   number of pages from one template then cost the same as a single page.
5. Assign each prefix shingle to a leader, the first set that contains it. Sets join the *candidate
   groups* of their prefix shingles' leaders, so near-duplicates are grouped together a few times
   rather than once per shingle.
6. In a group too large for one task, sets that are provably pairwise similar form a *clique*; see
   ``cliques``. Its link count follows from its size, so members are compared only to non-members.
7. Index each group's sets in a trie and probe it for matches; see ``prefix_tree``. Large groups
   are split into blocks. A pair is counted only under the leader of its first common shingle, and
   a task returns one row per set instead of emitting the pairs.

Shingles are compared by 56-bit hashes and whole sets by 128-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.components import find_component_roots
from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.cliques import find_cliques, build_clique_links
from forgepulse.llm.corpus import (
    DOC_KEY,
    doc_key,
    unique_column_name,
    sanitize_text,
    exclude_documents,
    workspace,
)
from forgepulse.llm.prefix_tree import PrefixTree
from forgepulse.llm.ragged import from_lists, to_lists
from forgepulse.llm.shingles import SHINGLE_BITS, compute_shingle_sets
from forgepulse.operators.skew import broadcast_if_small, skew_aware_join
from forgepulse.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of shingles per block. A task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 17

# Fixed overhead per set, in shingles. This also bounds the number of small sets in a block.
_SET_OVERHEAD = 128


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with similarity of at least ``threshold`` and find the connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per document with
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component), ``n_links``
    (the number of similar documents), ``kept`` (true for each component's first document),
    ``n_rows`` and ``doc_key``. If ``count_links`` is false, ``n_links`` is omitted. The components
    are the same, but comparisons between documents known to be connected can be skipped.

    A text shorter than ``shingle_words`` yields one shingle. A null text, or one without words, has
    no shingles or links. Rows with the same id and text count as one document, with the row count
    in ``n_rows``. Null ids never identify a component. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(doc_key(), sanitize_text())
    with workspace(docs.sparkSession) as scratch:
        profiles = scratch.store(_build_set_profiles(texts, shingle_words, min_jaccard))
        doc_digests = scratch.store(
            profiles.groupBy("doc_key", "digest", "size").agg(
                F.count("*").alias("n_rows")
            )
        )
        sets = scratch.store(_deduplicate_sets(doc_digests))
        candidates = scratch.store(_filter_candidates(sets, profiles, min_jaccard))
        scratch.release(profiles)

        shingled = scratch.store(_shingle_candidates(candidates, texts, shingle_words))
        sorted_sets = scratch.store(
            _sort_shingles_by_frequency(shingled, candidates, min_jaccard)
        )
        scratch.release(shingled)
        merged = scratch.store(_merge_equivalent_sets(sorted_sets))
        groups = scratch.store(_assign_candidate_groups(merged, min_jaccard))
        oversized = _find_oversized_groups(groups, merged, block_shingles)
        cliques = find_cliques(
            oversized, min_jaccard, scratch, only_connected=not count_links
        )
        matches = _search(
            _assign_block_pairs(groups, merged, cliques, block_shingles), min_jaccard
        )
        links = scratch.store(matches.unionByName(build_clique_links(cliques)))
        roots = find_component_roots(links.drop("linked"), scratch)
        linked = scratch.store(
            _resolve_linked_sets(sorted_sets, merged, links, roots, min_jaccard)
        )
        doc_clusters = _assign_document_clusters(
            doc_digests, _build_clusters(sets, linked)
        )
        return materialize(
            doc_clusters if count_links else doc_clusters.drop("n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, count_links=False
    )
    deduplicated = exclude_documents(docs, clusters.filter("NOT kept"))
    if clusters.filter("kept AND n_rows > 1").isEmpty():
        return deduplicated
    key_col = unique_column_name(docs, "doc_key")
    return (
        deduplicated.withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _min_overlap_sql(size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum number of shingles a set must share with any match."""
    return f"(({size}) * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``head`` of each document's shingle set.

    If a match may lack at most ``s`` shingles, the head holds the ``2 * s + 1`` smallest hashes.
    """

    def profile_chunk(chunk):
        sets = compute_shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lengths = np.minimum(2 * max_missing + 1, sizes)
        heads = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        return {
            "doc_key": chunk["doc_key"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "head": to_lists(heads, lengths),
        }

    return map_chunks(
        texts, profile_chunk, f"{DOC_KEY}, size long, digest binary, head array<long>"
    )


def _deduplicate_sets(doc_digests: DataFrame) -> DataFrame:
    # Order documents by id, nulls last.
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("is_nameless"), "doc_key")
    return (
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _filter_candidates(
    sets: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets whose head overlaps enough with other heads for a match to be possible.

    If a match may lack ``s`` of a set's shingles, the ``s + 1`` smallest common shingles are in
    the set's head. The smallest possible match has the smallest ``s``, which gives the bound.
    """
    set_hash = F.xxhash64("digest").alias("owner")
    unshared_counts = (
        profiles.select(set_hash, "size", "head")
        .select("owner", "size", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("owner", "size")),
            F.max("owner").alias("last"),
        )
        .filter("owner = last")
        .groupBy("owner", "size")
        .agg(F.count("*").alias("unshared"))
    )
    overlap = _min_overlap_sql("size", threshold)
    head_length = F.expr(f"least(2 * (size - ({overlap})) + 1, size)")
    min_shared = F.expr(
        f"least({overlap} - ({_min_overlap_sql(overlap, threshold)}) + 1, {overlap})"
    )
    return (
        sets.select("*", set_hash)
        .join(unshared_counts, ["owner", "size"], "left")
        .filter(head_length - F.coalesce("unshared", F.lit(0)) >= min_shared)
        .select("set_id", "size", "copies", "first.doc_key")
    )


def _shingle_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_chunk(chunk):
        sets = compute_shingle_sets(chunk["text"], shingle_words)
        shingle_lists = to_lists(np.concatenate(sets), list(map(len, sets)))
        return {"set_id": chunk["set_id"], "shingles": shingle_lists}

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_key", "set_id")), "doc_key"
    )
    return map_chunks(
        candidate_texts.select("set_id", "text"),
        shingle_chunk,
        "set_id long, shingles array<long>",
    )


def _sort_shingles_by_frequency(
    shingled: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sort each set's shared shingles, rarest first, with log frequency packed in the high bits."""
    postings = shingled.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", F.floor(3 * F.log2("count")).alias("frequency"))
    )
    ranked_shingle = F.shiftleft("frequency", SHINGLE_BITS) + F.col("shingle")
    return (
        skew_aware_join(postings, frequencies, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set(ranked_shingle)).alias("shingles"))
        .join(candidates.drop("doc_key"), "set_id")
        .filter(f"size(shingles) >= {_min_overlap_sql('size', threshold)}")
    )


def _merge_equivalent_sets(sorted_sets: DataFrame) -> DataFrame:
    return sorted_sets.groupBy("shingles", "size").agg(
        F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")
    )


def _assign_candidate_groups(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per set and ``leader``, with the prefix shingles linking them as ``openers``."""
    prefix = f"slice(shingles, 1, int(size(shingles) - ({_min_overlap_sql('size', threshold)}) + 1))"
    postings = sorted_sets.select(
        "set_id",
        (F.size("shingles") + _SET_OVERHEAD).alias("weight"),
        F.expr(prefix).alias("prefix"),
    ).select("set_id", "weight", F.explode("prefix").alias("shingle"))
    leaders = (
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("leader"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    return (
        skew_aware_join(postings, leaders, "shingle")
        .groupBy("leader", "set_id", "weight")
        .agg(F.collect_list("shingle").alias("openers"))
    )


def _find_oversized_groups(
    groups: DataFrame, sorted_sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the sets in groups exceeding one block, each with its largest group as ``crowd``."""
    sizes = groups.groupBy("leader").agg(F.sum("weight").alias("total"))
    return (
        skew_aware_join(groups, sizes.filter(F.col("total") > block_shingles), "leader")
        .groupBy("set_id")
        .agg(F.max(F.struct("total", "leader"))["leader"].alias("crowd"))
        .join(sorted_sets, "set_id")
    )


def _assign_block_pairs(
    groups: DataFrame, sorted_sets: DataFrame, cliques: DataFrame, block_shingles: int
) -> DataFrame:
    """Partition each group into blocks and replicate each set to every pair containing its block.

    A group's largest clique gets dedicated blocks with negative ids, which are never paired with
    each other. A set that belongs to no clique gets a singleton clique with a unique id.
    """

    def count_blocks(weight: Column, sets: Column) -> Column:
        return F.least(F.ceil(weight / block_shingles), sets)

    memberships = skew_aware_join(
        groups, cliques.select("set_id", "clique"), "set_id", "left"
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "sets", "clique"))
    )
    inner_weight, inner_sets = (
        F.coalesce(largest_clique[name], F.lit(0)) for name in ("weight", "sets")
    )
    layouts = (
        memberships.groupBy("leader", "clique")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("sets"))
        .groupBy("leader")
        .agg(
            largest_clique["clique"].alias("main"),
            count_blocks(inner_weight, inner_sets).alias("inner"),
            count_blocks(
                F.sum("weight") - inner_weight, F.sum("sets") - inner_sets
            ).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    is_inner = F.col("clique") == F.col("main")
    set_hash = F.xxhash64("set_id")
    block = F.when(is_inner, -1 - F.pmod(set_hash, "inner")).otherwise(
        F.pmod(set_hash, "outer")
    )
    paired_blocks = F.sequence(
        F.when(is_inner, 0).otherwise(-F.col("inner")), F.col("outer") - 1
    )
    return (
        skew_aware_join(memberships, layouts, "leader")
        .join(sorted_sets, "set_id")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("other"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("clique", F.coalesce("clique", -1 - F.col("set_id")))
        .drop("weight", "main", "inner", "outer", "other")
    )


def _search(block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``linked`` document count and component representative per block pair.

    Links within a clique are excluded.
    """

    def search_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        set_ids, blocks, sizes, copies, cliques = (
            table[name].to_numpy()
            for name in ("set_id", "block", "size", "copies", "clique")
        )
        indexed, probes = (np.flatnonzero(blocks == block.as_py()) for block in key[1:])
        shingles, lengths = from_lists(table["shingles"])
        vocabulary, ranks = np.unique(shingles, return_inverse=True)
        is_group_shingle = np.zeros(len(vocabulary), bool)
        is_group_shingle[
            np.searchsorted(vocabulary, from_lists(table["openers"])[0])
        ] = True
        tree = PrefixTree(np.split(ranks, lengths.cumsum()[:-1]), sizes, indexed)

        link_counts = np.zeros_like(copies)
        component_ids = set_ids.copy()
        for probe, matches in (
            tree.search(probes, threshold, is_group_shingle) if len(probes) else ()
        ):
            matches = matches[cliques[matches] != cliques[probe]]
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            if (component_ids[matches] != component_ids[probe]).any():
                component_ids[np.isin(component_ids, component_ids[matches])] = (
                    component_ids[probe]
                )
        result = pa.table(
            {"vertex": set_ids, "neighbour": component_ids, "linked": link_counts}
        )
        return result.filter(link_counts > 0)

    return block_pairs.groupBy("leader", "low", "high").applyInArrow(
        search_block_pair, "vertex long, neighbour long, linked long"
    )


def _resolve_linked_sets(
    sorted_sets: DataFrame,
    merged: DataFrame,
    links: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``linked`` document count and component ``root`` of each set that matches others.

    Equivalent sets have the same external links and overlap each other only in the listed shingles.
    """
    equivalence_key = F.array(
        *(F.xxhash64(F.lit(salt), "size", "shingles") for salt in range(2))
    )
    intersection_size = F.size("shingles").cast("long")
    union_size = 2 * F.col("size") - intersection_size
    are_similar = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    external_links = (
        links.groupBy("vertex")
        .agg(F.sum("linked").alias("outside"))
        .join(roots, "vertex")
    )
    equivalence_classes = merged.select(
        equivalence_key.alias("twins"),
        F.col("set_id").alias("vertex"),
        F.when(are_similar, F.col("copies")).alias("inside"),
    ).join(external_links, "vertex", "left")
    return (
        skew_aware_join(
            sorted_sets.select(equivalence_key.alias("twins"), "set_id", "copies"),
            equivalence_classes,
            "twins",
        )
        .selectExpr(
            "set_id",
            "coalesce(root, vertex) AS root",
            "coalesce(outside, 0) + coalesce(inside - copies, 0) AS linked",
        )
        .filter("linked > 0")
    )


def _build_clusters(sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Return each set's per-document link count and the ``first`` document of its component."""
    representatives = (
        linked.join(sets, "set_id")
        .groupBy("root")
        .agg(F.min("first").alias("earliest"))
    )
    return sets.join(
        skew_aware_join(linked, representatives, "root"), "set_id", "left"
    ).select(
        "digest",
        F.coalesce("earliest", "first")["doc_key"].alias("first"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
    )


def _assign_document_clusters(doc_digests: DataFrame, clusters: DataFrame) -> DataFrame:
    representative = F.coalesce("first", "doc_key")
    return skew_aware_join(doc_digests, clusters, "digest", "left").select(
        "doc_key.doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative == F.col("doc_key")).alias("kept"),
        "n_rows",
        "doc_key",
    )
