"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id,
its *name*. Adjacent names are paired and the pairs named in the same way, halving each document
until one name remains. Equal names imply equal bytes: hashes are used only to partition values,
never to compare them. Everything runs as DataFrame operations, and texts are shuffled once.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from forgepulse.llm.corpus import doc_key, workspace
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Workspace, materialize
from forgepulse.session import get_shuffle_partitions

BLOCK_BYTES = 2048

# Values are sorted within hash buckets to avoid a global sort.
_BUCKETS = 1 << 16

# A bucket is skewed if it reaches both this block count and this multiple of the average.
_SKEW_MIN_BLOCKS = 500
_SKEW_FACTOR = 8
_SAMPLE_FRACTION = 0.05

_MAX_LEVELS = 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after ASCII lower-casing.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text, for comparing runs),
    ``identity`` (a content id valid only within this run) and ``doc_key``.

    Null text is treated as empty, and empty texts form one group. Rows with the same id and text
    count as one document. Null ids sort first. Exactly one document per group is kept, even if ids
    tie. Empty input produces an empty result.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    texts = docs.select("doc_id", "text")
    with workspace(docs.sparkSession) as scratch:
        content_ids = scratch.store(_compute_content_ids(texts, block_bytes, scratch))
        groups = content_ids.groupBy("identity").agg(
            F.max("doc_key").alias("keeper"), F.count("*").alias("group_size")
        )
        return materialize(
            skew_aware_join(content_ids, groups, "identity").select(
                "doc_key.doc_id",
                F.col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (F.col("doc_key") == F.col("keeper")).alias("kept"),
                "text_sha256",
                "identity",
                "doc_key",
            )
        )


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z, using ``lower`` as a fast path for pure ASCII text."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, scratch: Workspace
) -> DataFrame:
    """Compute each document's content id from its final name and the level that assigned it."""
    skewed_buckets = _find_skewed_buckets(
        _split_into_blocks(texts.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    )
    blocks = _split_into_blocks(texts, block_bytes).withColumn(
        "crowded", _bucket().isin(skewed_buckets)
    )
    names, max_width = _assign_names_by_rank(blocks, scratch)
    digests = names.filter("position = 0").select("doc_key", "text_sha256")
    levels = [names]
    while max_width > 1:
        names, max_width = _assign_names_by_rank(
            _pair_adjacent_names(names.filter("width > 1")), scratch
        )
        levels.append(names)
    ids_per_level = (
        names.filter("width = 1").select(
            "doc_key", (F.col("name") * _MAX_LEVELS + level).alias("identity")
        )
        for level, names in enumerate(levels)
    )
    return (
        reduce(DataFrame.union, ids_per_level)
        .distinct()
        .join(digests.distinct(), "doc_key")
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``value`` and ``position``, and its document's block count (``width``)."""
    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(block_bytes)
    )
    blocks = F.transform(starts, lambda start: F.substring("bytes", start, block_bytes))
    return (
        texts.select(doc_key(), text.cast("binary").alias("bytes"))
        .withColumns({"width": F.size(starts), "text_sha256": F.sha2("bytes", 256)})
        .select(
            "doc_key",
            "width",
            "text_sha256",
            F.posexplode(blocks).alias("position", "value"),
        )
        .withColumn("text_sha256", F.when(F.col("position") == 0, F.col("text_sha256")))
    )


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Pair adjacent names into the next level's values, padding an unpaired last name with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in range(2)
    )
    return names.groupBy(
        "doc_key",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
        # A pair cannot be more frequent than either half, so it is skewed only if both are.
        F.bool_and("crowded").alias("crowded"),
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("value"), F.lit(_BUCKETS))


def _find_skewed_buckets(sampled_blocks: DataFrame) -> list[int]:
    """Find buckets skewed by duplicate blocks. The result affects performance, not correctness."""
    sizes = dict(sampled_blocks.groupBy(_bucket()).count().collect())
    avg_size = sum(sizes.values()) / _BUCKETS
    threshold = max(_SKEW_MIN_BLOCKS * _SAMPLE_FRACTION, _SKEW_FACTOR * avg_size)
    return [bucket for bucket, size in sizes.items() if size >= threshold]


def _assign_names_by_rank(
    values: DataFrame, scratch: Workspace
) -> tuple[DataFrame, int]:
    """Replace each ``value`` with a ``name`` that encodes its bucket and rank.

    Skewed buckets are salted and first ranked per salt, which spreads duplicates across all tasks.
    One representative per value and salt is then sorted again to get the bucket-wide rank.

    Returns the named rows and the maximum ``width``.
    """
    num_salts = get_shuffle_partitions(values.sparkSession)
    salt = F.pmod(F.xxhash64("doc_key", "position"), F.lit(num_salts))
    salted_window = Window.partitionBy("bucket", "slice").orderBy("value")
    is_first = F.row_number().over(salted_window) == F.rank().over(salted_window)
    observation = Observation()
    ranked = scratch.store(
        values.withColumns(
            {"bucket": _bucket(), "slice": F.when(F.col("crowded"), salt)}
        )
        .withColumns(
            {
                "rank": F.dense_rank().over(salted_window),
                "value": F.when(F.col("crowded") & is_first, F.col("value")),
            }
        )
        .observe(
            observation,
            F.max("width").alias("widest"),
            F.bool_or("crowded").alias("crowded"),
        )
    )
    if observation.get["crowded"]:
        join_keys = ["bucket", "slice", "rank"]
        merged_rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
        rank_lookup = ranked.filter("value IS NOT NULL").select(
            *join_keys, merged_rank.alias("merged")
        )
        merged = skew_aware_join(
            ranked.filter("crowded").drop("value"), rank_lookup, join_keys
        )
        merged = scratch.store(
            merged.withColumn("rank", F.col("merged")).drop("merged")
        )
        ranked = ranked.filter("NOT crowded").drop("value").unionByName(merged)

    bucket_rank = F.col("rank").cast("long") * _BUCKETS + F.col("bucket")
    name = bucket_rank * 2 + F.col("crowded").cast("long")
    return ranked.withColumn("name", name), observation.get["widest"] or 0
