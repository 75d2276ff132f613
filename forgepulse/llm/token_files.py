"""A tokenised corpus stored as a folder of compressed shards, ordered by document id.

Each task attempt writes a uniquely named shard. The manifest is written last and lists only the
shards of successful attempts, so orphaned files from a lost executor are never read.
"""

import json
import os
from itertools import accumulate, chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.llm.corpus import sanitize_text
from forgepulse.llm.patched_frames import PERCENTILE
from forgepulse.llm.ragged import lengths_to_offsets, to_lists
from forgepulse.llm.storage import resolve_filesystem
from forgepulse.llm.token_shards import IDS_PER_STEP, ShardReader, ShardWriter
from forgepulse.llm.tokenizing import Encoder
from forgepulse.session import session_settings

MANIFEST = "manifest.json"

# Larger shards improve the hit rate of the encoder's word cache.
SHARD_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20

# Spark samples sort keys to compute range partition bounds, so the keys must be short.
_KEY_CHARACTERS = 64


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    percentile: float = PERCENTILE,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each range partition becomes one shard. Spark coalesces small partitions up to about
    ``shard_bytes`` of compressed text, while keeping at least one per core. ``percentile`` is the
    share of a block's token ids that must fit its bit width. Raises ``FileExistsError`` if the
    folder already contains a corpus.

    A null or empty text encodes to just ``end_id``. Rows are not deduplicated. Null document ids
    sort first. Rows with the same id are ordered by text prefix and then by text hash, and may
    span shards. Empty input produces a manifest with no shards.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.contains(MANIFEST):
        raise FileExistsError(f"{folder.path} already holds token files")
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    folder.create()
    uri = folder.uri

    def write_shard(batches):
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:07d}-{uuid4().hex}.pfor"
        filesystem, root = resolve_filesystem(uri)
        with filesystem.open_output_stream(f"{root}/{name}") as file:
            writer = ShardWriter(file, percentile)
            for batch in chain([first_batch], batches):
                ids, lengths = encoder.encode(batch["text"])
                writer.append(
                    batch["doc_id"],
                    np.insert(ids, lengths.cumsum(), end_id),
                    lengths + 1,
                )
            n_tokens, n_documents = writer.finish()
        del encoder
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {"name": [name], "tokens": [n_tokens], "documents": [n_documents]}
        )

    spark_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shard_bytes),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    }
    with session_settings(docs.sparkSession, spark_conf):
        shards = _range_sort_documents(docs).mapInArrow(
            write_shard, "name string, tokens long, documents long"
        )
        shard_rows = shards.collect()
    manifest = {
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shard_rows)],
    }
    folder.write_text(MANIFEST, json.dumps(manifest, indent=1))


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is an array of longs or, with
    ``as_bytes``, little-endian unsigned 32-bit integers as a training loop would memory-map them.
    """
    folder = Folder(spark, path)
    shards = json.loads(folder.read_text(MANIFEST))["shards"]
    shard_offsets = list(accumulate((shard["tokens"] for shard in shards), initial=0))
    uri = folder.uri
    to_column = _as_bytes if as_bytes else _as_lists

    def read_shards(batches):
        filesystem, root = resolve_filesystem(uri)
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(
                f"{root}/{shards[shard_index]['name']}"
            ) as file:
                reader = ShardReader(file)
                _, batch_starts = np.unique(
                    reader.offsets[:-1] // IDS_PER_STEP, return_index=True
                )
                for start, stop in zip(
                    batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
                ):
                    offsets = reader.offsets[start : stop + 1]
                    ids, lengths = reader.read(offsets[0], offsets[-1]), np.diff(
                        offsets
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:stop],
                            "start": shard_offsets[shard_index] + offsets[:-1],
                            "n_tokens": lengths,
                            "ids": to_column(ids, lengths),
                        }
                    )

    ids_type = "binary" if as_bytes else "array<long>"
    return spark.range(len(shards), numPartitions=max(len(shards), 1)).mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def write_and_checksum_tokens(
    docs: DataFrame, path: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and read them back, with a checksum ``ids_crc32`` in place of the ids."""
    write_token_files(docs, path, tokenizer_file)
    tokenized_docs = read_token_files(docs.sparkSession, path, as_bytes=True)
    return tokenized_docs.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _range_sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort, salting with the input partition id to split skewed keys."""
    sort_keys = ["doc_id", F.substring("text", 1, _KEY_CHARACTERS), "version"]
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumns({"version": F.xxhash64("text"), "input": F.spark_partition_id()})
        .repartitionByRange(*sort_keys, "input")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
    )


def _as_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_lists(ids.astype(np.int64), lengths)


def _as_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
