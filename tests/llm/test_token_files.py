import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgepulse.llm import patched_frames
from forgepulse.llm.ragged import lengths_to_offsets
from forgepulse.llm.token_files import (
    MANIFEST,
    read_token_files,
    write_and_checksum_tokens,
    write_token_files,
)
from forgepulse.llm.token_shards import ShardReader, ShardWriter
from forgepulse.llm.tokenizing import Encoder
from forgepulse.session import session_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents

FRAGMENTS = [*" \n\t.,'sAé×5🙂語\xa0 \x85", "  ", "'ll", "word", "<|endoftext|>", "..."]


@settings(deadline=None, database=None)
@given(
    count=st.integers(0, 700),
    bits=st.integers(0, 32),
    outliers=st.floats(0, 0.5),
    percentile=st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip_preserves_values(count, bits, outliers, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(0, np.where(rng.random(count) < outliers, 1 << 32, 1 << bits))
    encoded, sizes = patched_frames.encode(values, percentile)
    decoded = patched_frames.decode(encoded.tobytes(), lengths_to_offsets(sizes)[:-1])
    assert decoded[:count].tolist() == values.tolist()


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 50_000 + np.arange(128) % 8
    values[5] = 2**32 - 1
    header_bytes = 7
    packed_bytes = 128 * 3 // 8
    exception_bytes = 1 + 4
    assert patched_frames.encode(values)[1].tolist() == [
        header_bytes + packed_bytes + exception_bytes
    ]


def test_shard_reader_supports_random_access_and_rejects_truncated_shards():
    ids = np.random.default_rng(1).integers(0, 50_000, 300_000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([7, None]), ids[:1_000], np.array([1, 999]))
    writer.append(pa.array([8]), ids[1_000:], np.array([299_000]))
    assert writer.finish() == (300_000, 3)

    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [7, None, 8]
    for start, stop in [
        (0, 1),
        (127, 129),
        (128, 256),
        (130_000, 140_001),
        (299_999, 300_000),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])
        ] == expected

    assert_token_ids_match()


def test_token_files_contain_all_rows_in_doc_id_order(spark, tokenizer_file, tmp_path):
    generator = TextGenerator(1)
    rows = [
        (generator.randrange(-999, 999), generator.text(30, "fr")) for _ in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (2**40, generator.text(80_000))]
    output_dir = tmp_path / "with space"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        checksums_df = write_and_checksum_tokens(
            documents(spark, rows), str(output_dir), tokenizer_file
        )
    assert len(json.loads((output_dir / MANIFEST).read_text())["shards"]) > 1
    (output_dir / "part-0000000-lost.pfor").write_bytes(
        b"made up: what a lost executor left"
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)
    assert_rows_equal(
        checksums_df,
        [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected],
    )


def test_empty_corpus_writes_no_shards_and_overwrite_is_rejected(
    spark, tokenizer_file, tmp_path
):
    assert write_and_checksum_tokens(
        documents(spark, []), str(tmp_path), tokenizer_file
    ).isEmpty()
    assert not [name for name in os.listdir(tmp_path) if name.endswith(".pfor")]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS), str(tmp_path), tokenizer_file
        )


@pytest.mark.parametrize("text", ["'the same row'", "concat('text ', id)"])
def test_skewed_doc_id_is_distributed_across_shards(
    spark, tmp_path, tokenizer_file, text
):
    docs_df = spark.range(8_000, numPartitions=8).selectExpr(
        "7 AS doc_id", f"{text} AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs_df, str(tmp_path), tokenizer_file)
    shards = json.loads((tmp_path / MANIFEST).read_text())["shards"]
    doc_counts = [shard["documents"] for shard in shards]
    assert sum(doc_counts) == 8_000 and max(doc_counts) <= 2_000
