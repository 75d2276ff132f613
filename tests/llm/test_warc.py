import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest

from forgepulse.llm.page_archive import archive_pages, read_archived_pages
from forgepulse.llm.warc_records import (
    build_gzip_member,
    serialize_record,
    scan_records,
    split_block,
)
from forgepulse.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import TextGenerator, pages
from tests.test_retries import fail_first_task_attempt

# Synthetic pages. The third URL attempts header injection; the last page attempts record injection.
PAGES = [
    (5, "http://a.test/5", "<p>é</p>"),
    (2, "http://b.test/2", "<p>é</p>"),
    (3, "http://a.test/\r\nWARC-Type: forged", None),
    (4, None, ""),
    (None, "http://a.test/nameless", "<p>é</p>"),
    (6, "http://a.test/6", TextGenerator(1).text(200_000)),
    (7, "http://a.test/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


def expected_index_row(page_id, refers_to=None):
    payload = (
        next(html for row_id, _, html in PAGES if row_id == page_id) or ""
    ).encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def parse_warc_records(content):
    return scan_records(io.BufferedReader(io.BytesIO(content)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "with space"
    archive_pages(pages(spark, [*PAGES, PAGES[1]]), str(path))
    return path


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, folder):
    responses = [expected_index_row(page_id) for page_id in (2, 2, 3, 6, 7)]
    expected = [
        *responses,
        expected_index_row(5, 2),
        expected_index_row(None, 2),
        expected_index_row(4, 3),
    ]
    assert_rows_equal(read_archived_pages(spark, str(folder)), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive_pages(pages(spark, PAGES[:4]), str(tmp_path), min_revisit_bytes=1)
    revisits_df = read_warc(spark, str(tmp_path), where="record_type = 'revisit'")
    assert collect_rows(revisits_df, "page_id", "refers_to_uri", "payload") == [
        (5, PAGES[1][1], b"")
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).isEmpty()


def test_predicate_pushdown_matches_sql_semantics(spark, folder):
    columns = ["record_type", "page_id", "target_uri", "refers_to"]
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, str(folder), columns).toArrow()
    )
    for condition in (
        "record_type = 'response' AND page_id > 2 AND page_id <= 6",
        "NOT page_id IN (2, 3) AND target_uri LIKE 'http://a.%'",
        "NOT page_id <=> 5 AND refers_to IS NOT NULL AND NOT target_uri LIKE '%blank'",
    ):
        pushdown_df = read_warc(spark, str(folder), columns, condition)
        assert "Filter (" not in get_physical_plan(pushdown_df)
        assert collect_rows(pushdown_df)
        assert_rows_equal(pushdown_df, unfiltered_df.filter(condition))


def test_filters_on_same_dataframe_are_independent(spark, folder):
    records_df = read_warc(spark, str(folder), ["page_id"], where="page_id > 2")
    union_df = records_df.filter("page_id < 4").union(records_df.filter("page_id > 6"))
    assert_rows_equal(union_df, [(3,), (7,)])
    assert records_df.count() == 5


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    response_member, request_member = (
        build_gzip_member(
            serialize_record(
                {"WARC-Type": record_type}, TextGenerator(1).text(5_000).encode()
            ),
            6,
        )
        for record_type in ("response", "request")
    )
    # Corrupt the request record well past its headers so that they remain readable.
    (tmp_path / "a.warc.gz").write_bytes(
        request_member[:-200] + bytes(200) + response_member
    )
    assert (
        read_warc(spark, str(tmp_path), where="record_type = 'response'").count() == 1
    )
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(Exception, match="damaged archive .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_retried_tasks_write_records_exactly_once_to_size_limited_files(
    spark, tmp_path
):
    records_df = spark.range(300, numPartitions=2).selectExpr("id AS page_id")
    write_warc(fail_first_task_attempt(records_df), str(tmp_path), file_bytes=2_000)
    assert_rows_equal(read_warc(spark, str(tmp_path), ["page_id"]), records_df)
    assert max(path.stat().st_size for path in tmp_path.glob("part-*")) < 2_200


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: build_gzip_member(records[0], 1) + gzip.compress(records[1]),
        lambda records: gzip.decompress(
            b"".join(build_gzip_member(record, 1) for record in records)
        ),
    ],
    ids=["plain", "one member", "a member each", "mixed members", "unzipped by gzip"],
)
def test_parses_third_party_archives(pack):
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    message += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    content = pack(
        [
            b"WARC/1.0\r\nwarc-type: warc\r\n info\r\nContent-Length: 2\r\n\r\n\n\n\r\n\r\n",
            serialize_record({"Content-Type": "application/http"}, message),
        ]
    )
    records = parse_warc_records(content)
    assert next(records)[0]["warc-type"] == "warc info"
    headers, read_block = next(records)
    assert split_block(headers, read_block())[1] == b"abc"
    assert not list(records)
    with pytest.raises(EOFError):
        list(parse_warc_records(content[:-12]))


def test_small_files_share_partitions(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        ".d.warc": 9,
        "e": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        SCHEMA, {"path": tmp_path.as_uri(), "partition_bytes": 100}
    ).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]
