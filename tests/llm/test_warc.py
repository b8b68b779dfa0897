import base64
import datetime
import gzip
import hashlib
import io
import random
import shutil

import pytest

from shoprelay.llm.warc import list_archives, read_warc, write_warc
from shoprelay.llm.warc_records import WarcRecordReader, member
from tests.helpers import NO_BROADCAST, rows, settings
from tests.llm.corpora import with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime.datetime(2025, 6, 1, 12, tzinfo=datetime.UTC)

VALID_MEMBER = member({"WARC-Type": "resource"}, b"sound", 6)


def read(data):
    return [
        (record.payload, record.error) for record in WarcRecordReader(io.BytesIO(data))
    ]


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


def test_reader_frames_records_by_content_length_and_reports_offsets():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(300_000),
        b"0" * 2**22,
    ]
    members = [member({}, block, 6) for block in blocks]
    records = list(WarcRecordReader(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(4)
    ]


# These corrupt records are synthetic.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_modified_member(b"sound", b"round"), "bad_block_digest"),
        (
            make_modified_member(
                b"WARC-Type", b"WARC-Payload-Digest: sha1:AA\r\nWARC-Type"
            ),
            "bad_payload_digest",
        ),
        (make_modified_member(b"Length: 5", b"Length: 4"), "bad_length"),
        (make_modified_member(b"Length: 5", b"Length: 50"), "bad_length"),
        (make_modified_member(b"Length: 5", b"Length: -5"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (VALID_MEMBER[:-6] + b"\0\0" + VALID_MEMBER[-4:], "bad_gzip"),
        (b"stray \x1f\x8b\x08 bytes" * 5000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    assert [
        record_error for _, record_error in read(VALID_MEMBER + damaged + VALID_MEMBER)
    ] == [None, error, None]


def test_truncated_archive_yields_its_complete_records():
    assert read(VALID_MEMBER + VALID_MEMBER[:-9]) == [
        (b"sound", None),
        (None, "truncated"),
    ]
    assert read(b"") == []


def test_reader_accepts_third_party_header_and_digest_formats():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest:\r\n SHA-256:{digest}\r\ncontent-length:3"
    text = f"{header}\r\n\r\nabc\r\n\r\n"
    assert read(gzip.compress(text.encode())) == [(b"abc", None)]


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    long_html = "é" * 3_000_000
    pages = [
        (1, "u/1", "twin"),
        (3, "u/3", "twin"),
        (None, "u/0", "twin"),
        (4, None, None),
    ]
    pages += [
        (5, "u/ 5\r\n", ""),
        (6, "u/6", long_html),
        (7, "u/7", "same"),
        (7, "u/7", "same"),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "response", "content"
    )
    with settings(spark, NO_BROADCAST):
        records = read_warc(
            write_warc(pages_df, str(tmp_path / "a b"), NOON, max_file_bytes=1)
        )
    assert rows(records, "page_id", "url", "record_type", "payload") == [
        (1, "u/1", "revisit", b""),
        (3, "u/3", "response", b"twin"),
        (4, "about:blank", "revisit", b""),
        (5, "u/%205%0D%0A", "response", b""),
        (6, "u/6", "response", long_html.encode()),
        (7, "u/7", "response", b"same"),
        (7, "u/7", "response", b"same"),
        (None, "u/0", "revisit", b""),
    ]
    assert records.select("record_id").distinct().count() == len(pages)
    by_page = {record.page_id: record for record in records.drop("payload").collect()}
    assert by_page[1].refers_to == by_page[3].record_id
    digest = base64.b32encode(hashlib.sha1(b"twin").digest()).decode()
    assert by_page[1].payload_digest == f"sha1:{digest}"
    assert by_page[1].date == "2025-06-01T12:00:00Z"
    assert len(list(tmp_path.rglob("*.warc.gz"))) == len(pages)


def test_ignores_unlisted_archives_and_strict_read_fails_on_corruption(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "tiny"), (2, "b", "tiny")], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path), NOON, min_revisit_bytes=5)
    (archive,) = (tmp_path / "archives").iterdir()
    orphaned_archive = shutil.copy(archive, archive.with_name("lost.warc.gz"))
    orphaned_archive.write_bytes(archive.read_bytes()[:-20])
    listed_archives = list_archives(spark, str(tmp_path))
    assert rows(read_warc(listed_archives), "record_type") == [("response",)] * 2

    all_archives = list_archives(spark, str(archive.parent))
    assert rows(read_warc(all_archives, strict=False), "error") == [
        ("truncated",),
        *[(None,)] * 3,
    ]
    with pytest.raises(Exception, match="truncated"):
        read_warc(all_archives).collect()


def test_empty_input_round_trips(spark, tmp_path):
    assert read_warc(
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), NOON)
    ).isEmpty()
