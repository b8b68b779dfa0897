"""Write pages to WARC archives with payload deduplication, and read the archives back.

Tasks stream the files through PyArrow filesystems, so the folder must be on storage that PyArrow
supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoprelay.llm.batches import SLICE_BYTES, slices
from shoprelay.llm.frames import CheckpointStore, text_or_empty, with_joined_columns
from shoprelay.llm.warc_records import (
    WarcRecord,
    WarcRecordReader,
    member,
    format_sha1_digest,
)
from shoprelay.operators.joins import lookup_join
from shoprelay.storage.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 256 << 20,
    level: int = 4,
) -> DataFrame:
    """Write a WARC record for each (`page_id`, `url`, `html`) row and return the archive manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records. Rows tied for that id are all responses, and null ids sort
    first. Duplicate rows get distinct record ids, and payloads are never truncated. A null URL is
    written as `about:blank`, and whitespace in a URL is percent-encoded. Other columns are ignored,
    and empty input produces no archives.

    Each task attempt writes its own files. Only files from successful attempts are returned and
    saved in `<folder>/manifest`, so executor failures cannot drop or duplicate records.
    """
    spark = pages.sparkSession
    root = Folder(spark, folder)
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    join_keys = {"page_id": F.col("page_id"), "content": F.sha2("payload", 256)}
    write_partition = partial(
        _write_archives,
        uri=(root / "archives").uri(),
        date=captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        max_file_bytes=max_file_bytes,
        level=level,
    )
    with CheckpointStore(spark) as checkpoints:
        # Group only the digests by content. Payloads are then joined by page to avoid skew.
        digests = pages.where(F.length("payload") >= min_revisit_bytes).withColumns(
            join_keys
        )
        digests = checkpoints.table(digests.drop("payload"))
        latest = digests.groupBy("content").agg(
            F.max(F.struct("page_id", "url")).alias("response")
        )
        revisits = lookup_join(
            digests.select(*join_keys).distinct(), latest, "content", how="inner"
        )
        revisits = checkpoints.table(revisits.where("NOT page_id <=> response.page_id"))
        joined = with_joined_columns(
            pages, revisits, join_keys, lambda match: {"response": match.response}
        )
        manifest = joined.mapInArrow(write_partition, from_arrow_schema(ARCHIVE_SCHEMA))
        manifest.write.parquet((root / "manifest").path)
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's `path` from the manifest, falling back to a recursive `.warc.gz` listing."""
    root = Folder(spark, folder)
    if root.exists("manifest"):
        return root.read_parquet(["manifest"], from_arrow_schema(ARCHIVE_SCHEMA))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder, pathGlobFilter="*.warc.gz").selectExpr(
        "_metadata.file_path AS path"
    )


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archive at each `path` into `RECORD_SCHEMA` rows, using as many tasks as archives.

    Each record's length and digests are verified. An invalid record fails the read if `strict` is
    set, and is otherwise reported in the `error` column. A revisit record has an empty payload; its
    `refers_to` is the `record_id` of the record that holds the payload.
    """
    paths = archives.select("path").repartition(max(archives.count(), 1))
    records = paths.mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _target(url: str | None) -> str:
    return re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {_target(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_pages(pages: Iterable[dict], date: str, level: int) -> Iterator[bytes]:
    # The upstream join leaves duplicate rows for a page adjacent, as groupby requires.
    for _, group in groupby(pages, lambda page: (page["page_id"], page["payload"])):
        seen_uris = set()
        for page in group:
            yield _encode_page(page, _target(page["url"]) in seen_uris, date, level)
            seen_uris.add(_target(page["url"]))


def _encode_page(page: dict, is_duplicate: bool, date: str, level: int) -> bytes:
    payload = page["payload"]
    response = page["response"]
    digest = format_sha1_digest(hashlib.sha1(payload).digest())
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if is_duplicate else _make_record_id(page, digest)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not response:
        return member(headers, http_headers + payload, level)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(response, digest),
        "WARC-Refers-To-Target-URI": _target(response["url"]),
        "WARC-Refers-To-Date": date,
    }
    return member(headers, http_headers, level)


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    max_file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    pages = (
        page
        for batch in batches
        for chunk in slices(batch)
        for page in chunk.to_pylist()
    )
    records = _encode_pages(pages, date, level)
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{filename}", None, buffer_size=1 << 20
        ) as archive:
            n_records = n_bytes = 0
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(record)
                if n_bytes >= max_file_bytes:
                    break
        yield pa.record_batch(
            [[f"{uri}/{filename}"], [n_records], [n_bytes]], schema=ARCHIVE_SCHEMA
        )


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as stream:
            yield from _to_record_batches(WarcRecordReader(stream), uri, strict)


def _to_record_batches(
    records: Iterable[WarcRecord], uri: str, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        if record.error and strict:
            raise ValueError(f"{uri} at byte {record.offset}: {record.error}")
        header_values = {
            column: record.headers.get(name) for column, name in _HEADER_COLUMNS.items()
        }
        rows.append({"path": uri, **vars(record), **header_values})
        n_bytes += len(record.payload or b"") + 1000
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
