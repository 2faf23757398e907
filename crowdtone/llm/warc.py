"""Write pages to WARC files and read them back, tolerating corrupt data.

Files are ``.warc.gz`` with one gzip member per record, so a record can be read from its offset alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtone.llm.batches import CHUNK_BYTES, Batches, iter_chunks, map_batches
from crowdtone.llm.task_files import (
    create_file_atomically,
    create_output_folder,
    open_file,
)
from crowdtone.sources.files import Folder

DEFAULT_FILE_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_LEVEL = 4
_READ_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "status": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output: str | None = None,
    captured_at: datetime | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> str:
    """Write ``(page_id, url, html)`` rows as resource records and return the archive folder, which must be new.

    Rows are not deduplicated. A null ``html`` is written as empty content, a null ``url`` as ``about:blank``,
    and a null ``page_id`` omits the ID header. Each task writes files of about ``file_bytes``, with
    deterministic names so that a retry overwrites them.
    """
    archive = create_output_folder(pages.sparkSession, output)
    archive_uri = archive.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "html")
        )
        members = (
            gzip.compress(_serialize_record(date=date, **row), _GZIP_LEVEL, mtime=0)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with create_file_atomically(f"{archive_uri}/{name}") as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [name]})

    rows = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS html",
    )
    # Sort so that a retried task splits its rows into the same files as the failed attempt.
    rows = rows.sortWithinPartitions(*rows.columns)
    map_batches(rows, write_partition, "file string").write.save(
        format="noop", mode="append"
    )
    archive.write_text("_SUCCESS", "")
    return archive.path


def read_warc(
    spark: SparkSession, archive_path: str, with_content: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``archive_path``, returning one row per record or unreadable byte range.

    ``file``, ``offset``, ``length`` and ``sha256`` describe the stored bytes, which the rows cover without gaps.
    ``status`` is ``intact``, ``inconsistent`` (length or digest mismatch) or ``unreadable``.
    The other columns are ``record_id``, ``record_type``, ``url``, ``page_id`` and ``content``.
    """
    folder = Folder(spark, archive_path)
    archive_uri = folder.uri()

    def read_partition(batches: Batches) -> Batches:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_file(f"{archive_uri}/{quote(name)}") as stream:
                rows, first_offset = [], 0
                for row in _scan(stream):
                    rows.append(
                        row
                        | {"file": name}
                        | ({} if with_content else {"content": None})
                    )
                    if row["offset"] - first_offset > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, first_offset = [], row["offset"]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    # Only the paths are read here. Spark assigns files to tasks by size, and each task streams its files.
    listing = spark.read.load(
        archive_path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.select(
        F.substr("path", F.lit(len(folder.full_path()) + 2)).alias("file")
    )
    records = map_batches(
        files, read_partition, from_arrow_schema(_RECORDS_SCHEMA).toDDL()
    )
    records = records.withColumn("page_id", F.col("page_id").try_cast("long"))
    return records if with_content else records.drop("content")


def _serialize_record(page_id: int | None, url: str, html: bytes, date: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest} {date}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + html + _BLANK_LINE


def _scan(stream: BinaryIO) -> Iterator[dict]:
    offset, size = 0, stream.seek(0, io.SEEK_END)
    while offset < size:
        end, record = _decompress_member(stream, offset) or (
            _find_next_member(stream, offset + 1, size),
            b"",
        )
        hasher = hashlib.sha256()
        for start in range(stream.seek(offset), end, _READ_BYTES):
            hasher.update(stream.read(min(_READ_BYTES, end - start)))
        yield {
            "offset": offset,
            "length": end - offset,
            "sha256": hasher.hexdigest(),
            **_parse_record(record),
        }
        offset = end


def _decompress_member(stream: BinaryIO, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and content of the gzip member at ``offset``, or None if truncated or corrupt."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    parts = []
    try:
        while not decompressor.eof and (compressed := stream.read(_READ_BYTES)):
            parts.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    return (
        (stream.tell() - len(decompressor.unused_data), b"".join(parts))
        if decompressor.eof
        else None
    )


def _find_next_member(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the offset to resume from after corruption: the next valid gzip member, or the end of the file."""
    while offset < size:
        stream.seek(offset)
        magic_index = stream.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        if magic_index >= 0 and _decompress_member(stream, offset + magic_index):
            return offset + magic_index
        offset += magic_index + 1 if magic_index >= 0 else _READ_BYTES
    return size


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/"):
        return {"status": "unreadable"}
    header, _, body = record.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    content = body.removesuffix(_BLANK_LINE)
    is_valid = fields.get("content-length") == str(len(content)) and _digest_matches(
        fields.get("warc-block-digest", ""), content
    )
    return {
        "status": "intact" if is_valid else "inconsistent",
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("page-id"),
        "content": content,
    }


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check ``content`` against a hex or base32 digest such as ``sha1:ABC``. Unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
