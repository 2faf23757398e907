"""Tests for WARC round trips and replica audits. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crowdtone.llm.fixity import audit_replica, build_tree
from crowdtone.llm.warc import read_warc, write_warc
from crowdtone.operators.shaping import create_local_df
from tests.llm.corpora import sort_rows
from tests.support import collect_records, rows

ODD_PAGES = [
    (
        1,
        "https://example.org/é a\r\nContent-Length: 0",
        "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (2, None, None),
    (None, "https://example.org/", ""),
    *[(3, "https://example.org/twice", "same")] * 2,
    (4, "https://example.org/long", "long " * 1_000_000),
]


def create_pages_df(spark, pages):
    df = create_local_df(spark, pages, "page_id bigint, url string, html string")
    return df.withColumns(dict.fromkeys(("file", "offset", "date"), F.lit("theirs")))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive of five files, each spanning several 64 KiB ranges."""
    rng = random.Random(0)
    pages = [
        (page_id, f"https://example.org/{page_id}", rng.randbytes(3000).hex())
        for page_id in range(250)
    ]
    return write_warc(
        create_pages_df(spark, pages).coalesce(1),
        str(tmp_path_factory.mktemp("warc")),
        file_bytes=200_000,
    )


@pytest.fixture(scope="module")
def tree(spark, archive):
    return build_tree(spark, archive)


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_path = write_warc(
        create_pages_df(spark, ODD_PAGES),
        f"{tmp_path}/an archive",
        datetime(2024, 3, 9, tzinfo=timezone.utc),
    )
    actual = read_warc(spark, archive_path).toArrow()
    expected = sort_rows(
        (page_id, (html or "").encode(), "intact") for page_id, _, html in ODD_PAGES
    )
    assert rows(actual, "page_id", "content", "status") == expected
    assert {
        ("https://example.org/%C3%A9%20a%0D%0AContent-Length:%200",),
        ("about:blank",),
    } < set(rows(actual, "url"))
    for file in Path(archive_path).glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: resource\r\n"
        )


def test_reader_validates_third_party_records_and_resumes_after_corrupt_bytes(
    spark, tmp_path
):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 4\r\n\r\n"
        % digest
    )
    valid, tampered = (
        gzip.compress(header + body + b"\r\n\r\n") for body in (b"body", b"BODY")
    )
    partial_gzip_headers = valid[:3] * 9000
    segments = [
        (valid, "intact"),
        (partial_gzip_headers, "unreadable"),
        (tampered, "inconsistent"),
        (valid[:-1], "unreadable"),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a b.warc.gz").write_bytes(
        b"".join(raw_bytes for raw_bytes, _ in segments)
    )
    actual = rows(read_warc(spark, str(tmp_path)), "offset", "file", "length", "status")
    assert [row[1:] for row in actual] == [
        ("crawl/a b.warc.gz", len(raw_bytes), status) for raw_bytes, status in segments
    ]


def test_identical_replica_has_same_root_hash_and_no_findings(
    spark, archive, tree, tmp_path
):
    replica_tree = build_tree(spark, str(shutil.copytree(archive, tmp_path / "copy")))
    assert replica_tree.root() == tree.root() is not None
    assert audit_replica(tree, replica_tree).isEmpty()


def test_audit_locates_each_type_of_corruption(spark, archive, tree, tmp_path):
    file_names = sorted(path.name for path in Path(archive).glob("*.warc.gz"))
    sorted_leaves = collect_records(tree.level(0).orderBy("offset"))
    leaves_by_file = [
        [leaf for leaf in sorted_leaves if leaf["file"] == name] for name in file_names
    ]
    bit_flipped, truncated, record_removed, intact, _ = (
        bytearray(Path(archive, name).read_bytes()) for name in file_names
    )
    bit_flipped[leaves_by_file[0][5]["offset"] + 500] ^= 1
    # This byte is part of a gzip timestamp, which no checksum inside the file covers.
    bit_flipped[leaves_by_file[0][40]["offset"] + 4] ^= 1
    del truncated[leaves_by_file[1][-2]["offset"] + 10 :]
    del record_removed[
        leaves_by_file[2][-2]["offset"] : leaves_by_file[2][-1]["offset"]
    ]
    for name, content in [
        *zip(file_names, (bit_flipped, truncated, record_removed, intact)),
        ("stray.warc.gz", b"stray"),
    ]:
        (tmp_path / name).write_bytes(content)

    def make_finding(file_index, record_index, kind, replica_status):
        leaf = leaves_by_file[file_index][record_index]
        return leaf["file"], leaf["offset"], leaf["page_id"], kind, replica_status

    findings_df = audit_replica(tree, build_tree(spark, str(tmp_path)))
    assert rows(
        findings_df, "file", "offset", "page_id", "finding", "replica_status"
    ) == [
        make_finding(0, 5, "changed", "unreadable"),
        make_finding(0, 40, "changed", "intact"),
        make_finding(1, -2, "changed", "unreadable"),
        make_finding(1, -1, "missing", None),
        make_finding(2, -2, "missing", None),
        make_finding(2, -1, "moved", "intact"),
        *[
            make_finding(4, record_index, "missing", None)
            for record_index in range(len(leaves_by_file[4]))
        ],
        ("stray.warc.gz", None, None, "unexpected", "unreadable"),
    ]


def test_audit_of_empty_replica_reports_all_records_missing(spark, tree):
    empty_tree = build_tree(spark, write_warc(create_pages_df(spark, [])))
    assert empty_tree.root() is None and audit_replica(empty_tree, empty_tree).isEmpty()
    assert rows(audit_replica(tree, empty_tree), "finding") == [("missing",)] * 250
