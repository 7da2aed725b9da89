"""Round-trip tests for WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from pricegap.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, values

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2026, 5, 24, 7, tzinfo=UTC)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_member(block: bytes, *fields: str, length: int | None = None) -> bytes:
    header = [
        "WARC/1.0",
        "warc-type: resource",
        *fields,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = random.Random(1).randbytes(3_000_000).hex()
    cases = [
        ((5, "https://a.example/ü x\r\nWARC-Type: request", warc_like_html), 2),
        ((2, None, warc_like_html), None),
        ((2, None, warc_like_html), None),
        ((None, "https://b.example/", warc_like_html), 2),
        ((7, "", None), None),
        ((8, "https://c.example/?q=1", ""), 7),
        ((9, "https://d.example/", large_html), None),
        ((None, None, "alone"), None),
    ]
    archive_dir = str(tmp_path / "in 100% box")
    written_df = write_archives(
        with_conflicting_columns(make_df(PAGE_SCHEMA, [page for page, _ in cases])),
        archive_dir,
        CAPTURED_AT,
        archive_bytes=1,
    )
    assert values(written_df, "records") == [1] * len(cases)

    records = read_archives(spark, archive_dir)
    assert values(records.filter("record_type = 'revisit'"), "payload") == [None] * 3
    assert values(records.filter("page_id = 5"), "url") == [
        "https://a.example/%C3%BC%20x%0D%0AWARC-Type:%20request"
    ]
    payloads = [
        (page[0], refers_to, (page[2] or "").encode()) for page, refers_to in cases
    ]
    resolved_df = resolve_revisits(records).select(
        "page_id", "refers_to", "payload", "payload_bytes", "payload_digest"
    )
    assert_same_rows(
        resolved_df.collect(), [(*row, len(row[2]), digest(row[2])) for row in payloads]
    )


def test_small_payloads_are_not_revisits_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages = make_df(
        PAGE_SCHEMA, [(i, "https://a.example/", "x" * (3 + i // 2)) for i in range(4)]
    )
    write_archives(pages.coalesce(1), str(tmp_path), CAPTURED_AT, min_revisit_bytes=4)
    records = values(
        read_archives(spark, str(tmp_path)),
        "page_id",
        "record_type",
        "offset",
        "record_id",
    )
    assert [record[1] for record in records] == [
        "response",
        "response",
        "response",
        "revisit",
    ]
    (archive,) = tmp_path.glob("*.warc.gz")
    revisit_lines = (
        gzip.decompress(archive.read_bytes()[records[3][2] :]).decode().split("\r\n")
    )
    assert revisit_lines[0] == "WARC/1.1" and {
        "WARC-Date: 2026-05-24T07:00:00Z",
        f"WARC-Refers-To: {records[2][3]}",
    } < set(revisit_lines)


def test_reports_corrupt_records_and_reads_adjacent_valid_records(spark, tmp_path):
    valid_member = make_warc_member(
        b"sound",
        f"WARC-Block-Digest:\r\n sha256:{hashlib.sha256(b'sound').hexdigest()}",
    )
    corrupt_members = {
        "block does not match": make_warc_member(
            b"x", f"WARC-Block-Digest: sha1:{digest(b'y')}"
        ),
        "payload does not match": make_warc_member(
            b"x", f"WARC-Payload-Digest: sha1:{digest(b'y')}"
        ),
        "Content-Length": make_warc_member(b"four", length=3),
        "more than": make_warc_member(b"x" * 1_000_000),
        "incorrect data check": valid_member[:-8] + bytes(4) + valid_member[-4:],
        "incorrect header check": b"junk" * 10_000,
        "ends inside": valid_member[:-10],
    }
    (tmp_path / "mixed.warc.gz").write_bytes(
        b"".join(valid_member + member for member in corrupt_members.values())
    )
    lenient_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    )
    records = values(lenient_df, "offset", "payload", "payload_digest", "error")
    assert [record[1:] for record in records[::2]] == [
        (b"sound", digest(b"sound"), None)
    ] * len(corrupt_members)
    assert all(
        reason in record[3]
        for reason, record in zip(corrupt_members, records[1::2], strict=True)
    )
    with pytest.raises(PythonException, match=f"damaged at byte {len(valid_member)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_random_pages_match_reference_dedup_and_have_unique_record_ids(spark, tmp_path):
    rng = random.Random(1)
    pages = [(rng.randrange(40), None, "x" * rng.randrange(30)) for _ in range(400)]
    write_archives(
        make_df(PAGE_SCHEMA, pages), str(tmp_path), CAPTURED_AT, min_revisit_bytes=3
    )
    min_id_by_html = {
        html: page_id
        for page_id, _, html in sorted(pages, key=lambda page: -page[0])
        if len(html) >= 3
    }
    expected = [
        (page_id, min_id_by_html.get(html, page_id), digest(html.encode()))
        for page_id, _, html in pages
    ]
    records = read_archives(spark, str(tmp_path))
    assert values(
        records.selectExpr("page_id", "coalesce(refers_to, page_id)", "payload_digest")
    ) == sorted(expected)

    record_types = dict(values(records, "record_id", "record_type"))
    warc_text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ).decode()
    assert len(record_types) == len(pages)
    assert {
        record_types[target]
        for target in re.findall(r"WARC-Refers-To: (\S+)", warc_text)
    } == {"response"}
