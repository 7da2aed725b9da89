"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Archives are written and read on the executors, one file per task at a time. The reader streams, so it holds a
single record in memory regardless of file size.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from pricegap.llm.frames import (
    Columns,
    iter_blocks,
    map_partitions,
    materialize_and_cleanup,
)
from pricegap.operators.skew import first_per_key, skew_join
from pricegap.sources.files import create_file, require_empty_dir, open_file

# The standard WARC profile for a revisit record that replaces a duplicate payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_START = b"\x1f\x8b\x08"
_URL_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
# Spark values are always under 2 GiB, so this limit fits any page and URL that could be written.
_MAX_RECORD_BYTES = 1 << 32
_FEED_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22

_RECORD_COLUMNS = {
    "archive": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "page_id": "bigint",
    "refers_to": "bigint",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "payload": "binary",
    "error": "string",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder; return ``records`` per ``archive``.

    The payload is the full HTML in UTF-8. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the lowest id becomes a ``response`` and the others become ``revisit`` records that reference it and omit the payload.
    A task rolls over to a new archive once the current one reaches ``archive_bytes``, compressed at zlib ``level``.

    Null HTML becomes an empty payload, and a null URL is written as ``about:blank``. Null ids sort last.
    Duplicate rows each get a record with a unique id. Rows tied for the lowest page id are all responses, and
    their revisits then reference only the page id and digest. Other columns are ignored.
    """
    folder = require_empty_dir(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("data"),
        F.sha1(payload).alias("sha1"),
    )
    duplicate_digests = (
        records.filter(F.length("data") >= min_revisit_bytes)
        .groupBy("sha1", "page_id")
        .count()
        .groupBy("sha1")
        .agg(
            F.min("page_id").alias("first"),
            min_by("count", "page_id").alias("tied"),
            F.sum("count").alias("count"),
        )
        .filter("count > 1")
    )
    refers_to = when(~col("first").eqNullSafe(col("page_id")), col("first"))
    revisit_columns = refers_to.alias("refers_to"), col("tied").eqNullSafe(1).alias(
        "one_response"
    )
    records = skew_join(
        records, materialize_and_cleanup(duplicate_digests), "sha1", "left"
    ).select(*records.columns, *revisit_columns)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_partition,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    # Sort deterministically so that a retried task produces the same archive boundaries as the first attempt.
    sorted_records = records.sortWithinPartitions("page_id", "sha1", "url")
    return materialize_and_cleanup(
        map_partitions(sorted_records, write, "archive string, records bigint"),
        f"{folder}/_archives",
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = _MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in a folder, returning one row per record.

    Each row has the ``archive`` and byte ``offset``, the ``record_type``, ``record_id`` and ``url``, and, when present
    in the record, its ``page_id`` and the page it ``refers_to``. ``payload_bytes`` and ``payload_digest`` (SHA-1
    in base32) describe the full payload, even for a revisit, whose own ``payload`` is null.

    A record is corrupt if its gzip member is invalid, its length does not match ``Content-Length``, a declared digest
    is wrong, or it decompresses to more than ``max_record_bytes``. In ``strict`` mode this fails the job. Otherwise
    each contiguous corrupt region produces one row with an ``error``, and reading resumes at the next valid member.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    read = partial(_read_partition, strict=strict, max_record_bytes=max_record_bytes)
    return map_partitions(
        files.select("path"), read, ", ".join(map(" ".join, _RECORD_COLUMNS.items()))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, leaving it null if there is no match."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = first_per_key(
        records.filter("record_type = 'response'"),
        "payload_digest",
        "archive",
        "offset",
    )
    payloads = responses.select("payload_digest", "payload")
    resolved_revisits = skew_join(
        records.filter(is_revisit).drop("payload"), payloads, "payload_digest", "left"
    )
    return records.filter(~is_revisit).unionByName(resolved_revisits)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[Columns]:
    pages = (page for block in iter_blocks(batches) for page in block.to_pylist())
    for file_index, first_page in zip(count(), pages):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        num_records = 0
        with create_file(path) as file:
            for page in chain([first_page], pages):
                file.write(
                    zlib.compress(
                        _serialize_record(f"{path}#{num_records}", date, **page),
                        level,
                        _GZIP,
                    )
                )
                num_records += 1
                if file.tell() >= archive_bytes:
                    break
        yield {"archive": [path], "records": [num_records]}


def _serialize_record(
    place: str,
    date: str,
    page_id: int | None,
    url: str | None,
    data: bytes,
    sha1: str,
    refers_to: int | None,
    one_response: bool,
) -> bytes:
    """Serialize a page as a WARC record.

    The record id is derived from its location (``place``), or from its page id and payload digest if revisits need to
    reference it.
    """

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {name}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(data)
    )
    if refers_to is None:
        block, fields = block + data, {"WARC-Type": "response"}
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": (
                make_record_id(f"{refers_to} {sha1}") if one_response else None
            ),
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "WARC-Record-ID": make_record_id(
            f"{page_id} {sha1}" if one_response and refers_to is None else place
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARACTERS),
        "Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_encode_base32(bytes.fromhex(sha1))}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), _BUFFER_BYTES) as file:
            for record in _records(file, max_record_bytes):
                if strict and "error" in record:
                    raise ValueError(
                        f"{path} is damaged at byte {record['offset']}: {record['error']}"
                    )
                buffer.append({"archive": path, **record})
                buffered_bytes += len(record.get("payload") or b"") + len(path)
                if buffered_bytes >= _BATCH_BYTES:
                    yield {
                        name: [record.get(name) for record in buffer]
                        for name in _RECORD_COLUMNS
                    }
                    buffer, buffered_bytes = [], 0
    yield {name: [record.get(name) for record in buffer] for name in _RECORD_COLUMNS}


def _records(file: io.BufferedReader, max_record_bytes: int) -> Iterator[dict]:
    file_size = file.raw.size()
    in_corrupt_region = False
    while (offset := file.tell()) < file_size:
        try:
            record = _parse_record(_decompress_member(file, max_record_bytes))
        except (ValueError, zlib.error) as error:
            if not in_corrupt_region:
                yield {"offset": offset, "error": str(error)}
            in_corrupt_region = True
            _seek_member(file, offset + 1)
        else:
            in_corrupt_region = False
            yield {"offset": offset, **record}


def _decompress_member(file: io.BufferedReader, max_bytes: int) -> bytes:
    """Incrementally decompress the gzip member at the current position, leaving the file positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := file.read(_FEED_BYTES)):
            raise ValueError("the archive ends inside a record")
        chunks.append(decompressor.decompress(compressed, max_bytes - size + 1))
        if (size := size + len(chunks[-1])) > max_bytes:
            raise ValueError(f"the record has more than {max_bytes} bytes")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _seek_member(file: io.BufferedReader, position: int) -> None:
    """Seek to the next gzip magic bytes at or after ``position``, or to EOF if there are none."""
    file.seek(position)
    while (match_index := (chunk := file.read(_FEED_BYTES)).find(_GZIP_START)) < 0:
        if len(chunk) < _FEED_BYTES:
            return
        file.seek(1 - len(_GZIP_START), io.SEEK_CUR)
    file.seek(match_index - len(chunk), io.SEEK_CUR)


def _parse_record(member: bytes) -> dict:
    header, _, body = member.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = _parse_int(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length != len(body) - len(_BLANK_LINE)
        or not body.endswith(_BLANK_LINE)
    ):
        raise ValueError(
            "the gzip member is not one record of the stated Content-Length"
        )
    payload = block = body[:length]
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)

    declared_digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = _parse_sha1_digest(declared_digest)
    else:
        _verify_digest(payload, declared_digest, "payload")
        size = len(payload)
        digest = _parse_sha1_digest(declared_digest) or _encode_base32(
            hashlib.sha1(payload).digest()
        )
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, keyed by lowercase name. Continuation lines are unfolded."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    number = None if text is None else int(text)
    if number is not None and not -1 << 63 <= number < 1 << 63:
        raise ValueError(f"{text} is out of range")
    return number


def _parse_digest(declared_digest: str) -> tuple[str, str]:
    """Parse a base32 or hexadecimal digest field into its algorithm and base32 value."""
    algorithm, _, value = declared_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    is_hex = "=" not in value and len(value) == 2 * hashlib.new(algorithm).digest_size
    return algorithm, (
        _encode_base32(bytes.fromhex(value)) if is_hex else value.upper().rstrip("=")
    )


def _parse_sha1_digest(declared_digest: str | None) -> str | None:
    return (
        dict([_parse_digest(declared_digest)]).get("sha1") if declared_digest else None
    )


def _verify_digest(data: bytes, declared_digest: str | None, label: str) -> None:
    if declared_digest:
        algorithm, expected = _parse_digest(declared_digest)
        if _encode_base32(hashlib.new(algorithm, data).digest()) != expected:
            raise ValueError(f"the {label} does not match its digest")
