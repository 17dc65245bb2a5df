"""Web archive packages: WARC records in ZIP files, read by ranges without extraction.

A package holds its WARC file and an index as stored (uncompressed) members,
so a byte range of a record within the member is a range of the package.  The
reader parses the central directory, in its ZIP64 form where it has one, finds
those members, and hands ranges of records to Spark tasks; each task fetches
only its own ranges.  One large package is thus read by many tasks.

Paths may be local or any address that ``pyarrow.fs`` opens, such as
``s3://`` or ``hdfs://``; every executor must reach them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.session import ensure_checkpoint_dir

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
# Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 128 << 20
RANGE_BYTES = 4 << 20

_TAIL = 22 + 65535 + 20
_MANIFEST = "path string, records bigint"
_RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


class Member(NamedTuple):
    """A stored member of a package: its name and the range of its bytes."""

    name: str
    start: int
    size: int


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    path = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _zip64_values(extra: bytes, wanted: int) -> list[int]:
    """The 8-byte values of a ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return list(struct.unpack_from(f"<{wanted}Q", extra, at + 4))
        at += 4 + size
    raise ValueError("a ZIP64 size is missing")


def stored_members(file: pa.NativeFile) -> list[Member]:
    """Read the central directory of a package and locate its stored members; compressed ones are left out."""
    size = file.size()
    tail_start = max(0, size - _TAIL)
    file.seek(tail_start)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        (locator,) = struct.unpack_from("<Q", tail, end - 20 + 8)
        file.seek(locator)
        entries, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, []
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (offset,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        large = [value == 0xFFFFFFFF for value in (unpacked, packed, offset)]
        if any(large):
            values = iter(_zip64_values(directory[at + 46 + name_size :][:extra_size], sum(large)))
            _, packed, offset = (next(values) if big else value for big, value in zip(large, (unpacked, packed, offset)))
        if method == zipfile.ZIP_STORED:
            file.seek(offset + 26)
            members.append(Member(name, offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed))
        at += 46 + name_size + extra_size + note_size
    return members


def _http_head(payload_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


# Characters that would end or spoil a header line.
_CONTROL = re.compile("[\x00-\x1f\x7f]")


def _on_one_line(uri: str) -> str:
    """``uri`` with control characters percent-encoded."""
    return _CONTROL.sub(lambda found: f"%{ord(found[0]):02X}", uri)


def _record(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the response's head but not its payload."""
    block = _http_head(len(payload)) + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _parse_record(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    http_fields = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    return (
        fields["WARC-Record-ID"].strip("<>"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Refers-To"].strip("<>") if revisit else None,
        int(http_fields["Content-Length"]) if revisit else len(payload),
        digest.hex() if revisit else hashlib.sha1(payload).hexdigest(),
        None if revisit else payload,
    )


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write each page as a WARC record into packages under ``folder``; returns ``path, records`` of each package.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    one with the largest id is stored and the others refer to it.  A null page
    has an empty payload.  Pages that share an id are stored by their own
    payloads; the digest tells which of them a revisit refers to.  Files that a failed task left behind are not in the
    result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.coalesce(F.col(uri_col), F.lit("")).alias("uri"),
        F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha2("payload", 256)))
    digests = pages.where(F.col("digest").isNotNull()).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (
        digests.join(first.where("least < refers_to"), "digest")
        .where("page_id < refers_to")
        .select("page_id", "digest", "refers_to")
    ).distinct()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, index, written = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while row is not None and written < PACKAGE_BYTES:
                        page_id, uri, payload, refers_to = row
                        uri = _on_one_line(uri)
                        other = None if refers_to is None else f"urn:page:{refers_to}"
                        record = _record(f"urn:page:{page_id}", uri, payload, other)
                        index.append(json.dumps({"url": uri, "offset": written, "length": len(record)}))
                        warc.write(record)
                        written += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    joined = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "uri", "payload", "refers_to")
    return joined.mapInArrow(write, _MANIFEST).checkpoint()


def _record_ranges(paths: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the WARC member of each package into ranges of whole records, as its index has them."""
    for batch in paths:
        for path in batch.column(0).to_pylist():
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = {member.name: member for member in stored_members(file)}
                index, warc = members[INDEX_MEMBER], members[WARC_MEMBER]
                file.seek(index.start)
                lines = io.BytesIO(file.read(index.size))
            ranges, begin, end = [], 0, 0
            for line in lines:
                entry = json.loads(line)
                end = entry["offset"] + entry["length"]
                if end - begin >= RANGE_BYTES:
                    ranges.append((warc.start + begin, end - begin))
                    begin = end
            if end > begin:
                ranges.append((warc.start + begin, end - begin))
            starts, sizes = zip(*ranges) if ranges else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ranges), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                names=["path", "start", "size"],
            )


def _read_ranges(ranges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _RECORDS.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    for batch in ranges:
        for path, start, size in zip(*(column.to_pylist() for column in batch.columns)):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                file.seek(start)
                rows = list(map(_parse_record, _gzip_members(file.read(size))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _gzip_members(data: bytes) -> Iterator[bytes]:
    """Unpack gzip members that follow one another."""
    view = memoryview(data)
    while len(view):
        member = zlib.decompressobj(wbits=31)
        yield member.decompress(view)
        view = view[len(view) - len(member.unused_data) :]


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """The records of the packages in column ``path``, one row each.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) are of the
    full payload, for revisits too, whose ``payload`` is null; ``refers_to`` is
    the id of the record that has it.
    """
    ranges = packages.select("path").mapInArrow(_record_ranges, "path string, start bigint, size bigint")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(_read_ranges, _RECORDS)
