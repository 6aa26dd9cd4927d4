"""WARC records inside ZIP packages, read in place.

A package is a ZIP file whose members are stored, not deflated: ``archive/data.warc.gz``,
one gzip member per record, and ``indexes/index.cdxj``, one line per record with its
offset and length. A reader needs the package's directory and the index only; records are
then read as byte ranges of the package, by as many tasks as there are ranges, and nothing
is unpacked to disk. Packages are opened through Arrow file systems, so they may lie on
any store that these reach.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BytesIO
from uuid import uuid4
from zipfile import ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT = 1000  # bytes from which an equal payload is stored once
PACKAGE_BYTES = 1 << 30
SPAN_BYTES = 4 << 20  # of records that are read at once
TASK_SPANS = 16  # such ranges that one task reads
RECORDS = pa.schema(
    [("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def opened(uri: str):
    """(file system, path) of a location."""
    return fs.FileSystem.from_uri(uri)


def record(page: dict, written: str) -> bytes:
    """One WARC record: the page's response, or a revisit that names the record with its payload."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    digest, revisit = hashlib.sha1(payload).hexdigest(), page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = "".join(c for c in page["url"] or "" if c.isprintable())
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": written,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> dict:
    """The row of one uncompressed WARC record; a revisit has no payload of its own."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
        "payload_bytes": int(parse_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_package(pages: Iterator[dict], folder: str, written: str, most_bytes: int = PACKAGE_BYTES) -> str | None:
    """Write one package from the next pages, up to about ``most_bytes``; None if none are left."""
    first = next(pages, None)
    if first is None:
        return None
    uri = f"{folder}/{uuid4().hex}.wacz"
    store, path = opened(uri)
    index, offset, page = [], 0, first
    with store.open_output_stream(path, compression=None) as out, ZipFile(out, "w", ZIP_STORED) as package:
        with package.open(ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
            while page is not None:
                packed = gzip.compress(record(page, written), compresslevel=4, mtime=0)
                archive.write(packed)
                index.append(json.dumps({"offset": offset, "length": len(packed), "id": page["page_id"]}))
                offset += len(packed)
                page = next(pages, None) if offset < most_bytes else None
        package.writestr(ZipInfo(INDEX), "\n".join(index))
    return uri


def directory(source, size: int) -> dict[str, tuple[int, int, int]]:
    """{member: (start of its data, length, compression)} from the central directory.

    Sizes and offsets that do not fit 32 bits are read from the ZIP64 records.
    """

    def at(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    tail_start = max(0, size - 65_557)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = at(struct.unpack("<Q", tail[end - 12 : end - 4])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    entries, members, i = at(start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", entries[i + 10 : i + 12])
        packed, plain, name, extra, comment = struct.unpack("<IIHHH", entries[i + 20 : i + 34])
        header, = struct.unpack("<I", entries[i + 42 : i + 46])
        title = entries[i + 46 : i + 46 + name].decode("utf-8", "replace")
        fields, j = entries[i + 46 + name : i + 46 + name + extra], 0
        while j + 4 <= len(fields):
            kind, n = struct.unpack("<HH", fields[j : j + 4])
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                values = iter(struct.unpack(f"<{n // 8}Q", fields[j + 4 : j + 4 + n // 8 * 8]))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            j += 4 + n
        local_name, local_extra = struct.unpack("<HH", at(header + 26, 4))
        members[title] = (header + 30 + local_name + local_extra, packed, method)
        i += 46 + name + extra + comment
    return members


def spans(uri: str) -> Iterator[tuple[str, int, int]]:
    """(uri, offset, length): byte ranges of whole records that cover a package's archive."""
    store, path = opened(uri)
    with store.open_input_file(path) as source:
        members = directory(source, source.size())
        (start, _, stored), (at, length, plain) = members[ARCHIVE], members[INDEX]
        if stored or plain:
            raise ValueError(f"{uri}: members must be stored, not compressed")
        source.seek(at)
        first, end = start, start
        for line in BytesIO(source.read(length)):
            entry = json.loads(line)
            end = start + entry["offset"] + entry["length"]
            if end - first >= SPAN_BYTES:
                yield uri, first, end - first
                first = end
        if end > first:
            yield uri, first, end - first


def records_in(packed: bytes) -> Iterator[bytes]:
    """The uncompressed records of a run of gzip members."""
    while packed:
        member = zlib.decompressobj(wbits=31)
        yield member.decompress(packed)
        packed = member.unused_data


def write_archive(pages: DataFrame, folder: str, written: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; returns (package).

    Of rows with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    largest page_id is written whole and the others refer to it; rows that repeat that id
    are all written whole. A null html is an empty payload. The returned list is fixed once written: packages that a failed task left
    are not on it, so each record is read once however often tasks are tried.
    """
    stamp = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce("html", F.lit("")).cast("binary")
    large = F.octet_length(body) >= LEAST_REVISIT
    known = pages.select("page_id", "url", "html", F.when(large, F.sha2(body, 256)).alias("same"))
    kept = known.where("same is not null").groupBy("same").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    refers_to = F.when(F.col("page_id") < F.col("kept"), F.col("kept"))
    marked = known.join(kept.where("n > 1").drop("n"), "same", "left")
    store, path = opened(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch) for row in part.to_pylist())
        while package := write_package(rows, folder, stamp):
            yield pa.RecordBatch.from_pydict({"package": [package]})

    return cut(marked.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(write, "package string"))


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(batch), rows):
        yield batch.slice(i, rows)


def read_archive(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in ``packages`` (package), payloads included."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["package"].to_pylist():
                found = list(zip(*spans(uri))) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0], pa.string()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.int64())],
                    ["package", "start", "length"],
                )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                store, path = opened(span["package"])
                with store.open_input_file(path) as source:
                    source.seek(span["start"])
                    rows = [parse_record(raw) for raw in records_in(source.read(span["length"]))]
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    # A range's row is tiny but its records are not, so the number of tasks follows the ranges.
    located = cut(packages.mapInArrow(locate, "package string, start long, length long"))
    tasks = 1 + located.count() // TASK_SPANS
    schema = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return located.repartition(tasks).mapInArrow(fetch, schema)
