"""Web pages in ZIP-packaged WARC archives: writing them, and reading records without extraction.

An archive holds one member of records, each compressed by itself, and an index that tells
where every record lies. Both members are stored as they are, so a reader finds the directory
at the end of the archive, the members through it, the records through the index, and then
reads just their bytes. Ranges of records, not archives, are dealt out to tasks.

A page whose payload equals that of a page with a smaller id becomes a revisit record, which
refers to it and holds no payload. Defined cases: a null page is an empty payload; repeated
rows are kept; pages without an id are responses; an empty table writes no archive.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import staged
from sightline.session import staging_path
from sightline.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Compressed bytes after which a task begins the next archive, and that one read covers.
ARCHIVE_BYTES, RANGE_BYTES = 256 << 20, 4 << 20
RANGES_PER_TASK = 4
LEVEL = 1  # of the records' compression
ROWS = 200  # pages of a batch turned into records at once
COLUMNS = ["page", "url", "payload", "digest", "refers_to"]
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the response's header lines only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {DATE}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~-._')}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages to archives in ``folder``; returns their paths and numbers of records.

    The returned table is staged: archives that a lost task left unfinished are not in it.
    """
    payload = F.coalesce(F.encode(html_col, "utf-8"), F.encode(F.lit(""), "utf-8"))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    digests = staged(rows.select("page", "digest"), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page != refers_to").distinct()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        parts = (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS))
        records = ((page, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to) for part in parts
                   for page, url, payload, digest, refers_to in zip(*(part.column(c).to_pylist() for c in COLUMNS)))
        following = next(records, None)
        while following:
            path, at, index = f"{root}/{uuid.uuid4().hex}.wacz", 0, []
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while following and at < ARCHIVE_BYTES:
                        data = gzip.compress(record(*following), LEVEL, mtime=0)
                        member.write(data)
                        index.append(f"{quote(following[1] or '')} {DATE} {json.dumps({'offset': at, 'length': len(data), 'digest': following[3]})}\n")
                        at += len(data)
                        following = next(records, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.record_batch([[path], [len(index)]], names=["path", "records"])

    return staged(rows.join(revisits, ["page", "digest"], "left").mapInArrow(written, "path string, records long"), "archives")


def directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """``name -> (offset, length)`` of the stored members of a ZIP file, from its central directory;
    sizes and offsets beyond 32 bits, and counts beyond 16, come from the ZIP64 records."""
    size = file.size()
    base = max(0, size - 65_557)  # the end record and the longest comment
    file.seek(base)
    tail = file.read(size - base)
    end = tail.rindex(b"PK\x05\x06")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    entries, at, members = file.read(length), 0, {}
    while at < length:
        (method, packed, full, name_size, extra_size, comment_size, offset) = struct.unpack_from("<10xH8xII3H8xI", entries, at)
        name = entries[at + 46:at + 46 + name_size].decode()
        extra = entries[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds the fields that are all ones in the entry, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + long:]
        if method == 0:
            file.seek(offset + 26)
            names, extras = struct.unpack("<HH", file.read(4))
            members[name] = offset + 30 + names + extras, packed
        at += 46 + name_size + extra_size + comment_size
    return members


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one compressed record."""
    text = zlib.decompress(data, 31)
    head = text.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in text[:head].decode().split("\r\n")[1:])
    return fields, text[head + 4:head + 4 + int(fields["Content-Length"])]


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose paths are in the column ``path``: its page, url, type, the
    payload's digest and size, the page a revisit refers to, and a response's ``payload``."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                members = directory(file)
                file.seek(members[INDEX][0])
                places = [json.loads(line.split(b" ", 2)[2]) for line in file.read(members[INDEX][1]).splitlines()]
            found: list[tuple[int, list[int]]] = []  # where a range begins, and its records' lengths
            end = size = RANGE_BYTES
            for place in places:
                if size >= RANGE_BYTES or end != place["offset"]:
                    found.append((members[RECORDS][0] + place["offset"], []))
                    size = 0
                found[-1][1].append(place["length"])
                size, end = size + place["length"], place["offset"] + place["length"]
            yield pa.record_batch([pa.array([path] * len(found), pa.string()), pa.array([at for at, _ in found], pa.int64()),
                                   pa.array([lengths for _, lengths in found], pa.list_(pa.int64()))], names=["path", "at", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
        for path, at, lengths in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                file.seek(at)
                data = file.read(sum(lengths))
            rows, start = [], 0
            for length in lengths:
                fields, block = parse(data[start:start + length])
                start += length
                http, payload = block.split(b"\r\n\r\n", 1)
                kind = fields["WARC-Type"]
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             int(http.rpartition(b"Content-Length: ")[2]), number(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)

    planned = staged(archives.select("path").mapInArrow(ranges, "path string, at long, lengths array<long>"), "record-ranges")
    # A fixed number of tasks: by the few bytes of this table Spark would give all ranges to one.
    tasks = -(-planned.count() // RANGES_PER_TASK) or 1
    return planned.repartition(tasks, "path", "at").mapInArrow(
        records, "page long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


_NAMES = ["page", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    archives = write_archives(read_table(spark, sf_dir, "pages"), staging_path(spark, "web-archives"))
    return read_archives(archives).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
