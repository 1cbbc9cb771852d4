"""Write web pages to WARC archives and read them back record by record.

Each record is a gzip member of its own, so a reader needs no index: it
inflates the file piece by piece, takes the header, then as many bytes as the
header's length says, and checks the digest of what it got. A page whose
payload was already stored is written as a short revisit record that points to
the stored one.

Tasks write archives into a folder that all of them reach, each under a new
name. Only names that Spark recorded are read, so a task that was lost and run
again leaves at most an unused file.

Defined cases: a null payload is an empty one; of equal payloads the largest
record key is stored and the others point to it; repeated rows of that key are
all stored; a null key is smaller than any other. A record cut short, or one
whose digest does not match, ends the read with an error that names the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task starts another archive once the present one holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes that a reader inflates at a time.
READ_BYTES = 1 << 20

_DATE = "2000-01-01T00:00:00Z"
_ARCHIVES = "archive string, records bigint"
_RECORDS = "record_key string, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(key: str | None) -> str:
    return f"<urn:page:{quote(key or '', safe='')}>"


def _record(key: str | None, url: str | None, payload: bytes, original: str | None) -> bytes:
    """One compressed record: the whole response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _name(key),
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": _DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "WARC-Refers-To": None if original is None else _name(original),
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    gzip = zlib.compressobj(4, zlib.DEFLATED, 31)
    return gzip.compress(head.encode() + block + b"\r\n\r\n") + gzip.flush()


def write_archives(pages: DataFrame, folder: str, key: str, payload: str, url: str = "url", least_revisit: int = 0) -> DataFrame:
    """Write a record per row below ``folder``; returns the archives with their record counts.

    Rows of an equal payload of at least ``least_revisit`` bytes share one
    stored copy. The result is a checkpoint, so later reads do not write again.
    """
    pages = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.when(F.octet_length("payload") >= least_revisit, F.unhex(F.sha1("payload"))))
    stored = pages.groupBy("digest").agg(F.max("key").alias("stored"), F.count("*").alias("copies")).where("copies > 1 AND digest IS NOT NULL")
    original = F.when(~F.col("key").eqNullSafe(F.col("stored")), F.col("stored")).cast("string")
    rows = pages.join(stored, "digest", "left").select(F.col("key").cast("string"), "url", "payload", original.alias("original"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        out, name, done = None, "", []
        for batch in batches:
            columns = [batch.column(c) for c in ("key", "url", "payload", "original")]
            for row in zip(*columns, strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{at}/{name}", compression=None)
                    done.append([f"{folder}/{name}", 0])
                out.write(_record(*(x.as_py() for x in row)))
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done]) for k in (0, 1)], ["archive", "records"])

    return rows.mapInArrow(write, _ARCHIVES).checkpoint()


def inflate(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The gzip members of a byte stream, one at a time."""
    member, held = zlib.decompressobj(31), []
    started = False
    for piece in pieces:
        while piece:
            started = True
            held.append(member.decompress(piece))
            piece = member.unused_data
            if member.eof:
                yield b"".join(held)
                member, held, started = zlib.decompressobj(31), [], False
    if started:
        raise ValueError("the last record is cut short")


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record, framed by its content length and checked against its digest."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    block = rest[:size]
    if not mark or len(block) < size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} does not have the length that it states")
    if fields["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} does not match its digest")
    return fields, block


def _key(name: str | None) -> str | None:
    return unquote(name.removeprefix("<urn:page:").removesuffix(">")) or None if name else None


def _read(archive: str) -> Iterator[tuple]:
    store, at = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(at, compression=None) as file:
        try:
            for record in inflate(iter(lambda: file.read(READ_BYTES), b"")):
                fields, block = parse(record)
                http, _, payload = block.partition(b"\r\n\r\n")
                whole = fields["WARC-Type"] == "response"
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if whole and (len(payload) != size or payload_digest(payload) != digest):
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                yield _key(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], payload if whole else None, size, digest, _key(fields.get("WARC-Refers-To"))
        except (ValueError, zlib.error) as e:
            raise ValueError(f"{archive}: {e}") from e


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the files named in ``archives.archive``; a revisit has no payload of its own."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
        names = [x.split()[0] for x in _RECORDS.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for given in batches:
            for archive in given.column("archive").to_pylist():
                rows, held = [], 0
                for row in _read(archive):
                    rows.append(row)
                    held += len(row[3] or b"") + 1000
                    if held > READ_BYTES * 8:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return archives.mapInArrow(read, _RECORDS)
