"""Web pages as WARC records in ZIP-packaged archives, and a reader that needs no extraction.

An archive is a ZIP file whose members are stored uncompressed: a WARC file of
separately compressed records, and an index of where each record lies.  The
reader finds the members through the central directory (ZIP64 included), reads
the index, then each record by its byte range.

Pages with equal payloads are written once; the others are revisit records
that name the page holding the payload.
"""

from __future__ import annotations

import hashlib
import io
import json
import math
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus
from reelflow.plans.common import write_table
from reelflow.session import ensure_local_dir, new_output_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 32 << 20
ARCHIVES_PER_TASK = 2
READ_AHEAD = 4 << 20
LEAST_SHARED = 1000  # smaller payloads are written again rather than referred to
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def parse_record(packed: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one compressed record; a revisit has no payload of its own."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
    revisit = warc["warc-type"] == "revisit"
    return {"page_id": page("warc-record-id"), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
            "refers_to": page("warc-refers-to"),
            "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
            "payload_digest": warc["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest(),
            "payload": None if revisit else payload}


def pack_archive(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP file of the records and their index, nothing in it compressed a second time."""
    out, at, index = io.BytesIO(), 0, []
    for page_id, packed in records:
        index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(packed)}))
        at += len(packed)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            member.writelines(packed for _, packed in records)
        archive.writestr(INDEX, "\n".join(index))
    return out.getvalue()


ReadRange = Callable[[int, int], bytes]


def archive_members(read: ReadRange, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data, from the central directory alone.

    Sizes and offsets of 0xFFFFFFFF stand in the ZIP64 fields instead.
    """
    tail_at = max(0, size - 65557 - 20)  # the longest end record and the ZIP64 locator before it
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = read(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, name_len, extra_len, comment_len = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # wide values stand only for fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n:]
        if method != 0:
            raise ValueError(f"{name} is compressed, so its records can't be read by range")
        own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
        members[name] = header + 30 + own_name + own_extra, packed
        at += 46 + name_len + extra_len + comment_len
    return members


def read_archive(read: ReadRange, size: int) -> Iterator[dict]:
    """All records of an archive, each read by its byte range; neighbouring ranges are fetched together."""
    members = archive_members(read, size)
    base, _ = members[RECORDS]
    begin, data = 0, b""
    for line in read(*members[INDEX]).splitlines():
        entry = json.loads(line)
        at, length = entry["offset"], entry["length"]
        if not begin <= at <= at + length <= begin + len(data):
            begin, data = at, read(base + at, min(max(length, READ_AHEAD), members[RECORDS][1] - at))
        yield parse_record(data[at - begin:at - begin + length])


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the page with the largest id among equal payloads, null for that page itself.

    Only digests are grouped and joined, so a payload that many pages share is never gathered.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    shared = (digests.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count("digest").alias("n")).where("n > 1").drop("n"))
    revisits = (digests.where(F.col("size") >= LEAST_SHARED).join(shared, "digest").where("page_id != refers_to")
                .select("page_id", "refers_to").distinct())
    return pages.withColumn("digest", F.sha1("payload")).join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives in ``folder`` and return rows (path, size, records).

    ``folder`` must be storage that every executor reaches.  Each attempt of a
    task writes files of its own, and only those of attempts that succeed are
    listed, so a lost executor leaves at most files nobody reads.
    """
    def run(batches):
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")

        def flush(records):
            path, data = f"{base}/{uuid.uuid4().hex}.zip", pack_archive(records)
            with store.open_output_stream(path) as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [path], "size": [len(data)], "records": [len(records)]})

        records, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                records.append((page_id, warc_record(page_id, url, payload, digest, refers_to)))
                held += len(records[-1][1])
                if held >= ARCHIVE_BYTES:
                    yield flush(records)
                    records, held = [], 0
        if records:
            yield flush(records)

    ensure_local_dir(folder)
    listed = with_originals(pages).where("page_id is not null").mapInArrow(run, "path string, size long, records long")
    return write_table(pages.sparkSession, listed, "archive_list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, with the columns of ``RECORD_SCHEMA``."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("size").to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    some, held = [], 0
                    for record in read_archive(lambda at, n: file.read_at(n, at), size):
                        some.append(record)
                        held += len(record["payload"] or b"")
                        if held >= READ_AHEAD:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some, held = [], 0
                    yield pa.RecordBatch.from_pylist(some, schema)

    tasks = math.ceil(archives.count() / ARCHIVES_PER_TASK) or 1  # a given number, since the list is too short to be dealt by its size
    return archives.repartition(tasks, "path").mapInArrow(run, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive pages under the shared folder and read them back: one record per page.

    A null html is an empty payload.  Payloads of under ``LEAST_SHARED`` bytes
    are always written; of larger equal ones, the largest page_id's is, and
    the other pages are revisits.  Rows without a page_id are left out, since a
    record couldn't name them; repeated rows are records each.  Other columns
    are left out.
    """
    folder = new_output_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, size and digest of each page's record after a round trip through archives."""
    return archive_round_trip(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
