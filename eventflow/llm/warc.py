"""WARC archives with an index that is written first and read by byte ranges.

Each task writes its pages as compressed records to an archive of its own and returns where
every record lies.  Reading starts from any selection of index rows: sorted by
archive and offset, neighbouring records become one read.  Pages with equal payloads are stored
once; the others are revisit records that name the stored one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import stored, utf8
from eventflow.session import new_run_dir, ship_package

#: Payloads from this size on are stored once.
SHARED_BYTES = 100
#: A new archive begins after so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Largest gap that a read skips over, and the most bytes it takes at once.
GAP, READ = 1 << 16, 1 << 24
#: About how many archive bytes one task reads.
TASK_BYTES = 1 << 23

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id bigint, url string, payload_digest string, archive string, offset bigint, length bigint")
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, payload string")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit (``refers_to`` is set) keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The record's fields; a stored payload that doesn't have its digest is an error."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored_here = fields["WARC-Type"] == "response"
    if stored_here and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload.decode() if stored_here else None}


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) below ``folder``; returns the index.

    Of pages with equal payloads of at least ``SHARED_BYTES``, that with the smallest
    page_id is stored and the others refer to it (rows that repeat its id are stored too).
    A null html is an empty payload.  The index has page_id, url, payload_digest, archive, offset and length.
    A task that is repeated writes a new archive, and the index names only those of finished tasks.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    known = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (known.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = known.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                places = []
                columns = [batch[c].to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, digest, refers_to, payload in zip(*columns, utf8(batch["html"])):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(name, compression=None)
                    packer = zlib.compressobj(3, wbits=31)
                    data = packer.compress(record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                    out.write(data)
                    places.append((name, at, len(data)))
                    at += len(data)
                if places:
                    archive, offset, length = zip(*places)
                    yield pa.RecordBatch.from_arrays(
                        [batch["page_id"], batch["url"], batch["digest"], pa.array(archive),
                         pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                        ["page_id", "url", "payload_digest", "archive", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, in reads of neighbouring records.

    payload_bytes and payload_digest are of the full payload for revisits too; their payload is null.
    """
    ship_package(index.sparkSession)

    def fetch(files: fs.FileSystem, archive: str, places: list[tuple[int, int]]) -> list[dict]:
        start, end = places[0][0], places[-1][0] + places[-1][1]
        with files.open_input_file(archive) as source:
            data = source.read_at(end - start, start)
        found = [parse(zlib.decompress(data[a - start:a - start + n], wbits=31)) for a, n in places]
        return found if with_payload else [r | {"payload": None} for r in found]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string()}[t])
                            for n, t in (c.split() for c in RECORDS.split(", "))])
        archive, places = None, []
        for batch in batches:
            for name, at, size in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if places and (name != archive or at - sum(places[-1]) > GAP or at + size - places[0][0] > READ):
                    yield pa.RecordBatch.from_pylist(fetch(files, archive, places), schema)
                    places = []
                archive = name
                places.append((at, size))
        if places:
            yield pa.RecordBatch.from_pylist(fetch(files, archive, places), schema)

    # The index is small beside the archives, so its own size says nothing about the work of reading them.
    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.select("archive", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "archive", "offset")
                 .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the session's shared work folder."""
    return new_run_dir(pages.sparkSession, "warc")
