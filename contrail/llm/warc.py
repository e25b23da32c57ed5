"""WARC archives of crawled pages, written in shards that come out the same each time.

Records are range-sorted by page, one gzip member each, and files roll over at a
compressed size.  A page whose payload equals that of an earlier page becomes a
revisit record: headers and digest without the payload.  All headers, record ids
and digests derive from the page, so a repeated task writes equal bytes.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shards import Shard, batched, manifest, open_shard, write_shards
from contrail.sources.tables import new_output_dir, read_table

FILES = "file string, records long, bytes long"
MAX_FILE_BYTES = 256_000_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_ROWS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {repeat}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_page: int | None,
                is_revisit: bool, repeat: int, captured_at: str) -> bytes:
    """One record as a gzip member.  ``first_page`` has the response that a revisit refers to."""
    digest = _digest(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if is_revisit else http + payload
    headers = [("WARC-Type", "revisit" if is_revisit else "response"),
               ("WARC-Record-ID", _record_id(page_id, digest, repeat)),
               ("WARC-Date", captured_at),
               ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("WARC-Block-Digest", f"sha1:{_digest(block)}")]
    if url is not None:
        headers.append(("WARC-Target-URI", _NOT_IN_URI.sub(lambda m: f"%{ord(m[0]):02X}", url)))
    if page_id is not None:
        headers.append(("Page-ID", str(page_id)))
    if is_revisit:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(first_page, digest, 0))]
        if first_page is not None:
            headers.append(("Refers-To-Page-ID", str(first_page)))
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8") + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   max_file_bytes: int = MAX_FILE_BYTES, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of ``pages`` as WARC files; returns their manifest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the smallest
    page_id holds the payload and the others revisit it; of repeated rows of
    that page, the first.  Null html is an empty payload, a null url leaves out
    the target header, and pages without an id come first and count as smallest
    only among themselves.  An empty table gives no files; other columns are
    ignored.
    """
    keyed = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    keyed = keyed.withColumn("digest", F.sha1("payload"))
    shared = (keyed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("digest", "first_page"))
    # A note with the first page travels ahead of each page that shares its payload, so
    # that payloads are shuffled once, for the order of pages, and not for a join as well.
    notes = keyed.select("page_id", "digest").distinct().join(shared, "digest")
    ordered = (keyed.unionByName(notes, allowMissingColumns=True)
               .select("page_id", "url", "payload", "digest", "first_page").repartitionByRange("page_id")
               .sortWithinPartitions("page_id", "digest", F.col("payload").isNotNull(), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        done: list[tuple[str, int, int]] = []
        out, records, before, repeat = None, 0, None, 0
        noted, first = None, None
        for batch in batches:
            for page_id, url, payload, digest, first_page in zip(*(batch.column(i) for i in range(5))):
                page = page_id.as_py()
                key = (page, digest.as_py())
                if not payload.is_valid:
                    noted, first = key, first_page.as_py()
                    continue
                repeat = repeat + 1 if before == key else 0
                before = key
                if out is None:
                    out = Shard(folder, f"pages-{part:06d}-{len(done):04d}.warc.gz")
                is_revisit = noted == key and (page != first or repeat > 0)
                out.write(warc_record(page, url.as_py(), payload.as_py(), first, is_revisit, repeat, captured_at))
                records += 1
                if out.size >= max_file_bytes:
                    out.commit()
                    done.append((out.name, records, out.size))
                    out, records = None, 0
        if out is not None:
            out.commit()
            done.append((out.name, records, out.size))
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["file", "records", "bytes"])

    return write_shards(ordered, folder, write, FILES)


def _members(source, chunk_bytes: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of an open file, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    data = source.read(chunk_bytes)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or source.read(chunk_bytes)
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if line)


def parse_record(record: bytes) -> tuple:
    """Page, url, payload size, digest, type, referred page and payload of a record.

    A response whose payload does not match its digest header raises an error.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda key: int(fields[key]) if key in fields else None
    return (number("Page-ID"), fields.get("WARC-Target-URI"), int(_fields(http)["Content-Length"]), digest,
            fields["WARC-Type"], number("Refers-To-Page-ID"), None if is_revisit else payload)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; revisits have no payload."""
    files = manifest(spark, folder, FILES).select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in itertools.chain.from_iterable(b.column(0).to_pylist() for b in batches):
            with open_shard(folder, file) as source:
                rows = map(parse_record, _members(source))
                if not with_payload:
                    rows = ((*row[:-1], None) for row in rows)
                yield from batched(rows, _READ_ROWS, lambda row: 200 + len(row[-1] or b""))

    return (files.repartition(max(1, files.count()), "file")
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, payload binary"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the whole ``pages`` table as WARC files and reads them back: size,
    digest and type of each page's record, and the page that a revisit refers to."""
    folder = new_output_dir(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).drop("payload")
