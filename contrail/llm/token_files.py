"""Token ids of a corpus in binary files that give out single documents.

A file holds one zstandard frame per document: its ids as little-endian unsigned
32-bit integers, with zstandard's own checksum.  A seek table follows in a
skippable frame, which zstandard tools pass over, so any of them can unpack a
whole file.  The table has an entry per document: its id, the stored size, the
number of ids and their CRC-32.  A reader fetches the table from the end of the
file and then only the frames it wants.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.shards import Shard, batched, manifest, open_shard, write_shards
from contrail.llm.subwords import encoder, vocabulary_path
from contrail.sources.tables import new_output_dir, read_table

FILES = "file_no int, file string, documents long, tokens long, bytes long"
END_OF_TEXT = 2
MAX_FILE_TOKENS = 64_000_000
_SKIPPABLE = 0x184D2A5E
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("stored", "<u8"), ("tokens", "<u8"), ("crc32", "<u4")])
_FOOTER = struct.Struct("<QI")
_MAGIC = 0x544F4B53
_READ_ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


class TokenFile:
    """Writes documents into one file of ``folder``."""

    def __init__(self, folder: str, name: str):
        import zstandard

        self._shard = Shard(folder, name)
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._entries: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compress(ids)
        self._shard.write(frame)
        self._entries.append((doc_id or 0, doc_id is not None, len(frame), len(ids) // 4, zlib.crc32(ids)))
        self.tokens += len(ids) // 4

    def commit(self) -> tuple[str, int, int, int]:
        """Finish the file; its name, documents, tokens and bytes."""
        table = np.array(self._entries, _ENTRY).tobytes() + _FOOTER.pack(len(self._entries), _MAGIC)
        self._shard.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._shard.commit()
        return self._shard.name, len(self._entries), self.tokens, self._shard.size


def seek_table(source) -> np.ndarray:
    """The entries of an open token file, with each frame's position as ``at``."""
    end = source.size()
    source.seek(end - _FOOTER.size)
    count, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _MAGIC:
        raise ValueError("no seek table at the end of the file")
    source.seek(end - _FOOTER.size - count * _ENTRY.itemsize)
    entries = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
    at = np.cumsum(entries["stored"], dtype=np.uint64) - entries["stored"]
    return np.rec.fromarrays([*(entries[n] for n in _ENTRY.names), at], names=[*_ENTRY.names, "at"])


def read_frames(source, entries: Iterable) -> Iterator[tuple[int | None, bytes]]:
    """Document id and ids for the given entries; other frames stay untouched.

    A frame that fails zstandard's checksum or the table's raises an error.
    """
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    for e in entries:
        source.seek(int(e["at"]))
        ids = unpack(source.read(int(e["stored"])), max_output_size=4 * int(e["tokens"]))
        if zlib.crc32(ids) != e["crc32"]:
            raise ValueError(f"the ids of document {e['doc_id']} do not match their checksum")
        yield int(e["doc_id"]) if e["has_id"] else None, ids


def read_documents(folder: str, file: str, doc_ids: set[int]) -> dict[int, np.ndarray]:
    """The ids of the wanted documents of one file, unpacking no others."""
    with open_shard(folder, file) as source:
        table = seek_table(source)
        wanted = table[np.isin(table["doc_id"], list(doc_ids)) & (table["has_id"] == 1)]
        return {i: np.frombuffer(ids, "<u4") for i, ids in read_frames(source, wanted)}


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_OF_TEXT,
                      max_file_tokens: int = MAX_FILE_TOKENS) -> DataFrame:
    """Write ``doc_id`` and ``text`` of ``docs`` as token files in ascending doc_id order.

    Each document gets ``end_id`` appended, so a null or empty text has one id.
    Null doc_ids come first, repeated ones side by side in the order of their
    texts' hashes.  An empty table gives no files.  Other columns are ignored.
    Returns the manifest; files follow each other by ``file_no``.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part = TaskContext.get().partitionId()
        out, done = None, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    out = TokenFile(folder, f"tokens-{part:06d}-{len(done):04d}.zst")
                out.add(doc_id, encode(text.as_py()) + end)
                if out.tokens >= max_file_tokens:
                    done.append(out.commit())
                    out = None
        if out is not None:
            done.append(out.commit())
        if done:
            yield pa.record_batch([pa.array([part * 10_000 + n for n in range(len(done))], pa.int32()),
                                   *(pa.array(c) for c in zip(*done))], names=["file_no", "file", "documents", "tokens", "bytes"])

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return write_shards(ordered, folder, write, FILES)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``doc_id``, ``start`` (the number
    of ids in all documents before it) and ``ids`` (binary, four bytes each)."""
    files = manifest(spark, folder, FILES)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            with open_shard(folder, file["file"]) as source:
                yield from batched(_with_starts(read_frames(source, seek_table(source)), file["first"]),
                                   _READ_ROWS, lambda row: len(row[2]))

    return (files.repartition(max(1, files.count()), "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _with_starts(documents: Iterator[tuple[int | None, bytes]], start: int) -> Iterator[tuple]:
    for doc_id, ids in documents:
        yield doc_id, start, ids
        start += len(ids) // 4


def document_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the whole ``documents`` table as token files and reads them back:
    where each document's ids start, how many they are, and their CRC-32."""
    folder = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, vocabulary_path())
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
