"""Packing documents into training sequences of several context lengths.

A document goes to the shortest context length that holds it; one longer than
the longest first gives whole windows of that length.  Each length's windows
start from their own documents, longest first, and their gaps are filled with
documents of the shorter lengths; what still stays open takes the beginning of
one more document.  So every window is full but for the last of each task.
"""

from __future__ import annotations

import bisect
import heapq
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shards import batched
from contrail.llm.subwords import encoder, vocabulary_path
from contrail.sources.tables import read_table

CONTEXTS = (512, 1024, 2048)
POOL_TOKENS = 2_000_000
STEP_TOKENS = 65_536
END_OF_TEXT = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long")
_ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                   ("context", pa.int32()), ("step_group", pa.int64())])

# (length, number of the document in the pool, first id)
Piece = tuple[int, int, int]


def pack_pool(pieces: list[Piece], contexts: tuple[int, ...] = CONTEXTS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (context length, pieces in order), and the pieces left over.

    The rest is shorter than the longest context; it joins the next pool.
    """
    longest = contexts[-1]
    windows: list[tuple[int, list[Piece]]] = []
    waiting: list[Piece] = []
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            waiting.append((length, doc, start))
    waiting.sort()
    total = sum(p[0] for p in waiting)
    while total >= longest or waiting and total >= _context_of(waiting[-1][0], contexts):
        # The longest piece decides the window's length; the rest fills it up.
        context = _context_of(waiting[-1][0], contexts)
        room, window = context, []
        while room:
            fits = bisect.bisect_right(waiting, (room, float("inf"), 0))
            if fits:
                piece = waiting.pop(fits - 1)
            else:
                length, doc, start = waiting.pop(0)
                piece = (room, doc, start)
                bisect.insort(waiting, (length - room, doc, start + room))
            window.append(piece)
            room -= piece[0]
        windows.append((context, window))
        total -= context
    return windows, waiting


def _context_of(length: int, contexts: tuple[int, ...]) -> int:
    return contexts[bisect.bisect_left(contexts, length)]


def balanced_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window, so that groups hold about as many tokens and,
    among equals, about as much attention work (the sum of squared piece lengths)."""
    groups = max(1, round(sum(c for c, _ in windows) / step_tokens))
    work = [sum(p[0] ** 2 for p in pieces) for _, pieces in windows]
    loads = [(0, 0, g) for g in range(groups)]
    out = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: (-windows[i][0], -work[i])):
        tokens, done, group = loads[0]
        heapq.heapreplace(loads, (tokens + windows[i][0], done + work[i], group))
        out[i] = group
    return out


class _Packer:
    """Packs the documents of one task, pool by pool."""

    def __init__(self, first_id: int, contexts: tuple[int, ...], step_tokens: int):
        self._next_sequence = self._next_step = first_id
        self._contexts = contexts
        self._step_tokens = step_tokens
        self._docs: list[tuple[int | None, bytes]] = []
        self._pieces: list[Piece] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._pieces.append((len(ids) // 4, len(self._docs), 0))
        self._docs.append((doc_id, ids))
        self.tokens += len(ids) // 4

    def pack(self, last: bool = False) -> Iterator[tuple]:
        windows, rest = pack_pool(self._pieces, self._contexts)
        if last and rest:
            windows.append((self._contexts[-1], rest))
            rest = []
        steps = balanced_steps(windows, self._step_tokens)
        for (context, pieces), step in zip(windows, steps):
            offset = 0
            for length, doc, start in pieces:
                doc_id, ids = self._docs[doc]
                yield (doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                       self._next_sequence, offset, context, self._next_step + step)
                offset += length
            self._next_sequence += 1
        self._next_step += max(steps, default=-1) + 1
        self._docs, self._pieces = ([self._docs[d] for _, d, _ in rest],
                                    [(length, n, start) for n, (length, _, start) in enumerate(rest)])
        self.tokens = sum(p[0] for p in self._pieces)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_OF_TEXT,
                   contexts: tuple[int, ...] = CONTEXTS, pool_tokens: int = POOL_TOKENS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pieces of the documents' ids (``doc_id``, ``text``), placed in training sequences.

    Every id lies in exactly one piece; pieces of a sequence follow each other
    without gaps from ``offset`` 0.  ``context`` is the sequence's length when
    padded, ``step_group`` the optimiser step it is meant for.  Each document
    ends in ``end_id``, so null and empty texts have one id.  Rows with null or
    repeated doc_ids are packed like others.  An empty table gives no pieces;
    other columns are ignored.  Tasks pack what they read: nothing is shuffled,
    and ``pool_tokens`` bounds what a task holds besides its longest document.
    """
    contexts = tuple(sorted(contexts))
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        packer = _Packer(TaskContext.get().partitionId() << 33, contexts, step_tokens)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    packer.add(doc_id, encode(text.as_py()) + end)
                    if packer.tokens >= pool_tokens:
                        yield from packer.pack()
            yield from packer.pack(last=True)

        yield from batched(pieces(), _ROWS, lambda row: len(row[3]))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with a CRC-32 in place of their ids."""
    packed = pack_documents(docs, vocabulary_path())
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies in sequences of at most 2048 ids."""
    return packed_pieces(read_table(spark, sf_dir, "documents"))
