"""Files that tasks write themselves, in formats Spark has no writer for.

A task writes to a temporary name and renames the finished file, so a lost
executor leaves no half file under a final name, and a repeated task puts an
equal file in the same place.  The rows that tasks return about their files form
the manifest; Spark commits it once all tasks are done.  Readers go by it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


class Shard:
    """One file being written into ``folder`` (a path or URI all executors reach)."""

    def __init__(self, folder: str, name: str):
        from pyarrow import fs

        self.name = name
        self.size = 0
        self._fs, base = fs.FileSystem.from_uri(folder)
        self._final = f"{base}/{name}"
        self._temporary = f"{base}/.{name}.{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._temporary)

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._out.close()
        self._fs.move(self._temporary, self._final)


def open_shard(folder: str, name: str):
    """A committed file, opened for reading at any position."""
    from pyarrow import fs

    system, base = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{base}/{name}")


def write_shards(rows: DataFrame, folder: str, write: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 schema: str) -> DataFrame:
    """Run ``write`` over each partition of ``rows`` and commit what it returns as manifest."""
    path = f"{folder}/{MANIFEST}"
    rows.mapInArrow(write, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The manifest of the files in ``folder``."""
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST}")


def batched(rows: Iterator[tuple], schema: pa.Schema, sizes: Callable[[tuple], int],
            most_bytes: int = 8_000_000, most_rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sizes(row)
        if size >= most_bytes or len(held) >= most_rows:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
