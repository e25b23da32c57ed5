"""A corpus in random order, written as shards with equally many documents.

The shuffle takes two passes, as for data larger than memory.  The first scatters
records over buckets that each fit into a task's memory, by a seeded hash.  The second
shuffles every bucket in memory and writes it.  The buckets one after another are the
shuffled corpus, and the shards are equal stretches of it: a shard is read in order of
``slot``, and no reader has to shuffle again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.tables import new_output_dir, read_table

SHARDS = 8
SEED = 42
# Bytes of text that one bucket holds on average.
BUCKET_BYTES = 64_000_000


def write_shuffled(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``folder`` in random order and return what was written.

    The table has the whole row as struct ``doc``, its ``shard`` from 0 and its ``slot``
    there, without gaps from 0.  The numbers of rows in two shards differ by one at
    most.  The same rows and seed give the same order, whatever files or tasks they
    come from.  Nulls in any column are kept, and an empty table gives no rows.  Texts
    that repeat are spread like any others; only rows equal in every column share a
    bucket.
    """
    texts = [f.name for f in docs.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c in texts), F.lit(1))
    rows, held = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = (held or 0) // bucket_bytes + 1
    place = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    placed = docs.select(F.struct("*").alias("doc"), place.alias("place")).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    # One row for each bucket: the rows before it.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    def shuffle(bucket: pa.Table, offset: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("place")
        # Numpy's permutation is a Fisher-Yates shuffle.
        order = np.random.default_rng([seed, bucket["bucket"][0].as_py()]).permutation(len(bucket))
        at = offset["offset"][0].as_py() + np.arange(len(bucket))
        shard = at * shards // rows
        return pa.table({"doc": bucket["doc"].take(order), "shard": pa.array(shard, pa.int32()),
                         "slot": pa.array(at + (-shard * rows) // shards)})

    schema = T.StructType([placed.schema["doc"], T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    shuffled = placed.groupBy("bucket").cogroup(offsets.groupBy("bucket")).applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, read back from the written shards."""
    written = write_shuffled(read_table(spark, sf_dir, "documents"), new_output_dir(spark, "shuffled-corpus") + "/shards")
    text = F.coalesce("doc.text", F.lit(""))
    return written.select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
