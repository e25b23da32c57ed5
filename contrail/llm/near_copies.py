"""Near copies of texts by 64-bit fingerprints that differ in at most two bits.

Similar texts share most three-word phrases and so most bits of a fingerprint in
which every phrase votes.  Seven hash tables each look at about half of the bits,
chosen so that any two differing bits are left out together by some table:
fingerprints within the distance therefore always meet.  Those that meet are
compared by flipping each bit their tables ignore: two are at most two bits
apart exactly when some flip, or none, makes them equal.  That takes 65 rows for
a fingerprint at most, however many share a table entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from contrail.llm.components import connected_components
from contrail.sources.tables import new_output_dir, read_table

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
_AT_ONCE = 16_384


def table_masks(bits: int = 64, radius: int = MAX_BITS) -> list[int]:
    """The bits each table looks at: 2^(radius+1) - 1 masks that cover the radius.

    Bit i has a code of radius + 1 binary digits, never zero, and belongs to table
    t when code and t have an odd number of ones in common.  For any ``radius``
    bits some t has an even number with each, as there are fewer conditions than
    digits; that table ignores them all.
    """
    tables = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((i % tables + 1) & t).bit_count() % 2) for t in range(1, tables + 1)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of the text's phrases; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, np.int64)
    total = len(words) - size + 1
    for at in range(0, total, _AT_ONCE):
        until = min(at + _AT_ONCE, total)
        hashes = b"".join([digest(joined[b:e], SEED) for b, e in zip(begins[at:until], ends[at + size - 1:until + size - 1])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


@arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``fingerprint``; every pair within
    MAX_BITS is connected by them, none further apart is linked."""
    signed = [m - (1 << 64) if m >> 63 else m for m in table_masks()]
    tables = F.explode(F.array(*[
        F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"), F.lit(~m).alias("ignored"))
        for n, m in enumerate(signed)]))
    entries = distinct.select("fingerprint", tables.alias("t")).select("fingerprint", "t.*")
    shared = entries.groupBy("table", "key").count().where("count > 1").select("table", "key")
    meeting = (entries.join(shared.hint("merge"), ["table", "key"], "left_semi")
               .groupBy("fingerprint").agg(F.bit_or("ignored").alias("ignored")))
    flips = F.expr("concat(array(fingerprint), transform(filter(sequence(0, 63), i -> getbit(ignored, i) = 1), "
                   "i -> fingerprint ^ shiftleft(1L, i)))")
    flipped = meeting.select("fingerprint", F.explode(flips).alias("point"))
    # All that share a point are within the distance of each other: linking them to one is enough.
    least = (flipped.groupBy("point").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most"))
             .where("b != most").select("point", "b"))
    return flipped.join(least.hint("merge"), "point").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def link_near_copies(docs: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of ``docs``, and the component of each fingerprint.

    The first has a row per document: ``row_id``, ``columns`` as struct ``doc``, and
    ``fingerprint``; it is written once to the shared folder.  The second has
    ``fingerprint``, ``root`` (the least fingerprint reachable), ``component_id`` (the
    smallest doc_id reachable; null when all are) and ``first_row``, the row that has
    it.  Null and empty texts have fingerprint 0 and are near copies of each other.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "fingerprints") + "/rows"
    (docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*columns).alias("doc"),
                 fingerprints("text").alias("fingerprint")).write.parquet(path))
    rows = spark.read.parquet(path)
    # Ordered by doc_id, nulls last; of repeated ids the first row.
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("doc_id"), "row_id")
    distinct = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    found = connected_components(close_fingerprints(distinct))
    rooted = (distinct.join(found.hint("merge"), F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    components = (rooted.select("fingerprint", "root").join(firsts.hint("merge"), "root")
                  .select("fingerprint", "root", F.col("first.doc_id").alias("component_id"),
                          F.col("first.row_id").alias("first_row")))
    return rows, components


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component of near copies, the one with the smallest doc_id, as it was.

    An empty table stays empty; extra columns are kept.
    """
    rows, components = link_near_copies(docs, ["*"])
    firsts = components.where(F.col("fingerprint") == F.col("root")).select(F.col("first_row").alias("row_id"))
    return rows.join(firsts.hint("merge"), "row_id", "left_semi").select("doc.*")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of near copies for the whole ``documents`` table."""
    rows, components = link_near_copies(read_table(spark, sf_dir, "documents"), ["doc_id"])
    return rows.join(components.hint("merge"), "fingerprint").select(
        "doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
