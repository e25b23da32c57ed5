"""Token totals of a changing corpus, kept up to date by signed changes.

A batch of changes is summed first and stored as one small table; totals are the
sum over all batches, so no document is counted again.  An insert adds a document
and its tokens, a delete takes them away, and a revised count does both.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from contrail.llm.subwords import VOCABULARY_FILE, encoder, vocabulary_path
from contrail.sources.sinks import path_exists
from contrail.sources.tables import new_output_dir, read_table

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (its version) and ``tokens`` of each document.

    Null and empty texts have no tokens but are documents.
    """
    @arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary).encode
        return pa.array([len(encode(t.as_py())) // 4 for t in texts], pa.int64())

    return docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens("text").alias("tokens"))


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes from counts: inserted documents are in ``added``, deleted ones in ``removed``,
    and revised ones in both, with their new and their old count."""
    parts = [df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for df, sign in ((added, 1), (removed, -1)) if df is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit_batch(spark: SparkSession, folder: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch to the rollup in ``folder``; False if ``batch_id`` was committed before.

    The sums are written beside the batches and appear by one rename.  A run that
    stopped earlier left nothing that counts, so it can be repeated.  An empty
    batch counts as committed.
    """
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError("a batch id has letters, digits, '_', '.' and '-' only")
    final = f"{folder}/batches/batch={batch_id}"
    if path_exists(spark, final):
        return False
    written = f"{folder}/writing/{uuid.uuid4().hex}"
    (changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .write.parquet(written))
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(final).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(f"{folder}/batches"))
    if path_exists(spark, final):  # another writer was faster
        return False
    if not fs.rename(path(written), path(final)):
        raise OSError(f"batch {batch_id} could not be moved into place")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer version.

    Null sources and languages have a row of their own; sums back at zero have none.
    """
    if not path_exists(spark, f"{folder}/batches"):
        return spark.createDataFrame([], TOTALS)
    return (spark.read.schema(TOTALS).parquet(f"{folder}/batches").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def corpus_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of the whole ``documents`` table, committed as the first batch of a rollup."""
    folder = new_output_dir(spark, "token-totals")
    counts = count_tokens(read_table(spark, sf_dir, "documents", ["source", "lang", "text"]), vocabulary_path(),
                          VOCABULARY_FILE.removesuffix(".json"))
    commit_batch(spark, folder, "initial", signed_changes(added=counts))
    return totals(spark, folder)
