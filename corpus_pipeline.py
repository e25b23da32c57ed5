"""From raw documents to packed training sequences.

Documents that break the quality rules go first, then those the grade model finds
toxic or poor; one of each group of near copies stays; sources, languages and
topics are brought to their target shares; and what is left is packed.  Each stage
is written to the shared folder and read again, so a lost executor or a stopped
run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import mixing, near_copies, packing, quality_model, quality_rules
from contrail.llm.subwords import vocabulary_path
from contrail.sources.tables import new_output_dir, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_passing(docs)


def select_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_model.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.keep_one_of_each(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    packed = packing.pack_documents(docs, vocabulary_path())
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", select_by_grade),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = new_output_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{n + 1}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
