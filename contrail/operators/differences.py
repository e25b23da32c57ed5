"""Finding the rows on which two tables disagree.

Tables that should hold the same rows mostly do.  So both are first summed up by
month and bucket: a row count and an order-independent checksum, which Spark combines
before the shuffle.  Only the rows of buckets that differ are then compared one by one.

The checksum adds up the two halves of a 64-bit hash of every row, so repeated rows
count each time.  Two different buckets of equal size pass for the same with a
chance of about 2^-64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.sources.sinks import _partition_filter
from contrail.sources.tables import materialize

#: Buckets a month: one bad row makes 1/4096 of its month's rows be compared.
BUCKETS = 4096


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _row_hash(columns: list[str]) -> Column:
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    return F.xxhash64(*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]))


def _checksums(df: DataFrame, month: str, key: list[str], columns: list[str], buckets: int) -> DataFrame:
    return (df.select(F.col(month).alias("month"), _bucket(key, buckets).alias("bucket"), _row_hash(columns).alias("_h"))
            .groupBy("month", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_h").bitwiseAND(0xFFFFFFFF)).alias("low"),
                                            F.sum(F.shiftrightunsigned("_h", 32)).alias("high")))


def differing_buckets(left: DataFrame, right: DataFrame, month: str, key: list[str], columns: list[str],
                      buckets: int = BUCKETS) -> DataFrame:
    """``month`` and ``bucket`` wherever the rows of ``left`` and ``right`` differ in ``columns``.

    ``key`` decides the bucket.  NULL equals NULL, order is ignored and repeated rows count.
    """
    a, b = (_checksums(df, month, key, columns, buckets) for df in (left, right))
    sums = a.unionByName(b).groupBy("month", "bucket", "n", "low", "high").count()
    return sums.where("count = 1").select("month", "bucket").distinct()


def in_buckets(df: DataFrame, parts: DataFrame, month: str, key: list[str], buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``df`` in the buckets ``parts``.

    Their months, a short list, are filtered by value, so that a table partitioned by
    month is read only there.
    """
    months = [tuple(r) for r in parts.select("month").distinct().collect()]
    wanted = broadcast_if_small(parts.select(F.col("month").alias("_month"), F.col("bucket").alias("_bucket")))
    return df.where(_partition_filter([month], months)).join(
        wanted, F.col(month).eqNullSafe(F.col("_month")) & (_bucket(key, buckets) == F.col("_bucket")), "left_semi")


def _numbered_texts(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    """Every text in ``columns`` with a number of its own."""
    texts = [df.select(F.explode(F.array(*columns)).alias("_text")).distinct() for df in tables]
    return materialize(texts[0].union(texts[1]).where("_text IS NOT NULL").distinct().select("_text", F.monotonically_increasing_id().alias("_number")))


def _replaced(df: DataFrame, columns: list[str], by: DataFrame, old: str, new: str) -> DataFrame:
    """``df`` with the values of ``columns`` looked up in ``by``; NULL stays NULL."""
    by = broadcast_if_small(by)
    for c in columns:
        df = df.join(by.select(F.col(old).alias(c), F.col(new).alias("_new")), c, "left").drop(c).withColumnRenamed("_new", c)
    return df


def compare_by_key(left: DataFrame, right: DataFrame, month: str, key: list[str], values: list[str],
                   names: tuple[str, str] = ("Left", "Right"), buckets: int = BUCKETS) -> DataFrame:
    """One row per ``key`` on which two tables disagree, NULL equal to NULL.

    The columns ``<name>Flights`` count its rows on each side.  ``Difference`` is
    ``<NAME>_ONLY``, ``COUNT`` (both have rows, but not equally many) or ``VALUES`` (equally many,
    but different in ``values``, repeats counted).  Rows are summed up by key before they
    meet, so a key with very many rows is no burden to one task.  They travel as
    numbers: texts in keys, such as hashed codes, are long and few, and of the values
    only a checksum is needed.
    """
    parts = materialize(differing_buckets(left, right, month, key, key + values, buckets))
    texts = [c for c, kind in left.select(*key).dtypes if kind == "string"]
    numbers = _numbered_texts([left, right], texts) if texts else None

    def side(df: DataFrame, sign: int) -> DataFrame:
        rows = in_buckets(df, parts, month, key, buckets).select(*key, _row_hash(values).alias("_h"))
        rows = _replaced(rows, texts, numbers, "_text", "_number") if texts else rows
        return rows.select(*key, F.lit(sign).alias("_sign"), (F.col("_h").bitwiseAND(0xFFFFFFFF) * sign).alias("_low"),
                           (F.shiftrightunsigned("_h", 32) * sign).alias("_high"))

    n_left, n_right = (f"{name}Flights" for name in names)
    keys = side(left, 1).unionByName(side(right, -1)).groupBy(*key).agg(
        F.count_if(F.col("_sign") > 0).alias(n_left), F.count_if(F.col("_sign") < 0).alias(n_right),
        F.sum("_low").alias("_low"), F.sum("_high").alias("_high"))
    differ = keys.where((F.col(n_left) != F.col(n_right)) | (F.col("_low") != 0) | (F.col("_high") != 0))
    differ = _replaced(differ, texts, numbers, "_number", "_text") if texts else differ
    return differ.select(
        *key, n_left, n_right,
        F.when(F.col(n_right) == 0, f"{names[0].upper()}_ONLY").when(F.col(n_left) == 0, f"{names[1].upper()}_ONLY")
        .when(F.col(n_left) != F.col(n_right), "COUNT").otherwise("VALUES").alias("Difference"))


def trace_differences(expected: DataFrame, found: DataFrame, month: str, key: str, values: list[str],
                      unexpected: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """What became of every row that ``found`` should hold once, where it does not.

    ``expected`` has one row per ``key`` with the right ``month`` and ``values``; ``unexpected``
    lists the keys that should have none.  Returns ``key``, ``Finding`` and ``FoundRows``:
    ``LOST``, ``DOUBLED`` (there more than once), ``ALTERED`` (once, with other values) or
    ``LEFT_OUT`` for each row of ``unexpected``, whether found or not.  Only keys and row
    hashes travel to be compared.
    """
    columns = [key] + [c for c in values if c != key]
    parts = materialize(differing_buckets(expected, found, month, [key], columns, buckets))
    # A changed month moves a row to another bucket; that one then differs as well.
    rows = in_buckets(found, parts, month, [key], buckets).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_row_hash(columns)).alias("_found"))
    suspects = in_buckets(expected, parts, month, [key], buckets).select(key, _row_hash(columns).alias("_right"))
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    wrong = suspects.join(rows, key, "left").select(
        key, F.when(n == 0, "LOST").when(n > 1, "DOUBLED").when(F.col("_found") != F.col("_right"), "ALTERED").alias("Finding"),
        n.alias("FoundRows")).where(F.col("Finding").isNotNull())
    return wrong.unionByName(unexpected.select(key).join(rows, key, "left").select(
        key, F.lit("LEFT_OUT").alias("Finding"), n.alias("FoundRows")))
