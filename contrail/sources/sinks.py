"""Table writers for Parquet folders.

There is no transactional table format here, so keyed writes are computed as
DataFrames and then written in one of two ways: appending new files (inserts)
or rewriting only the partitions a change touches with dynamic partition
overwrite (merges, reloads, range deletes).  Rewritten rows are first written
to a staging folder under the target, because Spark cannot overwrite a folder
it is reading in the same job.  The writes are single-writer and not atomic
across partitions.

Touched partition values are the only thing collected to the driver: a handful
of dates or months per load, never table rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import table_exists

#: Hashed keys fill most of a fact row; as hex text they shrink to half with this, not with Snappy.
COMPRESSION = "zstd"

#: Packed bytes that a task reads when it writes rows as they come.  It sorts them by partition,
#: and a flight takes some 20 times the room in memory that it has in a file.
ARRANGED_BYTES = 32 << 20

#: Bytes of the longest method that HotSpot compiles.  Parsing all columns of a flight in one
#: method takes more, which would be interpreted for every row; Spark then uses several.
LONGEST_METHOD = 8000


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a table folder, possibly without data files)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet."""
    return spark.read.parquet(path) if table_exists(spark, path) else None


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows written at ``path``; a table without files has none."""
    table = read_parquet(spark, path)
    return 0 if table is None else table.count()


def balanced(df: DataFrame, partition_by: list[str] | None, sort_by: list[str] | None = None) -> DataFrame:
    """Rows arranged for a partitioned write.

    Without it every task writes a file into every partition it holds rows for.
    The ``rebalance`` hint lets adaptive execution cluster rows by partition
    value, coalesce small partitions and split a hot one, so files are few and
    no single task receives a whole large partition.  ``sort_by`` orders rows
    within each file after the partition columns (the writer sorts by those
    anyway), so Parquet row-group statistics can skip row groups on a filter
    by those columns.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    return out


@contextmanager
def _write_settings(spark: SparkSession, arranged: bool = False):
    """While a table is written, Spark generates only methods that HotSpot compiles, and tasks of an
    ``arranged`` table read no more than they can sort without spilling."""
    wanted = {"spark.sql.codegen.hugeMethodLimit": LONGEST_METHOD}
    if arranged and spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > ARRANGED_BYTES:
        wanted["spark.sql.files.maxPartitionBytes"] = ARRANGED_BYTES
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def append_batch(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 sort_by: list[str] | None = None, arranged: bool = False) -> None:
    """Append a batch, creating the table when missing.  The tasks of an ``arranged``
    batch hold few partitions each already."""
    rows = df if arranged else balanced(df, partition_by, sort_by)
    w = rows.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _write_settings(df.sparkSession, arranged):
        w.parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None,
                          sort_by: list[str] | None = None, arranged: bool = False) -> None:
    """Replace a table and its schema, optionally partitioned.  The tasks of an
    ``arranged`` table hold few partitions each already."""
    if arranged:
        rows = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    else:
        rows = balanced(df, partition_by, sort_by)
    w = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _write_settings(df.sparkSession, arranged):
        w.parquet(path)


def _touched_values(df: DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def _balanced_or(conds: list):
    """OR of many conditions as a balanced tree, so the expression stays shallow."""
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i]
                 for i in range(0, len(conds), 2)]
    return conds[0]


def _partition_filter(cols: list[str], values: list[tuple]):
    """Rows whose partition columns equal one of ``values`` (NULL matching NULL).

    One column becomes an ``IN`` list that the scan prunes partitions with;
    several columns become a balanced OR of conjunctions.
    """
    if len(cols) == 1:
        plain = [v[0] for v in values if v[0] is not None]
        cond = F.col(cols[0]).isin(*plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | F.col(cols[0]).isNull()
        return F.coalesce(cond, F.lit(False))
    conds = []
    for v in values:
        one = F.lit(True)
        for c, x in zip(cols, v):
            one = one & (F.col(c).isNull() if x is None else (F.col(c) == F.lit(x)))
        conds.append(one)
    return _balanced_or(conds)


def insert_if_absent(spark: SparkSession, source: DataFrame, path: str, keys: list[str],
                     partition_by: list[str] | None = None, observation=None,
                     metrics: list | None = None, arranged: bool = False) -> DataFrame:
    """Insert only source rows whose key the target lacks; a re-run adds nothing.

    When the target is partitioned, the anti-join reads only the partitions the
    source touches (their values are the only thing collected).  Pass an
    ``Observation`` with ``metrics`` to count the inserted rows during the write.
    A first batch that is ``arranged`` by partition is written as it comes.
    Returns the inserted rows' plan.
    """
    target = read_parquet(spark, path)
    new = source
    if target is not None:
        existing = target
        if partition_by:
            touched = _touched_values(source, partition_by)
            existing = existing.where(_partition_filter(partition_by, touched))
        new = source.join(existing.select(*keys), keys, "left_anti")
    if observation is not None:
        new = new.observe(observation, *(metrics or [F.count(F.lit(1)).alias("rows")]))
    append_batch(new, path, partition_by, arranged=arranged and target is None)
    return new


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this module created earlier in the same call."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def _empty_partitions(spark: SparkSession, path: str, partition_by: list[str], values: list[tuple]) -> None:
    """Overwrite single partitions with no rows; all other files stay as they are."""
    if not values:
        return
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    nothing = spark.createDataFrame([], spark.read.parquet(path).drop(*partition_by).schema)
    for value in values:
        folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else escape(str(v))}"
                   for c, v in zip(partition_by, value)]
        (nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet("/".join([path.rstrip("/"), *folders])))


def _rewrite_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str],
                        touched: list[tuple], sort_by: list[str] | None = None, arranged: bool = False) -> None:
    """Replace the partitions in ``touched`` with ``rows``; no other file changes.

    ``rows`` usually reads the target itself, so it is first written to a
    scratch folder next to (not inside) the target and the overwrite reads that
    copy; the scratch folder is removed afterwards.  Touched partitions without
    rows are emptied last, so an interrupted run can be repeated.  The tasks of
    ``arranged`` rows hold few partitions each already.
    """
    tmp = f"{path.rstrip('/')}__rewrite_{uuid.uuid4().hex[:12]}"
    ((rows if arranged else balanced(rows, partition_by, sort_by)).write.mode("overwrite").option("compression", COMPRESSION)
     .partitionBy(*partition_by).parquet(tmp))
    staged = spark.read.schema(rows.schema).parquet(tmp)
    emptied = set(touched) - set(_touched_values(staged, partition_by))
    (balanced(staged, None, sort_by and [*partition_by, *sort_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path))
    _empty_partitions(spark, path, partition_by, sorted(emptied, key=str))
    _remove_own_folder(spark, tmp)


def replace_partition_range(spark: SparkSession, rows: DataFrame, path: str, col: str, lo, hi) -> DataFrame:
    """Replace all partitions with ``lo <= col <= hi`` by ``rows``, which lie in that range.

    Old rows are not read and other partitions keep their files.  Columns that
    only one side has are settled first: the returned table, and later ones read
    with its schema, have both sides' columns, NULL where a row lacks them.
    """
    old: set[tuple] = set()
    if table_exists(spark, path):
        target = spark.read.option("mergeSchema", True).parquet(path)
        old = set(_touched_values(target.where(F.col(col).between(lo, hi)), [col]))
        rows = evolve_schema(rows, {f.name: f.dataType.simpleString() for f in target.schema.fields})
    (balanced(rows, [col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(col).parquet(path))
    if old:
        new = {tuple(r) for r in rows.select(col).distinct().collect()}
        _empty_partitions(spark, path, [col], sorted(old - new, key=str))
    return spark.read.schema(rows.schema).parquet(path)


def repeated_key(df: DataFrame, keys: list[str]):
    """A key that several rows share, with their number; None if there is none.

    Short hashes of the keys are counted first.  Only keys whose hash occurs again are compared.
    """
    short = F.xxhash64(*keys).alias("_short")
    again = df.groupBy(short).count().where("count > 1").select("_short")
    if again.isEmpty():
        return None
    suspects = df.select(*keys, short).join(again, "_short", "left_semi")
    return suspects.groupBy(*keys).count().where("count > 1").first()


def merge_upsert(spark: SparkSession, source: DataFrame, path: str, keys: list[str],
                 partition_by: list[str], update_cols: list[str] | None = None,
                 keys_fix_partition: bool = False, arranged: bool = False) -> None:
    """Update matching rows and insert the rest; the first run creates the table.

    The source must hold one row per key: a duplicate key raises before anything
    is written.  Only partitions holding a source row, or a target row the
    source updates, are rewritten.  ``update_cols`` limits which columns a match
    updates; the others keep the target's values.  When the key determines the
    partition (``keys_fix_partition``), a matched row cannot sit in another
    partition, and the scan of the whole target that finds such rows is skipped.
    A source ``arranged`` by partition is written as it comes when it creates the table.
    """
    dup = repeated_key(source, keys)
    if dup:
        raise ValueError(f"merge source holds a key more than once: {dup}")
    target = read_parquet(spark, path)
    if target is None:
        append_batch(source, path, partition_by, arranged=arranged)
        return
    cols = target.columns
    touched = set(_touched_values(source, partition_by))
    if not keys_fix_partition:
        moved = target.join(source.select(*keys), keys, "left_semi")
        touched |= set(_touched_values(moved, partition_by))
    old = target.where(_partition_filter(partition_by, sorted(touched, key=str)))
    old = old.withColumn("_in_target", F.lit(True))
    src = source.select(*[F.col(c).alias("_s_" + c) for c in cols], F.lit(True).alias("_in_source"))
    j = old.join(src, [old[k].eqNullSafe(src["_s_" + k]) for k in keys], "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    update = set(update_cols) if update_cols is not None else set(cols) - set(keys)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_source, F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
        elif c in update:
            out.append(F.when(in_source, F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col("_s_" + c)).alias(c))
    merged = j.select(*out)
    _rewrite_partitions(spark, merged, path, partition_by, sorted(touched, key=str))


def delete_key_range(spark: SparkSession, path: str, col: str, lo, hi, partition_by: list[str]) -> None:
    """Remove rows with ``lo <= col <= hi``; NULL keys stay.  Only partitions
    holding such rows are rewritten."""
    target = read_parquet(spark, path)
    if target is None:
        return
    hit = F.coalesce(F.col(col).between(F.lit(lo), F.lit(hi)), F.lit(False))
    touched = _touched_values(target.where(hit), partition_by)
    if not touched:
        return
    keep = target.where(_partition_filter(partition_by, touched) & ~hit)
    _rewrite_partitions(spark, keep, path, partition_by, touched)


def evolve_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add missing columns (name -> type) as NULL; existing ones are kept."""
    out = df
    for c, t in columns.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out
