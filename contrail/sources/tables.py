"""Reading source tables and locating the warehouse folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "contrail.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None, where: str | None = None) -> DataFrame:
    """Scan the Parquet table ``name`` under ``tables_dir``.

    ``columns`` and ``where`` are applied right on the scan, so Catalyst prunes
    the read schema and pushes the filter into the Parquet reader.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (a folder with data files)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        # Spark's own rule: '_' and '.' names are hidden, except partition folders.
        if "=" in name or not (name.startswith("_") or name.startswith(".")):
            return True
    return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    ``contrail.warehouse.dir`` wins; otherwise ``spark.checkpoint.dir`` (or the
    context's checkpoint folder).  Only a local session with neither setting gets a
    fresh temporary folder, which is then also registered as its checkpoint folder.
    """
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf.rstrip("/")
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="contrail-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/contrail/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for small intermediate results that are read more than once (e.g. a
    monthly aggregate whose range bounds are needed as values): the lineage is
    cut, and a lost executor re-reads the copy instead of recomputing the scan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)


def observed(observation, names: list[str]) -> dict[str, int]:
    """Counts collected by ``DataFrame.observe`` during a write.

    When a write had no rows, adaptive execution can prune the empty branch
    together with its observer.  The metrics are then an empty row, which PySpark
    refuses to convert; every count is 0.  Any other error is raised.
    """
    try:
        metrics = observation.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        metrics = {}
    return {n: int(metrics.get(n) or 0) for n in names}
