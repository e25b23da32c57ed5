"""Landed raw files: choosing a landing per file and reading its lines.

A file name can land more than once; a later landing re-sends all its lines,
some corrected.  The warehouse stages each file once, from its earliest
landing, while the lakehouse always takes the latest.  Lines are stored one
per row (``flight_rows``), keyed by ``(landing_id, line_no)``; a line stored
twice verbatim counts once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File names state the month they cover: ontime_YYYY_MM_<part>.csv
FILE_MONTH_PATTERN = r"^ontime_(\d{4})_(\d{2})_"

# Landing lists up to this many rows (8 bytes each) are broadcast to the line scan.
LANDINGS_BROADCAST_MAX_ROWS = 20_000_000

# Lines of a landing that one task de-duplicates together.
LINES_PER_BLOCK = 100_000

# Copies are first looked for in groups of so many lines, one bit for each.
LINES_PER_GROUP = 16

# Groups with copies up to this many rows (12 bytes each) are broadcast to the line scan.
COPIED_BROADCAST_MAX_ROWS = 5_000_000


def pick_landing(landed_files: DataFrame, which: str = "latest") -> DataFrame:
    """One landing per ``file_name``: ``latest`` (greatest ``landed_at``, then
    greatest ``landing_id``) or ``earliest`` (least of both).

    Returns ``file_name, landing_id, landed_at``.  One aggregate over the
    landing list, which has a row per file delivery.
    """
    order = F.struct("landed_at", "landing_id")
    pick = F.max_by if which == "latest" else F.min_by
    if which not in ("latest", "earliest"):
        raise ValueError("which must be 'latest' or 'earliest'")
    chosen = landed_files.groupBy("file_name").agg(pick(F.struct("landing_id", "landed_at"), order).alias("_l"))
    return chosen.select("file_name", F.col("_l.landing_id").alias("landing_id"),
                         F.col("_l.landed_at").alias("landed_at"))


def stored_lines(flight_rows: DataFrame, landings: DataFrame) -> DataFrame:
    """The lines of the given landings as they are stored, copies included.

    The landing list has one row per file.  It is broadcast after a row-count
    check (``LANDINGS_BROADCAST_MAX_ROWS``); only beyond that bound is the
    semi-join left to a shuffle join, which would shuffle the lines by landing.
    The line table itself is never broadcast.
    """
    from contrail.operators.joins import broadcast_if_small

    return flight_rows.join(broadcast_if_small(landings.select("landing_id"), LANDINGS_BROADCAST_MAX_ROWS), "landing_id", "left_semi")


def copied_groups(lines: DataFrame) -> DataFrame:
    """``landing_id`` and ``_group`` of the groups of lines in which one is stored more than once."""
    seen = F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, line_no % {LINES_PER_GROUP})")))
    return (lines.groupBy("landing_id", "_group").agg(F.count(F.lit(1)).alias("_n"), F.coalesce(seen, F.lit(0)).alias("_seen"))
            .where("_n > _seen").select("landing_id", "_group"))


def landing_lines(flight_rows: DataFrame, landings: DataFrame) -> DataFrame:
    """The lines of the given landings, each ``(landing_id, line_no)`` once.

    Verbatim copies are rare, and lines are wide.  So the few groups of lines that hold
    a copy are found by the key columns alone, and only their lines are moved to be
    de-duplicated.  All others stay as they are stored, file by file.  Lines that move
    are dealt out by landing and block of lines: a task so gets long stretches of few
    files, and a landing holding a third of all lines is still spread by its blocks.
    """
    from contrail.sources.tables import materialize

    lines = stored_lines(flight_rows, landings).withColumn("_group", F.expr(f"coalesce(line_no div {LINES_PER_GROUP}, -1)"))
    copied = materialize(copied_groups(lines))
    if copied.count() > COPIED_BROADCAST_MAX_ROWS:
        return _each_once(lines)
    single, several = (lines.join(F.broadcast(copied), ["landing_id", "_group"], how) for how in ("left_anti", "left_semi"))
    return single.select(*flight_rows.columns).unionByName(_each_once(several).select(*flight_rows.columns))


def _each_once(lines: DataFrame) -> DataFrame:
    by_block = lines.withColumn("_block", F.expr(f"line_no div {LINES_PER_BLOCK}")).repartition("landing_id", "_block")
    return by_block.dropDuplicates(["landing_id", "line_no", "_block"]).drop("_block", "_group")


def file_month(c: str | Column = "file_name") -> Column:
    """First day of the month a file name states (``ontime_YYYY_MM_...``)."""
    c = F.col(c) if isinstance(c, str) else c
    y = F.regexp_extract(c, FILE_MONTH_PATTERN, 1)
    m = F.regexp_extract(c, FILE_MONTH_PATTERN, 2)
    return F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd")


def file_month_key(c: str | Column = "file_name") -> Column:
    """The month a file name states as ``yyyyMM`` integer, 0 for other names."""
    month = file_month(c)
    return F.coalesce(F.year(month) * 100 + F.month(month), F.lit(0))
