"""Cleaning raw flight lines into typed rows.

Two readings of the same raw line exist.  The staging reading (warehouse)
trims all text, upper-cases codes, parses clocks after removing ``:``, takes a
flag as set when its first character is ``1``, accepts two date layouts,
clears the arrival of cancelled flights and rejects over-long codes and cities.
The bronze reading (lakehouse) keeps text exactly as given (only blank becomes
NULL), reads flags as numbers and accepts ISO dates only.

All of it is column expressions in one projection, so a line is parsed in a
single pass inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import (ISO_DATE, blank_to_null, decode_hhmm, dirty_int,
                                        first_char_flag, null_if_blank, parse_date)

# Raw headers (lower-cased) and the standard names they map to, in file order.
RAW_TO_STANDARD = [
    ("year", "Year"), ("month", "Month"), ("fl_date", "FlightDate"),
    ("op_unique_carrier", "CarrierCode"), ("origin_airport_id", "OriginAirportID"),
    ("origin", "OriginCode"), ("origin_city_name", "OriginCity"),
    ("dest_airport_id", "DestAirportID"), ("dest", "DestCode"), ("dest_city_name", "DestCity"),
    ("dep_time", "DepTime"), ("dep_delay", "DepDelay"), ("arr_time", "ArrTime"),
    ("arr_delay", "ArrDelay"), ("cancelled", "Cancelled"), ("cancellation_code", "CancellationCode"),
    ("diverted", "Diverted"), ("distance", "Distance"),
]

# Alternate headers: a file carries one carrier header or the other.
HEADER_ALIASES = {"CarrierCode": ["op_unique_carrier", "carrier"]}

# Typed flight columns shared by staging and bronze, in order.
FLIGHT_COLUMNS = [std for _, std in RAW_TO_STANDARD]
INT_COLUMNS = ["Year", "Month", "OriginAirportID", "DestAirportID", "DepTime", "DepDelay",
               "ArrTime", "ArrDelay", "Cancelled", "Diverted", "Distance"]
CODE_COLUMNS = ["CarrierCode", "OriginCode", "DestCode", "CancellationCode"]
CITY_COLUMNS = ["OriginCity", "DestCity"]

# Widths of the staging table's text columns; longer values are rejected.
MAX_CODE_LENGTH = 10
MAX_CITY_LENGTH = 100


def conform_columns(df: DataFrame, aliases: dict[str, list[str]] | None = None,
                    mapping: list[tuple[str, str]] | None = None) -> DataFrame:
    """Map varying raw headers to standard names in one ``select``.

    For a standard name with aliases the first present, non-NULL header wins
    (``op_unique_carrier``, else ``carrier``).  A header the input lacks becomes
    a NULL column.  Other input columns are kept after the flight columns.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    mapping = RAW_TO_STANDARD if mapping is None else mapping
    present = {c.lower(): c for c in df.columns}
    used = set()
    cols = []
    for raw, std in mapping:
        sources = [s for s in aliases.get(std, [raw]) if s in present]
        used.update(sources)
        if not sources:
            cols.append(F.lit(None).cast("string").alias(std))
        elif len(sources) == 1:
            cols.append(F.col(present[sources[0]]).alias(std))
        else:
            cols.append(F.coalesce(*[F.col(present[s]) for s in sources]).alias(std))
    rest = [c for c in df.columns if c.lower() not in used and c.lower() not in dict(mapping)]
    return df.select(*cols, *rest)


def normalize_text(df: DataFrame, codes: list[str], labels: list[str]) -> DataFrame:
    """Trim text (blank becomes NULL) and upper-case codes."""
    out = df
    for c in codes:
        out = out.withColumn(c, F.upper(blank_to_null(c)))
    for c in labels:
        out = out.withColumn(c, blank_to_null(c))
    return out


def parse_dirty_numbers(df: DataFrame, cols: list[str], remove: dict[str, str] | None = None) -> DataFrame:
    """Dirty numeric text to int (see ``functions.parsing.dirty_int``)."""
    remove = remove or {}
    return df.select(*[dirty_int(c, remove.get(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def parse_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    """A flag is 1 when its text starts with ``1``, else 0; NULL becomes 0."""
    return df.select(*[first_char_flag(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def default_flags(df: DataFrame, cols: list[str], value: int = 0) -> DataFrame:
    """NULL flags become ``value``."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def null_when(df: DataFrame, condition: Column, cols: list[str]) -> DataFrame:
    """Set ``cols`` to NULL where ``condition`` holds (e.g. arrival of cancelled flights)."""
    return df.select(*[F.when(~F.coalesce(condition, F.lit(False)), F.col(c)).alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def decode_clocks(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add ``HH:mm:ss`` text columns decoded from HHMM integers: ``{source: target}``."""
    return df.select("*", *[decode_hhmm(s).alias(t) for s, t in cols.items()])


def derive_on_time(cancelled: str = "Cancelled", arr_delay: str = "ArrDelay", threshold: int = 15,
                   null_is_on_time: bool = False) -> Column:
    """On time: not cancelled and arrival delay strictly under ``threshold``.

    ``null_is_on_time`` decides a NULL arrival delay on a flight that was not
    cancelled: the warehouse counts it on time, the lakehouse late.
    """
    not_cancelled = ~F.coalesce(F.col(cancelled).cast("int") == 1, F.lit(False))
    return not_cancelled & F.coalesce(F.col(arr_delay) < threshold, F.lit(bool(null_is_on_time)))


def filter_load_window(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Inclusive date window; no filter unless both bounds are set.

    Written as a plain range predicate, so it reaches the Parquet scan as a
    pushed filter and prunes partitions.
    """
    if start is None or end is None:
        return df
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def drop_missing_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows lacking any of ``cols``; NULL times and delays stay."""
    return df.dropna(subset=cols)


def over_long(cols_and_widths: dict[str, int]) -> Column:
    """True when any column is longer than its width."""
    cond = F.lit(False)
    for c, w in cols_and_widths.items():
        cond = cond | F.coalesce(F.length(c) > w, F.lit(False))
    return cond


def staging_parse(lines: DataFrame) -> DataFrame:
    """Raw lines to typed staging columns plus a ``_rejected`` flag.

    Keeps ``source_file`` and ``line_no`` as ``SourceFile``, ``LineNo`` and
    ``landing_id``.  Text is trimmed (blank is NULL) and codes upper-cased;
    numbers are tolerant integers, clocks drop ``:`` first; flags read their
    first character; dates accept ``yyyy-MM-dd`` and ``M/d/yyyy h:mm:ss a``.
    Cancelled flights lose their arrival time and delay.  ``_rejected`` marks
    lines whose codes exceed 10 or cities 100 characters.
    """
    df = conform_columns(lines)
    typed = []
    for c in FLIGHT_COLUMNS:
        if c in CODE_COLUMNS:
            typed.append(F.upper(blank_to_null(c)).alias(c))
        elif c in CITY_COLUMNS:
            typed.append(blank_to_null(c).alias(c))
        elif c == "FlightDate":
            typed.append(parse_date(blank_to_null(c)).alias(c))
        elif c in ("Cancelled", "Diverted"):
            typed.append(first_char_flag(c).alias(c))
        elif c == "ArrTime":  # only arrivals are landed as 12:50 at times
            typed.append(dirty_int(c, ":").alias(c))
        else:
            typed.append(dirty_int(c).alias(c))
    parsed = df.select(F.col("source_file").alias("SourceFile"), F.col("line_no").alias("LineNo"),
                       "landing_id", *typed)
    cancelled = F.col("Cancelled") == 1
    parsed = null_when(parsed, cancelled, ["ArrTime", "ArrDelay"])
    widths = {**{c: MAX_CODE_LENGTH for c in CODE_COLUMNS}, **{c: MAX_CITY_LENGTH for c in CITY_COLUMNS}}
    return parsed.withColumn("_rejected", over_long(widths))


def bronze_parse(lines: DataFrame, now) -> DataFrame:
    """Raw lines to the bronze layout: declared types, text kept as given.

    Blank text becomes NULL and other text is untouched; numbers and flags are
    tolerant integers of the trimmed text (``1.00`` is 1, ``Y`` and ``12:50``
    are NULL); dates are ISO only.  Adds ``_source_file`` and ``_loaded_at``.
    """
    df = conform_columns(lines)
    typed = []
    for c in FLIGHT_COLUMNS:
        if c in INT_COLUMNS:
            typed.append(dirty_int(c).alias(c))
        elif c == "FlightDate":
            typed.append(parse_date(F.trim(F.col(c)), (ISO_DATE,)).alias(c))
        else:
            typed.append(null_if_blank(c).alias(c))
    return df.select(*typed, F.col("source_file").alias("_source_file"),
                     F.lit(now).cast("timestamp").alias("_loaded_at"))
