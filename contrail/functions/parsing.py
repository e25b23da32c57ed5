"""Tolerant parsers for raw flight text.

Raw files carry numbers such as ``-5.00``, ``+7``, ``NA``, ``1,200`` or ``1e2``,
flags such as ``1.00``, ``Y`` or `` 1``, two date layouts and clocks written as
``945``, ``0945`` or ``12:50``.  Spark runs with ANSI casts, so every conversion
here goes through ``try_*`` functions and never raises on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a numeric field may contain; anything else makes the value NULL.
NUMERIC_CHARS = r"^[0-9+.\-]+$"

# Date layouts seen in raw files: ISO dates, and US dates with a 12-hour time.
ISO_DATE = "yyyy-MM-dd"
US_DATE_TIME = "M/d/yyyy h:mm:ss a"

# Cheap shape checks run before a layout is tried, so text of the other layout
# never goes through a failing parse.
LAYOUT_SHAPES = {ISO_DATE: r"^\d{4}-\d{2}-\d{2}$", US_DATE_TIME: r"^\d{1,2}/\d{1,2}/\d{4} "}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or NULL when the text is NULL or blank."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def null_if_blank(c: str | Column) -> Column:
    """The text unchanged, or NULL when it is blank after trimming."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def dirty_int(c: str | Column, remove: str | None = None) -> Column:
    """Integer from dirty numeric text, truncated toward zero.

    The trimmed text (with the characters of ``remove`` deleted first, e.g. ``":"``
    for clocks) must consist of digits, signs and dots and read as a number;
    otherwise the result is NULL.  ``-5.00`` gives -5 and ``+7`` gives 7, while
    ``NA``, ``1,200``, ``1e2`` and ``1-2`` give NULL.  Values beyond the int range
    are NULL as well.
    """
    t = F.trim(_col(c))
    if remove:
        t = F.regexp_replace(t, "[" + remove + "]", "")
    return F.when(t.rlike(NUMERIC_CHARS), t.try_cast("double").try_cast("int"))


def first_char_flag(c: str | Column) -> Column:
    """1 when the trimmed text starts with ``1``, else 0 (NULL and blank included)."""
    return F.when(F.substring(F.trim(_col(c)), 1, 1) == "1", F.lit(1)).otherwise(F.lit(0))


def parse_date(c: str | Column, formats: tuple[str, ...] = (ISO_DATE, US_DATE_TIME)) -> Column:
    """Date from text in the first layout that fits, else NULL.

    A layout with a time part is read as a timestamp and cut to its date.
    """
    c = _col(c)
    parsed = []
    for fmt in formats:
        if any(ch in fmt for ch in "hHms"):
            value = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
        else:
            value = F.try_to_date(c, fmt)
        shape = LAYOUT_SHAPES.get(fmt)
        parsed.append(F.when(c.rlike(shape), value) if shape else value)
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def is_valid_hhmm(c: str | Column) -> Column:
    """True for a wall-clock HHMM integer 0..2359 with minutes below 60."""
    c = _col(c)
    return c.between(0, 2359) & ((c % 100) < 60)


def decode_hhmm(c: str | Column) -> Column:
    """HHMM integer as ``HH:mm:ss`` text; NULL, 2400 and invalid clocks give NULL."""
    c = _col(c)
    return F.when(
        is_valid_hhmm(c),
        F.format_string("%02d:%02d:00", (c / 100).cast("int"), c % 100),
    )


def date_key(c: str | Column) -> Column:
    """Date as a ``yyyyMMdd`` integer."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_from_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer back to a date (NULL for an impossible key)."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")
