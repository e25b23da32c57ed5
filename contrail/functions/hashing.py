"""Deterministic SHA-256 keys.

Surrogate keys are computed, never looked up: the key of a code is the SHA-256
of its text, so any system that hashes the same text derives the same key and a
fact can be keyed without joining its dimensions.  By default the text is hashed
as UTF-8 and the key is 64 lower-case hex characters; ``encoding="utf-16le"``
hashes UTF-16LE bytes instead and ``output="binary"`` returns the 32 raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_text(c: str | Column, encoding: str = "utf-8", output: str = "hex") -> Column:
    """SHA-256 of the text of ``c``; NULL stays NULL."""
    text = _col(c).cast("string")
    if encoding.lower().replace("-", "") == "utf8":
        digest = F.sha2(text, 256)
    else:
        digest = F.sha2(F.encode(text, encoding.upper()), 256)
    if output == "binary":
        return F.unhex(digest)
    return digest


def code_key(c: str | Column, encoding: str = "utf-8", output: str = "hex") -> Column:
    """Surrogate key of a code: the hash of the trimmed, upper-cased code."""
    return sha256_text(F.upper(F.trim(_col(c))), encoding, output)


def composite_key(cols: list[str | Column], sep: str = "|", encoding: str = "utf-8",
                  output: str = "hex") -> Column:
    """Hash of the values joined by ``sep``; NULL values are skipped."""
    return sha256_text(F.concat_ws(sep, *[_col(c).cast("string") for c in cols]), encoding, output)


def fingerprint(cols: list[str | Column], sep: str = "||") -> Column:
    """Row fingerprint: every value joined by ``sep``, a NULL kept as an empty slot."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
