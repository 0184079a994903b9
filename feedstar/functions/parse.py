"""Strict parsing of feed text: decimal scores, ISO 8601 instants, JSON keys.

Everything is a Column expression: bad input gives NULL, never an error, so
the caller can flag the row (and fail its file or response) instead of
failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstar.schemas import SCORE

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# ISO 8601 date-time (T or space between date and time), optional fraction,
# optional Z or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def trim_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (not other whitespace)."""
    return F.btrim(col, F.lit(" \t"))


def parse_score(text: Column) -> Column:
    """Decimal(5,2) of a plain decimal text, half away from zero; NULL if unreadable.

    Values of size 1000 or more after rounding do not fit and give NULL.
    """
    t = trim_blanks(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(SCORE))

def parse_instant(text: Column) -> Column:
    """UTC instant of an ISO 8601 date-time; no offset means UTC; NULL if unreadable."""
    t = trim_blanks(text)
    with_zone = F.when(t.rlike(HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def json_field(obj: Column, key: str) -> Column:
    """The value of ``key`` in a decoded JSON object (a string map), any key case.

    Looks the key up without building a lower-cased map, so an object that
    spells one key two ways cannot fail the job.
    """
    entries = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(key.lower()))
    return F.get(entries, 0)["value"]
