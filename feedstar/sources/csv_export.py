"""Headed CSV export that reads back to exactly the same rows.

Every value is quoted (quotes doubled), so commas, quotes, line breaks (LF and
CRLF), tabs and leading or trailing spaces survive; records end with LF, so
quoted CRLF breaks are kept as they are.  NULL is written as the bare marker
``\\N``; an empty text is written as ``""`` and stays empty.  A text column
that can never be NULL is restored exactly on read even if a value happens
to be the two characters ``\\N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder (fails if the folder exists)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, non_null_text: Sequence[str] = ()) -> DataFrame:
    """Read a folder written by ``write_csv`` with its schema.

    ``non_null_text`` names text columns that are never NULL: a NULL read
    there can only be the literal marker text, which is restored.
    """
    df = spark.read.schema(schema).options(multiLine="true", **CSV_OPTIONS).csv(path)
    for c in non_null_text:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(NULL_MARKER)))
    return df
