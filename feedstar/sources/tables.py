"""Input tables stored as ``<tables_dir>/<name>.parquet``.

Reads declare nothing but the path; Parquet carries the schema, and the
scan prunes columns and pushes filters down on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging history (``staged_feedback``)."""
    return read_table(spark, tables_dir, "staged_feedback")


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table of a declared schema (a table not written yet)."""
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; missing columns become NULL."""
    from pyspark.sql import functions as F

    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
