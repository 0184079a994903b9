"""Intermediate tables in the shared work folder.

A table that several later steps read is written once and read back: its
lineage ends there, so losing an executor never repeats the work behind it,
and Spark knows its size when it plans the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedstar.session import new_work_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
