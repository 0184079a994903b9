"""Exports of the star view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar.operators import reports
from feedstar.plans.warehouse import published_warehouse
from feedstar.session import new_work_dir
from feedstar.sources.csv_export import read_csv, write_csv

# Star columns that are never NULL (everything but the score).
STAR_NON_NULL_TEXT = ["source_name", "external_id", "source_type", "author_name", "product_name", "feedback"]


def export_star(star: DataFrame, path: str) -> DataFrame:
    """Write the star rows as headed CSV and return them as read back."""
    write_csv(star, path)
    return read_csv(star.sparkSession, path, star.schema, STAR_NON_NULL_TEXT)


def export_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star view with full content, exported to CSV and read back."""
    star = reports.star_join(published_warehouse(spark, tables_dir), preview_chars=None)
    return export_star(star, new_work_dir(spark, "exports") + "/star_csv")
