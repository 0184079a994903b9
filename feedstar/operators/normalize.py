"""Reviews to the canonical record, and the bag union of the three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.schemas import REVIEW_COLUMNS, REVIEW_FEED, REVIEW_TYPE

CANONICAL_COLUMNS = [
    "source_type",
    "source_name",
    "external_id",
    "author_name",
    "content",
    "score",
    "source_created_at",
]


def bind_by_position(table: DataFrame, names: list[str] = REVIEW_COLUMNS) -> DataFrame:
    """The first ``len(names)`` columns of a query result, renamed by position."""
    return table.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(table.columns, names)])


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as canonical records, values copied unchanged."""
    return reviews.select(
        F.col("review_id").alias("external_id"),
        F.lit(REVIEW_TYPE).alias("source_type"),
        F.lit(REVIEW_FEED).alias("source_name"),
        "author_name",
        F.col("review_text").alias("content"),
        "score",
        F.col("created_at").alias("source_created_at"),
        F.col("product_name").alias("product"),
    )


def review_canonical(normalized: DataFrame) -> DataFrame:
    """Normalized reviews with the metadata map (``product``)."""
    return normalized.withColumn("metadata", F.create_map(F.lit("product"), F.col("product"))).drop("product")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union (no deduplication) of normalized feeds on the canonical columns."""
    return reduce(DataFrame.unionByName, [f.select(*CANONICAL_COLUMNS) for f in feeds])
