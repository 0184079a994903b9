"""Latest version per feedback item.

Identity is per feed: ``(source_name, external_id)``.  The winner is the row
with the greatest ``extracted_at`` and, among equal ones, the greatest
``staging_id``.  The author's own ``source_created_at`` plays no part.

The ranking window is limited to the first row, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps only its
local winner per key, so a hot key that was re-sent millions of times costs
one row per task in the exchange, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEM_KEY = ["source_name", "external_id"]


def text_digest(text: Column) -> Column:
    """32 bytes that stand for a text where only equality matters."""
    return F.unhex(F.sha2(text, 256))


def winner_order() -> list:
    """Latest extracted first, then latest written."""
    return [F.col("extracted_at").desc(), F.col("staging_id").desc()]


def rank_versions(staging: DataFrame, each: Sequence[str] = ()) -> DataFrame:
    """Staging rows with ``version_rank`` (1 = the winner of its item, for each value of the columns ``each``)."""
    w = Window.partitionBy(*ITEM_KEY, *each).orderBy(*winner_order())
    return staging.withColumn("version_rank", F.row_number().over(w))


def latest_per_key(staging: DataFrame, each: Sequence[str] = ()) -> DataFrame:
    """The winning staging row of each ``(source_name, external_id)``, for each value of the columns ``each``."""
    return rank_versions(staging, each).where(F.col("version_rank") == 1).drop("version_rank")


def superseded_rows(staging: DataFrame) -> DataFrame:
    """Every losing staging row with its winner's ``staging_id`` and content match.

    The winners are found with the map-side-limited ranking above, then joined
    back on the item key; the winners side has one row per key.  Digests stand
    for the texts, so the join moves narrow rows only.
    """
    rows = staging.select(*ITEM_KEY, "extracted_at", "staging_id", text_digest(F.col("content")).alias("_digest"))
    winners = latest_per_key(rows).select(
        *ITEM_KEY,
        F.col("staging_id").alias("winner_staging_id"),
        F.col("_digest").alias("_winner_digest"),
    )
    return (
        rows.drop("extracted_at")
        .join(winners, ITEM_KEY, "inner")
        .where(F.col("staging_id") != F.col("winner_staging_id"))
        .select(
            "staging_id",
            *ITEM_KEY,
            "winner_staging_id",
            (F.col("_digest") == F.col("_winner_digest")).alias("same_content"),
        )
    )
