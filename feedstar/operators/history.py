"""Past states of the feedback fact: every version of an item and when it was current.

An item may be staged any number of times, so its rows are never sorted in one
task as they come: first each day of each item drops the rows that change
nothing, and only what is left is put in order per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import utc_day
from feedstar.functions.labels import resolve_author, resolve_product
from feedstar.operators.dedup import ITEM_KEY, text_digest

VERSION = ["content", "score", "event_date", "author_name", "product_name"]


def _changes(rows: DataFrame, *group: str) -> DataFrame:
    """Without the rows whose version equals that of the row before them in their group."""
    before = F.lag("_version").over(Window.partitionBy(*ITEM_KEY, *group).orderBy("extracted_at"))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("_version"))).drop("_before")


def fact_history(staging: DataFrame) -> DataFrame:
    """One row per version: the item, ``valid_from``, ``valid_to`` (null while current) and the version's columns.

    Of rows with one extraction time only the last written counts.  Neighbouring
    rows that agree in all columns of the version are one version; a value that
    comes back later starts a new one.
    """
    day = utc_day(F.col("extracted_at"))
    # Rows of one item and day, in the order in which they win.
    order = Window.partitionBy(*ITEM_KEY, "_day").orderBy("extracted_at", "staging_id")
    rows = staging.select(
        *ITEM_KEY,
        "extracted_at",
        "staging_id",
        "content",
        "score",
        utc_day(F.col("source_created_at")).alias("event_date"),
        resolve_author(F.col("author_name")).alias("author_name"),
        resolve_product(F.col("metadata")).alias("product_name"),
        day.alias("_day"),
    )
    written_last = F.lead("extracted_at").over(order)
    rows = rows.withColumn("_next", written_last).where(F.col("_next").isNull() | (F.col("_next") != F.col("extracted_at")))
    # A digest of all columns stands for the version; lengths keep neighbouring texts apart.
    parts = [F.coalesce(F.concat(F.char_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in VERSION]
    rows = rows.withColumn("_version", text_digest(F.concat(*parts)))
    changes = _changes(_changes(rows, "_day"))
    next_change = F.lead("extracted_at").over(Window.partitionBy(*ITEM_KEY).orderBy("extracted_at"))
    return changes.select(*ITEM_KEY, F.col("extracted_at").alias("valid_from"), next_change.alias("valid_to"), *VERSION)
