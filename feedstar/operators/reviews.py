"""The review source table: ordering, batch validation and batch merges.

Incoming review changes arrive in numbered batches.  A batch is rejected whole
when any row has a NULL review column, a score outside 1..5, or a review id
that occurs twice in the batch; an accepted batch upserts by ``review_id``.

Batches must be applied in order, but only the last accepted change of each
review id survives, so the merge is done in one pass: rank the accepted rows
of each id by batch (a per-task limited window), keep the latest, and upsert
that into the table with a single full outer join.  The result equals
applying the batches one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.operators.keys import dense_index
from feedstar.operators.merge import upsert
from feedstar.operators.quality import out_of_range
from feedstar.schemas import REVIEW_COLUMNS


def order_reviews(reviews: DataFrame) -> DataFrame:
    """``ordinal`` 1..n by ``created_at`` then ``review_id`` (range-partitioned)."""
    return dense_index(reviews, ["created_at", "review_id"], name="ordinal")


def batch_problems(updates: DataFrame) -> DataFrame:
    """Per ``update_batch``: rows, NULL rows, out-of-range rows, repeated ids."""
    any_null = F.lit(False)
    for c in REVIEW_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    per_batch = updates.groupBy("update_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_rows"),
        F.count_if(out_of_range(F.col("score"))).alias("out_of_range_rows"),
    )
    repeated = (
        updates.where(F.col("review_id").isNotNull())
        .groupBy("update_batch", "review_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("update_batch")
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    return (
        per_batch.join(repeated, "update_batch", "left")
        .withColumn("repeated_ids", F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("long"))
        .withColumn(
            "rejected",
            (F.col("null_rows") > 0) | (F.col("out_of_range_rows") > 0) | (F.col("repeated_ids") > 0),
        )
    )


def accepted_changes(updates: DataFrame) -> DataFrame:
    """Rows of accepted batches only (rejected batches change nothing)."""
    verdict = batch_problems(updates).select("update_batch", "rejected")
    return updates.join(verdict, "update_batch").where(~F.col("rejected")).drop("rejected")


def upsert_reviews(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """The review table after applying every accepted batch in batch order."""
    accepted = accepted_changes(updates)
    latest = Window.partitionBy("review_id").orderBy(F.col("update_batch").desc())
    last = (
        accepted.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select(*REVIEW_COLUMNS)
    )
    return upsert(reviews.select(*REVIEW_COLUMNS), last, ["review_id"], update=REVIEW_COLUMNS[1:])
