"""Reading a large review table in key ranges of nearly equal size, however its keys are spread."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.keys import dense_index
from feedstar.plans.ingest import review_feed
from feedstar.session import new_work_dir
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.tables import read_table


def even_ranges(table: DataFrame, key: str, ranges: int) -> DataFrame:
    """``range_no`` from 1 with the ``first_id`` and ``last_id`` of each of at most ``ranges`` key ranges.

    Different keys are numbered in order, without gathering them in one task,
    and dealt out by their number.
    """
    numbered = dense_index(table.where(F.col(key).isNotNull()).select(key).distinct(), [key], name="_place")
    total = max(numbered.count(), 1)
    place = F.floor((F.col("_place") - 1) * min(ranges, total) / total) + 1
    return numbered.groupBy(place.cast("int").alias("range_no")).agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"))


def read_reviews_in_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Read each range of the review table by itself, stage all of them as one batch and report the ranges.

    Parquet skips what lies outside a range.  The batch equals that of the table read in one piece.
    """
    table = read_table(spark, tables_dir, "source_reviews")
    # At most ``ranges`` rows.
    bounds = even_ranges(table, "review_id", ranges).orderBy("range_no").collect()
    reads = [table.where(F.col("review_id").between(b.first_id, b.last_id)).withColumn("range_no", F.lit(b.range_no)) for b in bounds]
    # Reviews without an id are in no range, but must fail the feed.
    whole = reduce(DataFrame.unionByName, reads, table.where("review_id is null").withColumn("range_no", F.lit(None).cast("int")))
    store = StagingStore(spark, new_work_dir(spark, "staging"))
    outcome = review_feed(whole.drop("range_no"), dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex, 1, store).log.first()
    if not outcome.succeeded:
        raise ValueError(f"the reviews were not staged: {outcome.error}")
    return whole.where("range_no is not null").groupBy("range_no").agg(
        F.min("review_id").alias("first_id"), F.max("review_id").alias("last_id"), F.count(F.lit(1)).alias("rows")
    )
