"""Labels on very many rows are found in the data and spread; batches are read by themselves."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedstar.operators.dimensions import hot_labels, member_sets
from feedstar.operators.joins import salted_lookup
from feedstar.schemas import STAGING
from feedstar.sources.staging_store import rows_of_batches, store_by_batch
from feedstar.sources.tables import conform

DAY = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


def _staging(spark, n, batch="floor(id / 100)"):
    """Made-up rows: a third by one author, each other author once; half about one post."""
    rows = spark.range(n).select(
        F.col("id").alias("staging_id"),
        F.lit("S").alias("source_name"),
        F.lit("t").alias("source_type"),
        F.col("id").cast("string").alias("external_id"),
        F.when(F.col("id") % 3 == 0, "Ana").otherwise(F.concat(F.lit("a"), "id")).alias("author_name"),
        F.create_map(F.lit("postId"), F.when(F.col("id") % 2 == 0, "1").otherwise(F.col("id").cast("string"))).alias("metadata"),
        F.lit(DAY).alias("source_created_at"),
        F.lit(DAY).alias("extracted_at"),
        F.expr(batch).cast("string").alias("batch_id"),
    )
    return conform(rows, STAGING)


def test_hot_labels_are_those_of_many_rows(spark):
    hot = hot_labels(member_sets(_staging(spark, 600)))
    assert hot["author"] == ["Ana"]
    assert len(hot["product"]) == 1 and hot["product"][0].endswith("1")
    assert hot_labels(member_sets(_staging(spark, 0))) == {"author": [], "product": []}


def test_rows_of_a_hot_label_spread_and_keep_their_key(spark):
    facts = _staging(spark, 600).select("external_id", "author_name")
    authors = facts.select("author_name").distinct().withColumn("author_key", F.xxhash64("author_name"))
    found = salted_lookup(facts, authors.hint("shuffle_hash"), "author_name", ["Ana"], ["external_id"], salts=16)
    assert found.where(F.col("author_key") == F.xxhash64("author_name")).count() == found.count() == 600


def test_a_batch_is_read_from_its_own_folder(spark, scratch):
    names = "case when id < 100 then '' when id < 200 then 'a/b=c' when id < 300 then '007' when id < 400 then null else 'z' end"
    stored = store_by_batch(_staging(spark, 500, names), os.path.join(scratch, "batches"))
    for batches, n in ((["007"], 100), (["", "a/b=c"], 200), (["missing"], 0), ([], 0)):
        rows = rows_of_batches(stored, batches)
        assert rows.columns == STAGING.names and rows.count() == n
    # Files of other batches are not even opened.
    read = rows_of_batches(stored, ["007"]).select(F.input_file_name().alias("f")).distinct().count()
    plan = rows_of_batches(stored, ["007"])._jdf.queryExecution().executedPlan().toString()
    assert read >= 1 and "PartitionFilters: [" in plan and "batch_folder" in plan.split("PartitionFilters: [")[1].split("]")[0]
