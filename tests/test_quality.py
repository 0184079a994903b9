"""Integrity checks must fire on broken tables, not only pass on good ones."""

import datetime as dt

from pyspark.sql import functions as F

from feedstar.operators import quality
from feedstar.schemas import DIM_AUTHOR, DIM_DATE, DIM_PRODUCT, DIM_SOURCE, FACT, STAGING_REQUIRED
from tests.fixtures import RUN1_ROWS, staging

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def broken_warehouse(spark):
    dims = {
        "dim_date": spark.createDataFrame(
            [(20260101, dt.date(2026, 1, 1), 1, 1, "January", 1, 2026, 4, "Thursday", False)], DIM_DATE),
        "dim_source": spark.createDataFrame([(1, "InternalSurveyCsv", "Csv", T0)], DIM_SOURCE),
        "dim_author": spark.createDataFrame([(1, "Ada", T0, T0)], DIM_AUTHOR),
        "dim_product": spark.createDataFrame([(1, "Kit", T0, T0)], DIM_PRODUCT),
    }

    def fact(key, ext, date_key, source_key, author_key, product_key):
        return (key, "InternalSurveyCsv", ext, "x", None, dt.date(2026, 1, 1), T0, date_key, source_key,
                author_key, product_key, None, None)

    facts = spark.createDataFrame(
        [
            fact(1, "good", 20260101, 1, 1, 1),
            fact(2, "null-key", 20260101, None, 1, 1),
            fact(3, "two-dangling", 20260101, 1, 9, 9),
        ],
        FACT,
    )
    return dict(dims, feedback_fact=facts)


def test_orphans_count_null_and_dangling_once(spark):
    w = broken_warehouse(spark)
    assert quality.orphan_facts(w["feedback_fact"], w).first().orphan_facts == 2


def test_foreign_keys_flag_only_dangling(spark):
    w = broken_warehouse(spark)
    got = {r.key_column: (r.dangling, r.passed) for r in quality.dangling_keys(w["feedback_fact"], w).collect()}
    assert got == {"date_key": (0, True), "source_key": (0, True), "author_key": (1, False), "product_key": (1, False)}


def test_duplicate_keys(spark):
    rows = [("A", "1"), ("A", "1"), ("A", "1"), ("A", "2"), ("B", "1"), (None, "1"), (None, "1")]
    df = spark.createDataFrame(rows, "source_name string, external_id string")
    got = [tuple(r) for r in quality.duplicate_keys(df, ["source_name", "external_id"]).collect()]
    assert got == [("A", "1", 3)]
    assert quality.duplicate_key_count(df, ["source_name", "external_id"]).first().duplicate_keys == 1


def test_null_counts_map_and_empty_text(spark):
    rows = list(RUN1_ROWS)
    df = staging(spark, rows)
    # A NULL map and an empty string; only the NULL counts.
    broken = df.withColumn("metadata", F.when(F.col("staging_id") == 1, F.lit(None)).otherwise(F.col("metadata")))
    broken = broken.withColumn("content", F.lit(""))
    got = {r.column_name: r.null_count for r in quality.null_counts(broken, STAGING_REQUIRED).collect()}
    assert got["metadata"] == 1 and got["content"] == 0 and len(got) == 11


def test_out_of_range(spark):
    from decimal import Decimal

    vals = [Decimal("0.99"), Decimal("1.00"), Decimal("5.00"), Decimal("5.01"), None]
    df = spark.createDataFrame([(v,) for v in vals], "score decimal(5,2)")
    got = [r[0] for r in df.select(quality.out_of_range(F.col("score"))).collect()]
    assert got == [True, False, False, True, False]
