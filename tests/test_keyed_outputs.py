"""Outputs whose key values are free: every other column against reference SQL,
and keys checked for agreement between the fact and the dimensions."""

import os

import pytest
from pyspark.sql import functions as F

from feedstar.plans import ingest, star_reports
from feedstar.plans.sql_parts import RESOLVED_AUTHOR, RESOLVED_PRODUCT, WINNERS
from tests.reference import assert_same

FACT_SQL = f"""WITH {WINNERS}
SELECT source_name, external_id, content, score, event_date,
       CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, author_name, product_name
FROM winners"""

STAR_SQL = f"""WITH {WINNERS}, types AS (SELECT DISTINCT source_name, source_type FROM staged_feedback)
SELECT w.source_name, w.external_id, w.event_date AS full_date, t.source_type, w.author_name, w.product_name,
       w.score, left(w.content, 80) AS feedback
FROM winners w JOIN types t USING (source_name)"""

AUTHORS_SQL = f"SELECT DISTINCT {RESOLVED_AUTHOR.format(col='author_name')} AS author_name FROM staged_feedback"
PRODUCTS_SQL = f"SELECT DISTINCT {RESOLVED_PRODUCT.format(m='metadata')} AS product_name FROM staged_feedback"
SOURCES_SQL = "SELECT DISTINCT source_name, source_type FROM staged_feedback"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_fact_columns(spark, tables):
    assert_same(star_reports.load_fact(spark, tables).drop("feedback_key"), tables, FACT_SQL)


def test_star_join_columns(spark, tables):
    assert_same(star_reports.star_join(spark, tables).drop("feedback_key"), tables, STAR_SQL)


def test_dimension_members(spark, tables):
    assert_same(star_reports.load_dim_author(spark, tables).drop("author_key"), tables, AUTHORS_SQL)
    assert_same(star_reports.load_dim_product(spark, tables).drop("product_key"), tables, PRODUCTS_SQL)
    assert_same(star_reports.load_dim_source(spark, tables).drop("source_key"), tables, SOURCES_SQL)


def test_keys_agree_with_dimensions(spark, tables):
    keys = star_reports.resolve_keys(spark, tables)
    fact = star_reports.load_fact(spark, tables)
    authors = star_reports.load_dim_author(spark, tables)
    products = star_reports.load_dim_product(spark, tables)
    joined = (
        keys.join(fact.select("source_name", "external_id", "author_name", "product_name"), ["source_name", "external_id"])
        .join(authors.withColumnRenamed("author_name", "dim_author"), "author_key")
        .join(products.withColumnRenamed("product_name", "dim_product"), "product_key")
    )
    assert joined.count() == keys.count() == fact.count()
    assert joined.where((F.col("dim_author") != F.col("author_name")) | (F.col("dim_product") != F.col("product_name"))).count() == 0
    for df, key in ((authors, "author_key"), (products, "product_key"), (fact, "feedback_key")):
        assert df.select(key).distinct().count() == df.count()
        assert df.where(F.col(key).isNull()).count() == 0


def test_stamp_batch_laws(spark, tables):
    rows = ingest.stamp_batch(spark, tables).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    ordered = sorted(rows, key=lambda r: (r.file_name.encode(), r.line_no))
    assert [r.staging_id for r in ordered] == sorted(r.staging_id for r in rows)
    assert len({r.record_id for r in rows}) == len(rows)
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r.line_no)
        assert [r.ordinal for r in lines] == list(range(1, len(lines) + 1))
        assert len({r.batch_id for r in lines}) == 1
        bid = lines[0].batch_id
        assert len(bid) == 47 and bid[14] == "-" and bid[:14].isdigit() and all(c in "0123456789abcdef" for c in bid[15:])
    assert len({r.batch_id for r in rows}) == len(by_file)


def test_run_etl_reports_the_gate(spark, tables):
    log = ingest.ingest_feeds_job(spark, tables).collect()
    summary = ingest.run_etl_job(spark, tables).first()
    assert summary.all_succeeded == all(r.succeeded for r in log)
    assert summary.total_records == sum(r.records for r in log if r.succeeded)
    assert summary.loaded == summary.all_succeeded
