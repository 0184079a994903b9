"""Reports over the published warehouse, one function per report.

Each function takes ``(spark, tables_dir)``: the folder of input tables whose
``staged_feedback`` history the warehouse is loaded from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import quality, reports
from feedstar.plans.sql_parts import RESOLVED_AUTHOR, RESOLVED_PRODUCT, UTC_DAY, WINNERS
from feedstar.plans.warehouse import published_warehouse
from feedstar.sources.tables import read_staging


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its date, source, author, product and an 80-char preview."""
    return reports.star_join(published_warehouse(spark, tables_dir))


def star_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 earliest feedback items with their date, source, author and product."""
    return reports.star_sample(published_warehouse(spark, tables_dir))


def load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with resolved author and product names."""
    return reports.fact_view(published_warehouse(spark, tables_dir))


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four surrogate keys of each item's winning staging row."""
    fact = published_warehouse(spark, tables_dir)["feedback_fact"]
    return fact.select("source_name", "external_id", "date_key", "source_key", "author_key", "product_key")


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_warehouse(spark, tables_dir)["dim_date"]


def load_dim_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_warehouse(spark, tables_dir)["dim_source"].select("source_key", "source_name", "source_type")


def load_dim_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_warehouse(spark, tables_dir)["dim_author"].select("author_key", "author_name")


def load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_warehouse(spark, tables_dir)["dim_product"].select("product_key", "product_name")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows of each warehouse table, sorted by table name."""
    tables = published_warehouse(spark, tables_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_summary(published_warehouse(spark, tables_dir), read_staging(spark, tables_dir))


def daily_feedback_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_feedback_by_source(published_warehouse(spark, tables_dir))


def product_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_score_profile(published_warehouse(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_activity(published_warehouse(spark, tables_dir))


def author_cross_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_cross_feed(published_warehouse(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_profile(published_warehouse(spark, tables_dir))


def unreferenced_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unreferenced_members(published_warehouse(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact key: non-NULL keys without a dimension row (NULL keys pass)."""
    tables = published_warehouse(spark, tables_dir)
    return quality.dangling_keys(tables["feedback_fact"], tables)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts lacking at least one dimension row, a NULL key counting as lacking."""
    tables = published_warehouse(spark, tables_dir)
    return quality.orphan_facts(tables["feedback_fact"], tables)


# -- reference SQL (DuckDB) --------------------------------------------------------
# The warehouse's rows follow from staging alone: facts are the winning rows,
# members are the distinct labels of all rows.  Key values are free, so only
# queries whose output carries no surrogate key are stated here.

_DATES = f"""dates AS (
  SELECT DISTINCT {UTC_DAY.format(col="source_created_at")} AS full_date FROM staged_feedback
)"""

DATE_DIMENSION_SQL = f"""WITH {_DATES}
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS SMALLINT) AS day_number, CAST(month(full_date) AS SMALLINT) AS month_number,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS SMALLINT) AS quarter_number,
       CAST(year(full_date) AS SMALLINT) AS year_number, CAST(isodow(full_date) AS SMALLINT) AS day_of_week_number,
       dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM dates"""

WAREHOUSE_TABLE_ROWS_SQL = f"""WITH {WINNERS}
SELECT * FROM (VALUES
  ('dim_author', (SELECT count(DISTINCT {RESOLVED_AUTHOR.format(col="author_name")}) FROM staged_feedback)),
  ('dim_date', (SELECT count(DISTINCT {UTC_DAY.format(col="source_created_at")}) FROM staged_feedback)),
  ('dim_product', (SELECT count(DISTINCT {RESOLVED_PRODUCT.format(m="metadata")}) FROM staged_feedback)),
  ('dim_source', (SELECT count(DISTINCT source_name) FROM staged_feedback)),
  ('feedback_fact', (SELECT count(*) FROM winners))
) t(table_name, row_count)"""

FACTS_PER_DAY_AND_FEED_SQL = f"""WITH {WINNERS}
SELECT event_date AS full_date, source_name, count(*) AS facts, count(score) AS scored,
       avg(CAST(score AS DOUBLE)) AS avg_score, isodow(event_date) >= 6 AS is_weekend
FROM winners GROUP BY event_date, source_name"""

SCORES_PER_PRODUCT_SQL = f"""WITH {WINNERS}
SELECT product_name, count(*) AS facts, count(score) AS scored, min(score) AS min_score,
       max(score) AS max_score, avg(CAST(score AS DOUBLE)) AS avg_score
FROM winners GROUP BY product_name"""

ACTIVITY_PER_AUTHOR_SQL = f"""WITH {WINNERS}
SELECT author_name, count(*) AS facts, count(DISTINCT source_name) AS sources,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM winners GROUP BY author_name"""

AUTHORS_IN_SEVERAL_FEEDS_SQL = f"""WITH {WINNERS}
SELECT author_name, count(DISTINCT source_name) AS sources, count(*) AS facts
FROM winners GROUP BY author_name HAVING count(DISTINCT source_name) >= 2"""

FACTS_PER_WEEKDAY_SQL = f"""WITH {WINNERS}
SELECT CAST(isodow(event_date) AS SMALLINT) AS day_of_week_number, dayname(event_date) AS day_name,
       count(*) AS facts, avg(CAST(score AS DOUBLE)) AS avg_score
FROM winners GROUP BY ALL"""

MEMBERS_WITHOUT_FACTS_SQL = f"""WITH {WINNERS}
SELECT DISTINCT 'date' AS dimension, strftime({UTC_DAY.format(col="source_created_at")}, '%Y-%m-%d') AS member
FROM staged_feedback
WHERE {UTC_DAY.format(col="source_created_at")} NOT IN (SELECT event_date FROM winners)
UNION SELECT DISTINCT 'source', source_name FROM staged_feedback
WHERE source_name NOT IN (SELECT source_name FROM winners)
UNION SELECT DISTINCT 'author', {RESOLVED_AUTHOR.format(col="author_name")} FROM staged_feedback
WHERE {RESOLVED_AUTHOR.format(col="author_name")} NOT IN (SELECT author_name FROM winners)
UNION SELECT DISTINCT 'product', {RESOLVED_PRODUCT.format(m="metadata")} FROM staged_feedback
WHERE {RESOLVED_PRODUCT.format(m="metadata")} NOT IN (SELECT product_name FROM winners)"""

FACTS_AND_EXTRACTION_SPAN_PER_FEED_SQL = f"""WITH {WINNERS}
SELECT s.source_name, (SELECT count(*) FROM winners w WHERE w.source_name = s.source_name) AS records,
       timezone('UTC', min(s.extracted_at)) AS first_extraction, timezone('UTC', max(s.extracted_at)) AS last_extraction
FROM staged_feedback s GROUP BY s.source_name"""

DANGLING_KEYS_ON_A_GOOD_LOAD_SQL = """SELECT * FROM (VALUES ('date_key', 0, true), ('source_key', 0, true),
  ('author_key', 0, true), ('product_key', 0, true)) t(key_column, dangling, passed)"""

ORPHANS_ON_A_GOOD_LOAD_SQL = "SELECT CAST(0 AS BIGINT) AS orphan_facts"
