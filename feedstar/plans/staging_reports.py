"""Reports and checks over the staging history and the run log.

Each function takes ``(spark, tables_dir)``; none needs the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.labels import resolve_author as resolve_author_col
from feedstar.functions.labels import resolve_product as resolve_product_col
from feedstar.operators import dedup, dimensions, quality, reports, sampling
from feedstar.operators.facts import resolved_winners
from feedstar.plans.sql_parts import RANKED_STAGING, RESOLVED_AUTHOR, RESOLVED_PRODUCT, UTC_DAY, WINNERS
from feedstar.schemas import COMMENT_FEED, STAGING_REQUIRED
from feedstar.sources.tables import read_staging, read_table


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning staging row of each feedback item."""
    staging = read_staging(spark, tables_dir).select(*dedup.ITEM_KEY, "extracted_at", "staging_id")
    return dedup.latest_per_key(staging).select(*dedup.ITEM_KEY, "staging_id")


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that lost to a later version, with the winner."""
    return dedup.superseded_rows(read_staging(spark, tables_dir))


def resolve_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw author name with its resolved label."""
    names = read_staging(spark, tables_dir).select("author_name").distinct()
    return names.select("author_name", resolve_author_col(F.col("author_name")).alias("resolved_author"))


def resolve_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staging row's resolved product label."""
    staging = read_staging(spark, tables_dir)
    return staging.select("staging_id", resolve_product_col(F.col("metadata")).alias("product_name"))


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members of the four dimensions over all staging rows."""
    return dimensions.distinct_members(read_staging(spark, tables_dir))


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys carried by two or more rows of the staging history."""
    return quality.duplicate_keys(read_staging(spark, tables_dir), dedup.ITEM_KEY)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required staging column."""
    return quality.null_counts(read_staging(spark, tables_dir), STAGING_REQUIRED)


def late_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_feedback(read_staging(spark, tables_dir))


def fallback_label_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: winners that fall back to the unknown-author or unspecified-product label."""
    return reports.fallback_label_share(resolved_winners(read_staging(spark, tables_dir)))


def comment_date_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = read_staging(spark, tables_dir)
    comments = staging.where(F.col("source_name") == F.lit(COMMENT_FEED))
    return reports.comment_date_drift(comments, resolved_winners(comments), COMMENT_FEED)


def batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_inventory(read_staging(spark, tables_dir))


def resent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resent_changes(read_staging(spark, tables_dir))


def approx_author_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct resolved authors per feed (HyperLogLog++)."""
    staging = read_staging(spark, tables_dir).select(
        "source_name", resolve_author_col(F.col("author_name")).alias("author")
    )
    return sampling.approx_distinct(staging, "source_name", "author", "approx_authors")


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile score per feed over current items."""
    staging = read_staging(spark, tables_dir).select(*dedup.ITEM_KEY, "extracted_at", "staging_id", "score")
    winners = dedup.latest_per_key(staging)
    return sampling.approx_quantiles(winners, "source_name", "score", [0.5, 0.9], ["p50", "p90"])


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260801


def sample_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of the facts."""
    from feedstar.plans.warehouse import published_warehouse

    fact = published_warehouse(spark, tables_dir)["feedback_fact"]
    sample = sampling.hash_sample(fact, dedup.ITEM_KEY, SAMPLE_FRACTION, SAMPLE_SEED)
    return sample.select("source_name", "external_id", "content", "score", "event_date")


# -- run log -------------------------------------------------------------------


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: records staged by its successful feeds, and whether all succeeded."""
    runs = read_table(spark, tables_dir, "extraction_runs")
    return runs.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(F.col("succeeded"), F.col("records"))), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.bool_and(F.coalesce(F.col("succeeded"), F.lit(False))), F.lit(True)).alias("is_successful"),
    )


def feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: runs, failures, records, last success and mean duration."""
    runs = read_table(spark, tables_dir, "extraction_runs")
    return runs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.max(F.when(F.col("succeeded"), F.col("started_at"))).alias("last_success"),
        F.avg(F.col("duration_ms").cast("double")).alias("mean_duration_ms"),
    )


def run_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged or staged batch: logged count against staged rows."""
    runs = read_table(spark, tables_dir, "extraction_runs").where(F.col("batch_id").isNotNull())
    logged = runs.groupBy("batch_id").agg(
        F.first("source_name").alias("log_source"), F.sum("records").cast("long").alias("logged_records")
    )
    staged = (
        read_staging(spark, tables_dir)
        .groupBy("batch_id")
        .agg(F.first("source_name").alias("stage_source"), F.count(F.lit(1)).alias("staged_rows"))
    )
    joined = logged.join(staged, "batch_id", "full_outer")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("logged_records").isNull(), F.lit("not_logged"))
        .when((F.col("logged_records") > 0) & (staged_rows == 0), F.lit("not_staged"))
        .when(F.col("logged_records") != staged_rows, F.lit("count_mismatch"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        "batch_id",
        F.coalesce("log_source", "stage_source").alias("source_name"),
        "logged_records",
        staged_rows.alias("staged_rows"),
        status.alias("status"),
    )


# -- reference SQL (DuckDB) --------------------------------------------------------

WINNING_STAGING_ROW_SQL = f"""WITH {RANKED_STAGING}
SELECT source_name, external_id, staging_id FROM ranked WHERE rn = 1"""

LOSING_STAGING_ROWS_SQL = f"""WITH {RANKED_STAGING}
SELECT l.staging_id, l.source_name, l.external_id, w.staging_id AS winner_staging_id,
       l.content = w.content AS same_content
FROM ranked l JOIN ranked w
  ON l.source_name = w.source_name AND l.external_id = w.external_id AND w.rn = 1
WHERE l.rn > 1"""

AUTHOR_LABELS_SQL = f"""SELECT DISTINCT author_name, {RESOLVED_AUTHOR.format(col="author_name")} AS resolved_author
FROM staged_feedback"""

PRODUCT_LABEL_PER_ROW_SQL = f"""SELECT staging_id, {RESOLVED_PRODUCT.format(m="metadata")} AS product_name
FROM staged_feedback"""

DIMENSION_MEMBERS_SQL = f"""SELECT DISTINCT 'date' AS dimension,
       strftime({UTC_DAY.format(col="source_created_at")}, '%Y-%m-%d') AS member FROM staged_feedback
UNION SELECT DISTINCT 'source', source_name FROM staged_feedback
UNION SELECT DISTINCT 'author', {RESOLVED_AUTHOR.format(col="author_name")} FROM staged_feedback
UNION SELECT DISTINCT 'product', {RESOLVED_PRODUCT.format(m="metadata")} FROM staged_feedback"""

REPEATED_ITEM_KEYS_SQL = """SELECT source_name, external_id, count(*) AS duplicate_count
FROM staged_feedback WHERE source_name IS NOT NULL AND external_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

STAGING_NULL_COUNTS_SQL = """SELECT column_name, null_count, null_count = 0 AS passed FROM (
  SELECT count(*) FILTER (WHERE staging_id IS NULL) AS staging_id,
         count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
         count(*) FILTER (WHERE record_id IS NULL) AS record_id,
         count(*) FILTER (WHERE source_type IS NULL) AS source_type,
         count(*) FILTER (WHERE source_name IS NULL) AS source_name,
         count(*) FILTER (WHERE external_id IS NULL) AS external_id,
         count(*) FILTER (WHERE author_name IS NULL) AS author_name,
         count(*) FILTER (WHERE content IS NULL) AS content,
         count(*) FILTER (WHERE source_created_at IS NULL) AS source_created_at,
         count(*) FILTER (WHERE extracted_at IS NULL) AS extracted_at,
         count(*) FILTER (WHERE metadata IS NULL) AS metadata
  FROM staged_feedback
) UNPIVOT (null_count FOR column_name IN (
  staging_id, batch_id, record_id, source_type, source_name, external_id, author_name, content,
  source_created_at, extracted_at, metadata))"""

LATE_ROWS_PER_FEED_SQL = """SELECT source_name, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(source_created_at) > 2592000000000) AS late_rows,
       CAST(count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(source_created_at) > 2592000000000)
            AS DOUBLE) / count(*) AS late_share
FROM staged_feedback GROUP BY source_name"""

COMMENT_DAY_MOVES_SQL = f"""WITH {WINNERS},
c AS (SELECT external_id, {UTC_DAY.format(col="source_created_at")} AS day
      FROM staged_feedback WHERE source_name = 'RestApiComments')
SELECT c.external_id, count(*) AS staged_times, count(DISTINCT day) AS distinct_days,
       min(day) AS first_day, max(day) AS last_day, any_value(w.event_date) AS fact_day
FROM c LEFT JOIN winners w ON w.source_name = 'RestApiComments' AND w.external_id = c.external_id
GROUP BY c.external_id HAVING count(*) >= 2"""

BATCHES_SQL = """WITH b AS (
  SELECT batch_id, any_value(source_name) AS source_name, count(*) AS rows,
         count(DISTINCT external_id) AS distinct_ids, min(extracted_at) AS extracted_at,
         min(staging_id) AS min_staging_id, max(staging_id) AS max_staging_id
  FROM staged_feedback GROUP BY batch_id
)
SELECT b.batch_id, b.source_name, b.rows, b.distinct_ids, timezone('UTC', b.extracted_at) AS extracted_at,
       b.min_staging_id, b.max_staging_id,
       EXISTS (SELECT 1 FROM b o WHERE o.source_name = b.source_name
               AND o.min_staging_id < b.min_staging_id AND o.extracted_at > b.extracted_at) AS late
FROM b"""

RESENT_ITEMS_SQL = f"""SELECT source_name, external_id, count(*) AS versions, count(DISTINCT batch_id) AS batches,
       count(DISTINCT content) AS content_versions,
       count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) > 1 AS score_changed,
       count(DISTINCT {UTC_DAY.format(col="source_created_at")}) > 1 AS event_moved
FROM staged_feedback GROUP BY source_name, external_id HAVING count(*) >= 2"""

RUN_TOTALS_SQL = """SELECT run_id,
       CAST(coalesce(sum(records) FILTER (WHERE succeeded), 0) AS BIGINT) AS total_records,
       bool_and(coalesce(succeeded, false)) AS is_successful
FROM extraction_runs GROUP BY run_id"""

FEED_RUN_HISTORY_SQL = """SELECT source_name, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
       timezone('UTC', max(started_at) FILTER (WHERE succeeded)) AS last_success,
       avg(CAST(duration_ms AS DOUBLE)) AS mean_duration_ms
FROM extraction_runs GROUP BY source_name"""

LOG_AGAINST_STAGING_SQL = """WITH logged AS (
  SELECT batch_id, any_value(source_name) AS source_name, CAST(sum(records) AS BIGINT) AS logged_records
  FROM extraction_runs WHERE batch_id IS NOT NULL GROUP BY batch_id
), staged AS (
  SELECT batch_id, any_value(source_name) AS source_name, count(*) AS staged_rows
  FROM staged_feedback GROUP BY batch_id
)
SELECT coalesce(l.batch_id, s.batch_id) AS batch_id, coalesce(l.source_name, s.source_name) AS source_name,
       l.logged_records, coalesce(s.staged_rows, 0) AS staged_rows,
       CASE WHEN l.logged_records IS NULL THEN 'not_logged'
            WHEN l.logged_records > 0 AND coalesce(s.staged_rows, 0) = 0 THEN 'not_staged'
            WHEN l.logged_records <> coalesce(s.staged_rows, 0) THEN 'count_mismatch'
            ELSE 'match' END AS status
FROM logged l FULL OUTER JOIN staged s ON l.batch_id = s.batch_id"""

FALLBACK_LABELS_PER_FEED_SQL = f"""WITH {WINNERS}
SELECT source_name, count(*) AS facts,
       count(*) FILTER (WHERE author_name = 'Autor desconocido') AS unknown_author,
       count(*) FILTER (WHERE product_name = 'No especificado') AS unspecified_product
FROM winners GROUP BY source_name"""
