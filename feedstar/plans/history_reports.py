"""What the whole staging history tells: past versions, quiet feeds, doubled authors, missing scores.

Each function takes ``(spark, tables_dir)``; none needs the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.labels import resolve_author
from feedstar.operators import history, reports, score_estimates
from feedstar.operators.facts import resolved_winners
from feedstar.plans.sql_parts import RESOLVED_AUTHOR, RESOLVED_PRODUCT, UTC_DAY
from feedstar.sources.tables import read_staging, read_table


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every feedback item with the period in which it was current."""
    return history.fact_history(read_staging(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds that have gone quiet: the age of their newest extraction against their usual interval."""
    return reports.source_freshness(read_staging(spark, tables_dir), read_table(spark, tables_dir, "extraction_runs"))


def author_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of staged feedback and desk notes whose names look alike but are different members."""
    author = resolve_author(F.col("author_name")).alias("author_name")
    names = read_staging(spark, tables_dir).select(author).unionAll(read_table(spark, tables_dir, "desk_notes").select(author))
    return reports.author_name_variants(names)


def estimate_comment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated score for every fact, learned from the scored ones, so that comments can be compared too."""
    return score_estimates.estimate_scores(resolved_winners(read_staging(spark, tables_dir)))


# -- reference SQL (DuckDB) --------------------------------------------------------

ITEM_VERSIONS_SQL = f"""WITH last_written AS (
  SELECT source_name, external_id, extracted_at, content, score, {UTC_DAY.format(col="source_created_at")} AS event_date,
         {RESOLVED_AUTHOR.format(col="author_name")} AS author_name, {RESOLVED_PRODUCT.format(m="metadata")} AS product_name
  FROM staged_feedback
  QUALIFY row_number() OVER (PARTITION BY source_name, external_id, extracted_at ORDER BY staging_id DESC) = 1
), changes AS (
  SELECT *, struct_pack(content, score, event_date, author_name, product_name) AS version FROM last_written
  QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY source_name, external_id ORDER BY extracted_at)
)
SELECT source_name, external_id, timezone('UTC', extracted_at) AS valid_from,
       timezone('UTC', lead(extracted_at) OVER (PARTITION BY source_name, external_id ORDER BY extracted_at)) AS valid_to,
       content, score, event_date, author_name, product_name
FROM changes"""

FEED_AGES_SQL = """WITH newest AS (
  SELECT source_name, max(extracted_at) AS last_extraction FROM staged_feedback GROUP BY source_name
), starts AS (SELECT DISTINCT source_name, started_at FROM extraction_runs),
gaps AS (
  SELECT source_name, started_at,
         epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY source_name ORDER BY started_at)) AS gap
  FROM starts
), usual AS (SELECT source_name, median(gap) / 1e6 AS usual, max(started_at) AS last_start FROM gaps GROUP BY source_name),
feeds AS (SELECT * FROM newest FULL OUTER JOIN usual USING (source_name)),
aged AS (
  SELECT *, (epoch_us((SELECT greatest(max(last_extraction), max(last_start)) FROM feeds)) - epoch_us(last_extraction)) / 1e6 AS age
  FROM feeds
)
SELECT source_name, timezone('UTC', last_extraction) AS last_extraction, age AS age_seconds,
       usual AS usual_interval_seconds, age > usual AS overdue FROM aged"""

ALIKE_AUTHORS_SQL = f"""WITH names AS (
  SELECT {RESOLVED_AUTHOR.format(col="author_name")} AS author_name FROM staged_feedback
  UNION ALL SELECT {RESOLVED_AUTHOR.format(col="author_name")} FROM desk_notes
), counted AS (SELECT author_name, count(*) AS records FROM names GROUP BY author_name),
folded AS (
  SELECT *, nfc_normalize(lower(trim(regexp_replace(author_name, '[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'), ' '))) AS folded_name
  FROM counted
)
SELECT author_name, folded_name, count(*) OVER (PARTITION BY folded_name) AS variants, records
FROM folded QUALIFY variants > 1"""
