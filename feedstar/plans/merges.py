"""Merge jobs: generic upserts, the legacy fact, and review table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import dedup, merge, quality, reviews
from feedstar.plans.load import load_warehouse
from feedstar.schemas import FACT_FOREIGN_KEYS, LEGACY_FACT, REVIEWS
from feedstar.session import new_work_dir
from feedstar.sources.tables import conform, read_staging, read_table
from feedstar.sources.warehouse_store import WarehouseStore


def evolve_fact(legacy: DataFrame) -> DataFrame:
    """Add the four dimension key columns (NULL) to an older fact table.

    Columns that already exist are kept as they are, so a second run changes
    nothing.
    """
    out = legacy
    types = {"date_key": "int", "source_key": "bigint", "author_key": "bigint", "product_key": "bigint"}
    for c in FACT_FOREIGN_KEYS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(types[c]))
    return out


def evolve_fact_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``legacy_facts`` brought to the current fact schema."""
    legacy = read_table(spark, tables_dir, "legacy_facts")
    return evolve_fact(legacy).select(*[f.name for f in LEGACY_FACT.fields], *FACT_FOREIGN_KEYS)


def upsert_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning staging rows upserted into ``legacy_facts`` (content, score)."""
    target = read_table(spark, tables_dir, "legacy_facts")
    staging = read_staging(spark, tables_dir).select(
        *dedup.ITEM_KEY, "extracted_at", "staging_id", "content", "score"
    )
    incoming = dedup.latest_per_key(staging).select(*dedup.ITEM_KEY, "content", "score")
    merged = merge.upsert(
        target.select(*dedup.ITEM_KEY, "content", "score"),
        incoming,
        dedup.ITEM_KEY,
        update=["content", "score"],
        origin="origin",
    )
    return merged


def legacy_fact_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact from staging into the evolved legacy fact table.

    The legacy table becomes the stored fact of a fresh warehouse (its keys
    kept, key columns NULL); the load then fills the staged items and keeps
    the vanished ones.
    """
    store = WarehouseStore(spark, new_work_dir(spark, "legacy-backfill"))
    number, folder = store.begin()
    legacy = conform(evolve_fact(read_table(spark, tables_dir, "legacy_facts")), store.table("feedback_fact").schema)
    store.write(folder, "feedback_fact", legacy)
    for name in ("dim_date", "dim_source", "dim_author", "dim_product"):
        store.write(folder, name, store.table(name))
    count = legacy.count()
    store.publish(number, folder, {"feedback_fact": count}, note="legacy facts")
    load_warehouse(spark, read_staging(spark, tables_dir), store)
    fact = store.table("feedback_fact")
    has_keys = F.lit(True)
    for c in FACT_FOREIGN_KEYS:
        has_keys = has_keys & F.col(c).isNotNull()
    return fact.select(*dedup.ITEM_KEY, "feedback_key", "content", "score", "event_date", has_keys.alias("has_keys"))


def check_review_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming review rows whose non-NULL score is outside 1..5."""
    updates = read_table(spark, tables_dir, "review_updates")
    return updates.where(quality.out_of_range(F.col("score"))).select(
        "update_id", "update_batch", "review_id", "score"
    )


def review_update_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per update batch: why the merge rejects it, if it does."""
    return reviews.batch_problems(read_table(spark, tables_dir, "review_updates"))


def write_merged_reviews(table: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write the merged review table to ``path``, a new folder, and return it as stored."""
    reviews.upsert_reviews(table, updates).write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table after merging every accepted update batch in order, written anew."""
    table = conform(read_table(spark, tables_dir, "source_reviews"), REVIEWS)
    updates = read_table(spark, tables_dir, "review_updates")
    return write_merged_reviews(table, updates, new_work_dir(spark, "reviews"))


def order_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews ranked oldest first (ties by review id), ordinals 1..n."""
    table = read_table(spark, tables_dir, "source_reviews").select("review_id", "created_at")
    return reviews.order_reviews(table).select("review_id", "ordinal")


UNIQUE_CHECKS = [
    ("staged_feedback", ["staging_id"]),
    ("source_reviews", ["review_id"]),
    ("legacy_facts", ["feedback_key"]),
    ("legacy_facts", ["source_name", "external_id"]),
    ("review_updates", ["update_batch", "review_id"]),
]


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the declared keys of the input tables."""
    parts = []
    for table, key in UNIQUE_CHECKS:
        df = read_table(spark, tables_dir, table)
        parts.append(
            quality.duplicate_key_count(df, key).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("duplicate_keys").cast("long"),
                (F.col("duplicate_keys") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB) --------------------------------------------------------

FACT_WITH_EMPTY_KEY_COLUMNS_SQL = """SELECT feedback_key, source_name, external_id, content, score, event_date,
       timezone('UTC', loaded_at) AS loaded_at, CAST(NULL AS INTEGER) AS date_key, CAST(NULL AS BIGINT) AS source_key,
       CAST(NULL AS BIGINT) AS author_key, CAST(NULL AS BIGINT) AS product_key
FROM legacy_facts"""

WINNERS_UPSERTED_INTO_LEGACY_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, external_id
                               ORDER BY extracted_at DESC, staging_id DESC) AS rn
  FROM staged_feedback
), incoming AS (SELECT source_name, external_id, content, score FROM ranked WHERE rn = 1)
SELECT coalesce(i.source_name, t.source_name) AS source_name, coalesce(i.external_id, t.external_id) AS external_id,
       CASE WHEN i.source_name IS NOT NULL THEN i.content ELSE t.content END AS content,
       CASE WHEN i.source_name IS NOT NULL THEN i.score ELSE t.score END AS score,
       CASE WHEN i.source_name IS NOT NULL AND t.source_name IS NOT NULL THEN 'updated'
            WHEN i.source_name IS NOT NULL THEN 'inserted' ELSE 'kept' END AS origin
FROM legacy_facts t FULL OUTER JOIN incoming i
  ON t.source_name = i.source_name AND t.external_id = i.external_id"""

OUT_OF_RANGE_REVIEW_CHANGES_SQL = """SELECT update_id, update_batch, review_id, score FROM review_updates
WHERE score IS NOT NULL AND (score < 1 OR score > 5)"""

REVIEW_BATCH_VERDICTS_SQL = """WITH per_batch AS (
  SELECT update_batch, count(*) AS rows,
         count(*) FILTER (WHERE review_id IS NULL OR author_name IS NULL OR review_text IS NULL OR score IS NULL
                          OR created_at IS NULL OR product_name IS NULL) AS null_rows,
         count(*) FILTER (WHERE score IS NOT NULL AND (score < 1 OR score > 5)) AS out_of_range_rows
  FROM review_updates GROUP BY update_batch
), repeated AS (
  SELECT update_batch, count(*) AS repeated_ids FROM (
    SELECT update_batch, review_id FROM review_updates WHERE review_id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1) GROUP BY update_batch
)
SELECT p.update_batch, p.rows, p.null_rows, p.out_of_range_rows, coalesce(r.repeated_ids, 0) AS repeated_ids,
       p.null_rows > 0 OR p.out_of_range_rows > 0 OR coalesce(r.repeated_ids, 0) > 0 AS rejected
FROM per_batch p LEFT JOIN repeated r USING (update_batch)"""

REVIEWS_AFTER_ACCEPTED_BATCHES_SQL = """WITH verdict AS (
  SELECT update_batch,
         bool_or(review_id IS NULL OR author_name IS NULL OR review_text IS NULL OR score IS NULL
                 OR created_at IS NULL OR product_name IS NULL OR score < 1 OR score > 5) AS bad_rows,
         count(review_id) <> count(DISTINCT review_id) AS repeated
  FROM review_updates GROUP BY update_batch
), accepted AS (
  SELECT u.* FROM review_updates u JOIN verdict v USING (update_batch) WHERE NOT v.bad_rows AND NOT v.repeated
), latest AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY update_batch DESC) = 1
)
SELECT coalesce(l.review_id, r.review_id) AS review_id,
       CASE WHEN l.review_id IS NOT NULL THEN l.author_name ELSE r.author_name END AS author_name,
       CASE WHEN l.review_id IS NOT NULL THEN l.review_text ELSE r.review_text END AS review_text,
       CASE WHEN l.review_id IS NOT NULL THEN l.score ELSE r.score END AS score,
       timezone('UTC', CASE WHEN l.review_id IS NOT NULL THEN l.created_at ELSE r.created_at END) AS created_at,
       CASE WHEN l.review_id IS NOT NULL THEN l.product_name ELSE r.product_name END AS product_name
FROM source_reviews r FULL OUTER JOIN latest l ON r.review_id = l.review_id"""

REVIEWS_OLDEST_FIRST_SQL = """SELECT review_id, row_number() OVER (ORDER BY created_at, review_id) AS ordinal
FROM source_reviews"""

REPEATED_DECLARED_KEYS_SQL = """SELECT 'staged_feedback' AS table_name, 'staging_id' AS key_columns,
       count(*) AS duplicate_keys, count(*) = 0 AS passed
FROM (SELECT staging_id FROM staged_feedback WHERE staging_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'source_reviews', 'review_id', count(*), count(*) = 0
FROM (SELECT review_id FROM source_reviews WHERE review_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'legacy_facts', 'feedback_key', count(*), count(*) = 0
FROM (SELECT feedback_key FROM legacy_facts WHERE feedback_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'legacy_facts', 'source_name,external_id', count(*), count(*) = 0
FROM (SELECT source_name, external_id FROM legacy_facts
      WHERE source_name IS NOT NULL AND external_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'review_updates', 'update_batch,review_id', count(*), count(*) = 0
FROM (SELECT update_batch, review_id FROM review_updates
      WHERE update_batch IS NOT NULL AND review_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"""
