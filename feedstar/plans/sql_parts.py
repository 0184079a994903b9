"""Shared fragments of the reference SQL (DuckDB dialect) that the query
modules use to state their results independently of Spark.

Views carry the input table names (``staged_feedback``, ``extraction_runs``,
...).  Times are TIMESTAMPTZ there; UTC days and naive UTC times are taken
with ``timezone('UTC', ...)``.
"""

UTC_DAY = "CAST(timezone('UTC', {col}) AS DATE)"

RESOLVED_AUTHOR = "coalesce(nullif(trim({col}, ' '), ''), 'Autor desconocido')"

RESOLVED_PRODUCT = (
    "coalesce(nullif(trim({m}['product'], ' '), ''), nullif(trim({m}['area'], ' '), ''), "
    "'Publicación ' || nullif(trim({m}['postId'], ' '), ''), 'No especificado')"
)

# Staging rows ranked within their item: rn = 1 is the winning version.
RANKED_STAGING = """ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_name, external_id ORDER BY extracted_at DESC, staging_id DESC) AS rn
  FROM staged_feedback
)"""

# Winning rows with their UTC event day and resolved labels.
WINNERS = (
    RANKED_STAGING
    + """,
winners AS (
  SELECT source_name, external_id, staging_id, content, score, batch_id,
         """
    + UTC_DAY.format(col="source_created_at")
    + """ AS event_date,
         """
    + RESOLVED_AUTHOR.format(col="author_name")
    + """ AS author_name,
         """
    + RESOLVED_PRODUCT.format(m="metadata")
    + """ AS product_name
  FROM ranked WHERE rn = 1
)"""
)
