"""Load jobs: a fresh load, the post-load audit, and the key laws.

Each function takes ``(spark, tables_dir)`` and loads the ``staged_feedback``
history of that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.labels import resolve_author
from feedstar.operators import dimensions, quality, reports
from feedstar.operators.dedup import ITEM_KEY
from feedstar.plans.load import TABLE_ORDER, load_warehouse
from feedstar.plans.sql_parts import RESOLVED_AUTHOR, RESOLVED_PRODUCT, UTC_DAY
from feedstar.plans.warehouse import published_warehouse
from feedstar.schemas import WAREHOUSE_TABLES
from feedstar.session import new_work_dir
from feedstar.sources.tables import read_staging
from feedstar.sources.warehouse_store import WarehouseStore

# Staging rows extracted before this instant form the first of two loads.
PREFIX_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Columns that a reload may change: audit times only.
AUDIT_TIMES = {"loaded_at", "updated_at"}


def load_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole staging history into a new, empty warehouse; report counts."""
    store = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    result = load_warehouse(spark, read_staging(spark, tables_dir), store)
    return result.counts_frame(spark)


def validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load audit: counts, star sample size, orphans and duplicates."""
    tables = published_warehouse(spark, tables_dir)
    fact = tables["feedback_fact"]
    counts = [tables[name].agg(F.count(F.lit(1)).alias("n")) for name in TABLE_ORDER]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    total = union.agg(F.sum("n").alias("n"))
    sample = reports.star_sample(tables).agg(F.count(F.lit(1)).alias("n"))
    orphans = quality.orphan_facts(fact, tables).select(F.col("orphan_facts").alias("n"))
    dups = quality.duplicate_key_count(fact, ITEM_KEY).select(F.col("duplicate_keys").alias("n"))
    rows = [
        total.select(F.lit("table_counts").alias("check"), "n", F.lit(True).alias("passed")),
        sample.select(F.lit("star_sample").alias("check"), "n", F.lit(True).alias("passed")),
        orphans.select(F.lit("orphan_facts").alias("check"), "n", (F.col("n") == 0).alias("passed")),
        dups.select(F.lit("duplicate_facts").alias("check"), "n", (F.col("n") == 0).alias("passed")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("check", F.col("n").cast("long").alias("value"), "passed")


def _compare(first: DataFrame, second: DataFrame, natural: list[str], key: str, columns: list[str]) -> DataFrame:
    """Full outer join of two versions of a table on its natural key."""
    a = first.select(*natural, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    b = second.select(*natural, *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    return a.join(b, natural, "full_outer")


def key_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a prefix of staging, then all of it; no key may change or vanish."""
    staging = read_staging(spark, tables_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "key-stability"))
    first = load_warehouse(spark, staging.where(F.col("extracted_at") < F.lit(PREFIX_CUTOFF)), store)
    final = load_warehouse(spark, staging, store)
    parts = []
    for name in TABLE_ORDER:
        _, key, natural = WAREHOUSE_TABLES[name]
        cmp = _compare(store.table(name, first.version), store.table(name, final.version), natural, key, [key])
        in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
        parts.append(
            cmp.agg(
                F.count_if(in_a).alias("first_rows"),
                F.count_if(in_b).alias("final_rows"),
                F.count_if(in_a & ~in_b).alias("removed"),
                F.count_if(in_a & in_b & ~F.col(f"_a_{key}").eqNullSafe(F.col(f"_b_{key}"))).alias("changed_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same staging twice; only audit times may differ."""
    staging = read_staging(spark, tables_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "reload"))
    first = load_warehouse(spark, staging, store)
    second = load_warehouse(spark, staging, store)
    parts = []
    for name in TABLE_ORDER:
        schema, key, natural = WAREHOUSE_TABLES[name]
        columns = [f.name for f in schema.fields if f.name not in natural and f.name not in AUDIT_TIMES]
        cmp = _compare(store.table(name, first.version), store.table(name, second.version), natural, key, columns)
        in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
        same = in_a & in_b
        for c in columns:
            same = same & F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}"))
        parts.append(
            cmp.agg(
                F.count_if(in_a).alias("rows_first"),
                F.count_if(in_b).alias("rows_second"),
                F.count_if(~same).alias("changed_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author keys after a prefix load and after the full load, side by side."""
    staging = read_staging(spark, tables_dir)

    def members(rows: DataFrame) -> DataFrame:
        return rows.select(
            F.lit("author").alias("dimension"), resolve_author(F.col("author_name")).alias("author_name")
        ).distinct()

    clock = dt.datetime.now(dt.timezone.utc)
    empty = spark.createDataFrame([], WAREHOUSE_TABLES["dim_author"][0])
    first = dimensions.build_dim_author(
        empty, members(staging.where(F.col("extracted_at") < F.lit(PREFIX_CUTOFF))), clock
    ).checkpoint(eager=True)
    final = dimensions.build_dim_author(first, members(staging), clock)
    return (
        final.select("author_name", F.col("author_key").alias("final_key"))
        .join(first.select("author_name", F.col("author_key").alias("first_key")), "author_name", "left")
        .select("author_name", F.col("first_key").isNotNull().alias("in_first"), "first_key", "final_key")
    )


# -- reference SQL (DuckDB) --------------------------------------------------------

def member_counts_sql(where: str) -> str:
    """Rows of each table after loading the staging rows that satisfy ``where``."""
    rows = f"(SELECT * FROM staged_feedback WHERE {where})"
    return f"""SELECT * FROM (VALUES
  ('dim_author', (SELECT count(DISTINCT {RESOLVED_AUTHOR.format(col="author_name")}) FROM {rows})),
  ('dim_date', (SELECT count(DISTINCT {UTC_DAY.format(col="source_created_at")}) FROM {rows})),
  ('dim_product', (SELECT count(DISTINCT {RESOLVED_PRODUCT.format(m="metadata")}) FROM {rows})),
  ('dim_source', (SELECT count(DISTINCT source_name) FROM {rows})),
  ('feedback_fact', (SELECT count(*) FROM (SELECT DISTINCT source_name, external_id FROM {rows})))
) t(table_name, row_count)"""


LOADED_TABLE_ROWS_SQL = member_counts_sql("true")

AUDIT_OF_A_GOOD_LOAD_SQL = f"""WITH counts AS ({LOADED_TABLE_ROWS_SQL})
SELECT 'table_counts' AS "check", CAST(sum(row_count) AS BIGINT) AS value, true AS passed FROM counts
UNION ALL SELECT 'star_sample', least(25, (SELECT row_count FROM counts WHERE table_name = 'feedback_fact')), true
UNION ALL SELECT 'orphan_facts', 0, true
UNION ALL SELECT 'duplicate_facts', 0, true"""

PREFIX_THEN_FULL_LOAD_SQL = f"""WITH first AS ({member_counts_sql("extracted_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'")}),
final AS ({LOADED_TABLE_ROWS_SQL})
SELECT table_name, first.row_count AS first_rows, final.row_count AS final_rows,
       CAST(0 AS BIGINT) AS removed, CAST(0 AS BIGINT) AS changed_keys
FROM first JOIN final USING (table_name)"""

TWICE_LOADED_SQL = f"""SELECT table_name, row_count AS rows_first, row_count AS rows_second,
       CAST(0 AS BIGINT) AS changed_rows FROM ({LOADED_TABLE_ROWS_SQL})"""
