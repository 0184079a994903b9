"""Loading only what was staged since the last published version.

Every version loaded this way records which batches it holds: ``after``, the
first staging id of the latest of them, and ``besides``, the batches whose rows
reach beyond that id.  A later batch has only rows above ``after``, so the next
load finds its rows by two filters that Parquet applies while it scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.dedup import text_digest
from feedstar.operators.reports import fact_view
from feedstar.plans.load import LoadResult, load_warehouse
from feedstar.plans.replay import batch_order
from feedstar.plans.sql_parts import RESOLVED_AUTHOR, RESOLVED_PRODUCT, UTC_DAY, WINNERS
from feedstar.schemas import WAREHOUSE_TABLES
from feedstar.session import new_work_dir
from feedstar.sources.tables import read_staging
from feedstar.sources.warehouse_store import Version, WarehouseStore

# What a load may change without changing what the warehouse says.
AUDIT_TIMES = {"created_at", "updated_at", "loaded_at"}


def batches_since(staging: DataFrame, loaded: dict | None) -> DataFrame:
    """The staging rows of batches that a version with this record does not hold."""
    if not loaded:
        return staging
    return staging.where((F.col("staging_id") > loaded["after"]) & ~F.col("batch_id").isin(list(loaded["besides"])))


def record_of(rows: DataFrame, loaded: dict | None) -> dict | None:
    """The record of a version that holds ``rows`` beside what ``loaded`` says; None if there are no rows."""
    batches = rows.groupBy("batch_id").agg(F.min("staging_id").alias("first"), F.max("staging_id").alias("last"))
    after = batches.agg(F.max("first")).first()[0]
    if after is None:
        return None
    # Only batches that were written at the same time overlap.
    besides = {r.batch_id: r.last for r in batches.where(F.col("last") > after).collect()}
    known = {batch: last for batch, last in (loaded or {"besides": {}})["besides"].items() if last > after}
    return {"after": after, "besides": known | besides}


def load_new_batches(spark: SparkSession, staging: DataFrame, store: WarehouseStore, clock: dt.datetime | None = None) -> LoadResult | None:
    """Load the batches that the published version lacks into a new version; None if there are none.

    A batch that was extracted before what is loaded never replaces a newer version of an item.
    """
    version = store.latest()
    known = version.loaded if version else None
    rows = batches_since(staging, known)
    record = record_of(rows, known)
    if record is None:
        return None
    return load_warehouse(spark, rows, store, clock, only_newer=True, loaded=record)


def _business(store: WarehouseStore, version: Version, name: str) -> DataFrame:
    """A table's rows as natural key, surrogate key ``key`` and ``values``, a digest of all else but audit times."""
    schema, key, natural = WAREHOUSE_TABLES[name]
    rows = store.table(name, version)
    columns = [f.name for f in schema.fields if f.name not in {key, *natural, *AUDIT_TIMES}]
    if name == "feedback_fact":
        rows, columns = fact_view(store.tables(version)), ["content", "score", "event_date", "author_name", "product_name"]
    values = text_digest(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})) if columns else F.lit(b"")
    return rows.select(*natural, F.col(key).cast("long").alias("key"), values.alias("values"))


def compare_versions(published: DataFrame, final: DataFrame, reloaded: DataFrame, natural: list[str]) -> DataFrame:
    """One row that counts how ``final`` differs from the version before it and from a full reload."""
    tagged = [
        rows.select(*natural, F.lit(tag).alias("tag"), "key", "values") for tag, rows in (("published", published), ("final", final), ("reloaded", reloaded))
    ]
    pick = lambda tag, column: F.max(F.when(F.col("tag") == tag, F.col(column)))
    rows = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy(*natural).agg(
        *[pick(tag, "values").alias(tag) for tag in ("published", "final", "reloaded")],
        pick("published", "key").alias("old_key"),
        pick("final", "key").alias("new_key"),
    )
    old, new = F.col("published").isNotNull(), F.col("final").isNotNull()
    return rows.agg(
        F.count_if(old).alias("published_rows"),
        F.count_if(new & ~old).alias("added_rows"),
        F.count_if(old & ~F.col("published").eqNullSafe(F.col("final"))).alias("changed_rows"),
        F.count_if(new).alias("final_rows"),
        F.count_if(~F.col("final").eqNullSafe(F.col("reloaded"))).alias("differing_rows"),
        F.count_if(old & ~F.col("old_key").eqNullSafe(F.col("new_key"))).alias("changed_keys"),
    )


def incremental_load_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the later half of all batches into a warehouse of the first half; compare with a full reload.

    One row per table.  No row may differ from the reload and no key may change.
    """
    staging = read_staging(spark, tables_dir)
    order = batch_order(staging)
    first = order.where(F.col("position") <= F.floor(F.lit(order.count()) / 2)).select("batch_id")
    store = WarehouseStore(spark, new_work_dir(spark, "incremental"))
    half = staging.join(first, "batch_id", "left_semi")
    published = load_new_batches(spark, half, store) or load_warehouse(spark, half, store)
    final = load_new_batches(spark, staging, store) or published
    whole = WarehouseStore(spark, new_work_dir(spark, "reload"))
    reloaded = load_warehouse(spark, staging, whole)
    out = None
    for name, (_, _, natural) in WAREHOUSE_TABLES.items():
        tables = (_business(s, r.version, name) for s, r in ((store, published), (store, final), (whole, reloaded)))
        row = compare_versions(*tables, natural).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


# -- reference SQL (DuckDB) --------------------------------------------------------


def _loaded_sql(rows: str) -> str:
    """Each table's natural keys and business values after a load of the staging rows in ``rows``."""
    winners = WINNERS.replace("FROM staged_feedback", f"FROM {rows}")
    return f"""SELECT 'dim_date' AS table_name, CAST({UTC_DAY.format(col="source_created_at")} AS VARCHAR) AS k, '' AS v FROM {rows}
  UNION SELECT 'dim_source', source_name, source_type FROM {rows}
  UNION SELECT 'dim_author', {RESOLVED_AUTHOR.format(col="author_name")}, '' FROM {rows}
  UNION SELECT 'dim_product', {RESOLVED_PRODUCT.format(m="metadata")}, '' FROM {rows}
  UNION SELECT 'feedback_fact', CAST(to_json([source_name, external_id]) AS VARCHAR),
         CAST(to_json([content, CAST(score AS VARCHAR), CAST(event_date AS VARCHAR), author_name, product_name]) AS VARCHAR)
  FROM (WITH {winners} SELECT * FROM winners)"""


GROWTH_BY_LATER_BATCHES_SQL = f"""WITH batches AS (
  SELECT batch_id, row_number() OVER (ORDER BY min(staging_id)) AS position, count(*) OVER () AS n
  FROM staged_feedback GROUP BY batch_id
), half AS (SELECT s.* FROM staged_feedback s JOIN batches b USING (batch_id) WHERE b.position <= b.n // 2),
old AS ({_loaded_sql("half")}), new AS ({_loaded_sql("staged_feedback")})
SELECT new.table_name, count(old.k) AS published_rows, count(*) - count(old.k) AS added_rows,
       count(*) FILTER (WHERE old.v <> new.v) AS changed_rows, count(*) AS final_rows,
       CAST(0 AS BIGINT) AS differing_rows, CAST(0 AS BIGINT) AS changed_keys
FROM new LEFT JOIN old USING (table_name, k) GROUP BY new.table_name"""
