"""Replaying history: incremental loads batch after batch, and run gating.

``replay_runs`` applies staging batches one at a time, in the order they were
written, each as an incremental load against the previously published
version (``only_newer``: a late batch never replaces a newer version).  The
final fact equals one full load, and no key changes between steps.

``resume_after_failed_feed`` replays the run log: a run whose feeds all
succeeded loads every batch staged since the last load (failed runs' batches
stay staged and are picked up by the next good run); a run with a failed feed
loads nothing and leaves the published warehouse as it was.

All steps are loaded in one distributed pass, so the work grows with the rows
and not with the number of batches times the size of the warehouse.  The
published version holds the warehouse as it was after every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.plans.load import load_warehouse
from feedstar.session import new_work_dir
from feedstar.sources.tables import read_staging, read_table
from feedstar.sources.warehouse_store import WarehouseStore


def batch_order(staging: DataFrame) -> DataFrame:
    """Batches in write order: ``batch_id``, ``position`` (1-based), ``first_id``."""
    return (
        staging.groupBy("batch_id")
        .agg(F.min("staging_id").alias("first_id"))
        # One row per batch: the batch list is small next to the rows it orders.
        .withColumn("position", F.row_number().over(Window.orderBy("first_id")))
    )


def load_in_steps(
    spark: SparkSession, staging: DataFrame, steps: DataFrame, store: WarehouseStore, note: str, loaded: dict | None = None
) -> DataFrame:
    """Load batches in the order of their ``step``; by how many facts the warehouse grew in each (``step``, ``grown``).

    ``steps`` has one row per batch (``batch_id``, ``step``); other batches stay staged.
    Facts from before count as step 0.  ``loaded`` is kept with the version, as in ``load_warehouse``.
    """
    # One row per batch: small next to the rows.
    rows = staging.join(F.broadcast(steps), "batch_id")
    if rows.isEmpty():
        before = store.latest()
        return spark.createDataFrame([(0, before.counts["feedback_fact"] if before else 0)], "step bigint, grown bigint")
    return store.growth("feedback_fact", load_warehouse(spark, rows, store, only_newer=True, note=note, loaded=loaded).version)


def facts_after(units: DataFrame, growth: DataFrame) -> DataFrame:
    """``units``, numbered by ``position``, with the facts that are ``new`` at each and all ``facts`` after it."""
    # One row per batch or run, as in ``batch_order``.
    rows = units.join(growth, units["position"] == growth["step"], "full_outer")
    return rows.select(
        *units.columns,
        F.coalesce("grown", F.lit(0)).alias("new"),
        F.coalesce(F.sum("grown").over(Window.orderBy(F.coalesce("position", "step"))), F.lit(0)).alias("facts"),
    ).where(F.col("position").isNotNull())


def replay_batches(spark: SparkSession, staging: DataFrame, store: WarehouseStore) -> DataFrame:
    """Apply each batch as an incremental load; one row of growth stats per batch."""
    order = batch_order(staging).select("batch_id", F.col("position").cast("long").alias("position"))
    steps = order.withColumnRenamed("position", "step")
    growth = load_in_steps(spark, staging, steps, store, "batch after batch")
    return facts_after(order, growth).select("batch_id", "position", F.col("new").alias("new_keys"), F.col("facts").alias("facts_after"))


def replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-by-batch incremental loads of the staging history, with fact growth."""
    store = WarehouseStore(spark, new_work_dir(spark, "replay"))
    return replay_batches(spark, read_staging(spark, tables_dir), store)


def loading_steps(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs in order (``run_id``, ``good``, ``position``), and the run that loads each batch (``batch_id``, ``step``).

    A fully good run loads its own batches and those of the failed runs before it.
    """
    per_run = runs.groupBy("run_id").agg(
        F.max("started_at").alias("last_start"),
        F.bool_and(F.coalesce(F.col("succeeded"), F.lit(False))).alias("good"),
        F.collect_set("batch_id").alias("batches"),
    )
    # One row per run: the run log is small next to the rows that it lists.
    order = Window.orderBy("last_start", "run_id")
    numbered = per_run.withColumn("position", F.row_number().over(order).cast("long"))
    next_good = F.min(F.when(F.col("good"), F.col("position"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    batches = numbered.withColumn("step", next_good).select("step", F.explode("batches").alias("batch_id"))
    steps = batches.where(F.col("step").isNotNull()).groupBy("batch_id").agg(F.min("step").alias("step"))
    return numbered.select("run_id", "good", "position"), steps


def resume_runs(spark: SparkSession, runs: DataFrame, staging: DataFrame, store: WarehouseStore) -> DataFrame:
    """Replay a run log: load at each fully good run, carry failures forward."""
    numbered, steps = loading_steps(runs)
    growth = load_in_steps(spark, staging, steps, store, "run after run")
    return facts_after(numbered, growth).select("run_id", F.col("good").alias("loaded"), "facts")


def resume_after_failed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of the log: whether it loaded and the facts published after it."""
    store = WarehouseStore(spark, new_work_dir(spark, "resume"))
    return resume_runs(
        spark, read_table(spark, tables_dir, "extraction_runs"), read_staging(spark, tables_dir), store
    )



# -- reference SQL (DuckDB) --------------------------------------------------------

FACT_GROWTH_PER_BATCH_SQL = """WITH batches AS (
  SELECT batch_id, row_number() OVER (ORDER BY min(staging_id)) AS position
  FROM staged_feedback GROUP BY batch_id
), first_seen AS (
  SELECT min(b.position) AS position FROM staged_feedback s JOIN batches b USING (batch_id)
  GROUP BY s.source_name, s.external_id
), new_per_batch AS (SELECT position, count(*) AS n FROM first_seen GROUP BY position)
SELECT b.batch_id, b.position, coalesce(n.n, 0) AS new_keys,
       CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY b.position) AS BIGINT) AS facts_after
FROM batches b LEFT JOIN new_per_batch n USING (position)"""

FACTS_AFTER_EACH_RUN_SQL = """WITH runs AS (
  SELECT run_id, max(started_at) AS last_start, bool_and(coalesce(succeeded, false)) AS good
  FROM extraction_runs GROUP BY run_id
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY last_start, run_id) AS position FROM runs
), loaded_upto AS (
  SELECT o.run_id, o.good, (SELECT max(p.position) FROM ordered p WHERE p.position <= o.position AND p.good) AS upto
  FROM ordered o
), rows_of_runs AS (
  SELECT s.source_name, s.external_id, min(o.position) AS position
  FROM staged_feedback s JOIN extraction_runs r ON r.batch_id = s.batch_id JOIN ordered o ON o.run_id = r.run_id
  GROUP BY s.source_name, s.external_id
)
SELECT l.run_id, l.good AS loaded,
       (SELECT count(*) FROM rows_of_runs k WHERE l.upto IS NOT NULL AND k.position <= l.upto) AS facts
FROM loaded_upto l"""
