"""Streams stopped and restarted part-way end where one uninterrupted run ends."""

import os

import pytest
from pyspark.sql import functions as F

from feedstar.operators.reports import fact_view
from feedstar.plans.load import LoadCheckError, load_warehouse
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.warehouse_store import WarehouseStore
from feedstar.streaming.batch_counts import current_counts, start_batch_counts
from feedstar.streaming.staging_to_fact import run_staging_stream
from feedstar.streaming.survey_files import ingested_files, start_survey_stream
from tests.fixtures import RUN1_ROWS, RUN2_ROWS, staging

BATCHES = ["batch-1-InternalSurveyCsv", "batch-1-PostgreSqlReviews", "batch-1-RestApiComments",
           "batch-2-InternalSurveyCsv", "batch-2-RestApiComments"]
FACT_COLUMNS = ["source_name", "external_id", "content", "score", "event_date", "date_key", "author_name", "product_name"]


def land(spark, rows, landing, names):
    df = staging(spark, rows)
    for i, name in enumerate(names):
        df.where(F.col("batch_id") == name).coalesce(1).write.parquet(os.path.join(landing, f"{BATCHES.index(name):04d}"))


def test_staging_stream_restart_equals_full_load(spark, scratch):
    rows = RUN1_ROWS + RUN2_ROWS
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    land(spark, rows, landing, BATCHES[:2])
    run_staging_stream(spark, landing, store, ckpt, files_per_trigger=1)
    keys_before = {(r.source_name, r.external_id): r.feedback_key for r in store.table("feedback_fact").collect()}
    land(spark, rows, landing, BATCHES[2:])
    run_staging_stream(spark, landing, store, ckpt, files_per_trigger=1)
    # Restarting with nothing new changes nothing.
    run_staging_stream(spark, landing, store, ckpt, files_per_trigger=1)
    full = WarehouseStore(spark, os.path.join(scratch, "full"))
    load_warehouse(spark, staging(spark, rows), full)
    got = sorted(map(tuple, fact_view(store.tables()).select(*FACT_COLUMNS).collect()))
    want = sorted(map(tuple, fact_view(full.tables()).select(*FACT_COLUMNS).collect()))
    assert got == want
    keys_after = {(r.source_name, r.external_id): r.feedback_key for r in store.table("feedback_fact").collect()}
    assert all(keys_after[k] == v for k, v in keys_before.items())
    assert store.latest().number == 5


def test_a_micro_batch_writes_only_what_it_changes(spark, scratch):
    rows = RUN1_ROWS + RUN2_ROWS
    landing, store = os.path.join(scratch, "landing"), WarehouseStore(spark, os.path.join(scratch, "wh"))
    land(spark, rows, landing, BATCHES)
    run_staging_stream(spark, landing, store, os.path.join(scratch, "ckpt"), files_per_trigger=1)
    version, tables = store.latest(), store.tables()
    last = {r[5] for r in rows if r[1] == BATCHES[-1]}
    written = spark.read.parquet(f"{version.folder}/feedback_fact").collect()
    assert {r.external_id for r in written} <= last and len(written) < tables["feedback_fact"].count()
    assert version.counts == {name: table.count() for name, table in tables.items()}
    full = WarehouseStore(spark, os.path.join(scratch, "full"))
    load_warehouse(spark, staging(spark, rows), full)
    for name, natural in (("dim_author", "author_name"), ("dim_product", "product_name"), ("dim_source", "source_name"), ("dim_date", "full_date")):
        got, want = ([r[natural] for r in s.table(name).orderBy(natural).collect()] for s in (store, full))
        assert got == want


def test_a_key_of_a_stored_fact_is_not_given_again(spark, scratch):
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    load_warehouse(spark, staging(spark, RUN1_ROWS[:1]), store)
    # A made-up row of another item with the staging id of the stored one.
    other = (*RUN1_ROWS[0][:5], "another", *RUN1_ROWS[0][6:])
    with pytest.raises(LoadCheckError, match="feedback_key is not unique"):
        load_warehouse(spark, staging(spark, [other]), store, only_newer=True, changes_only=True)
    assert store.latest().number == 1


def test_batch_counts_survive_restart(spark, scratch):
    rows = RUN1_ROWS + RUN2_ROWS
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    land(spark, rows, landing, BATCHES[:3])
    start_batch_counts(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    land(spark, rows, landing, BATCHES[3:])
    start_batch_counts(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = {(r.source_name, str(r.extraction_day)): (r.rows, r.batches) for r in current_counts(spark, out).collect()}
    assert got == {
        ("InternalSurveyCsv", "2026-08-10"): (3, 1),
        ("PostgreSqlReviews", "2026-08-10"): (1, 1),
        ("RestApiComments", "2026-08-10"): (1, 1),
        ("InternalSurveyCsv", "2026-08-11"): (1, 1),
        ("RestApiComments", "2026-08-11"): (1, 1),
    }


def test_survey_stream_takes_each_file_once(spark, scratch):
    landing, log, ckpt = (os.path.join(scratch, n) for n in ("landing", "log", "ckpt"))
    os.makedirs(landing)
    store = StagingStore(spark, os.path.join(scratch, "staging"))
    header = "survey_id,participant,comment,score,created_at,area,channel\n"
    files = {
        "a.csv": header + "S1,Ada,hola,5,2026-07-31T22:30:00-04:00,Sales,web\nS2,Bea,\"x\ny\",4,2026-08-01T00:00:00Z,,web\n",
        "b.csv": header + "S3,Cy,bad,abc,2026-08-01T00:00:00Z,Sales,web\n",
        "c.csv": "survey_id,comment,score,created_at\nS4,sin autor,3,2026-08-02T00:00:00\n",
    }

    def drop(name):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(files[name])

    drop("a.csv")
    start_survey_stream(spark, landing, store, log, ckpt, files_per_trigger=1).awaitTermination()
    drop("b.csv")
    drop("c.csv")
    start_survey_stream(spark, landing, store, log, ckpt, files_per_trigger=1).awaitTermination()
    start_survey_stream(spark, landing, store, log, ckpt, files_per_trigger=1).awaitTermination()
    got = {r.file_name: (r.succeeded, r.records) for r in ingested_files(spark, log).collect()}
    assert got == {"a.csv": (True, 2), "b.csv": (False, 0), "c.csv": (True, 1)}
    staged = store.read()
    assert staged.count() == 3
    assert staged.select("staging_id").distinct().count() == 3
    assert {r.external_id for r in staged.collect()} == {"S1", "S2", "S4"}
