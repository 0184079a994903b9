"""Batches loaded step after step in one pass, against one load for each."""

from feedstar.operators.reports import fact_view
from feedstar.plans.load import load_warehouse
from feedstar.plans.replay import replay_batches, resume_runs
from feedstar.sources.warehouse_store import WarehouseStore
from tests.fixtures import RUN1, RUN1_ROWS, RUN2, RUN2_ROWS, staging

# The second run's comments are staged first, so a late batch meets newer facts.
ROWS = [*[(r[0] - 5, *r[1:]) for r in RUN2_ROWS[1:]], *[(r[0] + 5, *r[1:]) for r in RUN1_ROWS], (20, *RUN2_ROWS[0][1:])]
BATCHES = ["batch-2-RestApiComments", "batch-1-InternalSurveyCsv", "batch-1-PostgreSqlReviews", "batch-1-RestApiComments", "batch-2-InternalSurveyCsv"]


def _state(store, version):
    tables = store.tables(version)
    facts = sorted(map(str, fact_view(tables).drop("loaded_at").collect()))
    return facts, {n: t.count() for n, t in tables.items()}


def test_each_step_has_the_state_of_a_load_of_its_own(spark, scratch):
    rows = staging(spark, ROWS)
    one, many = WarehouseStore(spark, scratch + "/one"), WarehouseStore(spark, scratch + "/many")
    found = [tuple(r) for r in replay_batches(spark, rows, one).orderBy("position").collect()]
    version, before = one.latest(), 0
    assert version.number == 1 and [r[:2] for r in found] == [(b, i) for i, b in enumerate(BATCHES, 1)]
    for batch, position, new, facts in found:
        load = load_warehouse(spark, rows.where(f"batch_id = '{batch}'"), many, only_newer=True)
        assert (new, facts) == (load.counts["feedback_fact"] - before, load.counts["feedback_fact"])
        assert _state(one, version.after(position)) == _state(many, load.version)
        before = facts
    assert version.counts == load.counts
    # A later load goes on from the last state and keeps its keys.
    keys = {r.external_id: r.feedback_key for r in one.table("feedback_fact").where("source_name = 'InternalSurveyCsv'").collect()}
    load_warehouse(spark, rows, one)
    assert {r.external_id: r.feedback_key for r in one.table("feedback_fact").where("source_name = 'InternalSurveyCsv'").collect()} == keys


def test_runs_resume_on_a_warehouse_that_has_facts(spark, scratch):
    rows = staging(spark, ROWS)
    store = WarehouseStore(spark, scratch + "/warehouse")
    load_warehouse(spark, rows.where("staging_id = 9"), store)
    # A made-up run log: the first run has a failed feed, the last never succeeds.
    log = [("a", RUN1, False, None), ("a", RUN1, True, BATCHES[0]), ("b", RUN2, True, BATCHES[1]), ("c", RUN2, False, BATCHES[2])]
    runs = spark.createDataFrame(log, "run_id string, started_at timestamp, succeeded boolean, batch_id string")
    found = [tuple(r) for r in resume_runs(spark, runs, rows, store).orderBy("run_id").collect()]
    assert found == [("a", False, 1), ("b", True, 4), ("c", False, 4)]
    assert store.table("feedback_fact").count() == 4 and store.latest().number == 2
