"""Loads of later batches only, against full reloads and reference SQL."""

import pytest
from pyspark.sql import functions as F

from feedstar.plans import incremental
from feedstar.plans.incremental import batches_since, load_new_batches
from feedstar.schemas import STAGING
from feedstar.sources.warehouse_store import WarehouseStore
from tests.fixtures import RUN1_ROWS, RUN2_ROWS
from tests.reference import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_batches_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(incremental.incremental_load_since(spark, tables), tables, incremental.GROWTH_BY_LATER_BATCHES_SQL)


def test_only_later_batches_are_read(spark, scratch):
    # Batches of one run overlap: b ends after c begins.
    ids = {"a": [1, 2, 3], "b": [4, 6, 9], "c": [5, 7], "d": [10], "e": [11, 12]}
    rows = [(i, batch, *RUN1_ROWS[0][2:5], str(i), *RUN1_ROWS[0][6:]) for batch, all_ids in ids.items() for i in all_ids]
    staging = spark.createDataFrame(rows, STAGING)
    store = WarehouseStore(spark, scratch + "/warehouse")
    first = load_new_batches(spark, staging.where("batch_id in ('a', 'b', 'c')"), store)
    assert first.version.loaded == {"after": 5, "besides": {"b": 9, "c": 7}} and store.latest().loaded == first.version.loaded
    assert sorted(r.staging_id for r in batches_since(staging, first.version.loaded).collect()) == [10, 11, 12]
    second = load_new_batches(spark, staging, store)
    assert second.counts["feedback_fact"] == len(rows) and second.version.loaded == {"after": 11, "besides": {"e": 12}}
    assert load_new_batches(spark, staging, store) is None and store.latest().number == second.version.number


def test_a_late_batch_does_not_replace_newer_facts(spark, scratch):
    # The rows of the second run are staged first.
    rows = [*[(r[0] - 5, *r[1:]) for r in RUN2_ROWS], *[(r[0] + 5, *r[1:]) for r in RUN1_ROWS]]
    staging = spark.createDataFrame(rows, STAGING)
    store = WarehouseStore(spark, scratch + "/warehouse")
    load_new_batches(spark, staging.where(F.col("staging_id") <= 2), store)
    load_new_batches(spark, staging, store)
    facts = {(r.source_name, r.external_id): r.content for r in store.table("feedback_fact").collect()}
    assert facts[("InternalSurveyCsv", "E1")] == "text 6" and len(facts) == 4
