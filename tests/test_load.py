"""The dimensional load on the two-run fixture, and the load's failure paths."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedstar.operators.dimensions import ConflictingSourceTypeError
from feedstar.operators.reports import fact_view
from feedstar.plans.load import load_warehouse
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.warehouse_store import WarehouseStore
from tests.fixtures import RUN1, RUN1_ROWS, RUN2, RUN2_ROWS, staging

NAMES = {"dim_date": "full_date", "dim_source": "source_name", "dim_author": "author_name", "dim_product": "product_name"}
KEYS = {"dim_date": "date_key", "dim_source": "source_key", "dim_author": "author_key", "dim_product": "product_key"}


def keys_of(store, version):
    out = {}
    for table, name in NAMES.items():
        for r in store.table(table, version).collect():
            out[(table, r[name])] = r[KEYS[table]]
    for r in store.table("feedback_fact", version).collect():
        out[("fact", r["source_name"], r["external_id"])] = r["feedback_key"]
    return out


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("two-runs")))
    first = load_warehouse(spark, staging(spark, RUN1_ROWS), store, clock=RUN1)
    keys1 = keys_of(store, first.version)
    second = load_warehouse(spark, staging(spark, RUN1_ROWS + RUN2_ROWS), store, clock=RUN2)
    return store, first, second, keys1


def test_run_counts(two_runs):
    _, first, second, _ = two_runs
    assert first.counts == {"dim_date": 5, "dim_source": 3, "dim_author": 4, "dim_product": 4, "feedback_fact": 4}
    assert second.counts == {"dim_date": 7, "dim_source": 3, "dim_author": 5, "dim_product": 5, "feedback_fact": 4}


def test_fact_after_second_run(two_runs):
    store, _, _, _ = two_runs
    facts = {(r.source_name, r.external_id): r for r in fact_view(store.tables()).collect()}
    e1 = facts[("InternalSurveyCsv", "E1")]
    assert (e1.author_name, e1.product_name, e1.score, e1.event_date) == ("Bea", "Support", Decimal("2.00"), dt.date(2026, 7, 1))
    e2 = facts[("InternalSurveyCsv", "E2")]
    assert (e2.author_name, e2.product_name, e2.score, e2.event_date) == ("ada", "Sales", Decimal("4.01"), dt.date(2026, 8, 2))
    r1 = facts[("PostgreSqlReviews", "E1")]
    assert (r1.author_name, r1.product_name, r1.score, r1.event_date) == ("Ada", "Kit", Decimal("3.00"), dt.date(2025, 12, 31))
    c7 = facts[("RestApiComments", "7")]
    assert (c7.author_name, c7.product_name, c7.score, c7.event_date) == ("\tAda", "Publicación 3", None, dt.date(2026, 8, 11))


def test_fallback_members_exist_unreferenced(two_runs):
    store, _, _, _ = two_runs
    authors = {r.author_name for r in store.table("dim_author").collect()}
    products = {r.product_name for r in store.table("dim_product").collect()}
    assert "Autor desconocido" in authors and "No especificado" in products


def test_keys_never_change(two_runs):
    store, _, second, keys1 = two_runs
    keys2 = keys_of(store, second.version)
    assert all(keys2[k] == v for k, v in keys1.items())
    assert len(set(v for k, v in keys2.items() if k[0] == "fact")) == 4


def test_date_attributes(two_runs):
    store, _, _, _ = two_runs
    days = {r.date_key: r for r in store.table("dim_date").collect()}
    expect = {
        20240229: ("February", 1, 4, "Thursday", False),
        20251231: ("December", 4, 3, "Wednesday", False),
        20260801: ("August", 3, 6, "Saturday", True),
        20260802: ("August", 3, 7, "Sunday", True),
    }
    for key, (month, quarter, dow, day, weekend) in expect.items():
        r = days[key]
        assert (r.month_name, r.quarter_number, r.day_of_week_number, r.day_name, r.is_weekend) == (
            month, quarter, dow, day, weekend)


def test_audit_times(two_runs):
    store, _, _, _ = two_runs
    ada = [r for r in store.table("dim_author").collect() if r.author_name == "Ada"][0]
    assert ada.created_at.replace(tzinfo=None) == RUN1.replace(tzinfo=None)
    assert ada.updated_at.replace(tzinfo=None) == RUN2.replace(tzinfo=None)


def test_conflicting_source_type_fails_and_keeps_version(spark, scratch, two_runs):
    store = WarehouseStore(spark, scratch)
    load_warehouse(spark, staging(spark, RUN1_ROWS), store, clock=RUN1)
    before = store.latest()
    bad = list(RUN1_ROWS)
    r = list(bad[0])
    r[0], r[3] = 99, "Spreadsheet"
    bad.append(tuple(r))
    with pytest.raises(ConflictingSourceTypeError, match="InternalSurveyCsv"):
        load_warehouse(spark, staging(spark, bad), store, clock=RUN2)
    assert store.latest().folder == before.folder


def test_vanished_fact_kept_and_null_score_overwrites(spark, scratch):
    store = WarehouseStore(spark, scratch)
    load_warehouse(spark, staging(spark, RUN1_ROWS), store, clock=RUN1)
    # A later version of review E1 clears its score; survey E2 is no longer staged.
    r = list(RUN1_ROWS[3])
    r[0], r[10], r[8] = 50, RUN2, None
    rows = [x for x in RUN1_ROWS if x[5] != "E2"] + [tuple(r)]
    load_warehouse(spark, staging(spark, rows), store, clock=RUN2)
    fact = {(x.source_name, x.external_id): x for x in store.table("feedback_fact").collect()}
    assert fact[("PostgreSqlReviews", "E1")].score is None
    kept = fact[("InternalSurveyCsv", "E2")]
    assert kept.loaded_at.replace(tzinfo=None) == RUN1.replace(tzinfo=None)


def test_incremental_late_batch_never_wins(spark, scratch):
    """Loading batches one at a time ends equal to one full load."""
    store = WarehouseStore(spark, scratch)
    late = list(RUN1_ROWS[0])
    late[0], late[1], late[10] = 100, "late", RUN1 - dt.timedelta(days=1)
    late[7] = "late text"
    rows = RUN1_ROWS + RUN2_ROWS + [tuple(late)]
    full = WarehouseStore(spark, scratch + "-full")
    load_warehouse(spark, staging(spark, rows), full, clock=RUN2)
    for batch in ["batch-1-InternalSurveyCsv", "batch-1-PostgreSqlReviews", "batch-1-RestApiComments",
                  "batch-2-InternalSurveyCsv", "batch-2-RestApiComments", "late"]:
        part = staging(spark, rows).where(F.col("batch_id") == batch)
        load_warehouse(spark, part, store, clock=RUN2, only_newer=True)
    cols = ["source_name", "external_id", "content", "score", "event_date", "author_name", "product_name"]
    got = sorted(tuple(r) for r in fact_view(store.tables()).select(*cols).collect())
    want = sorted(tuple(r) for r in fact_view(full.tables()).select(*cols).collect())
    assert got == want


def test_unfinished_writes_are_never_read(spark, scratch):
    rows = staging(spark, RUN1_ROWS)
    staged = StagingStore(spark, f"{scratch}/staging")
    staged.append(rows, "history")
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    # Made-up crashes: a staging write and a load that stop before their manifests.
    rows.write.parquet(f"{scratch}/staging/writes/unfinished")
    first = load_warehouse(spark, staged.read(), store, clock=RUN1)
    store.write(store.begin()[1], "dim_date", store.table("dim_date").limit(1))
    assert staged.read().count() == rows.count()
    assert store.latest().number == 1 and store.table("dim_date").count() == first.counts["dim_date"] > 1
    load_warehouse(spark, staging(spark, RUN1_ROWS + RUN2_ROWS), store, clock=RUN2)
    assert sorted(r.version for r in store.manifests().collect()) == [1, 2]
