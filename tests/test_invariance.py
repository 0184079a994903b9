"""Load results do not depend on the partition count or the session time zone."""

from feedstar.operators.reports import fact_view
from feedstar.plans.load import load_warehouse
from feedstar.sources.warehouse_store import WarehouseStore
from tests.fixtures import RUN1, RUN1_ROWS, RUN2_ROWS, staging

COLUMNS = ["source_name", "external_id", "content", "score", "event_date", "date_key", "author_name", "product_name"]


def loaded(spark, folder):
    store = WarehouseStore(spark, folder)
    load_warehouse(spark, staging(spark, RUN1_ROWS + RUN2_ROWS), store, clock=RUN1)
    tables = store.tables()
    facts = sorted(map(tuple, fact_view(tables).select(*COLUMNS).collect()))
    days = sorted(map(tuple, tables["dim_date"].collect()))
    return facts, days


def test_same_result_under_other_partitions_and_zone(spark, scratch):
    baseline = loaded(spark, scratch + "/a")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = loaded(spark, scratch + "/b")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert other == baseline
