"""Ingestion units fail alone, and the load is gated on the whole run."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedstar.plans.ingest import ingest_all, review_feed, run_etl, table_feeds
from feedstar.schemas import REVIEWS
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.warehouse_store import WarehouseStore

T0 = dt.datetime(2026, 8, 10, 12, 0, tzinfo=dt.timezone.utc)
SURVEY = "file_name string, line_no int, survey_id string, participant string, comment string, score string, " \
         "created_at string, area string, channel string"
RESP = "response_id bigint, endpoint string, requested_at timestamp, http_status int, body string"


def write_tables(spark, folder, survey_rows, reviews, responses):
    """Raw feed tables in a tables folder (all values made up)."""
    spark.createDataFrame(survey_rows, SURVEY).write.parquet(os.path.join(folder, "survey_rows.parquet"))
    spark.createDataFrame(reviews, REVIEWS).write.parquet(os.path.join(folder, "source_reviews.parquet"))
    spark.createDataFrame(responses, RESP).write.parquet(os.path.join(folder, "comment_responses.parquet"))


GOOD_SURVEYS = [("a.csv", 1, "S1", "Ada", "hola", "5", "2026-07-31T22:30:00-04:00", "Sales", "web"),
                ("a.csv", 2, "S1", "Ada", "hola", "5", "2026-07-31T22:30:00-04:00", "Sales", "web")]
BAD_SURVEYS = [("z.csv", 1, "S9", "Zed", "mal", "1000", "2026-07-31T22:30:00Z", "Sales", "web")]
REVIEW_ROWS = [("R2", "Bo", "bien", 4, T0, "Kit"), ("R1", "Al", "mal", 1, T0, "Kit")]
BODY = json.dumps([{"postId": 1, "id": 7, "name": "Cy", "email": None, "body": "ok"}])


def review_rows(spark):
    from decimal import Decimal

    return [(a, b, c, Decimal(d), e, f) for a, b, c, d, e, f in REVIEW_ROWS]


def test_units_fail_alone_and_stage_in_order(spark, scratch):
    tables = os.path.join(scratch, "tables")
    write_tables(spark, tables, GOOD_SURVEYS + BAD_SURVEYS, review_rows(spark),
                 [(1, "comments?postId=1", T0, 200, BODY), (2, "comments?postId=1", T0, 500, None)])
    store = StagingStore(spark, os.path.join(scratch, "staging"))
    log = {(r.source_name, r.unit): (r.succeeded, r.records) for r in ingest_all(spark, table_feeds(tables), store, T0).collect()}
    assert log == {
        ("InternalSurveyCsv", "a.csv"): (True, 2),
        ("InternalSurveyCsv", "z.csv"): (False, 0),
        ("PostgreSqlReviews", "source_reviews"): (True, 2),
        ("RestApiComments", "1"): (True, 1),
        ("RestApiComments", "2"): (False, 0),
    }
    staged = store.read().orderBy("staging_id").collect()
    assert [r.external_id for r in staged] == ["S1", "S1", "R1", "R2", "7"]
    assert [r.staging_id for r in staged] == [1, 2, 3, 4, 5]
    assert len({r.batch_id for r in staged}) == 3 and len({r.record_id for r in staged}) == 5
    assert staged[0].batch_id.startswith("20260810120000-") and len(staged[0].batch_id) == 47


def test_failed_run_loads_nothing_next_good_run_loads_all(spark, scratch):
    bad_tables, good_tables = os.path.join(scratch, "bad"), os.path.join(scratch, "good")
    write_tables(spark, bad_tables, GOOD_SURVEYS + BAD_SURVEYS, review_rows(spark), [(1, "e", T0, 200, BODY)])
    write_tables(spark, good_tables, GOOD_SURVEYS, review_rows(spark), [(1, "e", T0, 200, BODY)])
    staging = StagingStore(spark, os.path.join(scratch, "staging"))
    warehouse = WarehouseStore(spark, os.path.join(scratch, "wh"))
    first, result = run_etl(spark, table_feeds(bad_tables), staging, warehouse, T0)
    assert tuple(first.first()) == (False, 5, False) and result is None and warehouse.latest() is None
    assert staging.read().count() == 5
    second, result = run_etl(spark, table_feeds(good_tables), staging, warehouse, T0 + dt.timedelta(days=1))
    assert tuple(second.first()) == (True, 5, True)
    assert result.counts["feedback_fact"] == 4
    assert staging.read().count() == 10


def test_review_feed_fails_on_null(spark):
    rows = review_rows(spark) + [("R3", None, "x", None, T0, "Kit")]
    table = spark.createDataFrame(rows, REVIEWS.simpleString().replace("not null", ""))
    result = review_feed(table, T0, "t", 1)
    assert tuple(result.log.select("succeeded", "records").first()) == (False, 0) and result.staged is None
