"""Feeds at their edges: wide files, odd names, strict bodies and a feed that cannot be read."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedstar.functions.parse import parse_instant, parse_score
from feedstar.operators.comments import decode_responses
from feedstar.operators.dimensions import distinct_members
from feedstar.plans import warehouse
from feedstar.plans.ingest import ingest_all, run_etl, table_feeds
from feedstar.schemas import SURVEY_COLUMNS
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.survey_csv import read_survey_csv
from feedstar.sources.warehouse_store import WarehouseStore


def test_survey_columns_behind_many_others_are_read(spark, scratch):
    names = [f"extra{i}" for i in range(100)] + list(SURVEY_COLUMNS)
    path = os.path.join(scratch, "enc uesta+1.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n" + ",".join(f"v{i}" for i in range(107)) + "\n")
    lines, _ = read_survey_csv(spark, path)
    row = lines.first()
    assert row.file_name == "enc uesta+1.csv"
    assert [row[c] for c in SURVEY_COLUMNS] == [f"v{i}" for i in range(100, 107)]


# The bodies are made up for the test.
@pytest.mark.parametrize("body, good", [
    ('\n[{"id": 1, "name": "a", "body": "b"}]\n', True),
    (" null\n", True),
    ("[]", True),
    ("[{'id': 1, 'name': 'a', 'body': 'b'}]", False),
    ('[{"id": 1, "name": "a", "body": "b"}] x', False),
    ('[{"id": 1, "name": "a", "body": "b"}], []', False),
    ('{"id": 1, "name": "a", "body": "b"}', False),
    ("", False),
])
def test_bodies_are_decoded_strictly(spark, body, good):
    rows = spark.createDataFrame([(1, "e", None, 200, body)], "response_id int, endpoint string, requested_at timestamp, http_status int, body string")
    assert decode_responses(rows).first().succeeded is good


def test_numbers_and_times_end_where_the_text_ends(spark):
    values = spark.createDataFrame([("4.5\n", "2026-01-02T03:04:05Z\n"), ("4\r", "2026-01-02T03:04:05\r")], "n string, t string")
    assert all(r == (None, None) for r in values.select(parse_score(F.col("n")), parse_instant(F.col("t"))).collect())


def test_a_feed_that_cannot_be_read_fails_alone(spark, scratch, small_tables):
    for name in ("survey_rows", "source_reviews"):
        shutil.copy(f"{small_tables}/{name}.parquet", scratch)
    staging = StagingStore(spark, scratch + "/staging")
    log = {r.source_name: r for r in ingest_all(spark, table_feeds(scratch), staging).collect()}
    assert not log["RestApiComments"].succeeded and "comment_responses" in log["RestApiComments"].error
    assert log["PostgreSqlReviews"].succeeded and staging.read().where("source_name = 'PostgreSqlReviews'").count() > 0
    summary, loaded = run_etl(spark, table_feeds(scratch), staging, WarehouseStore(spark, scratch + "/warehouse"))
    assert loaded is None and not summary.first().all_succeeded


def test_a_source_with_two_types_is_one_member(spark, small_tables):
    staging = spark.read.parquet(f"{small_tables}/staged_feedback.parquet").limit(50)
    both = staging.unionByName(staging.withColumn("source_type", F.lit("Other")))
    members = distinct_members(both)
    assert members.count() == members.distinct().count()


def test_another_application_loads_its_own_warehouse(spark, small_tables, monkeypatch):
    class Context:
        applicationId = "another"

    class Session:
        sparkContext = Context()

    monkeypatch.setattr(warehouse, "_fingerprint", lambda *_: warehouse.size_and_mtime(spark, f"{small_tables}/staged_feedback.parquet")[0])
    monkeypatch.setattr(warehouse, "work_root", lambda _: "/work")
    monkeypatch.setattr(warehouse, "WarehouseStore", lambda _, root: root)
    assert warehouse.warehouse_store_for(Session(), small_tables)[0] != warehouse.warehouse_store_for(spark, small_tables)[0]
