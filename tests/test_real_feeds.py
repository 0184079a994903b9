"""A gated run over CSV files, a database query and API endpoints.

Survey lines, reviews and comments are made up for the tests.  Embedded Derby
stands for the database and ``file://`` URLs for the API.
"""

import json
import os

import pytest

from feedstar.__main__ import main
from feedstar.operators.merge import upsert
from feedstar.plans.ingest import run_log_dir
from feedstar.plans.merges import write_merged_reviews
from feedstar.schemas import REVIEWS
from feedstar.sources.reviews_jdbc import write_reviews_jdbc
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.survey_csv import read_survey_csv
from feedstar.sources.warehouse_store import WarehouseStore
from tests.test_connectors import DERBY
from tests.test_ingest import BODY, T0, review_rows

QUERY = 'SELECT "review_id", "author_name", "review_text", "score", "created_at", "product_name" FROM '
HEADER = "survey_id;participant;comment;score;created_at;area;channel\n"


def arguments(spark, scratch, table):
    surveys = os.path.join(scratch, "surveys")
    os.makedirs(surveys)
    with open(os.path.join(surveys, "a.csv"), "w", encoding="utf-8") as file:
        file.write(HEADER + "S1;Ada;hola;5;2026-07-31T22:30:00Z;Sales;web\n")
    with open(os.path.join(surveys, "only header.csv"), "w", encoding="utf-8") as file:
        file.write(HEADER)
    with open(os.path.join(scratch, "comments.json"), "w", encoding="utf-8") as file:
        file.write(BODY)
    with open(os.path.join(scratch, "jdbc.json"), "w", encoding="utf-8") as file:
        json.dump(DERBY, file)
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    write_reviews_jdbc(spark.createDataFrame(review_rows(spark), REVIEWS), url, "reviews", DERBY)
    return [
        "run-etl", "--staging", os.path.join(scratch, "staging"), "--warehouse", os.path.join(scratch, "warehouse"),
        "--survey-csv", surveys, "--delimiter", ";",
        "--reviews-url", url, "--reviews-query", QUERY + table, "--reviews-properties", os.path.join(scratch, "jdbc.json"),
        "--comments-url", f"file://{scratch}/", "--comments-endpoint", "comments.json",
    ]


def test_run_over_real_feeds_loads_the_warehouse(spark, scratch):
    assert main(arguments(spark, scratch, "reviews")) == 0
    facts = WarehouseStore(spark, os.path.join(scratch, "warehouse")).table("feedback_fact")
    assert {r.external_id for r in facts.collect()} == {"S1", "R1", "R2", "7"}


def test_a_broken_feed_fails_alone_and_blocks_the_load(spark, scratch, capsys):
    assert main(arguments(spark, scratch, "no_such_table")) == 1
    assert "NO_SUCH_TABLE" in capsys.readouterr().err
    staging = StagingStore(spark, os.path.join(scratch, "staging"))
    assert {r.external_id for r in staging.read().collect()} == {"S1", "7"}
    log = {r.unit: r for r in spark.read.parquet(run_log_dir(staging)).collect()}
    assert log["only header.csv"].succeeded and log["only header.csv"].records == 0
    assert not log["PostgreSqlReviews"].succeeded and log["PostgreSqlReviews"].duration_ms >= 0
    assert WarehouseStore(spark, os.path.join(scratch, "warehouse")).latest() is None


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch):
    for folder, comment in (("x", "uno"), ("y", "dos")):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "same.csv"), "w", encoding="utf-8") as file:
            file.write(f"survey_id,comment\nS1,{comment}\n")
    lines, files = read_survey_csv(spark, [os.path.join(scratch, "x"), os.path.join(scratch, "y")])
    names = {r.file_name.rsplit("/", 2)[-2]: r.comment for r in lines.collect()}
    assert names == {"x": "uno", "y": "dos"} and files.select("file_name").distinct().count() == 2


def test_upsert_fails_on_a_repeated_incoming_key(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    incoming = spark.createDataFrame([("b", 1), ("b", 2), (None, 3), (None, 4)], "k string, v int")
    with pytest.raises(Exception, match="repeated incoming key: b"):
        upsert(target, incoming, ["k"], update=["v"]).collect()
    assert upsert(target, incoming.where("k is null"), ["k"], update=["v"]).count() == 3


def test_merged_reviews_are_written(spark, scratch):
    table = spark.createDataFrame(review_rows(spark), REVIEWS)
    updates = table.limit(0).selectExpr("1 as update_batch", "*")
    path = os.path.join(scratch, "merged")
    write_merged_reviews(table, updates, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, table.collect()))
    assert T0 in {r.created_at.astimezone(T0.tzinfo) for r in spark.read.parquet(path).collect()}
