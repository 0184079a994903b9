"""Real connectors without a server: embedded Derby for JDBC, file URLs for the API.

Review rows and comment bodies are made up for the tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from feedstar.operators import comments
from feedstar.schemas import REVIEWS
from feedstar.sources.comments_api import CommentsApiSource
from feedstar.sources.reviews_jdbc import read_reviews_jdbc, write_reviews_jdbc

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_reviews_bound_by_position(spark, scratch):
    rows = [
        ("R1", " Ada ", "línea\r\n\"ok\"", Decimal("4.50"), T0, "Kit"),
        ("R2", "Bo", "", Decimal("1.00"), T0 + dt.timedelta(days=1), "Lamp"),
    ]
    df = spark.createDataFrame(rows, REVIEWS)
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    write_reviews_jdbc(df, url, "reviews", DERBY)
    # The writer quotes column names, so Derby stores them in lower case.
    query = ('SELECT "review_id" AS a, "author_name" AS b, "review_text" AS c, "score" AS d, '
             '"created_at" AS e, "product_name" AS f FROM reviews WHERE "score" >= 1')
    got = read_reviews_jdbc(spark, url, query, DERBY, predicates=["d < 2", "d >= 2"])
    assert got.columns == [f.name for f in REVIEWS.fields]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_comments_api_over_file_urls(spark, scratch):
    good = os.path.join(scratch, "good.json")
    with open(good, "w", encoding="utf-8") as fh:
        json.dump([{"postId": 1, "id": i, "name": f"n{i}", "email": None, "body": "b"} for i in range(30)], fh)
    spark.dataSource.register(CommentsApiSource)
    raw = (
        spark.read.format("comments_api")
        .option("base_url", "file://" + scratch + "/")
        .option("endpoints", '["good.json", "missing.json"]')
        .load()
    )
    decoded = comments.decode_responses(raw)
    got = {r.response_id: (r.succeeded, r.records) for r in comments.response_records(decoded).collect()}
    assert got == {1: (True, 25), 2: (False, 0)}


def test_staging_rows_to_jdbc_with_json_metadata(spark, scratch):
    from feedstar.sources.staging_store import write_staging_jdbc
    from tests.fixtures import RUN1_ROWS, staging

    url = f"jdbc:derby:{os.path.join(scratch, 'stagedb')};create=true"
    write_staging_jdbc(staging(spark, RUN1_ROWS), url, "staged", DERBY)
    back = spark.read.jdbc(url, "staged", properties=DERBY)
    rows = {r.staging_id: r for r in back.collect()}
    assert len(rows) == 5 and json.loads(rows[1].metadata) == {"area": "Sales", "channel": "web"}


def test_cli_run_etl_exit_status(spark, scratch):
    import datetime as dt

    from feedstar.__main__ import main
    from tests.test_ingest import BAD_SURVEYS, BODY, GOOD_SURVEYS, review_rows, write_tables

    tables = os.path.join(scratch, "tables")
    t0 = dt.datetime(2026, 8, 10, 12, 0, tzinfo=dt.timezone.utc)
    write_tables(spark, tables, GOOD_SURVEYS + BAD_SURVEYS, review_rows(spark), [(1, "e", t0, 200, BODY)])
    args = ["run-etl", "--tables", tables, "--staging", os.path.join(scratch, "st"), "--warehouse", os.path.join(scratch, "wh")]
    assert main(args) == 1
