"""Files, bodies and answers that are broken or oddly written; all of them are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from feedstar.operators.comments import decode_responses
from feedstar.plans.ingest import comment_api_feed, ingest_all
from feedstar.schemas import REVIEWS
from feedstar.sources.reviews_jdbc import key_ranges, read_reviews_jdbc, write_reviews_jdbc
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.survey_csv import read_survey_csv
from tests.test_connectors import DERBY, T0

COLUMNS = ["survey_id", "participant", "comment", "score", "created_at", "area", "channel"]
ITEM = '{"id": 1, "name": "n", "body": "b"}'


def write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as file:
        file.write(data if isinstance(data, bytes) else data.encode())


@pytest.mark.parametrize(
    "header, before",
    [
        (["x\ny", *COLUMNS], ""),
        (COLUMNS, "\n\n"),
        ([f"extra{i}" for i in range(93)] + COLUMNS, ""),
        (["a,b,c", *COLUMNS, "z\n\n"], "\n"),
    ],
)
def test_headers_of_any_width_bind_all_columns(spark, scratch, header, before):
    quoted = lambda cells: ",".join('"' + c + '"' for c in cells) + "\n"
    write(scratch, "narrow.csv", "survey_id\nS0\n")
    write(scratch, "wide.csv", before + quoted(header) + quoted(f"<{c}>" for c in header))
    lines, _ = read_survey_csv(spark, scratch)
    wide = lines.where("file_name = 'wide.csv'").first()
    assert [wide[c] for c in COLUMNS] == [f"<{c}>" for c in COLUMNS]
    assert lines.where("file_name = 'narrow.csv'").first().survey_id == "S0"


def test_only_one_whole_json_value_is_a_body(spark):
    good = ["null", "[]", f"[{ITEM}]", f" [{ITEM}, {ITEM}] \n"]
    bad = [
        f"[{ITEM}]]", f"[{ITEM}]] trailing garbage", "null] x", "null}", "null} x", "[]]", "[]}", f"[{ITEM}], []", 'null, "w": null',
        f"[{ITEM}", ITEM, "", " ", "nul", "1", '"text"', "[null]", f"[{ITEM}] x", "[] []", "[1]", "][",
    ]
    rows = [(i, "e", T0, 200, body) for i, body in enumerate([*good, *bad])]
    responses = spark.createDataFrame(rows, "response_id long, endpoint string, requested_at timestamp, http_status int, body string")
    found = {r.response_id: r.succeeded for r in decode_responses(responses).collect()}
    assert [body for i, _, _, _, body in rows if found[i]] == good


def test_each_endpoint_fails_alone_with_its_error(spark, scratch):
    write(scratch, "good,1.json", f"[{ITEM}]")
    write(scratch, "latin.json", "[\"ñ\"]".encode("latin-1"))
    store = StagingStore(spark, scratch + "/staging")
    feed = comment_api_feed(f"file://{scratch}/", ["good,1.json", "missing.json", "latin.json"], timeout=5)
    log = {int(r.unit): r for r in ingest_all(spark, [feed], store).collect()}
    assert [log[i].succeeded for i in (1, 2, 3)] == [True, False, False] and log[1].records == 1
    assert "No such file" in log[2].error and "UnicodeDecodeError" in log[3].error
    assert store.read().count() == 1


def test_reviews_are_read_in_even_key_ranges(spark, scratch):
    # Keys spread unevenly: most begin alike, and one holds a quote.
    ids = [f"RV-{i:05d}" for i in range(90)] + ["A", "Z'z", "b", *(f"q{i}" for i in range(7))]
    rows = [(i, "Ada", "t", Decimal("4.00"), T0 + dt.timedelta(minutes=n), "Kit") for n, i in enumerate(ids)]
    url = f"jdbc:derby:{scratch}/db;create=true"
    write_reviews_jdbc(spark.createDataFrame(rows, REVIEWS).coalesce(1), url, "reviews", DERBY)
    # The database orders short texts only.
    query = 'SELECT CAST("review_id" AS VARCHAR(40)) AS "id", "author_name", "review_text", "score", "created_at", "product_name" FROM reviews'
    for ranges in (2, 7, 16, 500):
        parts = [p.count() for p in (spark.read.jdbc(url, f"({query}) r", predicates=[k], properties=DERBY) for k in key_ranges(spark, url, query, ranges, DERBY)[:20])]
        assert max(parts) <= 1.25 * len(ids) / ranges + 1 and min(parts) > 0
    read = read_reviews_jdbc(spark, url, query, DERBY, ranges=7)
    assert sorted(r.review_id for r in read.collect()) == sorted(ids) and read.rdd.getNumPartitions() == 7
    nothing = read_reviews_jdbc(spark, url, query + " WHERE 1 = 0", DERBY, ranges=7)
    assert nothing.count() == 0
