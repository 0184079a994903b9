"""Feed decoding and reading: comment responses, survey lines and CSV files.

All response bodies, names and survey texts below are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedstar.operators import comments, surveys
from feedstar.sources.csv_export import read_csv, write_csv
from feedstar.sources.survey_csv import read_survey_csv

T0 = dt.datetime(2026, 8, 10, 12, 0, tzinfo=dt.timezone.utc)
RESP = "response_id bigint, endpoint string, requested_at timestamp, http_status int, body string"


def items(n, start=1):
    return [{"postId": 1, "id": i, "name": f"n{i}", "email": f"e{i}@example.test", "body": f"b{i}"}
            for i in range(start, start + n)]


def decode(spark, bodies):
    rows = [(i, "comments?postId=1", T0, status, body) for i, (status, body) in enumerate(bodies)]
    return comments.decode_responses(spark.createDataFrame(rows, RESP))


def test_response_verdicts(spark):
    bodies = [
        (200, json.dumps(items(30))),
        (200, "null"),
        (200, "[]"),
        (200, json.dumps(items(1)[0])),
        (200, json.dumps(items(3))[:-10]),
        (200, '[{"PostId": "5", "Id": "2", "NAME": "x", "Body": "y"}]'),
        (200, '[{"id": 3, "name": "x", "body": "y"}]'),
        (200, '[{"postId": 3, "name": "x", "body": "y"}]'),
        (200, '[{"id": 3, "name": null, "body": "y"}]'),
        (404, None),
        (0, None),
        (200, None),
        (200, "[null]"),
    ]
    decoded = decode(spark, bodies)
    got = {r.response_id: (r.succeeded, r.records) for r in comments.response_records(decoded).collect()}
    assert got == {0: (True, 25), 1: (True, 0), 2: (True, 0), 3: (False, 0), 4: (False, 0), 5: (True, 1),
                   6: (True, 1), 7: (False, 0), 8: (False, 0), 9: (False, 0), 10: (False, 0), 11: (False, 0),
                   12: (False, 0)}
    parsed = {(r.response_id, r.position): r for r in comments.parse_comment_responses(decoded).collect()}
    assert (parsed[(5, 0)].post_id, parsed[(5, 0)].comment_id, parsed[(5, 0)].name) == (5, 2, "x")
    assert parsed[(6, 0)].post_id is None and parsed[(6, 0)].email is None
    assert len([k for k in parsed if k[0] == 0]) == 30


def test_cap_keeps_array_order(spark):
    body = json.dumps(list(reversed(items(30))))
    parsed = comments.parse_comment_responses(decode(spark, [(200, body)]))
    kept = [r.comment_id for r in comments.take_first(parsed, 25).orderBy("position").collect()]
    assert kept == list(range(30, 5, -1))
    assert comments.take_first(parsed, 0).count() == 0
    assert comments.take_first(parsed, -3).count() == 0


def test_comment_normalization(spark):
    parsed = comments.parse_comment_responses(decode(spark, [(200, '[{"id": "07", "name": "a", "body": "b"}]')]))
    r = comments.normalize_comments(parsed).first()
    assert (r.external_id, r.score, r.post_id, r.source_name) == ("7", None, None, "RestApiComments")
    assert r.source_created_at.replace(tzinfo=None) == T0.replace(tzinfo=None)


SURVEY = "file_name string, line_no int, survey_id string, participant string, comment string, score string, " \
         "created_at string, area string, channel string"


def test_survey_file_verdicts(spark):
    rows = [
        ("a.csv", 1, "S1", " Ada ", "ok", " 4 ", "2026-07-31T22:30:00-04:00", "Sales", "web"),
        ("a.csv", 2, "S1", " Ada ", "ok", " 4 ", "2026-07-31T22:30:00-04:00", "Sales", "web"),
        ("b.csv", 1, "S2", None, "x", "abc", "2026-07-31T22:30:00Z", None, None),
        ("b.csv", 2, "S3", None, "x", "5", "never", None, None),
        ("b.csv", 3, "S4", None, "x", "5", "2026-07-31T22:30:00Z", None, None),
    ]
    parsed = surveys.parse_survey_rows(spark.createDataFrame(rows, SURVEY))
    verdicts = {r.file_name: (r.succeeded, r.lines, r.bad_lines, r.first_bad_line)
                for r in surveys.file_verdicts(parsed).collect()}
    assert verdicts == {"a.csv": (True, 2, 0, None), "b.csv": (False, 3, 2, 1)}
    normalized = surveys.normalize_surveys(parsed).collect()
    assert len(normalized) == 2 and normalized[0].author_name == "Ada"


def test_feed_contract(spark):
    rows = [("a.csv", 1, "S1", None, "x", "4", "2026-01-01T00:00:00Z", None, None)]
    columns = spark.createDataFrame(
        [("InternalSurveyCsv", c, i, "string", c in ("survey_id", "score", "created_at"))
         for i, c in enumerate(["survey_id", "participant", "comment", "score", "created_at", "area", "channel"])],
        "source_name string, column_name string, position int, spark_type string, required boolean",
    )
    r = surveys.check_feed_contract(spark.createDataFrame(rows, SURVEY), columns).first()
    assert (r.lines, r.missing_columns, r.passed) == (1, "participant,area,channel", True)


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_read_survey_csv_binds_each_file_by_header(spark, scratch):
    write(os.path.join(scratch, "semi.csv"),
          "﻿channel;score;survey_id;comment;created_at;participant;area;extra\r\n"
          "web;5;S1;\"a;b \"\"q\"\"\nline\";2026-07-31T22:30:00-04:00; Ada ;Sales;z\r\n"
          "app;4.005;S2;;2024-02-29T10:00:00Z;;;\r\n")
    write(os.path.join(scratch, "noarea.csv"), "survey_id;participant;comment;score;created_at\nS3;Bea;hi;3;2026-01-01T00:00:00\n")
    write(os.path.join(scratch, "empty.csv"), "survey_id;participant;comment;score;created_at;area;channel\n")
    lines, files = read_survey_csv(spark, scratch, delimiter=";")
    got = {(r.file_name, r.line_no): r for r in lines.collect()}
    assert set(got) == {("semi.csv", 1), ("semi.csv", 2), ("noarea.csv", 1)}
    s1 = got[("semi.csv", 1)]
    assert (s1.survey_id, s1.participant, s1.comment, s1.score, s1.area, s1.channel) == (
        "S1", " Ada ", 'a;b "q"\nline', "5", "Sales", "web")
    s2 = got[("semi.csv", 2)]
    assert (s2.participant, s2.comment, s2.area) == ("", "", "")
    s3 = got[("noarea.csv", 1)]
    assert s3.area is None and s3.channel is None and s3.participant == "Bea"
    assert {r.file_name for r in files.collect()} == {"semi.csv", "noarea.csv", "empty.csv"}


def test_star_csv_round_trip_is_exact(spark, scratch):
    schema = "k bigint, t string, score decimal(5,2), d date"
    rows = [
        (1, 'a, "quoted"\r\nCRLF and\nLF', None, dt.date(2026, 1, 1)),
        (2, "", None, dt.date(2026, 1, 2)),
        (3, "\\N", None, dt.date(2026, 1, 3)),
        (4, "  lead\ttab 😀 ñ ", None, dt.date(2026, 1, 4)),
        (5, "x" * 25000, None, dt.date(2026, 1, 5)),
    ]
    df = spark.createDataFrame(rows, schema).withColumn(
        "score", F.when(F.col("k") > 2, F.col("k").cast("decimal(5,2)")))
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema, ["t"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_crlf_files_keep_quoted_crlf_with_line_sep(spark, scratch):
    write(os.path.join(scratch, "crlf.csv"),
          'survey_id,comment,score,created_at\r\nS1,"uno\r\ndos",4,2026-01-01T00:00:00Z\r\nS2,tres,5,2026-01-02T00:00:00Z\r\n')
    lines, _ = read_survey_csv(spark, scratch, line_sep="\r\n")
    got = {r.survey_id: (r.line_no, r.comment, r.score) for r in lines.collect()}
    assert got == {"S1": (1, "uno\r\ndos", "4"), "S2": (2, "tres", "5")}
