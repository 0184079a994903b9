"""Comment responses decoded by Spark against a brute-force Python decoder."""

import json
import os

import pytest

from feedstar.plans import feed_reports, ingest


def text(v):
    """A decoded JSON value as text: strings as they are, other values as JSON."""
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def decode(body):
    """Reference decoding: None when the response fails, else its elements."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if value is None:
        return []
    if not isinstance(value, list):
        return None
    out = []
    for item in value:
        if not isinstance(item, dict):
            return None
        low = {}
        for k, v in item.items():
            low.setdefault(k.lower(), v)

        def as_int(v):
            try:
                return int(str(v)) if v is not None and not isinstance(v, bool) else None
            except ValueError:
                return None

        if as_int(low.get("id")) is None or low.get("name") is None or low.get("body") is None:
            return None
        out.append((as_int(low.get("postid")), as_int(low.get("id")), text(low.get("name")),
                    text(low.get("email")), text(low.get("body"))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_and_cap_match_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(tables, "comment_responses.parquet")).collect()
    want_rows, want_log = [], {}
    for r in raw:
        items = decode(r.body) if r.http_status == 200 else None
        want_log[r.response_id] = (items is not None, min(25, len(items)) if items is not None else 0)
        for pos, item in enumerate(items or []):
            want_rows.append((r.response_id, pos, *item))
    got_rows = sorted(map(tuple, feed_reports.parse_comment_responses(spark, tables).collect()), key=repr)
    assert got_rows == sorted(want_rows, key=repr)
    got_log = {r.response_id: (r.succeeded, r.records) for r in ingest.ingest_comment_responses(spark, tables).collect()}
    assert got_log == want_log
