"""Operators checked against brute-force Python on generated input."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstar.operators import dedup, reviews
from feedstar.operators.keys import dense_index
from feedstar.schemas import REVIEWS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

staging_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.sampled_from(["1", "2", "3", " 1", "a"]),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=40,
)


@SLOW
@given(staging_rows, st.sampled_from([1, 3, 8]))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    data = [(feed, ext, T0 + dt.timedelta(days=day), i + 1) for i, (feed, ext, day) in enumerate(rows)]
    df = spark.createDataFrame(data, "source_name string, external_id string, extracted_at timestamp, staging_id bigint")
    got = {(r.source_name, r.external_id): r.staging_id
           for r in dedup.latest_per_key(df.repartition(parts)).collect()}
    want = {}
    for feed, ext, at, sid in data:
        best = want.get((feed, ext))
        if best is None or (at, sid) > best:
            want[(feed, ext)] = (at, sid)
    assert got == {k: v[1] for k, v in want.items()}


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), min_size=0, max_size=60), st.sampled_from([1, 4, 7]))
def test_dense_index_follows_order(spark, rows, parts):
    data = [(a, b, i) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "a int, b string, u int").repartition(parts)
    got = sorted((r["n"], r.a, r.b, r.u) for r in dense_index(df, ["a", "b", "u"], name="n").collect())
    want = sorted(data, key=lambda x: (x[0], x[1].encode("utf-8"), x[2]))
    assert [g[0] for g in got] == list(range(1, len(data) + 1))
    assert [(g[1], g[2], g[3]) for g in got] == want


def apply_in_order(table, updates):
    """Brute force: apply each update batch in order, rejecting bad batches whole."""
    state = {r[0]: r for r in table}
    for batch in sorted({u[1] for u in updates}):
        rows = [u[2:] for u in updates if u[1] == batch]
        ids = [r[0] for r in rows if r[0] is not None]
        bad = (
            any(v is None for r in rows for v in r)
            or any(not (Decimal("1") <= r[3] <= Decimal("5")) for r in rows if r[3] is not None)
            or len(ids) != len(set(ids))
        )
        if not bad:
            for r in rows:
                state[r[0]] = r
    return state


@SLOW
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4),
            st.sampled_from(["R1", "R2", "R3", "R4", None]),
            st.sampled_from([Decimal("0.99"), Decimal("1.00"), Decimal("3.50"), Decimal("5.00"), Decimal("5.01"), None]),
            st.sampled_from(["t1", "t2"]),
        ),
        max_size=25,
    )
)
def test_review_merge_equals_batch_by_batch(spark, changes):
    table = [("R1", "Ada", "old", Decimal("4.00"), T0, "Kit"), ("R9", "Bo", "keep", Decimal("2.00"), T0, "Lamp")]
    updates = [
        (i, batch, rid, "name", text, score, T0 + dt.timedelta(hours=i), "Kit")
        for i, (batch, rid, score, text) in enumerate(changes)
    ]
    schema = ("update_id bigint, update_batch int, review_id string, author_name string, review_text string, "
              "score decimal(5,2), created_at timestamp, product_name string")
    got = reviews.upsert_reviews(spark.createDataFrame(table, REVIEWS), spark.createDataFrame(updates, schema))
    got = {r.review_id: (r.review_id, r.author_name, r.review_text, r.score, r.created_at.replace(tzinfo=dt.timezone.utc), r.product_name)
           for r in got.collect()}
    want = apply_in_order(table, updates)
    assert got == {k: tuple(v) for k, v in want.items()}
