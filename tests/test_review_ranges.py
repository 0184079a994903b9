"""Key ranges of the review table: even sizes, each review once, the same batch as one read."""

import pytest

from feedstar.plans import review_ranges
from feedstar.sources.staging_store import StagingStore


@pytest.mark.parametrize("ranges", [1, 16])
def test_ranges_are_even_and_stage_the_same_batch(spark, medium_tables, scratch, monkeypatch, ranges):
    monkeypatch.setattr(review_ranges, "new_work_dir", lambda spark, kind: f"{scratch}/{kind}")
    found = review_ranges.read_reviews_in_ranges(spark, medium_tables, ranges).orderBy("range_no").collect()
    reviews = sorted(spark.read.parquet(f"{medium_tables}/source_reviews.parquet").collect(), key=lambda r: (r.created_at, r.review_id))
    assert [r.range_no for r in found] == list(range(1, ranges + 1))
    assert all(a.last_id < b.first_id for a, b in zip(found, found[1:]))
    assert sum(r.rows for r in found) == len(reviews)
    assert 0 < min(r.rows for r in found) and max(r.rows for r in found) <= 1.25 * len(reviews) / ranges + 1
    staged = StagingStore(spark, f"{scratch}/staging").read().orderBy("staging_id").collect()
    assert [r.external_id for r in staged] == [r.review_id for r in reviews] and len({r.batch_id for r in staged}) == 1


def test_fewer_keys_than_ranges(spark):
    keys = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("c",)], "k string")
    assert sorted(map(tuple, review_ranges.even_ranges(keys, "k", 16).collect())) == [(1, "a", "a"), (2, "b", "b"), (3, "c", "c")]
    assert review_ranges.even_ranges(keys.limit(0), "k", 16).count() == 0
