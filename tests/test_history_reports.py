"""Reports over the whole staging history: reference SQL, laws and odd cases."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from feedstar.operators.dedup import ITEM_KEY
from feedstar.operators.facts import resolved_winners
from feedstar.operators.history import VERSION, fact_history
from feedstar.operators.reports import author_name_variants, source_freshness
from feedstar.operators.score_estimates import estimate_scores
from feedstar.plans import history_reports as hr
from feedstar.schemas import STAGING
from tests.fixtures import REVIEWS, UTC, row, ts
from tests.reference import assert_same

CASES = {
    "fact_history": (hr.fact_history, hr.ITEM_VERSIONS_SQL),
    "source_freshness": (hr.source_freshness, hr.FEED_AGES_SQL),
    "author_name_variants": (hr.author_name_variants, hr.ALIKE_AUTHORS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    query, sql = CASES[name]
    assert_same(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_versions_at_any_time_are_the_fact_of_that_time(spark, small_tables):
    staging = spark.read.parquet(f"{small_tables}/staged_feedback.parquet")
    versions = fact_history(staging).cache()
    times = sorted(r[0] for r in staging.select("extracted_at").distinct().collect())
    columns = [*ITEM_KEY, *VERSION]
    for t in (times[0] - dt.timedelta(days=1), times[0], times[len(times) // 2], times[-2] + dt.timedelta(microseconds=1), times[-1]):
        current = versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        fact = resolved_winners(staging.where(F.col("extracted_at") <= t))
        assert sorted(map(tuple, current.select(columns).collect()), key=repr) == sorted(map(tuple, fact.select(columns).collect()), key=repr)


def test_a_value_that_comes_back_is_a_new_version(spark):
    times = [ts(f"2026-01-0{day}T{hour}:00:00Z") for day, hour in ((1, 10), (1, 12), (1, 12), (2, 10), (3, 10), (4, 10))]
    texts = ["a", "lost", "a", "a", "b", "a"]
    rows = [row(i, 1, REVIEWS, "E", "Ada", None, times[0], {"product": "Kit"}, text)[:10] for i, text in enumerate(texts)]
    staging = spark.createDataFrame([(*r, at, {"product": "Kit"}) for r, at in zip(rows, times)], STAGING)
    found = [(r.content, r.valid_from.astimezone(UTC).day, r.valid_to and r.valid_to.astimezone(UTC).day) for r in fact_history(staging).orderBy("valid_from").collect()]
    assert found == [("a", 1, 3), ("b", 3, 4), ("a", 4, None)]


def test_usual_intervals(spark):
    at = lambda minute, micro=0: dt.datetime(2026, 1, 1, 10, minute, 0, micro, UTC)
    # Gaps of 1, 2 and 9 minutes; of 1 and 2 minutes; a single run; a feed that never ran.
    starts = {"odd": [0, 1, 3, 12, 12], "even": [0, 1, 3], "once": [5]}
    runs = spark.createDataFrame([(s, at(m)) for s, ms in starts.items() for m in ms], "source_name string, started_at timestamp")
    staged = [("odd", at(10, 500_000)), ("odd", at(2)), ("even", at(11)), ("never", at(1))]
    staging = spark.createDataFrame(staged, "source_name string, extracted_at timestamp")
    found = {r.source_name: r[2:] for r in source_freshness(staging, runs).collect()}
    assert found == {"odd": (119.5, 120.0, False), "even": (60.0, 90.0, False), "once": (None, None, None), "never": (660.0, None, None)}
    later = {r.source_name: r.overdue for r in source_freshness(staging, runs, at(30)).collect()}
    assert later == {"odd": True, "even": True, "once": None, "never": None}


def test_names_that_look_alike(spark):
    # Made-up spellings: a tab, no-break and doubled spaces, a split accent and a missing one.
    alike = ["José Paz", "JOSÉ\tPAZ", "José Paz", " José   Paz"]
    names = spark.createDataFrame([(n,) for n in [*alike, *alike[:1], "Jose Paz", "Ana", "Ana"]], "author_name string")
    found = {r.author_name: r[1:] for r in author_name_variants(names).collect()}
    assert found == {n: ("josé paz", 4, 2 if n == alike[0] else 1) for n in alike}


def facts(spark, rows):
    rows = [("s", str(i), text, score, "Ada", "Kit") for i, (text, score) in enumerate(rows)]
    return spark.createDataFrame(rows, "source_name string, external_id string, content string, score double, author_name string, product_name string").withColumn("score", F.col("score").cast("decimal(5,2)"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_estimates_are_not_much_worse_than_the_mean(spark, data_root, folder):
    found = hr.estimate_comment_scores(spark, f"{data_root}/{folder}").collect()
    examples = [(float(r.score), r.estimated_score) for r in found if r.score is not None and 1 <= r.score <= 5]
    error = math.sqrt(statistics.fmean((a - b) ** 2 for a, b in examples))
    assert error <= 1.1 * statistics.pstdev([a for a, _ in examples]) + 0.01
    assert all(1 <= r.estimated_score <= 5 for r in found)
    assert len({(r.source_name, r.external_id) for r in found}) == len(found)
    again = hr.estimate_comment_scores(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, found), key=repr)


def test_estimates_learn_from_text_and_never_from_the_own_score(spark):
    # Made-up reviews whose words tell the score.
    rows = [(f"{'good' if i % 2 else 'bad'} item {i % 7}", 5.0 if i % 2 else 1.0) for i in range(200)]
    rows += [("good", None), ("bad", None), ("", None), ("good", 9.0)]
    before = {r.external_id: r.estimated_score for r in estimate_scores(facts(spark, rows)).collect()}
    assert before["200"] > 4 and before["201"] < 2 and 2 < before["202"] < 4 and before["203"] > 4
    rows[10] = (rows[10][0], 5.0)
    after = {r.external_id: r.estimated_score for r in estimate_scores(facts(spark, rows)).collect()}
    assert after["10"] == before["10"] and after != before


def test_estimates_from_hardly_any_examples(spark):
    estimates = lambda rows: [r.estimated_score for r in estimate_scores(facts(spark, rows)).orderBy("external_id").collect()]
    assert estimates([("a", 4.0), ("b", None)]) == [None, 4.0]
    first, second, third = estimates([("a", 4.0), ("b", 2.0), ("c", 9.0)])
    assert (first, second) == (2.0, 4.0) and 2.0 <= third <= 4.0
    assert estimates([("a", None)]) == [None] and estimates([]) == []
