"""Queries without a fixed output, checked by their laws on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedstar.plans import export, load_jobs, merges, staging_reports, star_reports
from tests.reference import duckdb_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_author_counts_within_five_percent(spark, tables):
    got = {r.source_name: r.approx_authors for r in staging_reports.approx_author_counts(spark, tables).collect()}
    _, exact = duckdb_rows(tables, """SELECT source_name,
        count(DISTINCT coalesce(nullif(trim(author_name, ' '), ''), 'Autor desconocido')) FROM staged_feedback GROUP BY 1""")
    for name, n in exact:
        assert abs(got[name] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, tables):
    got = {r.source_name: r for r in staging_reports.approx_score_quantiles(spark, tables).collect()}
    _, rows = duckdb_rows(tables, """SELECT source_name, score FROM staged_feedback
        QUALIFY row_number() OVER (PARTITION BY source_name, external_id ORDER BY extracted_at DESC, staging_id DESC) = 1""")
    by_feed = {}
    for name, score in rows:
        if score is not None:
            by_feed.setdefault(name, []).append(float(score))
    assert set(got) == set(by_feed)
    for name, scores in by_feed.items():
        scores.sort()
        n = len(scores)
        assert got[name].n == n
        for q, value in ((0.5, got[name].p50), (0.9, got[name].p90)):
            assert value in scores
            lo = scores.index(value) + 1
            hi = n - scores[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, tables):
    first = sorted(map(tuple, staging_reports.sample_feedback(spark, tables).collect()))
    second = sorted(map(tuple, staging_reports.sample_feedback(spark, tables).collect()))
    assert first == second
    facts = star_reports.load_fact(spark, tables)
    n_facts = facts.count()
    assert abs(len(first) - 0.01 * n_facts) <= 4 * math.sqrt(0.01 * n_facts) + 1
    full = {(r.source_name, r.external_id): r for r in facts.collect()}
    for r in first:
        f = full[(r[0], r[1])]
        assert (f.content, f.score, f.event_date) == (r[2], r[3], r[4])


def test_star_sample_is_the_earliest(spark, tables):
    sample = star_reports.star_sample(spark, tables).collect()
    star = star_reports.star_join(spark, tables)
    assert len(sample) == 25
    boundary = max(r.full_date for r in sample)
    earlier = star.where(F.col("full_date") < F.lit(boundary)).count()
    assert earlier == sum(1 for r in sample if r.full_date < boundary)
    assert all(len(r.feedback) <= 80 for r in sample)


def test_export_reads_back_exactly(spark, tables):
    from feedstar.operators.reports import star_join
    from feedstar.plans.warehouse import published_warehouse

    back = sorted(map(tuple, export.export_star_csv(spark, tables).collect()))
    source = sorted(map(tuple, star_join(published_warehouse(spark, tables), preview_chars=None).collect()))
    assert back == source


def test_surrogate_key_laws(spark, tables):
    rows = load_jobs.assign_surrogate_keys(spark, tables).collect()
    finals = [r.final_key for r in rows]
    assert None not in finals and len(set(finals)) == len(finals)
    assert all(r.first_key == r.final_key for r in rows if r.first_key is not None)
    assert all(r.in_first == (r.first_key is not None) for r in rows)


def test_legacy_backfill_laws(spark, tables):
    legacy = {(r.source_name, r.external_id): r for r in spark.read.parquet(os.path.join(tables, "legacy_facts.parquet")).collect()}
    winners = {(r.source_name, r.external_id) for r in staging_reports.latest_per_key(spark, tables).collect()}
    rows = merges.legacy_fact_backfill(spark, tables).collect()
    keys = [r.feedback_key for r in rows]
    assert None not in keys and len(set(keys)) == len(keys)
    assert {(r.source_name, r.external_id) for r in rows} == set(legacy) | winners
    for r in rows:
        k = (r.source_name, r.external_id)
        if k in legacy:
            assert r.feedback_key == legacy[k].feedback_key
        assert r.has_keys == (k in winners)
        if k not in winners:
            assert (r.content, r.score, r.event_date) == (legacy[k].content, legacy[k].score, legacy[k].event_date)
