"""Queries compared with reference SQL run by DuckDB over the same tables."""

import os

import pytest

from feedstar.plans import staging_reports as sr
from feedstar.plans import star_reports as st
from feedstar.plans import load_jobs as lj
from feedstar.plans import merges as mg
from feedstar.plans import replay as rp
from feedstar.plans import feed_reports as fr
from feedstar.plans import ingest as ig
from tests.reference import assert_same

CASES = {
    "latest_per_key": (sr.latest_per_key, sr.WINNING_STAGING_ROW_SQL),
    "superseded_rows": (sr.superseded_rows, sr.LOSING_STAGING_ROWS_SQL),
    "resolve_author": (sr.resolve_author, sr.AUTHOR_LABELS_SQL),
    "resolve_product": (sr.resolve_product, sr.PRODUCT_LABEL_PER_ROW_SQL),
    "distinct_members": (sr.distinct_members, sr.DIMENSION_MEMBERS_SQL),
    "duplicate_facts": (sr.duplicate_facts, sr.REPEATED_ITEM_KEYS_SQL),
    "check_not_null": (sr.check_not_null, sr.STAGING_NULL_COUNTS_SQL),
    "late_feedback": (sr.late_feedback, sr.LATE_ROWS_PER_FEED_SQL),
    "comment_date_drift": (sr.comment_date_drift, sr.COMMENT_DAY_MOVES_SQL),
    "batch_inventory": (sr.batch_inventory, sr.BATCHES_SQL),
    "resent_changes": (sr.resent_changes, sr.RESENT_ITEMS_SQL),
    "extraction_summary": (sr.extraction_summary, sr.RUN_TOTALS_SQL),
    "feed_history": (sr.feed_history, sr.FEED_RUN_HISTORY_SQL),
    "run_log_reconcile": (sr.run_log_reconcile, sr.LOG_AGAINST_STAGING_SQL),
    "fallback_label_share": (sr.fallback_label_share, sr.FALLBACK_LABELS_PER_FEED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    query, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql)


WAREHOUSE_CASES = {
    "load_dim_date": (st.load_dim_date, st.DATE_DIMENSION_SQL),
    "table_counts": (st.table_counts, st.WAREHOUSE_TABLE_ROWS_SQL),
    "daily_feedback_by_source": (st.daily_feedback_by_source, st.FACTS_PER_DAY_AND_FEED_SQL),
    "product_score_profile": (st.product_score_profile, st.SCORES_PER_PRODUCT_SQL),
    "author_activity": (st.author_activity, st.ACTIVITY_PER_AUTHOR_SQL),
    "author_cross_feed": (st.author_cross_feed, st.AUTHORS_IN_SEVERAL_FEEDS_SQL),
    "weekday_profile": (st.weekday_profile, st.FACTS_PER_WEEKDAY_SQL),
    "unreferenced_members": (st.unreferenced_members, st.MEMBERS_WITHOUT_FACTS_SQL),
    "source_summary": (st.source_summary, st.FACTS_AND_EXTRACTION_SPAN_PER_FEED_SQL),
    "check_foreign_keys": (st.check_foreign_keys, st.DANGLING_KEYS_ON_A_GOOD_LOAD_SQL),
    "orphan_facts": (st.orphan_facts, st.ORPHANS_ON_A_GOOD_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WAREHOUSE_CASES))
def test_warehouse_matches_reference(spark, data_root, folder, name):
    query, sql = WAREHOUSE_CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql)


JOB_CASES = {
    "evolve_fact_schema": (mg.evolve_fact_schema, mg.FACT_WITH_EMPTY_KEY_COLUMNS_SQL),
    "upsert_generic": (mg.upsert_generic, mg.WINNERS_UPSERTED_INTO_LEGACY_SQL),
    "check_review_range": (mg.check_review_range, mg.OUT_OF_RANGE_REVIEW_CHANGES_SQL),
    "review_update_rejects": (mg.review_update_rejects, mg.REVIEW_BATCH_VERDICTS_SQL),
    "upsert_reviews": (mg.upsert_reviews, mg.REVIEWS_AFTER_ACCEPTED_BATCHES_SQL),
    "order_reviews": (mg.order_reviews, mg.REVIEWS_OLDEST_FIRST_SQL),
    "check_unique": (mg.check_unique, mg.REPEATED_DECLARED_KEYS_SQL),
    "load_warehouse": (lj.load_warehouse_job, lj.LOADED_TABLE_ROWS_SQL),
    "validate_warehouse": (lj.validate_warehouse, lj.AUDIT_OF_A_GOOD_LOAD_SQL),
    "key_stability": (lj.key_stability, lj.PREFIX_THEN_FULL_LOAD_SQL),
    "reload_idempotence": (lj.reload_idempotence, lj.TWICE_LOADED_SQL),
    "replay_runs": (rp.replay_runs, rp.FACT_GROWTH_PER_BATCH_SQL),
    "resume_after_failed_feed": (rp.resume_after_failed_feed, rp.FACTS_AFTER_EACH_RUN_SQL),
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_reference(spark, data_root, name):
    query, sql = JOB_CASES[name]
    tables = os.path.join(data_root, "sf0.001")
    assert_same(query(spark, tables), tables, sql)


FEED_CASES = {
    "parse_survey_rows": (fr.parse_survey_rows, fr.TYPED_SURVEY_LINES_SQL),
    "survey_rejects": (fr.survey_rejects, fr.REJECTED_SURVEY_FILES_SQL),
    "check_feed_contract": (fr.check_feed_contract, fr.SURVEY_FILE_COLUMNS_SQL),
    "normalize_surveys": (fr.normalize_surveys, fr.GOOD_SURVEY_LINES_AS_RECORDS_SQL),
    "normalize_reviews": (fr.normalize_reviews, fr.REVIEWS_AS_RECORDS_SQL),
    "ingest_survey_files": (ig.ingest_survey_files, ig.SURVEY_FILE_OUTCOMES_SQL),
    "ingest_review_table": (ig.ingest_review_table, ig.REVIEW_TABLE_OUTCOME_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_matches_reference(spark, data_root, folder, name):
    query, sql = FEED_CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql)
