"""Ingestion: every feed unit read, validated, normalized and staged.

Units are survey files, the review table and API responses.  Each unit
succeeds or fails alone and a failure never stops the others: verdicts are
computed per unit first, then the rows of the good units of a feed are
stamped and appended to staging in one write (one batch per unit).  The run
log has one row per unit with its record count and, for failures, the error.

The registered query functions take ``(spark, tables_dir)`` and read the raw
feed tables stored there: ``survey_rows`` (CSV lines as read),
``source_reviews`` (the review table) and ``comment_responses`` (raw API
responses).
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.feeds import Feed, legacy_archive_feed, stamp_feed
from feedstar.operators import comments, lineage, normalize, surveys
from feedstar.plans.feed_reports import TYPED_SURVEY_LINES_SQL
from feedstar.plans.load import LoadResult, load_warehouse
from feedstar.schemas import COMMENT_FEED, REVIEW_COLUMNS, REVIEW_FEED, STAGING, SURVEY_FEED
from feedstar.session import new_work_dir, work_root
from feedstar.sources.comments_api import TIMEOUT_SECONDS, CommentsApiSource
from feedstar.sources.reviews_jdbc import read_reviews_jdbc
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.survey_csv import read_survey_csv
from feedstar.sources.tables import read_staging, read_table
from feedstar.sources.warehouse_store import WarehouseStore

RUN_LOG = "source_name string, unit string, succeeded boolean, records bigint, error string"


@dataclass
class FeedResult:
    """One feed's run log rows and its staged rows (None when nothing staged)."""

    log: DataFrame
    staged: DataFrame | None


def _stage(store: StagingStore | None, staged: DataFrame, feed: str, write_id: str | None = None) -> DataFrame:
    rows = staged.select(*[f.name for f in STAGING.fields])
    if store is not None:
        store.append(rows, feed, write_id)
    return rows


# -- surveys ---------------------------------------------------------------------


def survey_feed(
    rows: DataFrame,
    clock: dt.datetime,
    run_token: str,
    first_staging_id: int,
    store: StagingStore | None = None,
    write_id: str | None = None,
    files: DataFrame | None = None,
) -> FeedResult:
    """Validate survey files; stage the lines of good files, one batch per file.

    ``files`` names the files read (``file_name``); those without any line
    succeed with no records.
    """
    # Parsing is cheap next to writing a copy: the verdicts and the staged
    # lines each re-read the raw lines instead of a checkpoint.
    parsed = surveys.parse_survey_rows(rows)
    verdicts = surveys.file_verdicts(parsed)
    log = verdicts.select(
        F.lit(SURVEY_FEED).alias("source_name"),
        F.col("file_name").alias("unit"),
        "succeeded",
        F.when(F.col("succeeded"), F.col("lines")).otherwise(F.lit(0)).cast("long").alias("records"),
        "error",
    )
    if files is not None:
        log = files.select(F.col("file_name").alias("unit")).join(log, "unit", "left").select(
            F.lit(SURVEY_FEED).alias("source_name"),
            "unit",
            F.coalesce("succeeded", F.lit(True)).alias("succeeded"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            "error",
        )
    canonical = surveys.survey_canonical(surveys.normalize_surveys(parsed))
    stamped = lineage.stamp_batches(canonical, "file_name", ["line_no"], clock, run_token, first_staging_id)
    return FeedResult(log, _stage(store, stamped, SURVEY_FEED, write_id))


# -- reviews ---------------------------------------------------------------------


def review_feed(
    table: DataFrame,
    clock: dt.datetime,
    run_token: str,
    first_staging_id: int,
    store: StagingStore | None = None,
) -> FeedResult:
    """Read the review table by position; stage it oldest first, or fail on a NULL."""
    bound = normalize.bind_by_position(table, REVIEW_COLUMNS)
    any_null = F.lit(False)
    for c in REVIEW_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    summary = bound.agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("bad")).first()
    ok = summary["bad"] == 0
    error = None if ok else f"{summary['bad']} review row(s) with a NULL column"
    log = table.sparkSession.createDataFrame(
        [(REVIEW_FEED, "source_reviews", ok, int(summary["n"]) if ok else 0, error)], RUN_LOG
    )
    if not ok:
        return FeedResult(log, None)
    # Oldest first, ties by review id: the order fixes the staging ids.
    canonical = normalize.review_canonical(normalize.normalize_reviews(bound)).withColumn(
        "_unit", F.lit("source_reviews")
    )
    stamped = lineage.stamp_batches(
        canonical, "_unit", ["source_created_at", "external_id"], clock, run_token, first_staging_id
    )
    return FeedResult(log, _stage(store, stamped.drop("_unit"), REVIEW_FEED))


# -- comments --------------------------------------------------------------------


def comment_feed(
    responses: DataFrame,
    clock: dt.datetime,
    run_token: str,
    first_staging_id: int,
    cap: int = comments.DEFAULT_CAP,
    store: StagingStore | None = None,
) -> FeedResult:
    """Decode responses; stage the first ``cap`` comments of each good one."""
    decoded = comments.decode_responses(responses).checkpoint(eager=True)
    per_response = comments.response_records(decoded, cap)
    log = per_response.select(
        F.lit(COMMENT_FEED).alias("source_name"),
        F.col("response_id").cast("string").alias("unit"),
        "succeeded",
        "records",
        "error",
    )
    kept = comments.take_first(comments.parse_comment_responses(decoded), cap)
    canonical = comments.comment_canonical(comments.normalize_comments(kept))
    stamped = lineage.stamp_batches(canonical, "response_id", ["position"], clock, run_token, first_staging_id)
    return FeedResult(log, _stage(store, stamped, COMMENT_FEED))


# -- all feeds ---------------------------------------------------------------------


@dataclass(frozen=True)
class RunFeed:
    """A feed of a run: ``ingest(spark, clock, run_token)`` reads it and numbers its rows from 1."""

    name: str
    ingest: Callable[[SparkSession, dt.datetime, str], FeedResult]


def table_feeds(tables_dir: str, cap: int = comments.DEFAULT_CAP) -> list[RunFeed]:
    """The three feeds as raw tables in a folder."""
    return [
        RunFeed(SURVEY_FEED, lambda s, clock, run: survey_feed(read_table(s, tables_dir, "survey_rows"), clock, run, 1)),
        RunFeed(REVIEW_FEED, lambda s, clock, run: review_feed(read_table(s, tables_dir, "source_reviews"), clock, run, 1)),
        RunFeed(COMMENT_FEED, lambda s, clock, run: comment_feed(read_table(s, tables_dir, "comment_responses"), clock, run, 1, cap)),
    ]


def survey_csv_feed(paths: Sequence[str], delimiter: str = ",") -> RunFeed:
    """Survey CSV files or folders, each file bound by its own header."""

    def ingest(spark: SparkSession, clock: dt.datetime, run: str) -> FeedResult:
        lines, files = read_survey_csv(spark, paths, delimiter)
        return survey_feed(lines, clock, run, 1, files=files)

    return RunFeed(SURVEY_FEED, ingest)


def review_query_feed(url: str, query: str, properties: Mapping[str, str] | None = None, **partitions) -> RunFeed:
    """The reviews that a database query returns; ``partitions`` as in ``read_reviews_jdbc``."""

    def ingest(spark: SparkSession, clock: dt.datetime, run: str) -> FeedResult:
        # Kept as read: the table may change between the check and the write.
        work_root(spark)
        table = read_reviews_jdbc(spark, url, query, properties, **partitions).checkpoint(eager=True)
        return review_feed(table, clock, run, 1)

    return RunFeed(REVIEW_FEED, ingest)


def comment_api_feed(
    base_url: str, endpoints: Sequence[str], cap: int = comments.DEFAULT_CAP, timeout: float = TIMEOUT_SECONDS
) -> RunFeed:
    """One request to each endpoint of the comments API; ``timeout`` is in seconds."""

    def ingest(spark: SparkSession, clock: dt.datetime, run: str) -> FeedResult:
        work_root(spark)
        spark.dataSource.register(CommentsApiSource)
        api = spark.read.format("comments_api").options(base_url=base_url, endpoints=json.dumps(list(endpoints)), timeout_seconds=timeout)
        return comment_feed(api.load(), clock, run, 1, cap)

    return RunFeed(COMMENT_FEED, ingest)


def plugged_feed(feed: Feed) -> RunFeed:
    """A feed that brings its own canonical records."""
    return RunFeed(feed.name, lambda spark, clock, run: FeedResult(*stamp_feed(spark, feed, clock, run)))


def _failed(spark: SparkSession, name: str, error: Exception) -> DataFrame:
    return spark.createDataFrame([(name, name, False, 0, str(error) or type(error).__name__)], RUN_LOG)


@dataclass
class ReadFeed:
    """A feed as read: its log, its rows ready for staging, if any, and the seconds it took."""

    log: DataFrame
    staged: DataFrame | None
    rows: int
    seconds: float
    error: Exception | None = None  # why the feed as a whole could not be read


def read_feed(spark: SparkSession, feed: RunFeed, clock: dt.datetime, token: str) -> ReadFeed:
    """Read, validate and stamp a feed; one that cannot be read is logged with its error."""
    started = time.monotonic()
    try:
        result = feed.ingest(spark, clock, token)
        log = result.log.checkpoint(eager=True)
        rows = 0 if result.staged is None else result.staged.count()
    except Exception as error:
        return ReadFeed(_failed(spark, feed.name, error), None, 0, time.monotonic() - started, error)
    return ReadFeed(log, result.staged if rows else None, rows, time.monotonic() - started)


def keep_run_log(spark: SparkSession, logs: Sequence[DataFrame], store: StagingStore, token: str, clock: dt.datetime) -> DataFrame:
    """Write the feeds' logs beside the staged batches, so that a failed unit's error can be read later; return them."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    path = f"{run_log_dir(store)}/run={token}"
    out.withColumn("started_at", F.lit(clock).cast("timestamp")).write.parquet(path)
    return spark.read.parquet(path).drop("started_at", "duration_ms")


def ingest_all(
    spark: SparkSession, feeds: Sequence[RunFeed], store: StagingStore, clock: dt.datetime | None = None
) -> DataFrame:
    """Stage every unit of the given feeds; return the run log.

    The feeds are independent, so they are read, validated and stamped as
    concurrent Spark jobs, each numbering its rows from 1.  Once their row
    counts are known, each feed's ids are shifted above the ids in use and
    above the feeds before it, so staging ids stay unique and grow in
    arrival order.  A feed that cannot be read or written is logged with its
    error and never stops the others.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    token = uuid.uuid4().hex

    def write(feed: RunFeed, read: ReadFeed, offset: int) -> DataFrame:
        started, log = time.monotonic(), read.log
        if read.staged is not None:
            try:
                store.append(read.staged.withColumn("staging_id", F.col("staging_id") + F.lit(offset)), feed.name)
            except Exception as error:
                log = _failed(spark, feed.name, error)
        took = int((read.seconds + time.monotonic() - started) * 1000)
        return log.withColumn("duration_ms", F.lit(took).cast("long"))

    work_root(spark)
    with ThreadPoolExecutor(max_workers=max(len(feeds), 1)) as pool:
        prepared = list(pool.map(lambda feed: read_feed(spark, feed, clock, token), feeds))
        offset, writes = store.max_staging_id(), []
        for feed, read in zip(feeds, prepared):
            writes.append(pool.submit(write, feed, read, offset))
            offset += read.rows
        logs = [w.result() for w in writes]
    return keep_run_log(spark, [spark.createDataFrame([], RUN_LOG + ", duration_ms bigint"), *logs], store, token, clock)


def run_log_dir(store: StagingStore) -> str:
    """The folder of run logs: one row per unit with its error; ``duration_ms`` is its feed's."""
    return f"{store.root}/run-log"


def run_summary(log: DataFrame) -> DataFrame:
    """One row: every unit succeeded (true with no units) and total records."""
    return log.agg(
        F.coalesce(F.bool_and("succeeded"), F.lit(True)).alias("all_succeeded"),
        F.coalesce(F.sum(F.when(F.col("succeeded"), F.col("records"))), F.lit(0)).cast("long").alias("total_records"),
    )


def run_etl(
    spark: SparkSession,
    feeds: Sequence[RunFeed],
    staging: StagingStore,
    warehouse: WarehouseStore,
    clock: dt.datetime | None = None,
) -> tuple[DataFrame, LoadResult | None]:
    """Ingest all feeds, then load the warehouse only if every unit succeeded."""
    log = ingest_all(spark, feeds, staging, clock)
    summary = run_summary(log).first()
    result = None
    if summary["all_succeeded"]:
        result = load_warehouse(spark, staging.read(), warehouse, clock)
    row = [(bool(summary["all_succeeded"]), int(summary["total_records"]), result is not None)]
    return spark.createDataFrame(row, "all_succeeded boolean, total_records bigint, loaded boolean"), result


# -- registered query functions ---------------------------------------------------


def _fresh_staging(spark: SparkSession, tables_dir: str, with_history: bool) -> StagingStore:
    base = read_staging(spark, tables_dir) if with_history else None
    return StagingStore(spark, new_work_dir(spark, "staging"), base=base)


def ingest_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all three feeds into a new staging store; the run log per unit."""
    store = _fresh_staging(spark, tables_dir, with_history=False)
    log = ingest_all(spark, table_feeds(tables_dir), store)
    return log.select("source_name", "unit", "succeeded", "records").orderBy("source_name", "unit")


def run_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest on top of the staging history, then load if every unit succeeded."""
    staging = _fresh_staging(spark, tables_dir, with_history=True)
    warehouse = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    summary, _ = run_etl(spark, table_feeds(tables_dir), staging, warehouse)
    return summary


def ingest_survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey file: succeeded and records staged."""
    store = _fresh_staging(spark, tables_dir, with_history=False)
    result = survey_feed(read_table(spark, tables_dir, "survey_rows"), dt.datetime.now(dt.timezone.utc),
                         uuid.uuid4().hex, 1, store)
    return result.log.select(F.col("unit").alias("file_name"), "succeeded", "records")


def ingest_review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table staged as one batch: succeeded and records."""
    store = _fresh_staging(spark, tables_dir, with_history=False)
    result = review_feed(read_table(spark, tables_dir, "source_reviews"), dt.datetime.now(dt.timezone.utc),
                         uuid.uuid4().hex, 1, store)
    return result.log.select("succeeded", "records")


def ingest_comment_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API response: succeeded and records staged (at most 25)."""
    store = _fresh_staging(spark, tables_dir, with_history=False)
    result = comment_feed(read_table(spark, tables_dir, "comment_responses"), dt.datetime.now(dt.timezone.utc),
                          uuid.uuid4().hex, 1, store=store)
    return result.log.select(F.col("unit").cast("long").alias("response_id"), "succeeded", "records")


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of the good survey lines: ordinal, batch, record and staging ids."""
    parsed = surveys.parse_survey_rows(read_table(spark, tables_dir, "survey_rows"))
    canonical = surveys.survey_canonical(surveys.normalize_surveys(parsed))
    stamped = lineage.stamp_batches(
        canonical, "file_name", ["line_no"], dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex, 1
    )
    return stamped.select("file_name", "line_no", "ordinal", "batch_id", "record_id", "staging_id")



def custom_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feeds plus an archive feed of old facts, staged and loaded.

    The extra feed goes through the same staging and load as the built-in
    ones.  Per source of the loaded warehouse: its type and fact count.
    """
    clock = dt.datetime.now(dt.timezone.utc)
    staging = _fresh_staging(spark, tables_dir, with_history=False)
    ingest_all(spark, [*table_feeds(tables_dir), plugged_feed(legacy_archive_feed(tables_dir))], staging, clock)
    warehouse = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    load_warehouse(spark, staging.read(), warehouse, clock)
    tables = warehouse.tables()
    facts = tables["feedback_fact"].groupBy("source_key").agg(F.count(F.lit(1)).alias("facts"))
    return tables["dim_source"].join(facts, "source_key", "left").select(
        "source_name", "source_type", F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts")
    )


# -- reference SQL (DuckDB) --------------------------------------------------------

SURVEY_FILE_OUTCOMES_SQL = f"""WITH lines AS ({TYPED_SURVEY_LINES_SQL})
SELECT file_name, bool_and(valid) AS succeeded,
       CASE WHEN bool_and(valid) THEN count(*) ELSE 0 END AS records
FROM lines GROUP BY file_name"""

REVIEW_TABLE_OUTCOME_SQL = """SELECT count(*) FILTER (WHERE review_id IS NULL OR author_name IS NULL
         OR review_text IS NULL OR score IS NULL OR created_at IS NULL OR product_name IS NULL) = 0 AS succeeded,
       CASE WHEN count(*) FILTER (WHERE review_id IS NULL OR author_name IS NULL OR review_text IS NULL
         OR score IS NULL OR created_at IS NULL OR product_name IS NULL) = 0 THEN count(*) ELSE 0 END AS records
FROM source_reviews"""
