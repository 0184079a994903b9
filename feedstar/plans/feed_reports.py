"""Feed-level views of the raw feed tables: typed lines, decoded responses,
normalized records and the union of the feeds.

Each function takes ``(spark, tables_dir)`` and reads ``survey_rows``,
``source_reviews``, ``comment_responses`` or ``feed_columns`` from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import comments, normalize, surveys
from feedstar.sources.tables import read_table


def _parsed_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surveys.parse_survey_rows(read_table(spark, tables_dir, "survey_rows"))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.decode_responses(read_table(spark, tables_dir, "comment_responses"))


def parse_survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw survey line typed: trimmed text, decimal score, UTC time, valid."""
    return _parsed_surveys(spark, tables_dir)


def survey_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey files with unreadable lines, which the feed rejects whole."""
    return surveys.survey_rejects(_parsed_surveys(spark, tables_dir))


def check_feed_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey file: lines, expected columns it lacks, and whether it passes."""
    return surveys.check_feed_contract(
        read_table(spark, tables_dir, "survey_rows"), read_table(spark, tables_dir, "feed_columns")
    )


def normalize_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of good survey files as canonical records."""
    return surveys.normalize_surveys(_parsed_surveys(spark, tables_dir))


def normalize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews as canonical records, bound by column position."""
    return normalize.normalize_reviews(normalize.bind_by_position(read_table(spark, tables_dir, "source_reviews")))


def parse_comment_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment of each good API response (no cap)."""
    return comments.parse_comment_responses(_decoded(spark, tables_dir)).drop("requested_at")


def take_first_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 comments of each good response, in array order."""
    parsed = comments.parse_comment_responses(_decoded(spark, tables_dir))
    return comments.take_first(parsed).select("response_id", "position", "comment_id")


def normalize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept comments as canonical records (no score, response time as event time)."""
    kept = comments.take_first(comments.parse_comment_responses(_decoded(spark, tables_dir)))
    return comments.normalize_comments(kept)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: records and distinct ids in the bag union of the three feeds."""
    union = normalize.union_feeds(
        normalize_surveys(spark, tables_dir),
        normalize_reviews(spark, tables_dir),
        normalize_comments(spark, tables_dir),
    )
    return union.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("external_id").alias("distinct_ids")
    )


# -- reference SQL (DuckDB) --------------------------------------------------------

_BLANKS = "' \t'"
_PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_ISO_INSTANT = (
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?'"
)

TYPED_SURVEY_LINES_SQL = f"""WITH t AS (
  SELECT file_name, line_no,
         coalesce(trim(survey_id, {_BLANKS}), '') AS survey_id,
         coalesce(trim(participant, {_BLANKS}), '') AS participant,
         coalesce(trim(comment, {_BLANKS}), '') AS comment,
         trim(score, {_BLANKS}) AS s, trim(created_at, {_BLANKS}) AS c,
         coalesce(trim(area, {_BLANKS}), '') AS area, coalesce(trim(channel, {_BLANKS}), '') AS channel
  FROM survey_rows
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(s, {_PLAIN_DECIMAL}) THEN try_cast(s AS DECIMAL(5,2)) END AS score,
         CASE WHEN regexp_full_match(c, {_ISO_INSTANT}) THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches(c, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN c ELSE c || 'Z' END AS TIMESTAMPTZ)) END
           AS created_at
  FROM t
)
SELECT file_name, line_no, survey_id, participant, comment, score, created_at, area, channel,
       score IS NOT NULL AND created_at IS NOT NULL AS valid
FROM typed"""

REJECTED_SURVEY_FILES_SQL = f"""WITH lines AS ({TYPED_SURVEY_LINES_SQL})
SELECT file_name, count(*) FILTER (WHERE NOT valid) AS bad_lines,
       min(line_no) FILTER (WHERE NOT valid) AS first_bad_line, count(*) AS lines
FROM lines GROUP BY file_name HAVING count(*) FILTER (WHERE NOT valid) > 0"""

SURVEY_FILE_COLUMNS_SQL = """WITH expected AS (
  SELECT DISTINCT column_name, position, required FROM feed_columns WHERE source_name = 'InternalSurveyCsv'
), per_file AS (
  SELECT file_name, count(*) AS lines,
         count(survey_id) AS survey_id, count(participant) AS participant, count(comment) AS comment,
         count(score) AS score, count(created_at) AS created_at, count(area) AS area, count(channel) AS channel
  FROM survey_rows GROUP BY file_name
), present AS (
  UNPIVOT per_file ON survey_id, participant, comment, score, created_at, area, channel
  INTO NAME column_name VALUE n
)
SELECT f.file_name, f.lines,
       coalesce(string_agg(e.column_name, ',' ORDER BY e.position) FILTER (WHERE p.n = 0), '') AS missing_columns,
       NOT coalesce(bool_or(e.required AND p.n = 0), false) AS passed
FROM per_file f CROSS JOIN expected e LEFT JOIN present p ON p.file_name = f.file_name AND p.column_name = e.column_name
GROUP BY f.file_name, f.lines"""

GOOD_SURVEY_LINES_AS_RECORDS_SQL = f"""WITH lines AS ({TYPED_SURVEY_LINES_SQL}),
good AS (SELECT file_name FROM lines GROUP BY file_name HAVING bool_and(valid))
SELECT file_name, line_no, 'Csv' AS source_type, 'InternalSurveyCsv' AS source_name, survey_id AS external_id,
       participant AS author_name, comment AS content, score, created_at AS source_created_at, area, channel
FROM lines WHERE file_name IN (SELECT file_name FROM good)"""

REVIEWS_AS_RECORDS_SQL = """SELECT review_id AS external_id, 'RelationalDatabase' AS source_type,
       'PostgreSqlReviews' AS source_name, author_name, review_text AS content, score,
       timezone('UTC', created_at) AS source_created_at, product_name AS product
FROM source_reviews"""
