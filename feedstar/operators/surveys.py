"""Survey feed: typing raw CSV lines, file verdicts and the canonical record.

A survey file is the unit of the feed: it is staged whole or not at all.  One
unreadable score or time fails the file.  Verdicts are partial aggregations
per file, so a very large file does not gather its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.parse import parse_instant, parse_score, trim_blanks
from feedstar.schemas import SURVEY_FEED, SURVEY_TYPE

TEXT_FIELDS = ["survey_id", "participant", "comment", "area", "channel"]


def parse_survey_rows(rows: DataFrame) -> DataFrame:
    """Typed survey lines: trimmed text ('' for absent cells), score, UTC time, valid."""
    score = parse_score(F.col("score"))
    created = parse_instant(F.col("created_at"))
    texts = {c: F.coalesce(trim_blanks(F.col(c)), F.lit("")) for c in TEXT_FIELDS}
    return rows.select(
        "file_name",
        "line_no",
        texts["survey_id"].alias("survey_id"),
        texts["participant"].alias("participant"),
        texts["comment"].alias("comment"),
        score.alias("score"),
        created.alias("created_at"),
        texts["area"].alias("area"),
        texts["channel"].alias("channel"),
        (score.isNotNull() & created.isNotNull()).alias("valid"),
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per file: lines, bad lines, first bad line, succeeded and an error message."""
    bad = ~F.col("valid")
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(bad).alias("bad_lines"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("succeeded", F.col("bad_lines") == 0)
        .withColumn(
            "error",
            F.when(
                ~F.col("succeeded"),
                F.format_string("%d unreadable line(s), first at line %d", F.col("bad_lines"), F.col("first_bad_line")),
            ),
        )
    )


def survey_rejects(parsed: DataFrame) -> DataFrame:
    """Files the feed must reject, with their bad-line counts."""
    return file_verdicts(parsed).where(~F.col("succeeded")).select("file_name", "bad_lines", "first_bad_line", "lines")


def normalize_surveys(parsed: DataFrame) -> DataFrame:
    """Lines of good files mapped to the canonical record (metadata kept flat)."""
    good = file_verdicts(parsed).where(F.col("succeeded")).select("file_name")
    return parsed.join(good, "file_name", "left_semi").select(
        "file_name",
        "line_no",
        F.lit(SURVEY_TYPE).alias("source_type"),
        F.lit(SURVEY_FEED).alias("source_name"),
        F.col("survey_id").alias("external_id"),
        F.col("participant").alias("author_name"),
        F.col("comment").alias("content"),
        "score",
        F.col("created_at").alias("source_created_at"),
        "area",
        "channel",
    )


def survey_canonical(normalized: DataFrame) -> DataFrame:
    """Normalized survey lines with the metadata map (``area``, ``channel``)."""
    return normalized.withColumn(
        "metadata", F.create_map(F.lit("area"), F.col("area"), F.lit("channel"), F.col("channel"))
    ).drop("area", "channel")


def check_feed_contract(rows: DataFrame, feed_columns: DataFrame, feed: str = SURVEY_FEED) -> DataFrame:
    """Per file: lines, expected columns absent from it, and whether it passes.

    A column is absent from a file when it is NULL in every line.  The
    expected columns of the feed are few (one row each), so they are turned
    into per-column presence counts in a single aggregation over the lines.
    """
    expected = (
        feed_columns.where(F.col("source_name") == F.lit(feed))
        .select("column_name", "position", "required")
        .dropDuplicates(["column_name"])
        .orderBy("position")
        .collect()
    )
    present = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[
            (F.count(F.col(r["column_name"])) if r["column_name"] in rows.columns else F.lit(0)).alias(f"_has_{i}")
            for i, r in enumerate(expected)
        ],
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_has_{i}") == 0, F.lit(r["column_name"])) for i, r in enumerate(expected)])
    )
    missing_required = F.lit(False)
    for i, r in enumerate(expected):
        if r["required"]:
            missing_required = missing_required | (F.col(f"_has_{i}") == 0)
    return present.select(
        "file_name",
        "lines",
        F.array_join(missing, ",").alias("missing_columns"),
        (~missing_required).alias("passed"),
    )
