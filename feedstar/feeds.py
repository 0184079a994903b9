"""Feeds as plug-ins: a name plus a function that returns canonical records.

Ingestion and the load do not know the feeds they run: a feed supplies its
canonical records (the columns of ``schemas.CANONICAL``), a column naming the
unit each row belongs to (one staging batch per unit) and the columns that
order rows inside a unit.  Adding a feed means writing one such function; the
staging write, lineage stamping and the load stay unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import lineage
from feedstar.schemas import CANONICAL, STAGING
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """A named producer of canonical records."""

    name: str
    records: Callable[[SparkSession], DataFrame]
    unit: str
    order: Sequence[str]


def stamp_feed(
    spark: SparkSession, feed: Feed, clock: dt.datetime, run_token: str, first_staging_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """A feed's run-log rows and its rows ready for staging, one batch per unit."""
    records = feed.records(spark)
    missing = [f.name for f in CANONICAL.fields if f.name not in records.columns]
    if missing:
        raise ValueError(f"feed {feed.name!r} lacks canonical columns {missing}")
    stamped = lineage.stamp_batches(records, feed.unit, list(feed.order), clock, run_token, first_staging_id).checkpoint(eager=True)
    log = stamped.groupBy(F.col(feed.unit).cast("string").alias("unit")).agg(
        F.lit(feed.name).alias("source_name"),
        F.lit(True).alias("succeeded"),
        F.count(F.lit(1)).alias("records"),
        F.lit(None).cast("string").alias("error"),
    )
    return log.select("source_name", "unit", "succeeded", "records", "error"), stamped.select(*[f.name for f in STAGING.fields])


def stage_feed(
    spark: SparkSession, feed: Feed, store: StagingStore, clock: dt.datetime, run_token: str
) -> DataFrame:
    """Stage one custom feed (one batch per unit); return its run-log rows."""
    log, rows = stamp_feed(spark, feed, clock, run_token, store.max_staging_id() + 1)
    store.append(rows, feed.name)
    return log


def legacy_archive_feed(tables_dir: str, name: str = "LegacyFactArchive", source_type: str = "Archive") -> Feed:
    """Feedback recovered from an older fact table, as a feed of its own.

    Each stored fact becomes a record of the archive feed: its content and
    score, its event day at midnight UTC as the event time, and the original
    feed name in the metadata (``origin``).  One batch per original feed.
    """

    def records(spark: SparkSession) -> DataFrame:
        legacy = read_table(spark, tables_dir, "legacy_facts")
        return legacy.select(
            F.lit(source_type).alias("source_type"),
            F.lit(name).alias("source_name"),
            F.concat_ws(":", F.col("source_name"), F.col("external_id")).alias("external_id"),
            F.lit("").alias("author_name"),
            F.col("content"),
            F.col("score"),
            F.timestamp_seconds(F.unix_date("event_date").cast("long") * 86400).alias("source_created_at"),
            F.create_map(F.lit("origin"), F.col("source_name")).alias("metadata"),
            F.col("source_name").alias("origin_feed"),
            F.col("feedback_key"),
        )

    return Feed(name=name, records=records, unit="origin_feed", order=["feedback_key"])


def desk_notes_feed(tables_dir: str, name: str = "DeskNotes", source_type: str = "Desk") -> Feed:
    """Feedback that staff note down at the desk, as one batch in the order of the notes."""

    def records(spark: SparkSession) -> DataFrame:
        return read_table(spark, tables_dir, "desk_notes").select(
            F.lit(source_type).alias("source_type"),
            F.lit(name).alias("source_name"),
            F.col("note_id").cast("string").alias("external_id"),
            "author_name",
            F.col("note").alias("content"),
            "score",
            F.col("noted_at").alias("source_created_at"),
            F.create_map(F.lit("area"), F.col("area")).alias("metadata"),
            F.lit("desk_notes").alias("table"),
            "note_id",
        )

    return Feed(name=name, records=records, unit="table", order=["note_id"])
