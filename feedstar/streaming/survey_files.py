"""Ingest survey CSV files as they land in a folder, each exactly once.

The file source remembers which files it has handed out, so a restart neither
re-reads nor skips a file.  Each micro-batch binds its files by their headers,
validates them, stages the good ones (one batch per file) and records every
file's verdict in a run log folder keyed by the micro-batch id; a replayed
micro-batch whose log is already written stages nothing again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstar.plans.ingest import survey_feed
from feedstar.session import work_root
from feedstar.sources.fs import exists, list_children
from feedstar.sources.staging_store import StagingStore
from feedstar.sources.survey_csv import bind_by_header, read_cells


def start_survey_stream(
    spark: SparkSession,
    landing_dir: str,
    staging: StagingStore,
    log_dir: str,
    checkpoint_dir: str,
    delimiter: str = ",",
    files_per_trigger: int = 100,
) -> StreamingQuery:
    work_root(spark)
    stream = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        .text(landing_dir)
        .select(F.col("_metadata.file_path").alias("file_path"))
    )

    stream_name = checkpoint_dir.rstrip("/").rsplit("/", 1)[-1]

    def ingest(batch: DataFrame, epoch: int) -> None:
        prefix = f"epoch={epoch:012d}-"
        if any(p.rsplit("/", 1)[-1].startswith(prefix) for p in _finished(spark, log_dir)):
            return
        # At most ``files_per_trigger`` names; each file is read by the width of its own header.
        paths = [unquote(p) for p in batch.agg(F.collect_set("file_path")).first()[0]]
        if not paths:
            return
        cells = read_cells(spark, paths, delimiter).checkpoint(eager=True)
        lines, files = bind_by_header(cells)
        clock = dt.datetime.now(dt.timezone.utc)
        write_id = f"survey-stream-{stream_name}-{epoch}"
        result = survey_feed(
            lines, clock, uuid.uuid4().hex, staging.max_staging_id() + 1, staging, write_id=write_id, files=files
        )
        log = result.log.select(F.col("unit").alias("file_name"), "succeeded", "records", "error")
        log.write.mode("errorifexists").parquet(f"{log_dir}/{prefix}{uuid.uuid4().hex}")

    return (
        stream.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _finished(spark: SparkSession, folder: str) -> list[str]:
    return [p for p in list_children(spark, folder) if exists(spark, p + "/_SUCCESS")]


def ingested_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every file the stream has taken: file_name, succeeded, records."""
    finished = _finished(spark, log_dir)
    if not finished:
        return spark.createDataFrame([], "file_name string, succeeded boolean, records bigint")
    return spark.read.parquet(*finished).select("file_name", "succeeded", "records")
