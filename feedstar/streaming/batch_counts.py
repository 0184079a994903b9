"""Running row and batch counts per feed and extraction day, over the staging stream.

The stream keeps one aggregation state row per ``(source_name,
extraction_day, batch_id)`` in its checkpointed state store; a batch belongs
to exactly one day (one extraction time per batch), so late batches simply
add to their own, earlier day.  Each micro-batch writes the complete current
counts to a folder of its own; readers take the newest finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstar.functions.dates import utc_day
from feedstar.schemas import STAGING
from feedstar.sources.fs import exists, list_children


def start_batch_counts(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000
) -> StreamingQuery:
    stream = (
        spark.readStream.schema(STAGING)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    per_batch = stream.groupBy(
        "source_name", utc_day(F.col("extracted_at")).alias("extraction_day"), "batch_id"
    ).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, epoch: int) -> None:
        prefix = f"epoch={epoch:012d}-"
        if any(p.rsplit("/", 1)[-1].startswith(prefix) for p in _finished(spark, output_dir)):
            return
        batch.write.mode("errorifexists").parquet(f"{output_dir}/{prefix}{uuid.uuid4().hex}")

    return (
        per_batch.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Finished output folders, oldest micro-batch first."""
    return [p for p in list_children(spark, folder) if exists(spark, p + "/_SUCCESS")]


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows and distinct batches per feed and extraction day, as last written."""
    finished = _finished(spark, output_dir)
    if not finished:
        return spark.createDataFrame([], "source_name string, extraction_day date, rows bigint, batches bigint")
    latest = spark.read.parquet(finished[-1])
    return latest.groupBy("source_name", "extraction_day").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("batches")
    )
