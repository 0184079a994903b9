"""Keep the warehouse current from the staging stream.

Staging batches land as Parquet files in a folder.  Each micro-batch is an
incremental load against the published warehouse: its rows add dimension
members, and a fact is replaced only by a later version under the winner rule
(greatest ``extracted_at``, then greatest ``staging_id``), so a batch written
late with an older extraction time never overwrites newer feedback.  Every
micro-batch publishes one new warehouse version (dimensions and fact
together) that holds only what it changed, on top of the versions before.  A replayed micro-batch finds its own version already published
and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedstar.plans.load import load_warehouse
from feedstar.schemas import STAGING
from feedstar.sources.warehouse_store import WarehouseStore


def _epoch_note(query_id: str, epoch: int) -> str:
    return f"stream {query_id} epoch {epoch}"


def start_staging_stream(
    spark: SparkSession,
    landing_dir: str,
    store: WarehouseStore,
    checkpoint_dir: str,
    files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading every staging file that lands in ``landing_dir``."""
    stream = (
        spark.readStream.schema(STAGING)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    query_name = checkpoint_dir.rstrip("/").rsplit("/", 1)[-1]

    def apply(batch: DataFrame, epoch: int) -> None:
        note = _epoch_note(query_name, epoch)
        latest = store.latest()
        if latest is not None and latest.note == note:
            return
        if batch.isEmpty():
            return
        load_warehouse(spark, batch, store, only_newer=True, note=note, changes_only=True)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_staging_stream(
    spark: SparkSession, landing_dir: str, store: WarehouseStore, checkpoint_dir: str, files_per_trigger: int = 1000
) -> None:
    """Process everything that has landed so far, then stop."""
    query = start_staging_stream(spark, landing_dir, store, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
