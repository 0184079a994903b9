"""The append-only staging history on plain files.

``append`` writes one feed write (one or more batches) to a folder of its own
and then a small JSON manifest naming it (created under a temporary name and
renamed), so readers only see finished writes.
``read`` returns the base history (for example an existing staging table)
plus every finished write.  Nothing is deduplicated: the same item staged
twice is two rows, and the load picks the winner.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedstar.schemas import STAGING
from feedstar.sources.fs import exists, list_children, read_text, write_text_atomic
from feedstar.sources.tables import conform, empty

class StagingStore:
    """Finished staging writes under ``root``, optionally on top of a base table."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._base_max: int | None = None

    def _manifests(self) -> list[dict]:
        """Every finished write's manifest (small JSON files, read on the driver)."""
        paths = [p for p in list_children(self.spark, f"{self.root}/manifests") if p.endswith(".json")]
        return [json.loads(read_text(self.spark, p)) for p in paths]

    def writes(self) -> list[str]:
        return sorted(r["folder"] for r in self._manifests())

    def read(self) -> DataFrame:
        parts = [conform(self.base, STAGING)] if self.base is not None else []
        folders = self.writes()
        if folders:
            parts.append(conform(self.spark.read.parquet(*folders), STAGING))
        if not parts:
            return empty(self.spark, STAGING)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_staging_id(self) -> int:
        """The greatest staging id in use.

        Each write records its greatest id in its manifest, so only the base
        history is aggregated, once per store object.
        """
        if self._base_max is None:
            self._base_max = 0
            if self.base is not None:
                row = self.base.agg(F.max("staging_id").alias("m")).first()
                self._base_max = int(row["m"]) if row and row["m"] is not None else 0
        written = [r["max_staging_id"] or 0 for r in self._manifests()]
        return max([self._base_max, *written])

    def has_write(self, write_id: str) -> bool:
        return exists(self.spark, f"{self.root}/manifests/{write_id}.json")

    def append(self, rows: DataFrame, source_name: str, write_id: str | None = None) -> str | None:
        """Append staged rows (all or nothing); return the write's folder.

        With a ``write_id`` the append is idempotent: a write whose manifest
        already exists is not repeated (None is returned).  Every attempt
        writes to a folder of its own, so a crashed attempt is never
        overwritten; only the manifest makes a write visible.
        """
        write_id = write_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex}"
        if self.has_write(write_id):
            return None
        folder = f"{self.root}/writes/{write_id}-{uuid.uuid4().hex}"
        obs = Observation(f"staging_{uuid.uuid4().hex}")
        observed = conform(rows, STAGING).observe(
            obs, F.count(F.lit(1)).alias("rows"), F.max("staging_id").alias("max_staging_id")
        )
        observed.write.mode("errorifexists").parquet(folder)
        metrics = obs.get
        manifest = {
            "write_id": write_id,
            "folder": folder,
            "source_name": source_name,
            "written_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "rows": int(metrics["rows"]),
            "max_staging_id": metrics["max_staging_id"],
        }
        write_text_atomic(self.spark, f"{self.root}/manifests/{write_id}.json", json.dumps(manifest))
        return folder


def store_by_batch(rows: DataFrame, path: str) -> DataFrame:
    """Staging rows written to ``path`` and read back, with a folder for each value of ``batch_folder``.

    The folder is a hash of the batch id, so any text can be one.  Staging is
    written batch after batch, so each task holds few batches and writes few files.
    """
    foldered = conform(rows, STAGING).withColumn("batch_folder", F.xxhash64("batch_id"))
    foldered.write.partitionBy("batch_folder").parquet(path)
    return rows.sparkSession.read.schema(foldered.schema).parquet(path)


def rows_of_batches(stored: DataFrame, batches: Sequence[str]) -> DataFrame:
    """The rows of some batches; of what ``store_by_batch`` wrote, only their folders are read."""
    in_folder = F.col("batch_folder").isin(*[F.xxhash64(F.lit(b)) for b in batches])
    return stored.where(in_folder & F.col("batch_id").isin(list(batches))).drop("batch_folder")


def write_staging_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append staged rows to a relational staging table, all or nothing per task.

    The metadata map is stored as JSON text, as a JSONB column would hold it.
    """
    out = conform(rows, STAGING).withColumn("metadata", F.to_json(F.col("metadata")))
    out.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
