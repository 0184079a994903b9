"""The warehouse loaded from a folder of input tables, built once and reused.

Reports read a published warehouse; they do not reload it.  For a folder of
input tables, ``published_warehouse`` keeps one warehouse root under the
shared work folder, named after the tables folder and fingerprinted by the
Spark application and the staging table's size and modification time.  The
first call loads it with ``load_warehouse``; later calls of the same
application read the published version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedstar.plans.load import load_warehouse
from feedstar.session import work_root
from feedstar.sources.fs import size_and_mtime
from feedstar.sources.tables import read_staging, table_path
from feedstar.sources.warehouse_store import WarehouseStore


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Qualified path, size and modification time of the staging table."""
    return "|".join(str(v) for v in size_and_mtime(spark, path))


def warehouse_store_for(spark: SparkSession, tables_dir: str) -> tuple[WarehouseStore, str]:
    fingerprint = _fingerprint(spark, table_path(tables_dir, "staged_feedback"))
    loaded_by = f"{spark.sparkContext.applicationId}|{fingerprint}"
    digest = hashlib.sha256(loaded_by.encode()).hexdigest()[:24]
    return WarehouseStore(spark, f"{work_root(spark)}/warehouses/{digest}"), fingerprint


def published_warehouse(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    """The five tables of the warehouse loaded from ``tables_dir``'s staging."""
    store, fingerprint = warehouse_store_for(spark, tables_dir)
    version = store.latest()
    if version is None or version.note != fingerprint:
        load_warehouse(spark, read_staging(spark, tables_dir), store, note=fingerprint)
        version = store.latest()
    return store.tables(version)
