"""A versioned warehouse on plain files, published all or nothing.

Every load writes its five tables under a new version folder
``<root>/versions/<n>-<token>/<table>``, audits them, and only then writes a
small JSON manifest ``<root>/manifests/<n>-<token>.json`` (created under a
temporary name and renamed, so it appears whole or not at all).  Readers take the highest
version that has a manifest, so they never see a partial warehouse: a load
that crashes mid-write leaves an unpublished folder that nobody reads, and the
previous version stays current.  The token makes every attempt write to a
folder of its own, so nothing is ever overwritten.

A version may hold the states of several loads made together: its tables then
have one row for each state of a member or fact, current from load ``since``
until before load ``until``.  Readers see the state after the last load, or
after an earlier one with ``Version.after``.

A small load need not copy the whole warehouse: its version may hold only the
rows that it added or changed, and name the folders of the versions below it
as ``parts``.  Readers take each member's and fact's row from the newest part.

This assumes one writer at a time, as the load job does.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.schemas import WAREHOUSE_TABLES
from feedstar.sources.fs import list_children, read_text, write_text_atomic
from feedstar.sources.tables import conform, empty

# The loads between which a row is current, in versions that hold several.
STATE = ["since", "until"]

MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("counts", T.StringType()),
        T.StructField("max_keys", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    counts: dict[str, int]
    note: str | None = None
    max_keys: dict[str, int] | None = None
    loaded: dict | None = None  # which staging batches it holds, see ``plans.incremental``
    step: int | None = None  # the load whose state is read, where the version holds several
    parts: tuple[str, ...] = ()  # folders below this one, oldest first, if it holds only changes

    def after(self, step: int) -> Version:
        """This version as it was after an earlier load; ``counts`` stay those of the last."""
        return replace(self, step=step)


class WarehouseTables(dict):
    """The five tables of one version, with the row counts its manifest recorded."""

    def __init__(self, tables: dict[str, DataFrame], counts: dict[str, int] | None = None):
        super().__init__(tables)
        self.counts = dict(counts or {})


class WarehouseStore:
    """Versions of the five warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -----------------------------------------------------------
    def _manifest_records(self) -> list[dict]:
        """Every published manifest (small JSON files, read on the driver)."""
        paths = [p for p in list_children(self.spark, f"{self.root}/manifests") if p.endswith(".json")]
        return [json.loads(read_text(self.spark, p)) for p in paths]

    def manifests(self) -> DataFrame:
        rows = [
            (r["version"], r["folder"], dt.datetime.fromisoformat(r["published_at"]), json.dumps(r["counts"]),
             json.dumps(r.get("max_keys") or {}), r.get("note"))
            for r in self._manifest_records()
        ]
        return self.spark.createDataFrame(rows, MANIFEST)

    def latest(self) -> Version | None:
        """The newest published version, or None before the first load.

        Manifest names start with the zero-padded version number, so only the
        manifests of the highest number are read.
        """
        paths = [p for p in list_children(self.spark, f"{self.root}/manifests") if p.endswith(".json")]
        if not paths:
            return None
        top = max(p.rsplit("/", 1)[-1].split("-", 1)[0] for p in paths)
        records = [json.loads(read_text(self.spark, p)) for p in paths if p.rsplit("/", 1)[-1].startswith(top + "-")]
        r = max(records, key=lambda m: m["published_at"])
        return Version(int(r["version"]), r["folder"], r["counts"], r.get("note"), r.get("max_keys") or {}, r.get("loaded"), r.get("step"), tuple(r.get("parts") or ()))

    def table(self, name: str, version: Version | None = None, latest: bool = True) -> DataFrame:
        """A table of ``version`` (default: the latest); empty before any load.

        With ``latest=False`` a ``None`` version means "no version yet" and
        the manifests are not read again.
        """
        schema, _, natural = WAREHOUSE_TABLES[name]
        if version is None and latest:
            version = self.latest()
        if version is None:
            return empty(self.spark, schema)
        rows = self._rows(name, version) if version.parts else self.spark.read.parquet(f"{version.folder}/{name}")
        if version.parts:
            newest = F.row_number().over(Window.partitionBy(*natural).orderBy(F.desc("_part")))
            rows = rows.withColumn("_place", newest).where("_place = 1")
        if version.step is not None:
            rows = rows.where((F.col("since") <= version.step) & (F.col("until").isNull() | (F.col("until") > version.step)))
        return conform(rows, schema)

    def _rows(self, name: str, version: Version) -> DataFrame:
        """The rows of a table in all parts of a version; those of the newest ``_part`` count."""
        # With the schema given, Spark opens no file of the many parts before it reads them.
        reader = self.spark.read.schema(WAREHOUSE_TABLES[name][0])
        parts = [reader.parquet(f"{f}/{name}").withColumn("_part", F.lit(i)) for i, f in enumerate([*version.parts, version.folder])]
        return reduce(DataFrame.unionByName, parts)

    def facts_with_keys_of(self, facts: DataFrame, version: Version) -> DataFrame:
        """Those of ``facts`` whose key another item has in ``version``."""
        _, key, natural = WAREHOUSE_TABLES["feedback_fact"]
        span = facts.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
        # New keys are mostly above the stored ones, so that few stored rows are read.
        stored = self._rows("feedback_fact", version).where(F.col(key).between(span["low"], span["high"]))
        stored = stored.select(key, F.struct(*natural).alias("_item"))
        return facts.join(stored, key).where(F.struct(*natural) != F.col("_item"))

    def tables(self, version: Version | None = None, latest: bool = True) -> WarehouseTables:
        if version is None and latest:
            version = self.latest()
        tables = {name: self.table(name, version, latest=False) for name in WAREHOUSE_TABLES}
        return WarehouseTables(tables, version.counts if version else {})

    def growth(self, name: str, version: Version) -> DataFrame:
        """By how many rows each load of a version that holds several changed a table: ``step``, ``grown``."""
        states = self.spark.read.parquet(f"{version.folder}/{name}")
        came = states.select(F.col("since").alias("step"), F.lit(1).alias("n"))
        went = states.where(F.col("until").isNotNull()).select(F.col("until").alias("step"), F.lit(-1).alias("n"))
        return came.unionByName(went).groupBy("step").agg(F.sum("n").alias("grown"))

    # -- writing -----------------------------------------------------------
    def begin(self, current: Version | None = None) -> tuple[int, str]:
        """Number and folder for the version after ``current`` (default: the
        latest); the folder is new and unique."""
        current = current or self.latest()
        number = (current.number if current else 0) + 1
        return number, f"{self.root}/versions/{number:010d}-{uuid.uuid4().hex}"

    def write(self, folder: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return it as read back.

        The columns ``since`` and ``until`` are kept where ``df`` has them.
        """
        schema = T.StructType(WAREHOUSE_TABLES[name][0].fields + [T.StructField(c, T.LongType()) for c in STATE if c in df.columns])
        path = f"{folder}/{name}"
        conform(df, schema).write.mode("errorifexists").parquet(path)
        return conform(self.spark.read.schema(schema).parquet(path), schema)

    def publish(
        self,
        number: int,
        folder: str,
        counts: dict[str, int],
        note: str | None = None,
        max_keys: dict[str, int] | None = None,
        loaded: dict | None = None,
        step: int | None = None,
        parts: tuple[str, ...] = (),
    ) -> Version:
        """Make a fully written, audited version current (one atomic file)."""
        name = folder.rsplit("/", 1)[-1]
        record = {
            "version": number,
            "folder": folder,
            "published_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "counts": counts,
            "max_keys": max_keys or {},
            "note": note,
            "loaded": loaded,
            "step": step,
            "parts": parts,
        }
        write_text_atomic(self.spark, f"{self.root}/manifests/{name}.json", json.dumps(record, sort_keys=True))
        return Version(number, folder, counts, note, max_keys, loaded, step, parts)
