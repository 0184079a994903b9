"""The dimensional load: staging history -> four dimensions and the fact.

``load_warehouse`` reads the staging history, upserts the four dimensions and
the fact into a new version of the warehouse, audits the written tables (not
null, unique keys, foreign keys) and publishes the version only if every check
passes.  A failed check or a crash leaves the previously published version
current, so all five tables change together or not at all.

Scans and shuffles, per load:

* staging is scanned twice: once for the members of all four dimensions
  (grouping sets, partial aggregation) and once for the winners (a ranking
  window whose per-task limit runs before the shuffle);
* the member sets are checkpointed, because dimension keys are numbered from
  their partitions and must not be recomputed; new facts take their key from
  their winning staging row, so the winners are never materialized;
* the fact merge is one full outer join on the item key.

Many small loads in a row would rewrite the warehouse each time.  Staging rows
with a ``step`` are loaded step after step in one pass instead: the version
that is published holds the state after every step (see ``WarehouseStore``).
Where the loads cannot wait for each other, as in a stream, ``changes_only``
writes the rows that a load adds or changes, on top of the version before.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.dimensions import (
    build_dim_author,
    build_dim_date,
    build_dim_product,
    build_dim_source,
    hot_labels,
    member_sets,
    newest_source_types,
    stored_members,
    with_first_step,
)
from feedstar.operators.facts import build_fact, changed_facts, fact_versions, resolve_keys, resolved_winners
from feedstar.operators.keys import max_key
from feedstar.operators.quality import dangling_keys, key_summary
from feedstar.schemas import STAGING, WAREHOUSE_TABLES
from feedstar.session import work_root
from feedstar.sources.warehouse_store import Version, WarehouseStore

# Manifest entry holding the fact's key offset (see ``build_fact``).
FACT_KEY_OFFSET = "feedback_fact_key_offset"

# A version of more parts than this is written whole again, so that readers never join very many.
MAX_PARTS = 16

TABLE_ORDER = ["dim_author", "dim_date", "dim_product", "dim_source", "feedback_fact"]


class LoadCheckError(RuntimeError):
    """The written tables failed an audit; the version was not published."""


@dataclass(frozen=True)
class LoadResult:
    version: Version
    counts: dict[str, int]
    duration_ms: int

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        """``(table_name, row_count)`` sorted by table name."""
        rows = [(name, int(self.counts[name])) for name in TABLE_ORDER]
        return spark.createDataFrame(rows, "table_name string, row_count bigint").orderBy("table_name")


def _required(name: str) -> list[str]:
    schema = WAREHOUSE_TABLES[name][0]
    return [f.name for f in schema.fields if not f.nullable]


def _write_observed(store: WarehouseStore, folder: str, name: str, df: DataFrame) -> tuple[DataFrame, dict]:
    """Write a table while counting its rows, its NULLs in required columns
    and its greatest key -- all in the same pass as the write."""
    key = WAREHOUSE_TABLES[name][1]
    obs = Observation(f"{name}_{time.monotonic_ns()}")
    observed = df.observe(
        obs,
        # A state that a later step replaced is no row of the table any more.
        (F.count_if(F.col("until").isNull()) if "until" in df.columns else F.count(F.lit(1))).alias("rows"),
        F.max(F.col(key).cast("long")).alias("max_key"),
        # Rows that replace a stored one do not make the table longer.
        (F.count_if(F.col("known")) if "known" in df.columns else F.lit(0).cast("long")).alias("known"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in _required(name)],
    )
    written = store.write(folder, name, observed)
    return written, obs.get


def audit(tables: dict[str, DataFrame], observed: dict[str, dict], facts: DataFrame | None = None) -> list[str]:
    """Problems found in the written tables (an empty list means publishable).

    ``facts`` are the rows whose foreign keys are checked, by default the fact's.

    NULLs come from the metrics observed while writing; key uniqueness of all
    five tables is one job (a union of one-row summaries); foreign keys are
    one more.
    """
    problems = []
    for name, metrics in observed.items():
        for k, v in metrics.items():
            if k.startswith("null_") and v:
                problems.append(f"{name}.{k[5:]} has {v} NULL values")
    summaries = [
        key_summary(tables[name], {"key": [key], "natural": natural}).select(F.lit(name).alias("table_name"), "*")
        for name, (_, key, natural) in WAREHOUSE_TABLES.items()
    ]
    union = summaries[0]
    for summary in summaries[1:]:
        union = union.unionByName(summary)
    with ThreadPoolExecutor(max_workers=2) as pool:
        key_rows = pool.submit(union.collect)
        fk_rows = pool.submit(dangling_keys(tables["feedback_fact"] if facts is None else facts, tables).where(~F.col("passed")).collect)
        key_rows, fk_rows = key_rows.result(), fk_rows.result()
    for row in key_rows:
        name = row["table_name"]
        _, key, natural = WAREHOUSE_TABLES[name]
        for which, cols in (("key", [key]), ("natural", natural)):
            if row[f"{which}__rows"] != row[f"{which}__distinct"]:
                problems.append(f"{name}: {'/'.join(cols)} is not unique")
    for row in fk_rows:
        problems.append(f"feedback_fact.{row['key_column']}: {row['dangling']} keys without a dimension row")
    return problems


def load_warehouse(
    spark: SparkSession,
    staging: DataFrame,
    store: WarehouseStore,
    clock: dt.datetime | None = None,
    only_newer: bool = False,
    note: str | None = None,
    loaded: dict | None = None,
    changes_only: bool = False,
) -> LoadResult:
    """Load staging into a new warehouse version and publish it.

    ``clock`` stamps ``created_at``/``updated_at``/``loaded_at`` (default:
    now).  With ``only_newer`` the fact keeps a stored version that is newer
    than the incoming one (for loads of a few batches at a time).  ``loaded``
    is kept with the version and says which batches it holds.  With
    ``changes_only``, which goes with ``only_newer``, the stored rows that
    stay as they are are not written again.

    A column ``step`` (from 1) splits the rows into loads that follow each
    other, always with ``only_newer``; the result is that of the last.
    """
    started = time.monotonic()
    work_root(spark)
    clock = clock or dt.datetime.now(dt.timezone.utc)
    previous = store.latest()
    stored = store.tables(previous, latest=False)
    number, folder = store.begin(previous)
    known = dict(previous.max_keys or {}) if previous else {}

    def base(name: str) -> int | None:
        if previous is None:
            return 0
        value = known.get(name)
        return None if value is None else int(value)

    steps = "step" in staging.columns
    staging = staging.select(*[f.name for f in STAGING.fields], *(["step"] if steps else []))
    members = member_sets(staging, steps).checkpoint(eager=True)
    last_step = None
    if steps:
        last_step = members.agg(F.max("last")).first()[0] or 0
        members = newest_source_types(members, staging)
    observed: dict[str, dict] = {}
    written: dict[str, DataFrame] = {}
    empty = previous is None
    tracked = all(known.get(n) is not None for n in [*WAREHOUSE_TABLES, FACT_KEY_OFFSET])
    on_top = changes_only and only_newer and not steps and tracked and previous.step is None and len(previous.parts) + 1 < MAX_PARTS
    stayed = dict.fromkeys(WAREHOUSE_TABLES, 0)
    builders = {
        "dim_date": lambda: build_dim_date(stored["dim_date"], members, empty),
        "dim_source": lambda: build_dim_source(stored["dim_source"], members, clock, base("dim_source"), empty),
        "dim_author": lambda: build_dim_author(stored["dim_author"], members, clock, base("dim_author"), empty),
        "dim_product": lambda: build_dim_product(stored["dim_product"], members, clock, base("dim_product"), empty),
    }

    def build(name: str) -> DataFrame:
        if on_top:
            stored[name] = stored_members(stored[name], members, WAREHOUSE_TABLES[name][2]).checkpoint(eager=True)
            stayed[name] = previous.counts[name] - stored[name].count()
        built = builders[name]()
        return with_first_step(built, stored[name], members, WAREHOUSE_TABLES[name][2]) if steps else built

    # The four dimensions are independent: build and write them as
    # concurrent Spark jobs so that their small stages overlap.
    with ThreadPoolExecutor(max_workers=len(builders) + 1) as pool:
        hot = pool.submit(hot_labels, members)
        futures = {
            name: pool.submit(lambda n=name: _write_observed(store, folder, n, build(n)))
            for name in builders
        }
        for name, future in futures.items():
            written[name], observed[name] = future.result()

    # New facts are keyed from their winning staging_id above this offset.
    key_offset = known.get(FACT_KEY_OFFSET)
    if key_offset is None:
        key_offset = 0 if empty else max_key(stored["feedback_fact"], "feedback_key")
    keyed = resolve_keys(resolved_winners(staging, ["step"] if steps else []), written, hot.result())
    if steps:
        fact = fact_versions(stored["feedback_fact"], keyed, clock, int(key_offset))
    elif on_top:
        fact = changed_facts(stored["feedback_fact"], keyed, clock, int(key_offset))
    else:
        fact = build_fact(stored["feedback_fact"], keyed, clock, int(key_offset), only_newer=only_newer, stored_empty=empty)
    facts, observed["feedback_fact"] = _write_observed(store, folder, "feedback_fact", fact)
    written["feedback_fact"] = facts.where(F.col("until").isNull()) if steps else facts

    problems = audit(written, observed, facts)
    if on_top:
        stayed["feedback_fact"] = previous.counts["feedback_fact"] - int(observed["feedback_fact"]["known"])
        if not store.facts_with_keys_of(facts, previous).isEmpty():
            problems.append("feedback_fact: feedback_key is not unique")
    if problems:
        raise LoadCheckError("load not published: " + "; ".join(problems))
    counts = {name: stayed[name] + int(observed[name]["rows"]) for name in WAREHOUSE_TABLES}
    max_keys = {
        name: max(int(observed[name]["max_key"] or 0), int(known.get(name) or 0)) for name in WAREHOUSE_TABLES
    }
    max_keys[FACT_KEY_OFFSET] = int(key_offset)
    version = store.publish(number, folder, counts, note, max_keys, loaded, last_step, (*previous.parts, previous.folder) if on_top else ())
    return LoadResult(version, counts, int((time.monotonic() - started) * 1000))
