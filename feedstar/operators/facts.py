"""The feedback fact: one row per feedback item, from its winning staging row.

``resolved_winners`` finds the winners and their natural keys once;
``resolve_keys`` looks up the four surrogate keys in the dimensions as
written; ``build_fact`` upserts the result into the stored fact so that stored
facts keep their ``feedback_key`` and facts that vanished from staging stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import date_key, utc_day
from feedstar.functions.labels import resolve_author, resolve_product
from feedstar.operators.dedup import ITEM_KEY, latest_per_key
from feedstar.operators.joins import salted_lookup
from feedstar.operators.merge import upsert

FACT_BUSINESS = ["content", "score", "event_date", "date_key", "source_key", "author_key", "product_key"]
LINEAGE = ["winner_extracted_at", "winner_staging_id"]


def resolved_winners(staging: DataFrame, each: Sequence[str] = ()) -> DataFrame:
    """Each item's winning row with its UTC day, date key and resolved labels, for each value of the columns ``each``."""
    winners = latest_per_key(
        staging.select(
            *ITEM_KEY, *each, "staging_id", "extracted_at", "content", "score", "source_created_at", "author_name", "metadata"
        ),
        each,
    )
    day = utc_day(F.col("source_created_at"))
    return winners.select(
        *ITEM_KEY,
        *each,
        "content",
        "score",
        day.alias("event_date"),
        date_key(day).alias("date_key"),
        resolve_author(F.col("author_name")).alias("author_name"),
        resolve_product(F.col("metadata")).alias("product_name"),
        F.col("extracted_at").alias("winner_extracted_at"),
        F.col("staging_id").alias("winner_staging_id"),
    )


def resolve_keys(
    winners: DataFrame,
    dims: Mapping[str, DataFrame],
    hot: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add ``source_key``, ``author_key`` and ``product_key`` by inner joins.

    ``date_key`` is the natural key of the date dimension and is already on
    the row; the inner join with ``dim_date`` keeps the lookup semantics (a
    day without a dimension row drops the fact, as the other three do).
    ``hot`` lists the ``author`` and ``product`` labels that very many rows
    carry; the lookups spread their rows over several tasks.
    """
    out = winners.join(dims["dim_date"].select("date_key"), "date_key")
    out = out.join(dims["dim_source"].select("source_name", "source_key"), "source_name")
    for name in ("product", "author"):
        dim = dims[f"dim_{name}"].select(f"{name}_name", f"{name}_key")
        out = salted_lookup(out, dim, f"{name}_name", hot[name], ITEM_KEY)
    return out


def build_fact(
    stored: DataFrame,
    keyed_winners: DataFrame,
    clock: dt.datetime,
    key_offset: int,
    only_newer: bool = False,
    stored_empty: bool = False,
) -> DataFrame:
    """Upsert the keyed winners into the stored fact.

    A matched item takes the winner's business columns, the four keys and
    ``loaded_at``; its ``feedback_key`` stays.  A new item's key is
    ``key_offset`` plus the ``staging_id`` of its winning row: staging ids are
    unique per staging row, so new keys are unique without numbering them
    (no extra pass, no materialization), and ``key_offset`` -- the greatest
    key stored before this warehouse's first load -- keeps them clear of
    older keys.  Matched items keep their key, so keys never change.

    With ``only_newer`` (incremental loads) an incoming row replaces a stored
    fact only when it is a later version under the winner rule.
    """
    incoming = keyed_winners.select(
        *ITEM_KEY,
        *FACT_BUSINESS,
        *LINEAGE,
        (F.col("winner_staging_id") + F.lit(key_offset)).alias("feedback_key"),
    )
    now = F.lit(clock)
    if stored_empty:
        return upsert(stored, incoming, ITEM_KEY, update=[], insert={"loaded_at": now}, target_empty=True)
    if only_newer:
        current = stored.select(*ITEM_KEY, *LINEAGE).withColumnsRenamed(
            {"winner_extracted_at": "_s_at", "winner_staging_id": "_s_id"}
        )
        newer = (F.col("_s_at").isNull()) | (F.struct("winner_extracted_at", "winner_staging_id") > F.struct("_s_at", "_s_id"))
        incoming = incoming.join(current, ITEM_KEY, "left").where(newer).drop("_s_at", "_s_id")
    return upsert(
        stored,
        incoming,
        ITEM_KEY,
        update=FACT_BUSINESS + LINEAGE,
        on_match={"loaded_at": now},
        insert={"loaded_at": now},
    )


def changed_facts(stored: DataFrame, keyed_winners: DataFrame, clock: dt.datetime, key_offset: int) -> DataFrame:
    """Only the facts that ``build_fact`` with ``only_newer`` would insert or update; ``known`` says which were stored.

    Of the stored facts only keys and lineage are read.
    """
    current = stored.select(
        *ITEM_KEY, F.col("feedback_key").alias("_key"), F.struct(*LINEAGE).alias("_version"), F.lit(True).alias("_stored")
    )
    known = F.col("_stored").isNotNull()
    unknown_version = F.col("_version.winner_extracted_at").isNull()
    return keyed_winners.join(current, ITEM_KEY, "left").where(unknown_version | (F.struct(*LINEAGE) > F.col("_version"))).select(
        F.coalesce("_key", F.col("winner_staging_id") + F.lit(key_offset)).alias("feedback_key"),
        *ITEM_KEY,
        *FACT_BUSINESS,
        *LINEAGE,
        F.lit(clock).alias("loaded_at"),
        known.alias("known"),
    )


def fact_versions(stored: DataFrame, keyed_winners: DataFrame, clock: dt.datetime, key_offset: int) -> DataFrame:
    """All states of the fact while the winners of one ``step`` after another are upserted into it.

    A row is current from step ``since`` until before step ``until`` (NULL: to
    the end); stored facts are there since step 0.  As in ``build_fact`` with
    ``only_newer``, a winner counts only if it is later than all before it, and
    an item keeps the key that it first got.
    """
    incoming = keyed_winners.select(
        (F.col("winner_staging_id") + F.lit(key_offset)).alias("feedback_key"),
        *ITEM_KEY,
        *FACT_BUSINESS,
        *LINEAGE,
        F.lit(clock).alias("loaded_at"),
        F.col("step").alias("since"),
    )
    rows = stored.withColumn("since", F.lit(0).cast("long")).unionByName(incoming)
    item = Window.partitionBy(*ITEM_KEY).orderBy("since")
    before = item.rowsBetween(Window.unboundedPreceding, -1)
    version = F.struct(*LINEAGE)
    ranked = rows.select(
        "*",
        F.max(version).over(before).alias("_before"),
        F.first("feedback_key").over(item.rowsBetween(Window.unboundedPreceding, 0)).alias("_key"),
    )
    kept = ranked.where(F.col("_before").isNull() | (version > F.col("_before")))
    return kept.withColumn("feedback_key", F.col("_key")).withColumn("until", F.lead("since").over(item)).drop("_before", "_key")
