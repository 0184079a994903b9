"""The four dimensions, loaded from every staging row.

Dimensions come from all of staging, superseded rows included, so a member may
end up with no fact.  All four member sets are found in one scan of staging
with grouping sets (``distinct_members``); each dimension then upserts its
members into the stored table: stored keys stay, new members get fresh keys,
nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import calendar_columns, utc_day
from feedstar.functions.labels import resolve_author, resolve_product
from feedstar.operators.keys import new_member_keys
from feedstar.operators.merge import upsert

DIMENSION_NAMES = ("date", "source", "author", "product")
# A label on this share of all rows is too much for one task of a large join.
HOT_SHARE = 0.01


class ConflictingSourceTypeError(ValueError):
    """One source name arrived with two source types."""


def natural_members(staging: DataFrame, *also: str) -> DataFrame:
    """The natural keys of each staging row: UTC day, source, author, product; with the columns ``also``."""
    return staging.select(
        *also,
        utc_day(F.col("source_created_at")).alias("full_date"),
        "source_name",
        "source_type",
        resolve_author(F.col("author_name")).alias("author_name"),
        resolve_product(F.col("metadata")).alias("product_name"),
    )


def member_sets(staging: DataFrame, steps: bool = False) -> DataFrame:
    """Distinct members of all four dimensions from one scan of staging.

    One row per member with ``dimension`` in date, source, author, product;
    the member's natural columns are filled and the others NULL; ``n_rows``
    counts its staging rows.  Grouping
    sets expand each row four ways before a partial aggregation, so the
    shuffle carries at most one row per member per task.  With ``steps`` the
    rows have a ``step``, and each member its first (``since``) and ``last``.
    """
    spans = {"since": F.min("step"), "last": F.max("step")} if steps else {}
    rows = natural_members(staging, *(["step"] if steps else []))
    grouped = rows.groupingSets(
        [["full_date"], ["source_name", "source_type"], ["author_name"], ["product_name"]],
        "full_date",
        "source_name",
        "source_type",
        "author_name",
        "product_name",
    ).agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_rows"), *[c.alias(n) for n, c in spans.items()])
    # grouping_id bits follow the column order: a 0 bit means "grouped by".
    dim = (
        F.when(F.col("_gid") == F.lit(0b01111), F.lit("date"))
        .when(F.col("_gid") == F.lit(0b10011), F.lit("source"))
        .when(F.col("_gid") == F.lit(0b11101), F.lit("author"))
        .otherwise(F.lit("product"))
    )
    return grouped.select(
        dim.alias("dimension"), "full_date", "source_name", "source_type", "author_name", "product_name", "n_rows", *spans
    )


def hot_labels(members: DataFrame, share: float = HOT_SHARE) -> dict[str, list[str]]:
    """The author and product labels that at least ``share`` of all staging rows carry.

    No more than ``1 / share`` labels of each kind can, so the lists are short whatever the data.
    """
    total = members.where("dimension = 'source'").agg(F.sum("n_rows").alias("total"))
    labels = members.where("dimension in ('author', 'product')").select(
        "dimension", F.coalesce("author_name", "product_name").alias("label"), "n_rows"
    )
    # One row: the number of staging rows.
    hot = labels.join(F.broadcast(total), F.col("n_rows") >= share * F.col("total")).collect()
    return {d: sorted(r["label"] for r in hot if r["dimension"] == d) for d in ("author", "product")}


def distinct_members(staging: DataFrame) -> DataFrame:
    """``(dimension, member)`` for every distinct member; dates as yyyy-MM-dd."""
    members = member_sets(staging)
    member = F.coalesce(
        F.date_format(F.col("full_date"), "yyyy-MM-dd"),
        F.col("source_name"),
        F.col("author_name"),
        F.col("product_name"),
    )
    # A source with two types is still one member.
    return members.select("dimension", member.alias("member")).distinct()


def _of(members: DataFrame, dimension: str, *cols: str) -> DataFrame:
    return members.where(F.col("dimension") == F.lit(dimension)).select(*cols)


def build_dim_date(stored: DataFrame, members: DataFrame, stored_empty: bool = False) -> DataFrame:
    """One row per UTC day with feedback; a match rewrites every attribute."""
    days = _of(members, "date", "full_date")
    incoming = days.select(*[c.alias(n) for n, c in calendar_columns(F.col("full_date")).items()])
    attrs = [c for c in incoming.columns if c != "date_key"]
    return upsert(stored, incoming, ["date_key"], update=attrs, target_empty=stored_empty)


def check_source_types(members: DataFrame, each: Sequence[str] = ()) -> None:
    """Fail, naming the source, when one source name has two types (for one value of the columns ``each``)."""
    bad = (
        _of(members, "source", "source_name", "source_type", *each)
        .groupBy("source_name", *each)
        .agg(F.count_distinct("source_type").alias("types"), F.collect_set("source_type").alias("seen"))
        .where(F.col("types") > 1)
        .limit(1)
        .collect()
    )
    if bad:
        raise ConflictingSourceTypeError(
            f"source {bad[0]['source_name']!r} arrives with several types: {sorted(bad[0]['seen'])}"
        )


def newest_source_types(members: DataFrame, staging: DataFrame) -> DataFrame:
    """``members`` of several steps with one type for each source, that of its last step; no step may hold two."""
    per_step = staging.select(F.lit("source").alias("dimension"), "source_name", "source_type", "step")
    check_source_types(per_step, ["step"])
    newest = F.max("last").over(Window.partitionBy("dimension", "source_name"))
    sources = members.where("dimension = 'source'").withColumn("_newest", newest).where("last = _newest").drop("_newest")
    return members.where("dimension != 'source'").unionByName(sources)


def stored_members(stored: DataFrame, members: DataFrame, natural: Sequence[str]) -> DataFrame:
    """The rows of a stored dimension whose members are among ``members``."""
    return stored.join(members.dropna(subset=list(natural)).select(*natural), list(natural), "left_semi")


def with_first_step(built: DataFrame, stored: DataFrame, members: DataFrame, natural: Sequence[str]) -> DataFrame:
    """A dimension with the step ``since`` which it holds each member: 0 for stored ones; none ever leaves."""
    known = stored.select(*natural, F.lit(0).cast("long").alias("since"))
    came = members.dropna(subset=list(natural)).select(*natural, "since").unionByName(known)
    firsts = came.groupBy(*natural).agg(F.min("since").alias("since"))
    return built.join(firsts, list(natural)).withColumn("until", F.lit(None).cast("long"))


def build_dim_source(
    stored: DataFrame,
    members: DataFrame,
    clock: dt.datetime,
    base: int | None = None,
    stored_empty: bool = False,
) -> DataFrame:
    """One row per source name; a match keeps its key and takes the new type.

    A source name arriving with two types fails at once.
    """
    check_source_types(members)
    incoming = _of(members, "source", "source_name", "source_type")
    fresh = new_member_keys(None if stored_empty else stored, incoming.select("source_name").distinct(),
                            ["source_name"], "source_key", base)
    keyed = incoming.join(fresh, ["source_name"], "left")
    return upsert(
        stored, keyed, ["source_name"], update=["source_type"], insert={"created_at": F.lit(clock)},
        target_empty=stored_empty,
    )


def _build_named(
    stored: DataFrame,
    names: DataFrame,
    name_col: str,
    key: str,
    clock: dt.datetime,
    base: int | None,
    stored_empty: bool = False,
) -> DataFrame:
    fresh = new_member_keys(None if stored_empty else stored, names, [name_col], key, base)
    now = F.lit(clock)
    if stored_empty:
        # Every member is new: the keyed members are the whole dimension.
        return upsert(stored, fresh, [name_col], update=[], insert={"created_at": now, "updated_at": now},
                      target_empty=True)
    keyed = names.join(fresh, [name_col], "left")
    return upsert(
        stored,
        keyed,
        [name_col],
        update=[],
        on_match={"updated_at": now},
        insert={"created_at": now, "updated_at": now},
    )


def build_dim_author(
    stored: DataFrame, members: DataFrame, clock: dt.datetime, base: int | None = None, stored_empty: bool = False
) -> DataFrame:
    """One row per resolved author, shared across feeds."""
    return _build_named(
        stored, _of(members, "author", "author_name"), "author_name", "author_key", clock, base, stored_empty
    )


def build_dim_product(
    stored: DataFrame, members: DataFrame, clock: dt.datetime, base: int | None = None, stored_empty: bool = False
) -> DataFrame:
    """One row per resolved product label."""
    return _build_named(
        stored, _of(members, "product", "product_name"), "product_name", "product_key", clock, base, stored_empty
    )
