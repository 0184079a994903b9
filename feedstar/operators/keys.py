"""Dense indexes and stable surrogate keys without a single-task window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone leaves huge gaps that depend on the
partitioning.  ``dense_index`` numbers rows 1..n in a chosen order the way
``zipWithIndex`` does, with DataFrames only:

1. range-partition and sort on the order columns (or keep the partitioning
   when any order will do);
2. materialize with ``checkpoint()``, because range bounds are sampled and the
   row order inside a shuffled partition may differ between two actions;
3. count rows per partition -- one small row per partition, a size bounded by
   the partition count -- and turn the counts into running offsets;
4. index = offset of the partition + position inside it + 1.

``assign_surrogate_keys`` gives new members ``max(existing key) + index``, so
keys already handed out never change and new ones never collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.session import work_root

# monotonically_increasing_id() puts the partition id in the upper 31 bits.
_PARTITION_SHIFT = 33
# Rows numbered in a row that one task may take together when a hot group is split.
BLOCK_ROWS = 100_000


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_index(df: DataFrame, order: Sequence[str | Column] | None = None, name: str = "index") -> DataFrame:
    """Add ``name``: 1..n without gaps, following ``order`` when given.

    Ties in ``order`` are broken arbitrarily but consistently within one call;
    include a unique column to make the numbering fully determined.
    """
    spark = df.sparkSession
    work_root(spark)
    if order:
        cols = _order_columns(order)
        ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    else:
        ranged = df
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT))
    stable = tagged.checkpoint(eager=True)
    # One row per partition: a size bounded by the partition count.
    counts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        stable.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_pid", "_pos", "_offset")
    )


def max_key(existing: DataFrame, key: str) -> int:
    """The greatest key handed out so far (0 for an empty table)."""
    row = existing.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def new_member_keys(
    existing: DataFrame | None, incoming: DataFrame, natural: Sequence[str], key: str, base: int | None = None
) -> DataFrame:
    """Fresh keys for the incoming members that ``existing`` does not hold yet.

    ``existing`` holds ``key`` and the natural columns (None when nothing is
    stored yet); ``incoming`` holds the
    natural columns (one row per member).  Returns only the new members, with
    ``key`` above ``base`` (default: the greatest existing key, which costs
    one aggregation; a loader that tracks it passes it in).  Only the natural columns take
    part in the anti-join, so the shuffle stays narrow.
    """
    natural = list(natural)
    if existing is None:
        # Nothing stored yet: every incoming member is new.
        new_members, base = incoming.select(*natural), 0
    else:
        new_members = incoming.select(*natural).join(existing.select(*natural), natural, "left_anti")
    if base is None:
        base = max_key(existing, key)
    return dense_index(new_members, name="_index").select(
        *natural, (F.col("_index") + F.lit(base)).alias(key)
    )


def assign_surrogate_keys(
    existing: DataFrame, incoming: DataFrame, natural: Sequence[str], key: str
) -> DataFrame:
    """Keys for every incoming member: stored ones kept, new ones fresh.

    Returns the incoming members with ``key`` and ``is_new``.
    """
    natural = list(natural)
    fresh = new_member_keys(existing, incoming, natural, key).withColumn("is_new", F.lit(True))
    matched = (
        incoming.select(*natural)
        .join(existing.select(*natural, key), natural, "inner")
        .withColumn("is_new", F.lit(False))
    )
    return matched.unionByName(fresh)
