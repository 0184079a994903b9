"""Dealing documents into shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone: no
ring and no table of assignments.  Starting from shard 0 the key jumps to ever
higher shards, each jump drawn from a hash of the key and the jump's number;
its shard is the last one reached below the shard count.  With one more shard,
a key stays where it is or jumps into the new one.

Defined results: a null key is a key like any other; rows with equal keys
share a shard and get different slots; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.tables import stored
from feedstar.operators.keys import dense_index

# A key makes about ln(shards) jumps, so this many settle all but a vanishing
# share of keys; the others take the full walk.
_USUAL_JUMPS = 48
# The upper 31 bits of a hash give a fraction in (0, 1].
_UNUSED_BITS = 33
_FRACTIONS = float(1 << 31)


def _walk(key: Column, shards: int, jumps: int) -> Column:
    """The last shard reached below ``shards`` and the next one the key would jump to."""

    def jump(state: Column, number: Column) -> Column:
        fraction = (F.shiftrightunsigned(F.xxhash64(key, number), _UNUSED_BITS) + 1) / F.lit(_FRACTIONS)
        following = F.least(F.floor((state["next"] + 1) / fraction), F.lit(shards).cast("long"))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), following.alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, from 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    usual = _walk(key, shards, min(shards, _USUAL_JUMPS))
    if shards > _USUAL_JUMPS:
        usual = F.when(usual["next"] >= shards, usual).otherwise(_walk(key, shards, shards))
    return usual["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its text's ``size`` in bytes plus one and
    ``text_crc32``, its ``shard``, its ``slot`` in the shard (from 0, without
    gaps) and ``grown_shard``, its shard once there is one more.

    Slots come from one range partitioning of these narrow rows, so a shard is
    numbered by many tasks.  The row number in the order breaks up rows that
    are equal in everything else.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = dense_index(stored(rows, "shards"), ["shard", key, "_row"], "_index")
    firsts = numbered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_index").alias("_first"))
    # One row per shard.
    return (
        numbered.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))
        .withColumn("slot", F.col("_index") - F.col("_first"))
        .select(key, "size", "text_crc32", "shard", "slot", "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write all columns of the documents to ``path``, one folder ``shard=N`` for each shard.

    Every task writes its own file into each shard, so no shard passes through one task.
    """
    docs.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)
