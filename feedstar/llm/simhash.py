"""Near duplicates by SimHash fingerprints within a few bits of each other.

To find close fingerprints without comparing all pairs, each one is mapped to
the numbers of set bits in its two-bit segments.  The Manhattan distance of
two such vectors never exceeds the number of differing bits.  A grid joins the
vectors in range: their coordinates are dealt into blocks, and vectors at most
``distance`` apart agree in all but that many blocks, so they share a cell for
some choice of blocks left out.  Pairs from a cell are filtered by Manhattan
distance and then verified on the fingerprints themselves.

A cell may hold many slightly different fingerprints, such as those of a large
family of near copies.  Its pairs are never listed.  Two fingerprints at most
two bits apart both lie within one bit of some common value, so each
fingerprint of a crowded cell names the values around it, and those that name
the same value (65 at most) are linked in one star.

Defined results: texts without words have fingerprint zero and are linked like
others; texts with fewer words than a shingle form one shingle; equal
fingerprints are always linked; a null id never represents a group that has
another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from feedstar.llm.batches import slices, utf8
from feedstar.llm.components import connected_components
from feedstar.llm.tables import spare_name, stored

HASH_SEED = 42
BITS = 64
# Fingerprints in one cell up to which its pairs are compared one by one.
CROWDED = 32
_EVEN_BITS = 0x5555555555555555
# Sums of one bit from each of four 16-bit lanes; so many rows cannot overflow a lane.
_LANES, _LANE_ROWS = np.uint64(0x0001000100010001), 65_535


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """Hashes of all runs of ``words`` words, repeats included."""
    found = text.lower().split()
    if not found:
        return []
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), HASH_SEED)]
    runs = map(b" ".join, zip(*(found[i:] for i in range(words))))
    return list(map(xxh64_intdigest, runs, repeat(HASH_SEED)))


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list the 64-bit value of those bits that over half of its hashes have set."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    out, full = np.zeros(len(hashes), np.uint64), np.flatnonzero(sizes)
    if not len(full):
        return out
    flat = np.concatenate([np.array(hashes[i], np.uint64) for i in full])
    ends = np.cumsum(sizes[full])
    starts = [range(end - size, end, _LANE_ROWS) for end, size in zip(ends.tolist(), sizes[full].tolist())]
    firsts = np.cumsum([0, *map(len, starts[:-1])])
    pieces = np.array([s for run in starts for s in run], np.int64)
    for shift in range(16):
        sums = np.add.reduceat((flat >> np.uint64(shift)) & _LANES, pieces)
        for lane in range(0, BITS, 16):
            ones = np.add.reduceat((sums >> np.uint64(lane)) & np.uint64(0xFFFF), firsts).astype(np.int64)
            out[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(lane + shift)
    return out


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with the SimHash of every whole text in column ``name`` instead of the text."""
    kept = [c for c in docs.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = majority_bits([shingle_hashes(t, shingle_words) for t in utf8(part["_text"])])
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found.view(np.int64))], names=[*kept, name])

    rows = docs.select(*kept, F.col(text).alias("_text"))
    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), StructField(name, LongType())]))


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in each two-bit segment, in unary (00, 01, 11).

    The differing bits of two such values are the Manhattan distance of the counts.
    """
    shifted, even = F.shiftrightunsigned(fingerprint, 1), F.lit(_EVEN_BITS)
    some, both = fingerprint.bitwiseOR(shifted).bitwiseAND(even), fingerprint.bitwiseAND(shifted).bitwiseAND(even)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(distance: int) -> list[int]:
    """For each choice of ``distance`` blocks left out, the bits of the other blocks."""
    blocks = distance + 3
    edges = [2 * round(BITS // 2 * i / blocks) for i in range(blocks + 1)]
    bits = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(bits, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(distinct: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` has one row per ``fingerprint``.  Every link joins two such
    fingerprints; within a crowded cell only as many as connect them.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2 bits")
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(_cell_masks(distance))])
    placed = (
        distinct.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
        .select("fingerprint", "counts", F.explode(cells).alias("_c"))
        .select("fingerprint", "counts", "_c.grid", "_c.cell")
    )
    shared = placed.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    together = stored(placed.join(shared, ["grid", "cell"]), "cells")
    left = together.where(F.col("n") <= crowded).select("grid", "cell", F.col("fingerprint").alias("a"), F.col("counts").alias("ca"))
    right = left.withColumnsRenamed({"a": "b", "ca": "cb"})
    pairs = (
        left.join(right, ["grid", "cell"])
        .where("a < b")
        .where(F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= distance)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
        .select("a", "b")
    )
    return pairs.union(_stars(together.where(F.col("n") > crowded).select("fingerprint").distinct(), distance))


def _stars(members: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that name a common value near them."""
    flips = [1 << i if i < BITS - 1 else -(1 << i) for i in range(BITS)]
    near = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")) for f in [0, *flips]])
    # 65 fingerprints at most lie within one bit of a value.
    groups = (
        members.select("fingerprint", F.explode(near).alias("value"))
        .groupBy("value")
        .agg(F.array_sort(F.collect_set("fingerprint")).alias("near"))
        .where(F.size("near") > 1)
    )
    first, others = F.col("near")[0], F.slice("near", 2, BITS)
    if distance == 2:
        return groups.select(first.alias("a"), F.explode(others).alias("b"))
    # Only the value itself and its direct neighbours are one bit apart.
    named = groups.where(F.array_contains("near", F.col("value")) & (F.lit(distance) == 1))
    return named.select(F.col("value").alias("a"), F.explode("near").alias("b")).where("a <> b")


def fingerprint_groups(marked: DataFrame, representative: Column, distance: int) -> DataFrame:
    """``fingerprint`` and ``first``, the smallest non-null ``representative`` reachable from it."""
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(representative).alias("own")), "fingerprints")
    linked = connected_components(close_pairs(distinct, distance))
    rooted = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "own", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("own").alias("first"))
    return rooted.join(firsts, "root").select("fingerprint", "first")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and ``component_id``, the smallest key of its group."""
    marked = stored(fingerprints(docs.select(key, text), shingle_words, text), "simhash")
    groups = fingerprint_groups(marked, F.col(key), distance).select(F.col("fingerprint").alias("_f"), F.col("first").alias("component_id"))
    return marked.join(groups, F.col("fingerprint") == F.col("_f")).select(key, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents of which no near duplicate with a smaller key exists: one row of each group, with all columns."""
    row = spare_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    texts = numbered.select(F.col(key).alias("_id"), F.col(row).alias("_row"), F.col(text).alias("_content"))
    marked = stored(fingerprints(texts, shingle_words, "_content"), "simhash")
    order = F.struct(F.col("_id").isNull(), "_id", "_row")
    firsts = fingerprint_groups(marked, order, distance).select(F.col("fingerprint").alias("_f"), F.col("first._row").alias("_first"))
    # The rows to drop are far fewer than those to keep; Spark sends them to all tasks if they are small.
    repeated = marked.join(firsts, F.col("fingerprint") == F.col("_f")).where("_row <> _first").select(F.col("_row").alias(row))
    return numbered.join(stored(repeated, "repeated"), row, "left_anti").select(*docs.columns)
