"""Dropping lines that many documents share.

The number of documents that hold each line is counted over hashes of the
lines.  The lines that repeat often enough are put into sharded minimal perfect
hash indexes, whose compact arrays hold a fingerprint and a count for each
line; documents look their lines up there, so no text of a line is ever joined.

The most frequent lines go to every task.  Their number is bounded whatever
the data: at most ``broadcast_lines`` lines can each make up that fraction of
all occurrences.  Only what lies below that goes another way: hashes of lines
travel to tasks that hold their shard of the index.  A Bloom filter of bounded
size keeps nearly all other lines at home, and a shard that many hashes travel
to has several tasks.

Defined results: a null or empty text is one empty line; a line counts once
for each document row that holds it, so a repeated row counts again; lines
without a character are never dropped; a document may lose all its lines and
then has an empty text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_128_digest

from feedstar.llm.batches import slices, utf8
from feedstar.llm.hash_index import HashIndex
from feedstar.llm.tables import spare_name, stored

_WHITE = b" \t\n\r\x0b\x0c"
_NO_LINE = xxh3_128_digest(b"")
_INDEX_SCHEMA = "shard int, level_words binary, words binary, fingerprints binary, counts binary"
SHARD_LINES = 100_000
BROADCAST_LINES = 1_000_000
# Bits of the filter at most (32 MB); with more lines than fit, more others pass it.
FILTER_BITS = 1 << 28
# Hashes that one task looks up in its shard, about.
HASHES_PER_TASK = 5_000_000


def line_hashes(text: bytes) -> list[bytes]:
    """A 128-bit hash for each line, ignoring white space around it and the case of A to Z."""
    return [xxh3_128_digest(line.strip(_WHITE).lower()) for line in text.split(b"\n")]


def _halves(hashes: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``high`` and ``low`` halves of each line's hash and the number of ``documents`` with that line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = Counter()
            for value in utf8(part["_text"]):
                found.update(set(line_hashes(value)))
            found.pop(_NO_LINE, None)
            high, low = _halves(found)
            columns = [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "documents"])

    rows = docs.select(F.col(text).alias("_text"))
    return (
        rows.mapInArrow(run, "high bigint, low bigint, documents bigint")
        .groupBy("high", "low")
        .agg(F.sum("documents").alias("documents"))
    )


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One row of index arrays for each shard of the lines."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        column = lambda name: table[name].to_numpy()
        index = HashIndex.build(column("high").view(np.uint64), column("low").view(np.uint64), column("documents"))
        arrays = [a.tobytes() for a in (index.level_words, index.words, index.fingerprints, index.counts)]
        return pa.table([pa.array([key[0].as_py()], pa.int32()), *[pa.array([a], pa.binary()) for a in arrays]],
                        names=["shard", "level_words", "words", "fingerprints", "counts"])

    sharded = lines.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInArrow(build, _INDEX_SCHEMA)


def _loaded(level_words: bytes, words: bytes, fingerprints: bytes, counts: bytes) -> HashIndex:
    return HashIndex(
        np.frombuffer(level_words, np.int64), np.frombuffer(words, "<u8"),
        np.frombuffer(fingerprints, "<u8"), np.frombuffer(counts, np.int64),
    )


def _lookup(indexes: dict[int, HashIndex], shards: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def find(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        out, shard = np.zeros(len(high), np.int64), high.view(np.int64) % shards
        for number, index in indexes.items():
            rows = np.flatnonzero(shard == number)
            out[rows] = index.find(high[rows], low[rows])
        return out

    return find


def line_filter(lines: DataFrame, n_lines: int) -> np.ndarray:
    """A Bloom filter of the lines as 64-bit words: each line sets the bits that its two halves name."""
    size = min(FILTER_BITS, 64 * (n_lines // 4 + 1))
    bits = lines.select(F.explode(F.array(F.pmod("high", F.lit(size)), F.pmod("low", F.lit(size)))).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    found = words.toArrow()
    out = np.zeros(size // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def may_hold(words: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which lines a filter may hold; it never misses one that it does."""
    out = np.ones(len(high), bool)
    for half in (high, low):
        bit = half.view(np.int64) % (64 * len(words))
        out &= (words[bit >> 6] >> (bit & 63)) & 1 == 1
    return out


def _routed_lines(docs: DataFrame, lines: DataFrame, shards: int) -> DataFrame:
    """``_digest`` of each text and the hashes of its lines that occur in ``lines``, as ``_rare``.

    Index arrays and hashes of lines meet in the tasks of their shard, the
    arrays first, and are read as a stream.
    """
    size = lines.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("documents"), F.lit(0)).alias("total")).first()
    words = docs.sparkSession.sparkContext.broadcast(line_filter(lines, size["n"]))
    # The tasks of a shard each take some of the texts.
    parts = 1 + size["total"] // (shards * HASHES_PER_TASK)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = [list(set(line_hashes(t)) - {_NO_LINE}) for t in utf8(part["_text"])]
            digests = np.repeat(np.array(part["_digest"].to_pylist(), object), [len(f) for f in found])
            flat = np.array([h for hashes in found for h in hashes], object)
            high, low = _halves(flat)
            sent = may_hold(words.value, high, low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[sent].view(np.int64) % shards, pa.int32()), pa.array(digests[sent], pa.string()), pa.array(flat[sent], pa.binary())],
                names=["shard", "_digest", "hash"],
            )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index = None, None
        for batch in batches:
            numbers = batch["shard"].to_numpy()
            is_index = batch["words"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(is_index | (np.append(True, np.diff(numbers) != 0))).tolist()
            for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
                if is_index[start]:
                    shard = numbers[start]
                    index = _loaded(*(batch[c][start].as_py() for c in ("level_words", "words", "fingerprints", "counts")))
                    start += 1
                rows = batch.slice(start, end - start)
                if rows.num_rows and index is not None and shard == numbers[start]:
                    hits = index.find(*_halves(rows["hash"].to_pylist())) > 0
                    yield pa.RecordBatch.from_arrays([rows["_digest"], rows["hash"]], names=["_digest", "hash"]).filter(pa.array(hits))

    texts = docs.select("_digest", "_text")
    wanted = texts.mapInArrow(spread, "shard int, _digest string, hash binary")
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("_digest"), F.lit(parts)))
    indexes = index_lines(lines, shards).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    both = indexes.unionByName(wanted, allowMissingColumns=True)
    ordered = both.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("words").isNull())
    found = ordered.mapInArrow(probe, "_digest string, hash binary")
    # As many as a text has lines; equal texts have equal lines.
    return found.groupBy("_digest").agg(F.collect_set("hash").alias("_rare"))


def drop_shared_lines(
    docs: DataFrame,
    least_documents: int = 10,
    text: str = "text",
    n_lines: str = "n_lines",
    n_dropped: str = "n_dropped",
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """The documents without the lines found in at least ``least_documents`` documents.

    ``text`` is replaced; the columns ``n_lines`` (before) and ``n_dropped``
    are added, in place of columns with those names.
    """
    spark = docs.sparkSession
    shared = stored(count_lines(docs, text).where(F.col("documents") >= least_documents), "shared-lines")
    size = shared.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("documents"), F.lit(0)).alias("total")).first()
    # At most ``broadcast_lines`` lines can have this many documents each.
    common_from = max(least_documents, -(-size["total"] // broadcast_lines))
    shards = -(-size["n"] // SHARD_LINES) or 1
    common = index_lines(shared.where(F.col("documents") >= common_from), shards)
    arrays = spark.sparkContext.broadcast({row[0]: tuple(map(bytes, row[1:])) for row in common.toLocalIterator()})

    kept = [c for c in docs.columns if c not in (text, n_lines, n_dropped)]
    source, digest, gone_too = (spare_name(docs, name) for name in ("_text", "_digest", "_rare"))
    rows = docs.select(*kept, F.coalesce(text, F.lit("")).alias(source))
    if common_from > least_documents:
        rows = rows.withColumn(digest, F.sha2(source, 256))
        texts = rows.select(F.col(digest).alias("_digest"), F.col(source).alias("_text"))
        # Written first, so that Spark can split the copies of a very frequent text in the join.
        rare = stored(_routed_lines(texts, shared.where(F.col("documents") < common_from), shards), "rare-lines")
        rows = rows.join(rare.toDF(digest, gone_too), digest, "left").drop(digest)
    else:
        rows = rows.withColumn(gone_too, F.lit(None).cast("array<binary>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _lookup({number: _loaded(*a) for number, a in arrays.value.items()}, shards)
        for part in slices(batches, source):
            texts = utf8(part[source])
            hashes = [line_hashes(t) for t in texts]
            drop = find(*_halves(h for found in hashes for h in found)) > 0
            out, dropped, start = [], [], 0
            for value, found, rare in zip(texts, hashes, part[gone_too].to_pylist()):
                gone = drop[start : start + len(found)]
                start += len(found)
                if rare:
                    rare = set(rare)
                    gone = gone | np.array([h in rare for h in found])
                if gone.any():
                    value = b"\n".join(line for line, g in zip(value.split(b"\n"), gone.tolist()) if not g)
                out.append(value)
                dropped.append(int(gone.sum()))
            columns = [part[c] for c in kept]
            columns += [pa.array(out, pa.binary()).cast(pa.string()), pa.array(map(len, hashes), pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, text, n_lines, n_dropped])

    schema = [rows.schema[c] for c in kept] + [StructField(text, StringType())]
    schema += [StructField(n_lines, LongType()), StructField(n_dropped, LongType())]
    return rows.mapInArrow(run, StructType(schema))
