"""The trie of conversations that begin alike, with totals over every subtree.

A node stands for one beginning that some conversations share.  Nodes get their
names by cutting: a sequence of turns is cut at half its depth, the part above
the cut names the node there, and both halves are cut further, each from the
name above it.  Equal beginnings are cut alike and so get equal names, without
comparing conversations.  Up to ``SPAN`` turns are cut within one row; longer
conversations are dealt into spans first, whose digests form a sequence of the
same kind that is ``SPAN`` times shorter.

Every node is represented by the smallest conversation through it.  Totals are
grafted upward along the conversations: a conversation hands what it represents
below a depth to all its nodes above, where Spark adds it up.

Defined results: a null role or text counts as an empty one; turns without a
conversation are left out; turns with equal numbers are ordered by role, then by
the beginning and the digest of their text; repeated turns all count; without
any conversation there is no node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.tables import stored
from feedstar.operators.keys import dense_index

# The most turns that are cut in one row; a power of two.
SPAN = 1024
NAME_BYTES = 16
ROOT = bytes(NAME_BYTES)
# Conversation ids listed in one piece of text; longer lists are hashed piece by piece.
LISTED_IDS = 10_000
_TIE_CHARACTERS = 20
_NAMED = "conv_id {kind}, depth long, node binary, parent binary, words long"


def number_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn as ``conv_id``, ``position`` from 0, ``symbol`` (a digest of role and text) and ``words``.

    Texts do not leave the task that reads them, and a conversation may be spread over many tasks.
    """
    speaker, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    content = F.concat(F.char_length(speaker).cast("string"), F.lit(" "), speaker, said)
    marked = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        speaker.alias("role"),
        F.left(said, F.lit(_TIE_CHARACTERS)).alias("opening"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, NAME_BYTES).alias("symbol"),
        F.regexp_count(said, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"),
    )
    indexed = dense_index(marked, ["conv_id", "turn", "role", "opening", "symbol"]).select("conv_id", "index", "symbol", "words")
    first = indexed.groupBy("conv_id").agg(F.min("index").alias("first"))
    return indexed.join(first, "conv_id").select("conv_id", (F.col("index") - F.col("first")).alias("position"), "symbol", "words")


def _name(data: bytes) -> bytes:
    return blake2b(data, digest_size=NAME_BYTES).digest()


def cut_names(above: bytes, symbols: bytes, below: bytes | None, span: int) -> list[bytes]:
    """Names of the nodes from ``above`` down through all ``symbols``, set end to end.

    ``below`` is the name of the last node if the symbols fill the span.
    """
    count = len(symbols) // NAME_BYTES
    names = [above, *[below] * count]
    halves = [(0, min(span, 1 << count.bit_length()))]
    while halves:
        top, height = halves.pop()
        height //= 2
        if not height:
            continue
        halves.append((top, height))
        cut = top + height
        if cut <= count:
            names[cut] = _name(names[top] + symbols[top * NAME_BYTES : cut * NAME_BYTES])
            halves.append((cut, height))
    return names


def name_nodes(sequences: DataFrame, span: int = SPAN) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``words`` for every turn of the numbered ``sequences``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("at", "depth", "node", "parent")}
            for at, (piece, turns, above, below) in enumerate(zip(*(batch[c].to_pylist() for c in ("piece", "symbols", "above", "below")))):
                names = cut_names(above or ROOT, b"".join(turns), below, span)
                rows["at"] += [at] * len(turns)
                rows["depth"] += range(piece * span + 1, piece * span + len(names))
                rows["node"] += names[1:]
                rows["parent"] += names[:-1]
            columns = [batch["conv_id"].take(pa.array(rows["at"], pa.int64())), pa.array(rows["depth"], pa.int64())]
            columns += [pa.array(rows[c], pa.binary()) for c in ("node", "parent")]
            yield pa.RecordBatch.from_arrays([*columns, batch["words"].flatten()], names=["conv_id", "depth", "node", "parent", "words"])

    piece = F.floor(F.col("position") / span).alias("piece")
    turns = F.array_sort(F.collect_list(F.struct("position", "symbol", "words")))
    pieces = sequences.groupBy("conv_id", piece).agg(turns.alias("turns"))
    pieces = stored(pieces.select("conv_id", "piece", F.col("turns.symbol").alias("symbols"), F.col("turns.words").alias("words")), "turns")
    full = pieces.where(F.size("symbols") == span)
    if full.isEmpty():
        placed = pieces.withColumns({"above": F.lit(None).cast("binary"), "below": F.lit(None).cast("binary")})
    else:
        digest = F.substring(F.unhex(F.sha2(F.concat_ws("", F.transform("symbols", F.hex)), 256)), 1, NAME_BYTES)
        shorter = full.select("conv_id", F.col("piece").alias("position"), digest.alias("symbol"), F.lit(0).cast("long").alias("words"))
        ends = stored(name_nodes(shorter, span), "spans")
        above = ends.select("conv_id", F.col("depth").alias("piece"), F.col("node").alias("above"))
        below = ends.select("conv_id", (F.col("depth") - 1).alias("piece"), F.col("node").alias("below"))
        placed = pieces.join(above, ["conv_id", "piece"], "left").join(below, ["conv_id", "piece"], "left")
    return placed.mapInArrow(run, _NAMED.format(kind=sequences.schema["conv_id"].dataType.simpleString()))


def sums_below(rows: DataFrame, values: list[str], span: int = SPAN) -> DataFrame:
    """The rows with each of ``values`` summed over this depth and all deeper ones of the conversation."""
    rows = rows.withColumn("piece", F.floor(F.col("depth") / span))
    deeper = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({v: F.sum(v).over(deeper) for v in values})
    if rows.where("piece > 0").isEmpty():
        return summed.drop("piece")
    totals = rows.groupBy("conv_id", F.col("piece").alias("depth")).agg(*[F.sum(v).alias(v) for v in values])
    later = sums_below(stored(totals, "spans"), values, span).select("conv_id", (F.col("depth") - 1).alias("piece"), *[F.col(v).alias(f"later_{v}") for v in values])
    joined = summed.join(later, ["conv_id", "piece"], "left")
    return joined.withColumns({v: F.col(v) + F.coalesce(f"later_{v}", F.lit(0)) for v in values}).select(*summed.drop("piece").columns)


def hash_lists(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its conversation ids, ascending and comma-joined.

    The lists are written in pieces by many tasks; only the hashing of one list goes in order.
    """
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    part = F.expr(f"conv_id div {LISTED_IDS}")
    pieces = ends.groupBy("node", part.alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, sha256(ids.encode())
            yield _hashes(done)
        if node is not None:
            yield _hashes([(node, state.hexdigest())])

    return pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    names, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])


def _least(column: str) -> Column:
    return F.min(column).alias(column)


def build_trie(sequences: DataFrame, conversations: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per node of the trie of all numbered ``sequences``.

    ``conversations`` lists all ids in its column ``conv_id``, also those
    without turns; ids are integers.  Columns: ``conv_id`` (the smallest
    conversation through the node), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    the subtree), ``saved_tokens`` (words that the subtree's nodes hold once
    instead of once per conversation) and ``ends_sha256`` (digest of the list
    of conversations that end at the node).
    """
    root = F.lit(bytearray(ROOT))
    starts = conversations.where("conv_id is not null").select("conv_id").distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("binary")
    roots = starts.select("conv_id", zero.alias("depth"), root.alias("node"), none.alias("parent"), zero.alias("words"))
    named = stored(roots.union(name_nodes(sequences, span)), "named")
    shared = named.groupBy("node").agg(*map(_least, ("conv_id", "depth", "parent", "words")), F.count(F.lit(1)).alias("n_convs"))
    nodes = stored(shared, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"), "nodes")
    # What each conversation represents, beside all nodes that it passes.
    values = ["n_leaves", "saved_tokens"]
    own = nodes.select(
        "conv_id",
        "depth",
        none.alias("node"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    passed = named.select("conv_id", "depth", "node", zero, zero)
    totals = sums_below(own.union(passed), values, span).where("node is not null").groupBy("node").agg(*[F.sum(v).alias(v) for v in values])
    ends = hash_lists(named.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *values,
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """The trie of a table of turns (``conv_id``, ``turn``, ``role``, ``text``); see ``build_trie``."""
    return build_trie(number_turns(turns), turns, span)
