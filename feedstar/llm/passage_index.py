"""Finding passages of test items in training documents with a positional inverted index.

The index is split by documents: each segment of some megabytes of text has,
for every word of the test items, the sorted positions of that word.  A
passage is searched from its rarest words: the positions of the rarest word,
moved back by the word's offset in the passage, are intersected with those of
the next rarest, and so on, until only places are left where the whole passage
stands.  Segments that lack a word of a passage drop it at once.

With a proximity span, passages are also found most of whose words stand close
together in any order, so a few words may be replaced.  They are searched from
the words that are rarest in all documents together.

Test items are a stated query set: their words are sent to every task, which
searches them in blocks of bounded size.

Defined results: a null text has no words; items without words are never
found; items with the same id count as one item; an item shorter than a window
is one window.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedstar.llm.batches import slices, utf8
from feedstar.llm.tables import stored

ITEMS_PER_BLOCK = 20_000
# The percentage of a passage's different words that must stand close together.
NEAR_PERCENT = 80
# Places that are compared with passages at once.
_PLACES = 1_000_000
_UPPER = range(0x41, 0x5B)
_LETTERS_AND_DIGITS = bytes(
    b + 0x20 if b in _UPPER else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
_INDEX_SCHEMA = "terms binary, ends binary, positions binary, sizes binary"


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A to Z in lower case."""
    return text.translate(_LETTERS_AND_DIGITS).split()


@dataclass
class TestItems:
    """The words of all test items, as numbers, end to end."""

    words: dict[bytes, int]
    names: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    # How often each word occurs in all documents.
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def of(cls, items: Iterable[tuple[str, bytes]]) -> TestItems:
        words: dict[bytes, int] = {}
        names, ids, ends = [], array("i"), array("q")
        for name, text in items:
            ids.extend(words.setdefault(w, len(words)) for w in words_of(text))
            names.append(name)
            ends.append(len(ids))
        return cls(words, np.array(names, object), np.array(ids, np.int64), np.array(ends, np.int64))

    def windows(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of windows of one length and the item of each; a shorter item is one window."""
        sizes = np.diff(self.ends, prepend=0)
        for first in range(0, len(sizes), ITEMS_PER_BLOCK):
            block = slice(first, first + ITEMS_PER_BLOCK)
            for size in range(1, length + 1):
                items = first + np.flatnonzero(sizes[block] >= length if size == length else sizes[block] == size)
                if len(items):
                    n = sizes[items] - size + 1
                    item = np.repeat(items, n)
                    start = (self.ends - sizes)[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
                    yield self.ids[start[:, None] + np.arange(size)], item


@dataclass
class Segment:
    """Postings of one part of the documents: for each word its positions, in order."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    positions: np.ndarray

    @classmethod
    def load(cls, terms: bytes, ends: bytes, positions: bytes, vocabulary: int) -> Segment:
        terms, ends, positions = (np.frombuffer(b, np.int32) for b in (terms, ends, positions))
        sizes = np.diff(ends, prepend=0)
        starts, counts = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        starts[terms], counts[terms] = ends - sizes, sizes
        return cls(starts, counts, (np.repeat(terms, sizes).astype(np.int64) << 32) | positions, positions)

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of all ``terms``, end to end, and for each the place of its term in ``terms``."""
        sizes = self.counts[terms]
        owner = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.positions[self.starts[terms][owner] + within].astype(np.int64), owner

    def nearest(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first position of each term at or after ``position``; -1 if there is none."""
        at = np.searchsorted(self.keys, (term << 32) | np.maximum(position, 0))
        at_or_last = np.minimum(at, len(self.keys) - 1)
        found = (at < len(self.keys)) & (self.keys[at_or_last] >> 32 == term)
        return np.where(found, self.positions[at_or_last], -1)

    def phrases(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of each place where a whole window stands."""
        rarest = np.argsort(self.counts[windows], axis=1, kind="stable")
        present = np.flatnonzero(self.counts[np.take_along_axis(windows, rarest[:, :1], 1)[:, 0]])
        windows, rarest = windows[present], rarest[present]
        position, owner = self.postings(np.take_along_axis(windows, rarest[:, :1], 1)[:, 0])
        start = position - rarest[owner, 0]
        for rank in range(1, windows.shape[1]):
            wanted = start + rarest[owner, rank]
            held = (start >= 0) & (self.nearest(windows[owner, rarest[owner, rank]], wanted) == wanted)
            owner, start = owner[held], start[held]
        held = start >= 0
        return present[owner[held]], start[held]

    def close_words(self, windows: np.ndarray, span: int, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window, position) where ``NEAR_PERCENT`` of a window's different words stand within ``span`` words of the rarest of them.

        ``counts`` has the occurrences of each word in all documents.
        """
        terms = np.take_along_axis(windows, np.lexsort((windows, counts[windows])), 1)
        repeated = np.zeros(terms.shape, bool)
        repeated[:, 1:] = terms[:, 1:] == terms[:, :-1]
        terms = np.take_along_axis(terms, np.argsort(repeated, axis=1, kind="stable"), 1)
        different = terms.shape[1] - repeated.sum(axis=1)
        may_miss = different * (100 - NEAR_PERCENT) // 100
        for first in range(int(may_miss.max(initial=0)) + 1):
            # The rarer words before ``first`` are the missing ones.
            chosen = np.flatnonzero((may_miss >= first) & (self.counts[terms[:, first]] > 0))
            block = np.cumsum(self.counts[terms[chosen, first]]) // _PLACES
            for part in np.split(chosen, np.flatnonzero(np.diff(block)) + 1):
                position, owner = self.postings(terms[part, first])
                owner = part[owner]
                missed = np.full(len(owner), first)
                for rank in range(first + 1, terms.shape[1]):
                    at = self.nearest(terms[owner, rank], position - span)
                    missed = missed + (((at < 0) | (at > position + span)) & (rank < different[owner]))
                    held = missed <= may_miss[owner]
                    owner, position, missed = owner[held], position[held], missed[held]
                yield owner, position


def index_documents(docs: DataFrame, words: dict[bytes, int], key: str, text: str, gap: int) -> DataFrame:
    """One row per segment: its documents' keys and sizes, and the postings of ``words``.

    ``gap`` unused positions lie between two documents, so no passage reaches across.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for part in slices(batches, "_text"):
            found = [words_of(t) for t in utf8(part["_text"])]
            sizes = np.array([len(f) for f in found], np.int64)
            ids = np.fromiter((i for f in found for i in map(number, f, repeat(-1))), np.int32, int(sizes.sum()))
            places = np.arange(len(ids)) + gap * np.repeat(np.arange(len(sizes)), sizes)
            known = np.flatnonzero(ids >= 0)
            order = known[np.argsort(ids[known], kind="stable")]
            terms, counts = np.unique(ids[order], return_counts=True)
            arrays = (terms.astype(np.int32), np.cumsum(counts).astype(np.int32), places[order].astype(np.int32), sizes)
            keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["_key"])
            yield pa.RecordBatch.from_arrays(
                [keys, *[pa.array([a.tobytes()], pa.binary()) for a in arrays]], names=["keys", "terms", "ends", "positions", "sizes"]
            )

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    keys = StructField("keys", ArrayType(rows.schema["_key"].dataType))
    return rows.mapInArrow(run, StructType([keys, *StructType.fromDDL(_INDEX_SCHEMA).fields]))


def count_words(index: DataFrame, n_words: int) -> np.ndarray:
    """The occurrences of each word of the test items in all segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            for terms, ends in zip(batch["terms"].to_pylist(), batch["ends"].to_pylist()):
                total[np.frombuffer(terms, np.int32)] += np.diff(np.frombuffer(ends, np.int32), prepend=0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    # One row for each word of the test items at most.
    table = index.select("terms", "ends").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_words, np.int64)
    counts[table["term"].to_numpy()] = table["n"].to_numpy()
    return counts


def search_index(index: DataFrame, tests: TestItems, window: int, key: str, gap: int, span: int | None) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit`` and the items found."""
    shared = index.sparkSession.sparkContext.broadcast(tests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                part = {c: batch[c][row].as_py() for c in ("terms", "ends", "positions", "sizes")}
                keys, sizes = batch["keys"][row].values, np.frombuffer(part["sizes"], np.int64)
                segment = Segment.load(part["terms"], part["ends"], part["positions"], len(sought.words))
                first = np.cumsum(sizes) - sizes + gap * np.arange(len(sizes))
                covered = np.zeros(int(sizes.sum()) + gap * len(sizes) + 1, np.int32)
                items: list[set] = [set() for _ in sizes]
                near: list[set] = [set() for _ in sizes]
                document = lambda position: np.searchsorted(first, position, "right") - 1
                for windows, item in sought.windows(window):
                    names = sought.names[item]
                    match, start = segment.phrases(windows)
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + windows.shape[1], -1)
                    for d, name in set(zip(document(start).tolist(), names[match].tolist())):
                        items[d].add(name)
                    if span is not None:
                        for match, place in segment.close_words(windows, span, sought.counts):
                            for d, name in set(zip(document(place).tolist(), names[match].tolist())):
                                near[d].add(name)
                hit = np.append(0, np.cumsum(np.cumsum(covered) > 0))
                n_hit = hit[first + sizes] - hit[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys, pa.array(sizes), pa.array(n_hit, pa.int64()),
                        pa.array(map(sorted, items), pa.list_(pa.string())),
                        pa.array([sorted(n - i) for n, i in zip(near, items)], pa.list_(pa.string())),
                    ],
                    names=[key, "n_words", "n_hit", "items", "near_items"],
                )

    kind = index.schema["keys"].dataType.elementType
    counts = [StructField(c, LongType()) for c in ("n_words", "n_hit")]
    lists = [StructField(c, ArrayType(StringType())) for c in ("items", "near_items")]
    return index.mapInArrow(run, StructType([StructField(key, kind), *counts, *lists]))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    near_span: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside
    passages of ``window`` words of any test item), the ``items`` found and, with
    ``near_span``, ``near_items``, of which most words of some window stand
    within that many words of the rarest of them.
    """
    gap = 1 + (near_span or 0)
    queries = benchmark.select(F.col(item).cast("string"), F.col(item_text).cast("binary")).where(F.col(item_text).isNotNull())
    tests = TestItems.of((r[0] or "", bytes(r[1])) for r in queries.toLocalIterator())
    index = stored(index_documents(docs, tests.words, key, text, gap), "passages")
    if near_span is not None:
        tests.counts = count_words(index, len(tests.words))
    return search_index(index, tests, window, key, gap, near_span)
