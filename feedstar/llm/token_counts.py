"""Counting the tokens of whole texts for a byte-level BPE vocabulary with word ends.

Texts are normalized and split into words as the vocabulary file prescribes;
words met for the first time are merged together, all in step, by
``merge_rounds``, and only the number of symbols left is kept for each word.

Defined results: a null or empty text has 0 tokens; the strings of special
tokens inside a text count as one token each.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedstar.llm.batches import slices, strings
from feedstar.llm.merge_rounds import PairTable, merge_all

# Pieces of text remembered by one Python worker; beyond that it starts anew.
REMEMBERED_CHUNKS = 500_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = accumulate((b not in printable for b in range(256)), initial=0)
    return [chr(b if b in printable else 0x100 + n) for b, n in zip(range(256), shifted)]


class WordTokenCounter:
    """Token counts of texts for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        merges = spec["model"]["merges"]
        ids = lambda words: np.array([vocab[w] for w in words], np.int64)
        self.pairs = PairTable(
            ids(a for a, _ in merges),
            ids(b for _, b in merges),
            np.arange(len(merges)),
            ids(a + b for a, b in merges),
            max(vocab.values()) + 1,
        )
        self.inner, self.last = ids(_byte_characters()), ids(c + end for c in _byte_characters())
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.known: dict[str, int] = {}

    def learn(self, chunks: set[str]) -> None:
        """Tokenize all ``chunks`` (without spaces) in one go and remember their token counts."""
        order = list(chunks)
        special = np.zeros(len(order), np.int64)
        joined = " ".join(order)
        if self.special.search(joined):
            special[:] = [len(self.special.findall(c)) for c in order]
            joined = self.special.sub("\n", joined)
        # Lower-cased letter by letter: no form depends on a letter's place in the word.
        found = self.words.findall(unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower())
        # The spaces found tell which chunk a word belongs to.
        chunk = np.cumsum([w == " " for w in found], dtype=np.int64)
        encoded = [w.encode() for w in found]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        tokens = np.zeros(len(order), np.int64)
        if encoded:
            flat = np.frombuffer(b"".join(encoded), np.uint8)
            symbols = self.inner[flat]
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self.last[flat[ends]]
            _, counts = merge_all(symbols, lengths, self.pairs)
            counts[[w == " " for w in found]] = 0
            tokens = np.bincount(chunk, counts, len(order)).astype(np.int64)
        self.known.update(zip(order, (tokens + special).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text.

        No word reaches across a space or a line end, so what stands between them is counted once.
        """
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        known = self.known.__getitem__
        return [sum(map(known, chunks)) for chunks in split]


@lru_cache(maxsize=2)
def word_token_counter(path: str) -> WordTokenCounter:
    """One counter per vocabulary and Python worker, kept between tasks."""
    return WordTokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of the vocabulary file on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_token_counter(vocabulary)
        for part in slices(batches, "_text"):
            tokens = pa.array(counter.count(strings(part["_text"])), pa.int64())
            yield pa.RecordBatch.from_arrays([part["_key"], part["_bytes"], tokens], names=[key, "n_bytes", "n_tokens"])

    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_key"), content.alias("_text"), F.octet_length(content).cast("long").alias("_bytes"))
    schema = StructType(
        [StructField(key, rows.schema["_key"].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    )
    return rows.mapInArrow(run, schema)
