"""Encoding texts by byte-level BPE, and decoding ids back to bytes and text.

The ``tokenizers`` library does the merging.  It works on characters, so every
byte stands for one printable character (the byte table); the vocabulary file
lists tokens as bytes with their ranks and is translated through that table.
Decoding reverses the table.  A token may end inside a character: its bytes are
joined with those of its neighbours before they are read as text, and what is
still incomplete becomes U+FFFD.

No token reaches across the start of a run of white space, so texts are cut
there and a chunk met again takes its tokens from memory.

Defined results: a null or empty text has no ids and decodes to an empty text;
strings of special tokens are ordinary text; null ids decode to an empty text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from feedstar.llm.batches import slices, strings
from feedstar.llm.tables import spare_name

# Pieces of text that never merge with each other: endings after an apostrophe,
# letters, digits or signs with a space before them, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A run of white space with the characters up to the next one.
CHUNKS = regex.compile(r"\s*\S+|\s+")
# Chunks remembered by one Python worker; beyond that it starts anew.
REMEMBERED_CHUNKS = 200_000
# Chunks given to the library at once; its results take about a kilobyte for each.
LEARNED_CHUNKS = 10_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = accumulate((b not in printable for b in range(256)), initial=0)
    return [chr(b if b in printable else 0x100 + n) for b, n in zip(range(256), shifted)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token's bytes in base64, and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge makes ``token`` when only earlier ranks have merged before."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best >= ranks[token]:
            return None
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class ByteCodec:
    """Ids of texts, and bytes of ids, for one rank file and split pattern."""

    def __init__(self, path: str, pattern: str):
        # Spark's tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ranks, characters = read_ranks(path), byte_characters()
        spell = lambda token: "".join(map(characters.__getitem__, token))
        merges = [last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)]
        vocabulary = {spell(token): rank for token, rank in ranks.items()}
        self.model = Tokenizer(models.BPE(vocab=vocabulary, merges=[(spell(a), spell(b)) for a, b in filter(None, merges)], cache_capacity=0))
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        values = {c: b for b, c in enumerate(characters)}
        self.tokens = {i: bytes(map(values.__getitem__, token)) for token, i in self.model.get_vocab().items()}
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Encode all ``chunks`` and remember their ids."""
        found = [e.ids for e in self.model.encode_batch(chunks, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = [4 * end for end in accumulate(map(len, found))]
        self.known.update((c, data[a:b]) for c, a, b in zip(chunks, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [CHUNKS.findall(t) for t in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        new = [c for c in set().union(*split) if c not in self.known]
        for start in range(0, len(new), LEARNED_CHUNKS):
            self.learn(new[start : start + LEARNED_CHUNKS])
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, chunks)), np.int32) for chunks in split]

    def starts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the character in which each token starts."""
        found = self.model.encode_batch(texts, add_special_tokens=False)
        return [np.array([start for start, _ in e.offsets], np.int32) for e in found]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_codec(path: str, pattern: str) -> ByteCodec:
    """One codec per vocabulary and Python worker, kept between tasks."""
    return ByteCodec(path, pattern)


def _lists(found: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), pa.array(np.concatenate(found)))


def encode_bytes(
    docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, text: str = "text", ids: str = "ids", data: str | None = None, starts: str | None = None
) -> DataFrame:
    """The documents with the token ids of every whole text in column ``ids``.

    With ``data``, that column takes the bytes that the ids decode to.  With
    ``starts``, that column takes the position of the character in which each
    token begins; tokens that share a character share its position.
    ``vocabulary`` is the path of the rank file on every worker.  Columns of the
    documents with those names are replaced.
    """
    numbers = ArrayType(IntegerType())
    added = {ids: numbers} | ({data: BinaryType()} if data else {}) | ({starts: numbers} if starts else {})
    kept = [c for c in docs.columns if c not in added]
    content = spare_name(docs, "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(vocabulary, pattern)
        for part in slices(batches, content):
            texts = strings(part[content])
            found = codec.encode(texts)
            columns = [*(part[c] for c in kept), _lists(found)]
            if data:
                columns.append(pa.array([codec.decode(i.tolist()) for i in found], pa.binary()))
            if starts:
                columns.append(_lists(codec.starts(texts)))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    rows = docs.select(*kept, F.col(text).alias(content))
    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), *(StructField(c, kind) for c, kind in added.items())]))


def decode_bytes(
    rows: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, ids: str = "ids", data: str = "data", text: str | None = None
) -> DataFrame:
    """The rows with the bytes that their ids stand for in column ``data``.

    With ``text``, that column takes the bytes as text; characters cut at either
    end become U+FFFD.  Columns of the rows with those names are replaced.
    """
    added = [StructField(data, BinaryType()), *([StructField(text, StringType())] if text else [])]
    kept = [c for c in rows.columns if c not in (data, text)]
    source = spare_name(rows, "source")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(vocabulary, pattern)
        for part in batches:
            found = [codec.decode(i or []) for i in part[source].to_pylist()]
            columns = [*(part[c] for c in kept), pa.array(found, pa.binary())]
            if text:
                columns.append(pa.array([f.decode("utf-8", "replace") for f in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *(f.name for f in added)])

    named = rows.select(*kept, F.col(ids).alias(source))
    return named.mapInArrow(run, StructType([*(named.schema[c] for c in kept), *added]))
