"""Encoding texts into the pieces of a SentencePiece BPE model, and back.

A text is cut where no piece can reach across: before each run of spaces and
around line ends.  Segments met for the first time are merged together, all in
step, by ``merge_rounds``; their ids are remembered for the next texts.

Defined results: a null or empty text becomes the begin and end ids alone and
decodes to an empty text.  Characters without a piece become their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from feedstar.llm.batches import slices, strings
from feedstar.llm.merge_rounds import PairTable, merge_all
from feedstar.llm.tables import spare_name

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
# Segments remembered by one Python worker; beyond that it starts anew.
REMEMBERED_SEGMENTS = 300_000
_CODE_POINTS = 0x110000


class PieceCodec:
    """Ids of texts and texts of ids for one model file.

    Only the table of pieces is read through the library.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        names = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        as_bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_ids = np.array([as_bytes[b] for b in range(256)], np.int32)
        plain = {p: i for i, p in enumerate(names) if i not in special and not model.is_byte(i)}
        self.texts = [p.replace(SPACE, " ").encode() for p in names]
        for i in special:
            self.texts[i] = b""
        self.texts[self.unknown] = UNKNOWN_TEXT.encode()
        for b, i in as_bytes.items():
            self.texts[i] = bytes([b])
        self.characters = np.full(_CODE_POINTS, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        joins = [(plain[p[:k]], plain[p[k:]], i) for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
        left, right, merged = np.array(joins, np.int64).T
        scores = np.array([model.get_score(i) for i in range(size)])
        # Best score first; equal scores share a rank.
        rank = np.unique(-scores[merged], return_inverse=True)[1]
        self.pairs = PairTable(left, right, rank, merged, size)
        if any(SPACE in p.lstrip(SPACE) for p in plain) or any("\n" in p for p in plain):
            raise ValueError("this model has pieces that reach across words or lines")
        self.segments = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def learn(self, segments: set[str]) -> None:
        """Encode all ``segments`` in one go and remember their ids."""
        if not segments:
            return
        order = list(segments)
        joined = "".join(order)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ids = self.characters[points]
        missing = ids < 0
        # A character without a piece takes as many places as it has bytes.
        widths = np.where(missing, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), 1)
        symbols = np.repeat(ids, widths)
        spelled = points[missing].tobytes().decode("utf-32-le").encode()
        symbols[symbols < 0] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        starts = np.cumsum([0, *map(len, order[:-1])])
        flat, lengths = merge_all(symbols, np.add.reduceat(widths, starts), self.pairs)
        data, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        self.known.update((s, data[a:b]) for s, a, b in zip(order, [0, *ends[:-1]], ends))

    def split(self, text: str) -> list[str]:
        """The text's segments, with a space before the text and spaces as the model writes them."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE in text:
            return self.segments.findall(SPACE + text.replace(" ", SPACE))
        # Without runs of spaces every space and every line end begins a segment.
        return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n")).split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with begin and end ids."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED_SEGMENTS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        known = self.known.__getitem__
        first, last = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        return [np.frombuffer(b"".join([first, *map(known, parts), last]), "<u4") for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec per model and Python worker, kept between tasks."""
    return PieceCodec(path)


def encode_pieces(
    docs: DataFrame, model: str, text: str = "text", ids: str = "ids", decoded: str | None = None, packed: bool = False
) -> DataFrame:
    """The documents with the piece ids of every whole text in column ``ids``.

    With ``decoded``, that column takes the text that the ids decode to.  With
    ``packed``, the ids are little-endian unsigned 32-bit integers end to end
    instead of an array.
    ``model`` is the path of the model file on every worker.  Columns of the
    documents with those names are replaced.
    """
    added = [ids, *([decoded] if decoded else [])]
    kept = [c for c in docs.columns if c not in added]
    source = spare_name(docs, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for part in slices(batches, source):
            found = codec.encode(strings(part[source]))
            if packed:
                column = pa.array([f.tobytes() for f in found], pa.binary())
            else:
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int32)))
            columns = [*(part[c] for c in kept), column]
            if decoded:
                columns.append(pa.array(map(codec.decode, found), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias(source))
    kinds = [StructField(ids, BinaryType() if packed else ArrayType(IntegerType()))]
    kinds += [StructField(decoded, StringType())] if decoded else []
    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), *kinds]))
