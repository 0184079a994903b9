"""Quality rules whose thresholds follow the data.

Each document gets a few measures of its words and lines.  For every language
and source, mergeable quantile sketches summarise each measure, and a document
is rejected when a measure lies beyond the tail of its own group by more than
chance explains.  No cutoff is fixed: a source of tables may hold more symbols
than a source of prose.  Fixed minimum rules apply besides.

Defined results: a null text has no words and fails the minimum rules; null
languages and sources form groups of their own; a repeated row is judged like
its first; a group whose documents are all alike keeps them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedstar.llm.batches import slices, utf8
from feedstar.llm.tables import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_WHITE = b" \t\n\r\x0b\x0c"

# Shares judged for each group: the part, the whole, and how much one chance event adds to the part.
# A three-word window that occurs twice covers six words.
SHARES = {"symbol_share": ("n_symbols", "word_chars", 1), "dup_line_share": ("n_dup_lines", "n_lines", 1), "repeat_share": ("n_repeat_words", "n_words", 6)}
# The rank where a group's tail begins: ordinary for the group, even if one document in seven is not.
TAIL = 0.85
# Chance events, and standard errors, by which a single document may differ from its group's limit.
NOISE = 3.0


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    repeated = {window for window, n in Counter(windows).items() if n > 1}
    covered = end = 0
    for at, window in enumerate(windows):
        if window in repeated:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text in UTF-8.  Words are runs without ASCII white space."""
    words = text.split()
    # Deleting white space and continuation bytes leaves one byte for each code point.
    word_chars = len(text.translate(None, _WHITE + _CONTINUATION))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), _repeated_words(words), len(lines)


def measure_documents(docs: DataFrame, text: str = "text", keep: Iterable[str] = ("doc_id", "lang", "source")) -> DataFrame:
    """The columns ``keep`` and the measures of every whole text."""
    keep = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = zip(*map(measure_text, utf8(part["_text"])))
            columns = [part[c] for c in keep] + [pa.array(values, pa.int64()) for values in found]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *MEASURES])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = StructType([rows.schema[c] for c in keep] + [StructField(m, LongType()) for m in MEASURES])
    return rows.mapInArrow(run, schema)


def _whole(name: str) -> Column:
    return F.greatest(F.col(name), F.lit(1)).cast("double")


def _judged() -> dict[str, Column]:
    """The shares, and the mean length of a word."""
    shares = {name: F.col(part) / _whole(whole) for name, (part, whole, _) in SHARES.items()}
    return shares | {"word_length": F.col("word_chars") / _whole("n_words")}


def group_limits(measured: DataFrame, group: Iterable[str], reach: float) -> DataFrame:
    """Per group, the limits of each share and of the word length: ``reach`` times as far from the median as the tail begins.

    The sketches are merged from partial ones, so a group of any size costs one sketch per task.
    """
    group = list(group)
    quantile = lambda name, rank: F.kll_sketch_get_quantile_double(F.col(f"_{name}"), F.lit(rank))
    limit = lambda name, rank: quantile(name, 0.5) + reach * (quantile(name, rank) - quantile(name, 0.5))
    sketches = measured.groupBy(*group).agg(*[F.kll_sketch_agg_double(c).alias(f"_{name}") for name, c in _judged().items()])
    return sketches.select(
        *group,
        *[limit(name, TAIL).alias(f"max_{name}") for name in _judged()],
        limit("word_length", 1 - TAIL).alias("min_word_length"),
    )


def _within_limits() -> Column:
    """Whether a document is within its group's limits, or beyond them by no more than chance explains."""
    judged = _judged()
    length = judged.pop("word_length")
    # The lengths of a text's words spread by about half their mean.
    error = NOISE * length / 2 / F.sqrt(_whole("n_words"))
    within = length.between(F.col("min_word_length") - error, F.col("max_word_length") + error)
    for name, share in judged.items():
        _, whole, event = SHARES[name]
        one = event / _whole(whole)
        within = within & (share <= F.col(f"max_{name}") + NOISE * (F.sqrt(F.col(f"max_{name}") * one) + one))
    return within


def judge_quality(
    docs: DataFrame,
    base_failed: Column,
    key: str = "doc_id",
    group: Iterable[str] = ("lang", "source"),
    reach: float = 3.0,
) -> DataFrame:
    """One row per document: ``key``, the measures, ``base_failed`` and ``kept``.

    ``base_failed`` is the fixed minimum rule over the measures.
    """
    group = list(group)
    measured = stored(measure_documents(docs, keep=[key, *group]), "quality").withColumn("base_failed", base_failed)
    # Documents that fail anyway say nothing about what is ordinary in their group.
    limits = group_limits(measured.where(~F.col("base_failed")), group, reach).withColumnsRenamed({g: f"_{g}" for g in group})
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_{g}"))
    kept = ~F.col("base_failed") & _within_limits()
    return measured.join(limits, same_group, "left").select(key, *MEASURES, "base_failed", kept.alias("kept"))
