"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models spell whole words letter by letter, each letter predicted from all
those before it in its word.  They count toxic and ordinary training texts
apart, each word once per text.  Up to ``DISCOUNT`` texts are taken off every
count and given to what all texts share: how many different words, labelled or
not, go on alike after two letters.  An expression that is rare in both classes
is therefore smoothed alike and tells nothing.

Long texts hold more ordinary words than toxic ones, so the two log-likelihoods
are compared in passages: all runs of ``PASSAGE_WORDS`` words, which together
cover the text.  The greatest difference per word counts.  The more words a text
has, the greater it gets by chance, so a logistic curve turns it and the
logarithm of the number of words into a probability.  The curve is fitted on the
labelled texts in folds, each judged by models that have not seen it.

The classes are learned from at most about ``fit_rows`` labelled texts, drawn by
a hash of their keys, which bounds the models.  Beginnings of words that at most
``DISCOUNT`` texts of either class have are not kept: nothing is left of their
counts.  The shared counts cover every whole text, and all texts are scored
whole.

Defined results: a null or empty text has a difference of 0; in scripts without
spaces every character is a word; keys that are labelled twice count as toxic if
one label says so; null labels are ignored; if one class has no labelled text,
every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedstar.llm.batches import slices, strings
from feedstar.llm.tables import stored

PASSAGE_WORDS = 3
# Texts taken off each count.
DISCOUNT = 3
FOLDS = 4
FIT_ROWS = 50_000
# Different words that one task holds at once.
_HELD_WORDS = 300_000
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
# Thai to Tibetan, Burmese, Khmer, and Chinese, Japanese and related characters.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")


def words_of(text: str) -> list[bytes]:
    """The text's words in lower case, as UTF-8."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode().translate(_WORD_BYTES).split()


@dataclass
class ToxicityModel:
    """What the beginnings of words tell, in log-likelihood differences, and how differences become scores.

    A whole word ends with a space in ``places``, which says where each beginning's value stands in ``values``.
    It is the value of all words that go on in no known way.
    """

    places: dict[bytes, int]
    values: np.ndarray
    # Of the greatest mean difference, the logarithm of the number of words, and one.
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @cached_property
    def _met(self) -> dict[bytes, float]:
        """Words met in one Python worker."""
        return {}

    def word_value(self, word: bytes) -> float:
        """The word's log-likelihood as a toxic one less that as an ordinary one."""
        spelled = word + b" "
        found = (self.places.get(spelled[:k]) for k in range(len(spelled), 0, -1))
        return next((float(self.values[at]) for at in found if at is not None), 0.0)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text the greatest mean difference of its passages and the logarithm of its number of words."""
        words = [words_of(t) for t in texts]
        met = self._met
        if len(met) > _HELD_WORDS:
            met.clear()
        met.update((w, self.word_value(w)) for found in words for w in found if w not in met)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        greatest = np.zeros(len(texts))
        full = np.flatnonzero(sizes)
        if len(full):
            values = np.fromiter((met[w] for found in words for w in found), np.float64, int(sizes.sum()))
            firsts = (np.cumsum(sizes) - sizes)[full]
            # A passage starts at every word; near the end of a text it is moved back to fit.
            length = np.repeat(np.minimum(sizes[full], PASSAGE_WORDS), sizes[full])
            start = np.minimum(np.arange(len(values)), np.repeat(firsts + sizes[full], sizes[full]) - length)
            sums = np.concatenate([[0.0], np.cumsum(values)])
            greatest[full] = np.maximum.reduceat((sums[start + length] - sums[start]) / length, firsts)
        return np.column_stack([greatest, np.log(sizes + 10.0)])

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights[:-1] + self.weights[-1], -500, 500)))


# Texts counted for each label and fold, ordinary ones first.
_COUNTS = [f"n{label}_{fold}" for label in (0, 1) for fold in range(FOLDS)]


def _counted(counts: list[Counter], name: str) -> pa.RecordBatch:
    keys = list(set().union(*counts))
    columns = [pa.array([c[k] for k in keys], pa.int64()) for c in counts[: len(_COUNTS)]]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *columns], names=[name, *_COUNTS])


def _summed(df: DataFrame, run, name: str) -> DataFrame:
    """The counts that ``run`` makes of the rows, added up for each ``name``."""
    found = df.mapInArrow(run, f"{name} binary, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    return found.groupBy(name).agg(*[F.sum(c).alias(c) for c in _COUNTS])


def _count_words(texts: DataFrame) -> DataFrame:
    """All different words with the number of texts of each label and fold that have them.

    Texts whose ``_group``, the place of their count, is null add their words, but do not count.
    """
    new = lambda: [Counter() for _ in range(len(_COUNTS) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = new()
        for part in slices(batches, "_text"):
            for group, text in zip(part["_group"].fill_null(len(_COUNTS)).to_pylist(), strings(part["_text"])):
                counts[group].update(set(words_of(text)))
            if sum(map(len, counts)) > _HELD_WORDS:
                yield _counted(counts, "word")
                counts = new()
        yield _counted(counts, "word")

    return _summed(texts, run, "word")


def _beginnings(words: DataFrame) -> DataFrame:
    """``start`` for every beginning of the labelled words, up to the whole word with a space, with its counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in _COUNTS]
            for word, *numbers in zip(*(batch[c].to_pylist() for c in ("word", *_COUNTS))):
                spelled = word + b" "
                starts = [spelled[:k] for k in range(1, len(spelled) + 1)]
                for count, n in zip(counts, numbers):
                    if n:
                        for start in starts:
                            count[start] += n
            yield _counted(counts, "start")

    return _summed(words.where(" + ".join(_COUNTS) + " > 0"), run, "start")


def _endings(words: DataFrame) -> DataFrame:
    """``ending``, three letters as one number, with the number of different words that have it, in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.frombuffer(b"  " + b"  ".join(batch["word"].to_pylist()) + b" ", np.uint8).astype(np.int64)
            endings, n = np.unique((flat[:-2] << 16) | (flat[1:-1] << 8) | flat[2:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(endings), pa.array(n)], names=["ending", "before"])

    return words.mapInArrow(run, "ending bigint, before bigint").groupBy("ending").agg(F.sum("before").alias("before"))


def _kneser_ney(beginnings: DataFrame, endings: DataFrame) -> list[ToxicityModel]:
    """The model of all folds, and for each fold the model of all others."""
    models = [None, *range(FOLDS)]
    both = [(c, m) for m in range(len(models)) for c in (0, 1)]
    counts = {(c, m): F.expr(" + ".join(f"n{c}_{fold}" for fold in range(FOLDS) if fold != models[m])).alias(f"n{c}_m{m}") for c, m in both}
    context = F.expr("substring(start, 1, octet_length(start) - 1)")
    starts = beginnings.select("start", context.alias("context"), *counts.values())
    sums = [F.sum(f"n{c}_m{m}").alias(f"all{c}_m{m}") for c, m in both]
    rests = [F.sum(F.least(f"n{c}_m{m}", F.lit(DISCOUNT))).alias(f"rest{c}_m{m}") for c, m in both]
    # Two letters are followed by 256 bytes at most.
    middle = Window.partitionBy(F.shiftright("ending", 8))
    endings = endings.withColumns({"around": F.sum("before").over(middle), "kinds": F.count(F.lit(1)).over(middle)})
    shared = (F.greatest(F.col("before") - 0.75, F.lit(0.0)) + 0.75 * F.col("kinds") / 256) / F.col("around")
    ending = F.conv(F.hex(F.expr("substring(concat(X'2020', start), -3, 3)")), 16, 10).cast("long")
    left = {(c, m): F.coalesce(F.try_divide(f"rest{c}_m{m}", f"all{c}_m{m}"), F.lit(1.0)) for c, m in both}
    own = {(c, m): F.coalesce(F.try_divide(F.greatest(F.col(f"n{c}_m{m}") - DISCOUNT, F.lit(0)), f"all{c}_m{m}"), F.lit(0.0)) for c, m in both}
    likelihood = {k: own[k] + left[k] * shared for k in both}
    kept = starts.where(f"n0_m0 > {DISCOUNT} or n1_m0 > {DISCOUNT}").withColumn("ending", ending)
    # What follows a beginning that is not kept has no count left either.
    contexts = starts.groupBy("context").agg(*sums, *rests).where(" or ".join(f"all{c}_m0 > {DISCOUNT}" for c in (0, 1)))
    contexts = stored(contexts, "contexts")
    steps = kept.join(contexts, "context").join(endings, "ending")
    steps = steps.select("start", F.array(*[F.ln(likelihood[1, m] / likelihood[0, m]) for m in range(len(models))]).alias("step"))
    unseen = contexts.select(F.col("context").alias("start"), F.array(*[F.ln(left[1, m] / left[0, m]) for m in range(len(models))]).alias("unseen"))
    # As many rows as a bounded number of texts has beginnings in common.
    nothing = F.array(*[F.lit(0.0)] * len(models))
    table = steps.join(unseen, "start", "left").withColumn("unseen", F.coalesce("unseen", nothing)).orderBy(F.octet_length("start")).toArrow()
    places = {start: at for at, start in enumerate(table["start"].to_pylist())}
    numbers = lambda column: column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(models))
    value = numbers(table["step"]).copy()
    for start, at in places.items():
        if len(start) > 1:
            value[at] += value[places[start[:-1]]]
    value += numbers(table["unseen"])
    return [ToxicityModel(places, value[:, m].copy()) for m in range(len(models))]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, steps: int = 100) -> np.ndarray:
    """Weights of the columns of ``x`` and the offset of a logistic regression, by damped Newton steps."""
    # A column that does not vary gets no weight.
    middle, spread = x.mean(axis=0), np.where(x.std(axis=0) > 1e-6, x.std(axis=0), np.inf)
    design = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    weights, ridge = np.zeros(design.shape[1]), penalty * np.eye(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + ridge, design.T @ (y - p) - ridge @ weights)
        weights = weights + step * min(1.0, 5.0 / np.abs(step).max(initial=1e-12))
        if np.abs(step).max() < 1e-6:
            break
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ middle)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", fit_rows: int = FIT_ROWS
) -> ToxicityModel:
    """Fit the models on the labelled documents; ``labels`` has ``key`` and ``label`` (0 or 1)."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_toxic"))
    share = fit_rows / max(1, known.count())
    draw: Column = F.shiftrightunsigned(F.xxhash64("_key", F.lit("fit")), 11) / float(1 << 53)
    # No more than about ``fit_rows`` narrow rows.
    chosen = F.broadcast(known.where(draw < share).withColumn("_fold", F.pmod(F.xxhash64("_key"), F.lit(FOLDS)).cast("int")))
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(chosen, F.col("_id") == F.col("_key"), "left")
    words = stored(_count_words(texts.select("_text", (F.col("_toxic") * FOLDS + F.col("_fold")).alias("_group"))), "words")
    beginnings, endings = stored(_beginnings(words), "beginnings"), stored(_endings(words), "endings")
    model, *judges = _kneser_ney(beginnings, endings)
    # Three numbers for each of a bounded number of texts.
    fit = _with_evidence(texts.where(F.col("_key").isNotNull()), judges, "_toxic").toArrow()
    x, y = np.column_stack([fit["difference"], fit["log_words"]]), fit["_toxic"].to_numpy().astype(float)
    if 0 < y.sum() < len(y):
        model.weights = _logistic(x, y)
    else:
        share = float(y.mean()) if len(y) else 0.0
        model.weights[-1] = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    return model


def _with_evidence(rows: DataFrame, models: list[ToxicityModel], *kept: str) -> DataFrame:
    """The columns ``kept`` with ``difference``, ``log_words`` and ``score`` of ``_text`` by the model at ``_fold``."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    added = ("difference", "log_words", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            folds = part["_fold"].to_numpy()
            for fold in np.unique(folds):
                rows_of_fold, model = part.filter(pa.array(folds == fold)), shared.value[fold]
                found = model.evidence(strings(rows_of_fold["_text"]))
                columns = [*(rows_of_fold[c] for c in kept), *map(pa.array, found.T.copy()), pa.array(model.scores(found))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    fields = [*(rows.schema[c] for c in kept), *[StructField(c, DoubleType()) for c in added]]
    return rows.select(*kept, "_text", "_fold").mapInArrow(run, StructType(fields))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """The documents with the probability that each whole text is toxic in column ``score``."""
    kept = [c for c in docs.columns if c != score]
    names = {c: f"c{i}" for i, c in enumerate(kept)}
    rows = docs.select(*[F.col(c).alias(names[c]) for c in kept], F.col(text).alias("_text"), F.lit(0).alias("_fold"))
    scored = _with_evidence(rows, [model], *names.values())
    return scored.select(*[F.col(n).alias(c) for c, n in names.items()], F.col("score").alias(score))
