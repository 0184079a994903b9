"""Toxicity models against a plain Kneser-Ney computation; all texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedstar.llm.toxicity import DISCOUNT, PASSAGE_WORDS, ToxicityModel, fit_toxicity, score_toxicity, words_of

SCHEMA = "doc_id long, text string"


def corpus(extra=()):
    rng = random.Random(6)
    pool = ["".join(rng.choice("aeiourstn") for _ in range(rng.randint(2, 9))) for _ in range(60)]
    texts = [" ".join(rng.choices(pool, k=12)) + (" Slimeball slimy" if i % 3 == 0 else " slim slim") for i in range(150)]
    return [*enumerate(texts), *extra]


def fitted(spark, texts):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    return fit_toxicity(spark.createDataFrame(texts, SCHEMA), labels)


def plain_value(texts, word):
    """The two log-likelihoods of a word, letter by letter, as a difference."""
    counts, endings = (Counter(), Counter()), Counter()
    for i, text in texts:
        for w in set(words_of(text)) if i < 150 else ():
            for k in range(1, len(w) + 2):
                counts[i % 3 == 0][(w + b" ")[:k]] += 1
    for w in {w for _, text in texts for w in words_of(text)}:
        spelled = b"  " + w + b" "
        endings.update(spelled[k : k + 3] for k in range(len(w) + 1))
    value, spelled = 0.0, word + b" "
    for k in range(1, len(spelled) + 1):
        start = spelled[:k]
        beside = [e for e in endings if e[:2] == (b"  " + start)[-3:-1]]
        shared = (max(endings[(b"  " + start)[-3:]] - 0.75, 0) + 0.75 * len(beside) / 256) / (sum(endings[e] for e in beside) or 1)
        chances = []
        for count in counts:
            after = {s: n for s, n in count.items() if len(s) == k and s[:-1] == start[:-1]}
            total = sum(after.values())
            left = sum(min(n, DISCOUNT) for n in after.values()) / total if total else 1.0
            chances.append((max(count[start] - DISCOUNT, 0) / total if total else 0.0, left))
        (own0, left0), (own1, left1) = chances
        if not own0 and not own1:
            return value + math.log(left1 / left0)
        value += math.log((own1 + left1 * shared) / (own0 + left0 * shared))
    return value


def test_words_are_valued_as_a_plain_computation_says(spark):
    texts = corpus([(200, "slimes slimmer unheard"), (201, None), (202, "")])
    texts = [(i, t or "") for i, t in texts]
    model = fitted(spark, texts)
    words = {w for _, t in texts[:40] for w in words_of(t)} | {b"slimeball", b"slimeballs", b"slime", b"slim", b"sl", b"slimyish", b"stone"}
    for word in words:
        assert model.word_value(word) == pytest.approx(plain_value(texts, word), abs=1e-9), word
    # Words that differ only after their fifth letter.
    assert model.word_value(b"slimeball") > model.word_value(b"slimexyz") + 1


def test_unlabelled_texts_change_the_shared_counts_only(spark):
    alone, more = fitted(spark, corpus()), fitted(spark, corpus([(200, "slimy slimes slimmer"), (201, None)]))
    assert alone.places.keys() == more.places.keys()
    assert any(alone.word_value(w) != more.word_value(w) for w in (b"slimy", b"slimeball", b"slim"))


def test_every_passage_of_a_text_is_judged():
    model = ToxicityModel({b"bad ": 0, b"good ": 1}, np.array([3.0, -1.0]))
    words = ["good"] * 50 + ["bad"] * 2 + ["good"] * 50
    texts = [" ".join(words), "bad", "good", "", "bad good", " ".join(words[:51]), "good good bad"]
    found = model.evidence(texts)[:, 0].tolist()
    assert PASSAGE_WORDS == 3 and found == pytest.approx([5 / 3, 3, -1, 0, 1, 1 / 3, 1 / 3])


def test_scripts_without_spaces_are_read_whole():
    assert words_of("你好, World!") == ["你".encode(), "好".encode(), b"world"]
    assert words_of("Straße ไทย") == ["straße".encode(), *(c.encode() for c in "ไทย")]


def test_texts_with_toxic_words_score_higher(spark):
    model = fitted(spark, corpus())
    docs = spark.createDataFrame([(1, "stone " * 300 + "SLIMEBALL, slimy " + "tree " * 300), (2, "stone " * 600), (3, None)], SCHEMA)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[3] < 0.5
