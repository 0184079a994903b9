"""Estimating missing scores by a regression on text, fitted in folds.

Facts are dealt into folds by their key.  The estimates of a fold come from a
model fitted on the other folds only, so no fact's own score has a part in its
estimate.  Words and labels are hashed into a fixed number of features, and the
ridge penalty grows as examples get scarce: with few of them the estimates stay
close to the mean.

Features are 0 or 1 and scores whole hundredths, so the sums that the fit needs
are exact and equal input gives equal estimates, in whatever order Spark adds.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.operators.dedup import ITEM_KEY
from feedstar.session import work_root

LEAST_SCORE, MOST_SCORE = 1, 5
FEATURES = 256
FOLDS = 4


def estimate_scores(facts: DataFrame, folds: int = FOLDS, features: int = FEATURES, seed: int = 0) -> DataFrame:
    """Every fact's key and ``score`` with ``estimated_score`` from 1 to 5.

    ``facts`` has the item key, ``content``, ``score``, ``author_name`` and
    ``product_name``.  Scores from 1 to 5 are the examples.  Where the other
    folds hold no example, the estimate is the mean of all other examples; it
    is null if there is none.
    """
    work_root(facts.sparkSession)
    words = F.filter(F.split(F.lower("content"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    labels = [F.concat(F.lit(f"{c}="), F.col(c)) for c in ("source_name", "author_name", "product_name")]
    terms = facts.select(
        *ITEM_KEY,
        "score",
        F.when(F.col("score").between(LEAST_SCORE, MOST_SCORE), (F.col("score") * 100).cast("double")).alias("label"),
        F.pmod(F.xxhash64(*ITEM_KEY, F.lit(seed)), F.lit(folds)).cast("int").alias("fold"),
        F.concat(words, F.array(*labels)).alias("terms"),
    )
    rows = HashingTF(numFeatures=features, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms").checkpoint()
    # One row per fold: examples and the sum of their labels.
    sums = {r.fold: (r.n, r.total) for r in rows.groupBy("fold").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("total")).collect()}
    count, total = (sum(s[i] for s in sums.values()) for i in (0, 1))
    own = F.col("label").isNotNull()
    others = F.lit(count) - own.cast("int")
    mean = F.when(others > 0, (F.lit(float(total)) - F.coalesce("label", F.lit(0.0))) / others)
    parts = []
    for fold, (held, _) in sums.items():
        part = rows.where(F.col("fold") == fold)
        learned = count - held
        if learned:
            # Relative to the spread of the labels, which is about a hundred hundredths.
            penalty = 100 * (0.01 + 2 * features / learned)
            model = LinearRegression(solver="normal", regParam=penalty).fit(rows.where((F.col("fold") != fold) & own))
            part = model.transform(part)
        else:
            part = part.withColumn("prediction", mean)
        estimate = F.col("prediction") / 100
        bounded = F.when(estimate < LEAST_SCORE, F.lit(float(LEAST_SCORE))).when(estimate > MOST_SCORE, F.lit(float(MOST_SCORE))).otherwise(estimate)
        parts.append(part.select(*ITEM_KEY, "score", bounded.alias("estimated_score")))
    out = rows.select(*ITEM_KEY, "score", F.lit(None).cast("double").alias("estimated_score")).limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out
