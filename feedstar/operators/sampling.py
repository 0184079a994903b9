"""Approximate statistics and reproducible samples.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), which keeps a
  fixed-size sketch per group and merges sketches map-side;
* quantiles use the Greenwald-Khanna sketch of ``percentile_approx``, whose
  answers are values present in the data with a bounded rank error;
* samples keep a row when a seeded 64-bit hash of its key falls below the
  fraction, so the choice depends on the key and the seed only -- not on the
  partitioning, the file layout or the order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% relative error bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value`` per ``by`` as a double."""
    return df.groupBy(by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, by: str, value: str, probabilities: Sequence[float], names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact ``n`` and approximate quantiles of ``value`` per ``by``."""
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    grouped = df.where(F.col(value).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(by, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def hash_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by its key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    # The low 53 bits of the hash as a uniform number in [0, 1).
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
