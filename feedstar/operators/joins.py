"""Dimension lookups whose hot keys are split.

Spark picks the join: it broadcasts a dimension that it measures as small, and
shuffles otherwise.  Some labels are on very many rows, such as the one for an
unknown author or a product that everybody comments on; their rows are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salts for a hot lookup key: its fact rows spread over this many tasks.
HOT_KEY_SALTS = 64


def salted_lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    hot_values: Sequence,
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """``facts.join(dim, on, how)`` with known hot values of ``on`` split.

    One label (or its key) can be on a third of all facts.  Fact rows with a
    hot value get a salt from a hash of ``spread_by``; the dimension rows of
    the hot values, which are few, are repeated once per salt;
    every other row joins with salt 0.  The hot rows then spread over
    ``salts`` tasks instead of one, in a single pass over the facts.
    """
    hot_values = list(hot_values)
    if not hot_values:
        return facts.join(dim, on, how)
    is_hot = F.col(on).isin(hot_values)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))
    salted_facts = facts.withColumn("_salt", F.when(is_hot, spread).otherwise(F.lit(0)).cast("long"))
    salt_list = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    salted_dim = dim.withColumn("_salt", F.explode(salt_list))
    return salted_facts.join(salted_dim, [on, "_salt"], how).drop("_salt")


def hot_keys(dim: DataFrame, name_col: str, key_col: str, hot_names: Sequence[str]) -> list:
    """Surrogate keys of the hot labels: at most one row per label is read."""
    return [r[0] for r in dim.where(F.col(name_col).isin(list(hot_names))).select(key_col).collect()]
