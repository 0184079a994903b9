"""Integrity checks: not-null, range, uniqueness, foreign keys, orphans.

Every check is one aggregation (or one set of joins) that returns a small
DataFrame; nothing is collected unless the caller decides to fail on it.  The
checks are meant to be run on broken tables too: on a good warehouse most of
them return zeros or no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.schemas import FACT_FOREIGN_KEYS


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count, passed)`` for each column, from one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_count)").select(
        "column_name", F.col("null_count").cast("long"), (F.col("null_count") == 0).alias("passed")
    )


def out_of_range(score: Column, low: float = 1, high: float = 5) -> Column:
    """A non-NULL score outside ``[low, high]`` (the review table's rule)."""
    return score.isNotNull() & ~score.between(F.lit(low), F.lit(high))


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values carried by two or more rows, with their row count.

    Rows with a NULL in the key are ignored.  The count is a partial
    aggregation, so a hot key costs one row per task in the shuffle.
    """
    key = list(key)
    return (
        df.select(*key)
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_key_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_keys`` = distinct key values occurring 2+ times."""
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("duplicate_keys"))


def key_summary(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row with ``rows`` and, per named key, its distinct non-NULL values.

    A key is unique exactly when its distinct count equals its non-NULL row
    count; all keys share one scan.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, cols in keys.items():
        cols = list(cols)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        non_null = F.count_if(present)
        aggs.append(non_null.alias(f"{name}__rows"))
        aggs.append(F.count_distinct(*[F.col(c) for c in cols]).alias(f"{name}__distinct"))
    return df.agg(*aggs)


def _dim_keys(dims: Mapping[str, DataFrame], fk: str) -> DataFrame:
    table, key = FACT_FOREIGN_KEYS[fk]
    return dims[table].select(F.col(key).alias(f"_dim_{fk}")).distinct()


def dangling_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact key column: facts whose non-NULL key has no dimension row.

    NULL keys pass here (a foreign key constraint accepts NULL).  The fact's
    keys are counted first (a partial aggregation, so a hot key is one row
    per task), and only the distinct keys meet the dimension.
    """
    parts = []
    for fk in FACT_FOREIGN_KEYS:
        per_key = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        d = _dim_keys(dims, fk)
        missing = per_key.join(d, per_key[fk] == d[f"_dim_{fk}"], "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("dangling")).select(
            F.lit(fk).alias("key_column"), "dangling"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("dangling") == 0)


def orphan_facts(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row: facts with any key NULL or without its dimension row, once each.

    Facts are first counted per combination of their four keys; each
    distinct combination is then checked against the dimensions, so the
    joins see combinations, not fact rows.
    """
    keys = list(FACT_FOREIGN_KEYS)
    combos = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    for fk in keys:
        d = _dim_keys(dims, fk)
        combos = combos.join(d, combos[fk] == d[f"_dim_{fk}"], "left").withColumn(
            f"_has_{fk}", F.col(f"_dim_{fk}").isNotNull()
        ).drop(f"_dim_{fk}")
    lacking = F.lit(False)
    for fk in keys:
        lacking = lacking | F.col(fk).isNull() | ~F.col(f"_has_{fk}")
    return combos.agg(F.coalesce(F.sum(F.when(lacking, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_facts"))
