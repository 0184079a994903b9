"""Keyed upsert (``INSERT ... ON CONFLICT DO UPDATE``) on immutable files.

Plain Parquet has no ``MERGE``, so the merge is a full outer join of the
stored table and the incoming rows on the key, with an explicit presence flag
on each side.  Matched keys take the listed columns from the incoming row --
a NULL included, so an update can clear a score -- and keep every other
column; unmatched stored rows stay untouched; new keys are inserted.  The
result is always written to a new location, never over its own input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _present_once(key: Sequence[str]) -> Column:
    """True, or an error when another incoming row has the same key.

    The rows are already shuffled and sorted by key for the join, which the
    window reuses.  Keys with a NULL match nothing and may repeat.
    """
    known = F.lit(True)
    for k in key:
        known = known & F.col(k).isNotNull()
    repeated = known & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)
    shown = F.concat_ws(", ", *[F.col(k).cast("string") for k in key])
    return F.when(repeated, F.raise_error(F.concat(F.lit("repeated incoming key: "), shown)).cast("boolean")).otherwise(True)


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    insert: Mapping[str, Column] | None = None,
    on_match: Mapping[str, Column] | None = None,
    origin: str | None = None,
    target_empty: bool = False,
) -> DataFrame:
    """Merge ``incoming`` into ``target`` on ``key``.

    * ``update``: columns overwritten from the incoming row on a match.
    * ``on_match``: extra columns set to an expression on a match (for
      example ``updated_at = clock``); the expression may use ``incoming``
      columns, which are prefixed ``_in_``.
    * ``insert``: values for target columns that ``incoming`` lacks when a
      new key is inserted; other missing columns become NULL.
    * ``origin``: when given, a column of that name says ``updated``,
      ``inserted`` or ``kept`` for each result row.

    * ``target_empty``: the caller knows the target has no rows (a first
      load), so every incoming row is an insert and no join is needed; the
      caller checks that the keys are unique.

    Two incoming rows with one key have no single answer: the job fails and
    names the key.

    The output has the target's columns, in the target's order.
    """
    key = list(key)
    insert = dict(insert or {})
    on_match = dict(on_match or {})
    t_cols = [c for c in target.columns if c not in key]
    in_cols = [c for c in incoming.columns if c not in key]

    schema = dict((f.name, f.dataType) for f in target.schema.fields)
    if target_empty:
        cols = [F.col(k) for k in key]
        for c in t_cols:
            value = F.col(c) if c in in_cols else insert.get(c, F.lit(None))
            cols.append(value.cast(schema[c]).alias(c))
        if origin:
            cols.append(F.lit("inserted").alias(origin))
        return incoming.select(*cols)

    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in t_cols], F.lit(True).alias("_t_present"))
    i = incoming.select(*key, *[F.col(c).alias(f"_in_{c}") for c in in_cols], _present_once(key).alias("_in_present"))
    joined = t.join(i, key, "full_outer")
    in_present = F.col("_in_present").isNotNull()
    t_present = F.col("_t_present").isNotNull()

    out: list[Column] = [F.col(k) for k in key]
    for c in t_cols:
        stored = F.col(f"_t_{c}")
        if c in in_cols:
            new_value = F.col(f"_in_{c}")
        elif c in insert:
            new_value = insert[c]
        else:
            new_value = F.lit(None)
        if c in update:
            matched_value = F.col(f"_in_{c}")
        elif c in on_match:
            matched_value = on_match[c]
        else:
            matched_value = stored
        value = F.when(t_present & in_present, matched_value).when(t_present, stored).otherwise(new_value)
        out.append(value.cast(schema[c]).alias(c))
    if origin:
        out.append(
            F.when(t_present & in_present, F.lit("updated"))
            .when(in_present, F.lit("inserted"))
            .otherwise(F.lit("kept"))
            .alias(origin)
        )
    return joined.select(*out)
