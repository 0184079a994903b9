"""Lineage for staged rows: batch id, extraction time, record id, staging id.

One unit of a feed (a survey file, the review table, one API response) is one
batch.  ``staging_id`` grows along the arrival order (units in order, then
rows in order inside each unit) across the whole write, without a
single-task window: the rows are numbered by ``dense_index`` over a range
partitioning.  The position inside a unit comes from the unit's first global
number.  That number is looked up for each block of consecutive rows, so a
unit that holds most of the rows stays spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.operators.keys import BLOCK_ROWS, dense_index


def batch_id(clock: dt.datetime, token: F.Column) -> F.Column:
    """``yyyyMMddHHmmss`` of the UTC batch clock, ``-``, 32 lower-case hex digits."""
    stamp = clock.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return F.concat(F.lit(stamp + "-"), F.md5(token))


def unit_batch_id(clock: dt.datetime, run_token: str, unit: F.Column) -> F.Column:
    """The batch id that ``stamp_batches`` gives the rows of a unit."""
    return batch_id(clock, F.concat_ws("\u0000", F.lit(run_token), unit.cast("string")))


def stamp_batches(
    records: DataFrame,
    unit: str,
    order: Sequence[str],
    clock: dt.datetime,
    run_token: str,
    first_staging_id: int,
) -> DataFrame:
    """Add ``ordinal`` (1-based in its unit), ``batch_id``, ``record_id``,
    ``extracted_at`` and ``staging_id`` to canonical records.

    ``unit`` names the batch of each row; ``order`` orders rows inside it.
    ``run_token`` makes batch ids of different runs differ;
    ``first_staging_id`` is the first id handed out (above every id in use).
    """
    numbered = dense_index(records, [unit, *order], name="_global").withColumn(
        "_block", F.floor(F.col("_global") / BLOCK_ROWS)
    )
    blocks = numbered.groupBy(unit, "_block").agg(F.min("_global").alias("_least"))
    firsts = blocks.select(unit, "_block", F.min("_least").over(Window.partitionBy(unit)).alias("_first"))
    return (
        numbered.join(firsts, [unit, "_block"])
        .withColumn("ordinal", F.col("_global") - F.col("_first") + F.lit(1))
        .withColumn("batch_id", unit_batch_id(clock, run_token, F.col(unit)))
        .withColumn("record_id", F.md5(F.concat_ws(":", F.col("batch_id"), F.col("ordinal").cast("string"))))
        .withColumn("extracted_at", F.lit(clock).cast("timestamp"))
        .withColumn("staging_id", F.col("_global") + F.lit(first_staging_id - 1))
        .drop("_global", "_first", "_block")
    )
