"""The review table read over JDBC, bound by column position.

Any query works as long as its first six columns are, in order, the review
id, author, text, score, creation time and product; names do not matter.
The query is wrapped as a subquery so that Spark can split the read into
partitions: by a numeric column range, by explicit predicates (one partition
each), or by ranges of the key that hold equally many reviews.  Row order from the database is not kept across partitions;
the feed orders reviews itself (oldest first, ties by id).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.normalize import bind_by_position
from feedstar.schemas import REVIEW_COLUMNS, REVIEWS


def _literal(value: object) -> str:
    return str(value) if isinstance(value, (int, Decimal)) else "'" + str(value).replace("'", "''") + "'"


def key_ranges(spark: SparkSession, url: str, query: str, ranges: int, properties: Mapping[str, str] | None = None) -> list[str]:
    """Predicates that deal the query's rows into ``ranges`` ranges of its first column, of nearly equal size.

    The database finds the bounds by its own order, one ordered scan of the key
    in all, so every row lies in exactly one range however its keys are spread
    or compared.  The key should not repeat much.
    """
    read = lambda sql: spark.read.format("jdbc").options(url=url, query=sql, **dict(properties or {})).load()
    key = spark.read.jdbc(url, f"({query}) review_source", properties=dict(properties or {})).columns[0]
    quoted = f'"{key}"'
    rows = int(read(f"SELECT count(*) AS n FROM ({query}) review_source").first()[0])
    step, bounds = -(-rows // ranges), []
    while step and (len(bounds) + 1) * step < rows:
        above = f"WHERE {quoted} >= {_literal(bounds[-1])}" if bounds else f"WHERE {quoted} IS NOT NULL"
        found = read(f"SELECT {quoted} FROM ({query}) review_source {above} ORDER BY {quoted} OFFSET {step} ROWS FETCH NEXT 1 ROWS ONLY").first()
        if found is None or (bounds and found[0] == bounds[-1]):
            break
        bounds.append(found[0])
    if not bounds:
        return ["1 = 1"]
    cuts = [_literal(b) for b in bounds]
    middle = [f"{quoted} >= {a} AND {quoted} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{quoted} < {cuts[0]} OR {quoted} IS NULL", *middle, f"{quoted} >= {cuts[-1]}"]


def read_reviews_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Run ``query`` and return its first six columns as the review table.

    With ``ranges``, so many tasks each read one range of the key.
    """
    table = f"({query}) review_source"
    props = dict(properties or {})
    if ranges and ranges > 1:
        predicates = key_ranges(spark, url, query, ranges, properties)
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    bound = bind_by_position(df, REVIEW_COLUMNS)
    return bound.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEWS.fields])


def write_reviews_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Write a review table over JDBC; text columns get the database's unbounded text type."""
    df.select(*REVIEW_COLUMNS).write.jdbc(url, table, mode="errorifexists", properties=dict(properties or {}))
