"""Reports over the loaded warehouse and over the staging history.

All reports are aggregations or joins whose result is small or keyed; none
sorts or collects the whole fact except the bounded top-k of ``star_sample``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import utc_day
from feedstar.functions.labels import UNKNOWN_AUTHOR, UNSPECIFIED_PRODUCT, fold_name
from feedstar.operators.dedup import ITEM_KEY, text_digest
from feedstar.operators.joins import hot_keys, salted_lookup
from feedstar.operators.keys import BLOCK_ROWS, dense_index

PREVIEW_CHARS = 80
STAR_COLUMNS = [
    "feedback_key",
    "source_name",
    "external_id",
    "full_date",
    "source_type",
    "author_name",
    "product_name",
    "score",
    "feedback",
]


def _author_and_product(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows with author and product names; the fallback members' keys
    are hot, so those two lookups are salted."""
    authors = tables["dim_author"].select("author_key", "author_name")
    products = tables["dim_product"].select("product_key", "product_name")
    hot_authors = hot_keys(authors, "author_name", "author_key", [UNKNOWN_AUTHOR])
    hot_products = hot_keys(products, "product_name", "product_key", [UNSPECIFIED_PRODUCT])
    out = salted_lookup(fact, authors, "author_key", hot_authors, ["feedback_key"])
    return salted_lookup(out, products, "product_key", hot_products, ["feedback_key"])


def fact_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The fact with its resolved author and product names (``load_fact``)."""
    return _author_and_product(tables["feedback_fact"], tables).select(
        "feedback_key",
        "source_name",
        "external_id",
        "content",
        "score",
        "event_date",
        "date_key",
        "author_name",
        "product_name",
    )


def star_join(tables: Mapping[str, DataFrame], preview_chars: int | None = PREVIEW_CHARS) -> DataFrame:
    """Every fact joined to its four dimensions (inner joins on the keys).

    ``feedback`` is the first ``preview_chars`` characters of the content, or
    the whole content when ``preview_chars`` is None.
    """
    d = tables["dim_date"].select("date_key", "full_date")
    s = tables["dim_source"].select("source_key", F.col("source_name").alias("_dim_source_name"), "source_type")
    content = F.col("content")
    feedback = content if preview_chars is None else F.substring(content, 1, preview_chars)
    # Cut before the joins, so that no shuffle carries full texts.
    fact = tables["feedback_fact"].withColumn("feedback", feedback).drop("content")
    joined = fact.join(d, "date_key").join(s, "source_key")
    return _author_and_product(joined, tables).select(
        "feedback_key",
        "source_name",
        "external_id",
        "full_date",
        "source_type",
        "author_name",
        "product_name",
        "score",
        "feedback",
    )


def star_sample(tables: Mapping[str, DataFrame], n: int = 25) -> DataFrame:
    """The ``n`` earliest facts by date, then ``feedback_key``, with their dimensions.

    The facts are chosen by their own keys first; only ``n`` rows are joined.
    Facts without a dimension key (kept from an older table) do not count.
    """
    complete = tables["feedback_fact"].dropna(subset=["date_key", "source_key", "author_key", "product_key"])
    first = complete.orderBy("date_key", "feedback_key").limit(n)
    return star_join({**tables, "feedback_fact": first}).orderBy("full_date", "feedback_key")


def source_summary(tables: Mapping[str, DataFrame], staging: DataFrame) -> DataFrame:
    """Per source of the dimension: facts, first and last extraction in staging."""
    facts = tables["feedback_fact"].groupBy("source_key").agg(F.count(F.lit(1)).alias("records"))
    times = staging.groupBy("source_name").agg(
        F.min("extracted_at").alias("first_extraction"), F.max("extracted_at").alias("last_extraction")
    )
    return (
        tables["dim_source"]
        .select("source_key", "source_name")
        .join(facts, "source_key", "left")
        .join(times, "source_name", "left")
        .select(
            "source_name",
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            "first_extraction",
            "last_extraction",
        )
        .orderBy("source_name")
    )


def _mean_score() -> F.Column:
    return F.avg(F.col("score").cast("double"))


def daily_feedback_by_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Facts, scored facts and mean score per UTC day and feed."""
    dates = tables["dim_date"].select("date_key", "full_date", "is_weekend")
    sources = tables["dim_source"].select("source_key", F.col("source_name").alias("_src"))
    per_key = (
        tables["feedback_fact"]
        .groupBy("date_key", "source_key")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count("score").alias("scored"),
            F.sum(F.col("score").cast("double")).alias("_sum"),
        )
    )
    return (
        per_key.join(dates, "date_key")
        .join(sources, "source_key")
        .select(
            "full_date",
            F.col("_src").alias("source_name"),
            "facts",
            "scored",
            (F.col("_sum") / F.col("scored")).alias("avg_score"),
            "is_weekend",
        )
    )


def product_score_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per product: facts, scored, min, max and mean score."""
    per_key = tables["feedback_fact"].groupBy("product_key").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("score").alias("scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        _mean_score().alias("avg_score"),
    )
    return tables["dim_product"].select("product_key", "product_name").join(per_key, "product_key").drop("product_key")


def author_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per author: facts, feeds used, first and last event day."""
    # Counted per feed first, so that an author's distinct feeds are few rows.
    per_feed = tables["feedback_fact"].groupBy("author_key", "source_name").agg(
        F.count(F.lit(1)).alias("_facts"), F.min("event_date").alias("_first"), F.max("event_date").alias("_last")
    )
    per_key = per_feed.groupBy("author_key").agg(
        F.sum("_facts").alias("facts"),
        F.count("source_name").alias("sources"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )
    return tables["dim_author"].select("author_key", "author_name").join(per_key, "author_key").drop("author_key")


def author_cross_feed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Authors whose facts come from two or more feeds."""
    return author_activity(tables).where(F.col("sources") >= 2).select("author_name", "sources", "facts")


def weekday_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Facts and mean score by ISO day of week."""
    per_day = tables["feedback_fact"].groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("score").alias("_scored"),
        F.sum(F.col("score").cast("double")).alias("_sum"),
    )
    dates = tables["dim_date"].select("date_key", "day_of_week_number", "day_name")
    return (
        per_day.join(dates, "date_key")
        .groupBy("day_of_week_number", "day_name")
        .agg(F.sum("_n").alias("facts"), F.sum("_scored").alias("_scored"), F.sum("_sum").alias("_sum"))
        .select(
            "day_of_week_number",
            "day_name",
            F.col("facts").cast("long").alias("facts"),
            (F.col("_sum") / F.col("_scored")).alias("avg_score"),
        )
    )


def fallback_label_share(winners: DataFrame) -> DataFrame:
    """Per feed: winners falling back to the unknown-author / unspecified-product labels."""
    return winners.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("author_name") == F.lit(UNKNOWN_AUTHOR)).alias("unknown_author"),
        F.count_if(F.col("product_name") == F.lit(UNSPECIFIED_PRODUCT)).alias("unspecified_product"),
    )


LATE_AFTER_MICROS = 30 * 24 * 3600 * 1_000_000


def late_feedback(staging: DataFrame) -> DataFrame:
    """Per feed: rows extracted more than 30 days after they were written."""
    late = (F.unix_micros("extracted_at") - F.unix_micros("source_created_at")) > F.lit(LATE_AFTER_MICROS)
    return (
        staging.groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        .withColumn("late_share", F.col("late_rows").cast("double") / F.col("rows"))
    )


def comment_date_drift(staging: DataFrame, winners: DataFrame, feed: str) -> DataFrame:
    """Items of one feed staged 2+ times: how their UTC event day moved."""
    rows = staging.where(F.col("source_name") == F.lit(feed)).select(
        "external_id", utc_day(F.col("source_created_at")).alias("day")
    )
    stats = (
        rows.groupBy("external_id")
        .agg(
            F.count(F.lit(1)).alias("staged_times"),
            F.count_distinct("day").alias("distinct_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("staged_times") >= 2)
    )
    fact_day = winners.where(F.col("source_name") == F.lit(feed)).select(
        "external_id", F.col("event_date").alias("fact_day")
    )
    return stats.join(fact_day, "external_id", "left")


def batch_inventory(staging: DataFrame) -> DataFrame:
    """One row per batch; ``late`` when an earlier-written batch of its feed is newer."""
    batches = staging.groupBy("batch_id").agg(
        F.first("source_name").alias("source_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("external_id").alias("distinct_ids"),
        F.min("extracted_at").alias("extracted_at"),
        F.min("staging_id").alias("min_staging_id"),
        F.max("staging_id").alias("max_staging_id"),
    )
    # The newest batch so far, first over whole blocks of batches in write order,
    # then inside each block, so that a feed with very many batches stays spread.
    numbered = dense_index(batches, ["source_name", "min_staging_id"], name="_place").withColumn(
        "_block", F.floor(F.col("_place") / BLOCK_ROWS)
    )
    earlier_blocks = Window.partitionBy("source_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy("source_name", "_block")
        .agg(F.max("extracted_at").alias("_newest"))
        .select("source_name", "_block", F.max("_newest").over(earlier_blocks).alias("_before_block"))
    )
    in_block = (
        Window.partitionBy("source_name", "_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    )
    newest_before = F.greatest("_before_block", F.max("extracted_at").over(in_block))
    return (
        numbered.join(blocks, ["source_name", "_block"], "left")
        .withColumn("late", F.coalesce(newest_before > F.col("extracted_at"), F.lit(False)))
        .select(*batches.columns, "late")
    )


def resent_changes(staging: DataFrame) -> DataFrame:
    """Items staged 2+ times: versions, batches, and whether text, score or day changed."""
    day = utc_day(F.col("source_created_at"))
    return (
        # Texts are told apart by digests, so that no shuffle carries them.
        staging.withColumn("_digest", text_digest(F.col("content")))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("_digest").alias("content_versions"),
            F.count("score").alias("_scored"),
            (F.min("score") < F.max("score")).alias("_scores_differ"),
            (F.min(day) < F.max(day)).alias("_days_differ"),
        )
        .where(F.col("versions") >= 2)
        .select(
            *ITEM_KEY,
            "versions",
            "batches",
            "content_versions",
            (F.coalesce("_scores_differ", F.lit(False)) | ((F.col("_scored") > 0) & (F.col("_scored") < F.col("versions")))).alias(
                "score_changed"
            ),
            F.coalesce("_days_differ", F.lit(False)).alias("event_moved"),
        )
    )


def unreferenced_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dimension members that no fact refers to (anti-joins on the keys)."""
    fact = tables["feedback_fact"]
    parts = []
    spec = [
        ("date", "dim_date", "date_key", F.date_format(F.col("full_date"), "yyyy-MM-dd")),
        ("source", "dim_source", "source_key", F.col("source_name")),
        ("author", "dim_author", "author_key", F.col("author_name")),
        ("product", "dim_product", "product_key", F.col("product_name")),
    ]
    for name, table, key, member in spec:
        used = fact.select(key).where(F.col(key).isNotNull()).distinct()
        parts.append(
            tables[table]
            .join(used, key, "left_anti")
            .select(F.lit(name).alias("dimension"), member.alias("member"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def author_name_variants(names: DataFrame) -> DataFrame:
    """Authors whose names differ only in case, spacing or Unicode form.

    ``names`` has one ``author_name`` per record.  Only distinct names are folded.
    """
    counted = names.groupBy("author_name").agg(F.count(F.lit(1)).alias("records"))
    folded = counted.withColumn("folded_name", fold_name(F.col("author_name")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded_name"))
    return folded.withColumn("variants", variants).where("variants > 1").select("author_name", "folded_name", "variants", "records")


def source_freshness(staging: DataFrame, runs: DataFrame, present: dt.datetime | None = None) -> DataFrame:
    """Per feed: the age of its newest extraction against the median gap between its runs.

    ``present`` defaults to the latest time in either table.  Numbers that
    cannot be computed are null, and so is ``overdue`` then.
    """
    newest = staging.groupBy("source_name").agg(F.max("extracted_at").alias("last_extraction"))
    # One row per feed and start: the run log is small next to what the runs stage.
    starts = runs.select("source_name", "started_at").distinct()
    before = F.lag("started_at").over(Window.partitionBy("source_name").orderBy("started_at"))
    gaps = starts.withColumn("gap", F.unix_micros("started_at") - F.unix_micros(before))
    usual = gaps.groupBy("source_name").agg(F.median("gap").alias("usual"), F.max("started_at").alias("last_start"))
    feeds = newest.join(usual, "source_name", "full_outer")
    if present is None:
        now = feeds.agg(F.greatest(F.max("last_extraction"), F.max("last_start")).alias("now"))
        feeds = feeds.crossJoin(F.broadcast(now))
    else:
        feeds = feeds.withColumn("now", F.lit(present))
    age = (F.unix_micros("now") - F.unix_micros("last_extraction")) / 1_000_000
    interval = F.col("usual") / 1_000_000
    return feeds.select(
        "source_name",
        "last_extraction",
        age.alias("age_seconds"),
        interval.alias("usual_interval_seconds"),
        (age > interval).alias("overdue"),
    )
