"""Surrogate key assignment and a plugged-in feed. Names are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedstar.feeds import Feed, stage_feed
from feedstar.operators.keys import assign_surrogate_keys
from feedstar.sources.staging_store import StagingStore

T0 = dt.datetime(2026, 8, 10, 12, 0, tzinfo=dt.timezone.utc)


def test_assign_surrogate_keys_keeps_and_extends(spark):
    existing = spark.createDataFrame([("Ada", 3), ("Bo", 7)], "author_name string, author_key bigint")
    incoming = spark.createDataFrame([("Ada",), ("Cy",), ("Di",), ("ada",)], "author_name string")
    got = {r.author_name: (r.author_key, r.is_new)
           for r in assign_surrogate_keys(existing, incoming, ["author_name"], "author_key").collect()}
    assert got["Ada"] == (3, False)
    new_keys = [got[n][0] for n in ("Cy", "Di", "ada")]
    assert all(got[n][1] for n in ("Cy", "Di", "ada"))
    assert sorted(new_keys) == [8, 9, 10]


def test_custom_feed_is_staged_like_the_others(spark, scratch):
    def records(session):
        rows = [("Kiosk", "K1", "Eva", "bien", 5, T0, "north"), ("Kiosk", "K2", "", "", None, T0, "north"),
                ("Kiosk", "K3", "Fer", "mal", 1, T0, "south")]
        df = session.createDataFrame(
            rows, "source_type string, external_id string, author_name string, content string, score int, "
                  "source_created_at timestamp, site string")
        return df.select(
            "source_type", F.lit("KioskSurvey").alias("source_name"), "external_id", "author_name", "content",
            F.col("score").cast("decimal(5,2)").alias("score"), "source_created_at",
            F.create_map(F.lit("area"), F.col("site")).alias("metadata"), "site",
        )

    store = StagingStore(spark, os.path.join(scratch, "staging"))
    log = stage_feed(spark, Feed("KioskSurvey", records, unit="site", order=["external_id"]), store, T0, "run")
    assert {(r.unit, r.records) for r in log.collect()} == {("north", 2), ("south", 1)}
    staged = store.read().orderBy("staging_id").collect()
    assert [r.external_id for r in staged] == ["K1", "K2", "K3"]
    assert len({r.batch_id for r in staged}) == 2 and staged[0].source_name == "KioskSurvey"
