"""Small staging histories built by the tests.

The two-run fixture: run 1 extracted at 2026-08-10T12:00Z, run 2 at
2026-08-11T12:00Z; seven staged rows that exercise trimming, fallbacks, the
UTC midnight crossing, the winner tie-break, rounding, per-feed identity, the
post label and comment re-timing.  All names and texts are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from feedstar.schemas import STAGING

UTC = dt.timezone.utc
RUN1 = dt.datetime(2026, 8, 10, 12, 0, tzinfo=UTC)
RUN2 = dt.datetime(2026, 8, 11, 12, 0, tzinfo=UTC)
SURVEYS = ("Csv", "InternalSurveyCsv")
REVIEWS = ("RelationalDatabase", "PostgreSqlReviews")
COMMENTS = ("RestApi", "RestApiComments")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def row(staging_id, run, feed, external_id, author, score, created, metadata, content=None):
    extracted = RUN1 if run == 1 else RUN2
    return (
        staging_id,
        f"batch-{run}-{feed[1]}",
        f"{staging_id:032x}",
        feed[0],
        feed[1],
        external_id,
        author,
        content if content is not None else f"text {staging_id}",
        None if score is None else Decimal(score),
        created,
        extracted,
        metadata,
    )


RUN1_ROWS = [
    row(1, 1, SURVEYS, "E1", " Ada ", "5.00", ts("2026-07-31T22:30:00-04:00"), {"area": "Sales", "channel": "web"}),
    row(2, 1, SURVEYS, "E2", "", "9.00", ts("2024-02-29T10:00:00Z"), {"area": "", "channel": "web"}),
    row(3, 1, SURVEYS, "E2", "ada", "4.01", ts("2026-08-02T00:00:00Z"), {"area": " Sales ", "channel": "web"}),
    row(4, 1, REVIEWS, "E1", "Ada", "3.00", ts("2025-12-31T23:59:59Z"), {"product": "Kit", "area": "Sales"}),
    row(5, 1, COMMENTS, "7", "\tAda", None, RUN1, {"postId": "3", "contact": None}),
]
RUN2_ROWS = [
    row(6, 2, SURVEYS, "E1", "Bea", "2.00", ts("2026-07-01T00:00:00Z"), {"area": "Support", "channel": "web"}),
    row(7, 2, COMMENTS, "7", "\tAda", None, RUN2, {"postId": "3", "contact": None}),
]


def staging(spark: SparkSession, rows):
    return spark.createDataFrame(rows, STAGING)
