"""Comments feed: strict decoding of raw API responses and the row cap.

A response is the unit of the feed.  It succeeds when the HTTP status is 200
and the body is the JSON literal ``null`` or ``[]`` (no rows), or a JSON
array of objects that all carry a non-NULL ``id`` (a number, possibly
quoted), ``name`` and ``body``; key names match in any case.  Anything else
-- another status, no body, an object instead of an array, truncated JSON, a
missing id -- fails the response.

Bodies are decoded by ``from_json`` into string maps inside the JVM, one
response per row; only the elements of good responses are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.parse import json_field
from feedstar.schemas import COMMENT_FEED, COMMENT_TYPE, SCORE

# Comments kept per response by default (the API row cap).
DEFAULT_CAP = 25

# A body is decoded as the only element of an array and as the only field of an
# object.  That tells the literal ``null`` from an unreadable body, and nothing
# after the value fits both: what closes the array early does not close the object.
_ELEMENT, _FIELD = "array<array<map<string,string>>>", "map<string,array<map<string,string>>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Per response: decoded ``items`` (NULL when unusable), ``succeeded`` and ``error``.

    Responses may bring a ``request_error``, the message of a request that gave no usable answer.
    """
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _ELEMENT, _STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")), _FIELD, _STRICT)
    one_value = F.coalesce((F.size(bodies) == 1) & (F.size(field) == 1), F.lit(False))
    items = F.get(bodies, 0)
    is_null_literal = one_value & items.isNull()
    is_array = one_value & items.isNotNull()

    def element_ok(e):
        return (
            e.isNotNull()
            & json_field(e, "id").try_cast("int").isNotNull()
            & json_field(e, "name").isNotNull()
            & json_field(e, "body").isNotNull()
        )

    all_ok = F.forall(items, element_ok)
    status_ok = F.col("http_status") == F.lit(200)
    succeeded = status_ok & F.col("body").isNotNull() & (is_null_literal | (is_array & all_ok))
    error = (
        F.when(~status_ok | F.col("http_status").isNull(), F.format_string("HTTP status %s", F.col("http_status")))
        .when(F.col("body").isNull(), F.lit("empty response body"))
        .when(~is_null_literal & ~is_array, F.lit("body is not a JSON array"))
        .when(~is_null_literal & ~all_ok, F.lit("an element lacks id, name or body"))
    )
    if "request_error" in responses.columns:
        error = F.coalesce("request_error", error)
    return responses.select(
        "response_id",
        "endpoint",
        "requested_at",
        F.coalesce(succeeded, F.lit(False)).alias("succeeded"),
        F.when(succeeded & ~is_null_literal, items).alias("items"),
        F.when(~F.coalesce(succeeded, F.lit(False)), F.coalesce(error, F.lit("invalid response"))).alias("error"),
    )


def parse_comment_responses(decoded: DataFrame) -> DataFrame:
    """One row per element of each good response, with its 0-based position."""
    good = decoded.where(F.col("succeeded") & F.col("items").isNotNull())
    exploded = good.select("response_id", "requested_at", F.posexplode("items").alias("position", "item"))
    item = F.col("item")
    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        json_field(item, "postId").try_cast("int").alias("post_id"),
        json_field(item, "id").try_cast("int").alias("comment_id"),
        json_field(item, "name").alias("name"),
        json_field(item, "email").alias("email"),
        json_field(item, "body").alias("body"),
        "requested_at",
    )


def take_first(parsed: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """The first ``n`` elements of each response in array order (none if n <= 0)."""
    return parsed.where(F.col("position") < F.lit(max(n, 0)))


def response_records(decoded: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """Per response: succeeded and records = min(n, array length) when good."""
    length = F.coalesce(F.size("items"), F.lit(0))
    records = F.when(F.col("succeeded"), F.least(length, F.lit(max(n, 0)))).otherwise(F.lit(0))
    return decoded.select("response_id", "succeeded", records.cast("long").alias("records"), "error")


def normalize_comments(kept: DataFrame) -> DataFrame:
    """Kept comments as canonical records: no score, the response time as event time."""
    return kept.select(
        "response_id",
        "position",
        F.lit(COMMENT_TYPE).alias("source_type"),
        F.lit(COMMENT_FEED).alias("source_name"),
        F.col("comment_id").cast("string").alias("external_id"),
        F.col("name").alias("author_name"),
        F.col("body").alias("content"),
        F.lit(None).cast(SCORE).alias("score"),
        F.col("requested_at").alias("source_created_at"),
        F.col("post_id").cast("string").alias("post_id"),
        F.col("email").alias("contact"),
    )


def comment_canonical(normalized: DataFrame) -> DataFrame:
    """Normalized comments with the metadata map (``postId``, ``contact``)."""
    return normalized.withColumn(
        "metadata", F.create_map(F.lit("postId"), F.col("post_id"), F.lit("contact"), F.col("contact"))
    ).drop("post_id", "contact")
