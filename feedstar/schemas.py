"""Declared schemas of the feeds, the staging history and the warehouse tables.

The schemas are fixed and never inferred.  Every column the warehouse loads is
listed here, so a reader of a table that does not exist yet gets an empty
DataFrame of the right shape instead of an error (first run == rerun).
"""

from __future__ import annotations

from pyspark.sql import types as T

SCORE = T.DecimalType(5, 2)
METADATA = T.MapType(T.StringType(), T.StringType(), True)

# Feed names and types, as stored in staging and in the source dimension.
SURVEY_FEED = "InternalSurveyCsv"
REVIEW_FEED = "PostgreSqlReviews"
COMMENT_FEED = "RestApiComments"
SURVEY_TYPE = "Csv"
REVIEW_TYPE = "RelationalDatabase"
COMMENT_TYPE = "RestApi"


def _fields(*spec: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


# The canonical record every feed produces (record_id is added when staging).
CANONICAL = _fields(
    ("source_type", T.StringType(), False),
    ("source_name", T.StringType(), False),
    ("external_id", T.StringType(), False),
    ("author_name", T.StringType(), False),
    ("content", T.StringType(), False),
    ("score", SCORE, True),
    ("source_created_at", T.TimestampType(), False),
    ("metadata", METADATA, False),
)

STAGING = _fields(
    ("staging_id", T.LongType(), False),
    ("batch_id", T.StringType(), False),
    ("record_id", T.StringType(), False),
    ("source_type", T.StringType(), False),
    ("source_name", T.StringType(), False),
    ("external_id", T.StringType(), False),
    ("author_name", T.StringType(), False),
    ("content", T.StringType(), False),
    ("score", SCORE, True),
    ("source_created_at", T.TimestampType(), False),
    ("extracted_at", T.TimestampType(), False),
    ("metadata", METADATA, False),
)

STAGING_REQUIRED = [f.name for f in STAGING.fields if not f.nullable]

DIM_DATE = _fields(
    ("date_key", T.IntegerType(), False),
    ("full_date", T.DateType(), False),
    ("day_number", T.ShortType(), False),
    ("month_number", T.ShortType(), False),
    ("month_name", T.StringType(), False),
    ("quarter_number", T.ShortType(), False),
    ("year_number", T.ShortType(), False),
    ("day_of_week_number", T.ShortType(), False),
    ("day_name", T.StringType(), False),
    ("is_weekend", T.BooleanType(), False),
)

DIM_SOURCE = _fields(
    ("source_key", T.LongType(), False),
    ("source_name", T.StringType(), False),
    ("source_type", T.StringType(), False),
    ("created_at", T.TimestampType(), False),
)

DIM_AUTHOR = _fields(
    ("author_key", T.LongType(), False),
    ("author_name", T.StringType(), False),
    ("created_at", T.TimestampType(), False),
    ("updated_at", T.TimestampType(), False),
)

DIM_PRODUCT = _fields(
    ("product_key", T.LongType(), False),
    ("product_name", T.StringType(), False),
    ("created_at", T.TimestampType(), False),
    ("updated_at", T.TimestampType(), False),
)

# The fact.  The two winner_* columns are lineage: they record which staging
# row a fact came from, so that an incremental load never lets an older
# version replace a newer one.
FACT = _fields(
    ("feedback_key", T.LongType(), False),
    ("source_name", T.StringType(), False),
    ("external_id", T.StringType(), False),
    ("content", T.StringType(), False),
    ("score", SCORE, True),
    ("event_date", T.DateType(), False),
    ("loaded_at", T.TimestampType(), False),
    ("date_key", T.IntegerType(), True),
    ("source_key", T.LongType(), True),
    ("author_key", T.LongType(), True),
    ("product_key", T.LongType(), True),
    ("winner_extracted_at", T.TimestampType(), True),
    ("winner_staging_id", T.LongType(), True),
)

# The fact columns written before the four keys existed.
LEGACY_FACT = _fields(*[(f.name, f.dataType, f.nullable) for f in FACT.fields[:7]])

# Warehouse table -> (schema, surrogate or primary key, natural key columns).
WAREHOUSE_TABLES = {
    "dim_date": (DIM_DATE, "date_key", ["full_date"]),
    "dim_source": (DIM_SOURCE, "source_key", ["source_name"]),
    "dim_author": (DIM_AUTHOR, "author_key", ["author_name"]),
    "dim_product": (DIM_PRODUCT, "product_key", ["product_name"]),
    "feedback_fact": (FACT, "feedback_key", ["source_name", "external_id"]),
}

# Fact key column -> (dimension table, dimension key column).
FACT_FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "source_key": ("dim_source", "source_key"),
    "author_key": ("dim_author", "author_key"),
    "product_key": ("dim_product", "product_key"),
}

REVIEW_COLUMNS = ["review_id", "author_name", "review_text", "score", "created_at", "product_name"]

REVIEWS = _fields(
    ("review_id", T.StringType(), False),
    ("author_name", T.StringType(), False),
    ("review_text", T.StringType(), False),
    ("score", SCORE, False),
    ("created_at", T.TimestampType(), False),
    ("product_name", T.StringType(), False),
)

SURVEY_COLUMNS = ["survey_id", "participant", "comment", "score", "created_at", "area", "channel"]
