"""Author and product labels resolved from raw staging values.

Names are only trimmed of U+0020 spaces: tabs, no-break spaces, case and
Unicode form all stay as they are, so ``Ada`` and ``ada`` are two authors.
The Spanish fallback labels are data, kept as defaults and overridable.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Label for a blank author name.
UNKNOWN_AUTHOR = "Autor desconocido"
# Label for feedback without product, area or post id.
UNSPECIFIED_PRODUCT = "No especificado"
# Prefix of the product label built from a comment's post id.
POST_LABEL_PREFIX = "Publicación "


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only (SQL ``TRIM``)."""
    return F.btrim(col, F.lit(" "))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or NULL when the trimmed text is empty."""
    trimmed = trim_spaces(col)
    return F.when(trimmed != F.lit(""), trimmed)


def resolve_author(author: Column, unknown: str = UNKNOWN_AUTHOR) -> Column:
    """The trimmed author, or the unknown-author label when blank or NULL."""
    return F.coalesce(blank_to_null(author), F.lit(unknown))


def metadata_value(metadata: Column, key: str) -> Column:
    """``metadata ->> key``: the value, NULL when the key is absent."""
    return F.try_element_at(metadata, F.lit(key))


def resolve_product(
    metadata: Column,
    unspecified: str = UNSPECIFIED_PRODUCT,
    post_prefix: str = POST_LABEL_PREFIX,
) -> Column:
    """First non-blank of product, area and the post label, else unspecified."""
    post = blank_to_null(metadata_value(metadata, "postId"))
    return F.coalesce(
        blank_to_null(metadata_value(metadata, "product")),
        blank_to_null(metadata_value(metadata, "area")),
        F.concat(F.lit(post_prefix), post),
        F.lit(unspecified),
    )


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with every letter and its accents as one character where there is one (NFC)."""
    return names.str.normalize("NFC")


def fold_name(name: Column) -> Column:
    """A name without differences in case, white space and Unicode form; accents still count."""
    return composed(F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " "))))
