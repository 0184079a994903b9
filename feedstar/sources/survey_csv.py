"""Survey CSV files, bound by each file's own header.

Files of one feed may order their columns differently, add columns, or lack
optional ones, so a single read schema cannot bind them by position.  The
files are read as raw text cells (``multiLine`` keeps quoted line breaks and
reads each file in order within one task); each file's first record is its
header, and every other record is bound by looking its column names up in
that header.  A column absent from a file is NULL in its lines; a present but
empty cell is ``''``.  The result has the shape of the raw survey line table:
``file_name``, ``line_no`` (data lines from 1) and the survey columns as text.

Univocity detects each file's line separator.  Quoted line breaks are kept
exactly in LF files; pass ``line_sep="\\r\\n"`` for CRLF files whose quoted
values hold CRLF breaks that must survive unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.schemas import SURVEY_COLUMNS


def header_width(spark: SparkSession, paths: Sequence[str], delimiter: str, line_sep: str | None = None) -> int:
    """The most columns that any file's header can hold.

    The header is a file's first record, which may follow blank lines and span
    several.  A record with other than one cell comes back whole in the column
    for unfitting records; delimiters inside quotes only widen the result.
    """
    options = csv_options(delimiter, line_sep) | {"columnNameOfCorruptRecord": "_record", "columnPruning": "false"}
    records = spark.read.schema("_cell string, _record string").options(**options).csv(list(paths))
    cells = F.size(F.split("_record", F.concat(F.lit("\\Q"), F.lit(delimiter), F.lit("\\E"))))
    numbered = records.select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("place"),
        F.greatest(F.col("_cell").isNotNull().cast("int"), F.when(F.col("_record").isNotNull(), cells)).alias("cells"),
    )
    firsts = numbered.groupBy("path").agg(F.min_by("cells", "place").alias("cells"))
    return firsts.agg(F.max("cells")).first()[0] or 1


def raw_cells_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def csv_options(delimiter: str = ",", line_sep: str | None = None) -> dict[str, str]:
    opts = {
        "header": "false",
        "sep": delimiter,
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    if line_sep:
        opts["lineSep"] = line_sep
    return opts


def _file_name(path: Column) -> Column:
    """The last part of a file's URI; the whole URI when another file has the same last part."""
    last = F.regexp_extract(path, r"([^/]+)$", 1)
    shown = F.when(F.count(F.lit(1)).over(Window.partitionBy(last)) > 1, path).otherwise(last)
    return F.url_decode(F.replace(shown, F.lit("+"), F.lit("%2B")))


def bind_by_header(cells: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Bind raw cell rows to named columns using each file's first record.

    ``cells`` holds ``_c0..`` text cells, ``file_path`` and ``_row`` (row
    order within the file, increasing).  Returns ``(lines, files)``: the
    bound data lines, and one row per file with its header.
    """
    width = len([c for c in cells.columns if c.startswith("_c")])
    values = F.array(*[F.col(f"_c{i}") for i in range(width)])
    rows = cells.select("file_path", "_row", values.alias("_cells"))
    files = rows.groupBy("file_path").agg(F.min_by(F.struct("_row", "_cells"), F.col("_row")).alias("_h")).select(
        "file_path",
        F.col("_h._row").alias("_header_row"),
        F.transform(F.col("_h._cells"), lambda c: F.btrim(c, F.lit(" "))).alias("header"),
        _file_name(F.col("file_path")).alias("file_name"),
    )
    joined = rows.join(files, "file_path").where(F.col("_row") > F.col("_header_row"))
    bound = []
    for name in columns:
        idx = F.array_position(F.col("header"), F.lit(name))
        bound.append(F.when(idx > 0, F.coalesce(F.element_at(F.col("_cells"), idx.cast("int")), F.lit(""))).alias(name))
    lines = joined.select(
        "file_name",
        (F.col("_row") - F.col("_header_row")).cast("int").alias("line_no"),
        *bound,
    )
    return lines, files.select("file_name", "header")


def read_cells(spark: SparkSession, paths: str | Sequence[str], delimiter: str = ",", line_sep: str | None = None) -> DataFrame:
    """Raw text cells of CSV files with their path and in-file row order.

    The row order comes from ``monotonically_increasing_id`` taken right at
    the scan, before any shuffle: with ``multiLine`` a file is one split, so
    its records are consecutive and in file order within one partition.
    The result is checkpointed so that the order is read only once.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(raw_cells_schema(header_width(spark, paths, delimiter, line_sep))).options(**csv_options(delimiter, line_sep)).csv(paths)
    return df.select("*", F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("_row"))


def read_survey_csv(
    spark: SparkSession, paths: str | Sequence[str], delimiter: str = ",", line_sep: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Survey lines of the given CSV files (or folders), and the files' headers."""
    from feedstar.session import work_root

    work_root(spark)
    cells = read_cells(spark, paths, delimiter, line_sep).checkpoint(eager=True)
    return bind_by_header(cells)
