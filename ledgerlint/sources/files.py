"""Reading export files straight from a folder, and raw-text conversion.

``read_workbooks`` lists a folder of workbooks with Spark's ``binaryFile`` source
and decodes them on executors (one file per task); only sheet names and headers
reach the driver. ``read_csv_inferred`` uses Spark's CSV reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerlint.sources.exports import export_rows

INFERRED_TYPES = ("bigint", "double", "boolean", "date", "timestamp_ntz")


class MissingSheetError(ValueError):
    """A requested sheet is in none of the workbooks."""


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """One all-text DataFrame per sheet name across a folder of ``.xlsx`` files.

    The first row of each sheet is its header (sanitized); sheets of the same name
    in several files are combined by column name, missing columns as NULL. Raises
    when a requested sheet is in no workbook.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(path)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            F.lit("xlsx").alias("file_format"),
            "content",
        )
    )
    rows = export_rows(files, {s: s for s in sheets} if sheets else None, headers=True)
    # Sheet names and their column names are the only values collected.
    layout: dict[str, set[str]] = {}
    for r in rows.select("sheet_name", F.explode(F.map_keys("cells")).alias("c")).distinct().collect():
        layout.setdefault(r["sheet_name"], set()).add(r["c"])
    if sheets:
        missing = [s for s in sheets if s not in layout]
        if missing:
            raise MissingSheetError(f"sheets {missing} are in no workbook under {path}")
    return {
        name: rows.where((F.col("sheet_name") == F.lit(name)) & (F.col("row_number") > 1)).select(
            *[F.col("cells")[c].alias(c) for c in sorted(cols)]
        )
        for name, cols in layout.items()
        if not sheets or name in sheets
    }


def as_raw_text(df: DataFrame) -> DataFrame:
    """Every value as text; NULL and floating NaN become NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def _fits(column: str, kind: str) -> Column:
    """Whether a text value reads as the type without losing any of it: a date with a time is no date."""
    fits = F.col(column).try_cast(kind).isNotNull()
    return fits & ~F.trim(column).rlike("[T :]") if kind == "date" else fits


def inferred_types(df: DataFrame) -> dict[str, str]:
    """For each text column the narrowest of bigint, double, boolean, date or timestamp that all its
    present values take; string if there is none, or no value. One pass."""
    present = [F.count(F.col(c)).alias(f"{c}__present") for c in df.columns]
    checks = [F.count_if(_fits(c, t)).alias(f"{c}__{t}") for c in df.columns for t in INFERRED_TYPES]
    stats = df.agg(*present, *checks).first()
    kinds = {c: [t for t in INFERRED_TYPES if 0 < stats[f"{c}__present"] == stats[f"{c}__{t}"]] for c in df.columns}
    return {c: (fitting or ["string"])[0] for c, fitting in kinds.items()}


def infer_types(df: DataFrame) -> DataFrame:
    """Casts each text column to its inferred type."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in inferred_types(df).items()])


def read_csv_inferred(spark: SparkSession, path: str, na_values: Sequence[str] = ("", "NA")) -> DataFrame:
    """A CSV folder with a header, quoted fields spanning lines, ``na_values`` as NULL
    and column types inferred from the values."""
    text = (
        spark.read.options(header="true", multiLine="true", escape='"', inferSchema="false")
        .csv(path)
    )
    nulls = [v for v in na_values]
    cleaned = text.select(*[F.when(~F.col(c).isin(nulls), F.col(c)).alias(c) for c in text.columns])
    return infer_types(cleaned)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file or folder with a header, read with declared column types.

    No type is guessed: a text column keeps each non-empty text exactly, with outer white space, quotes, line
    breaks, leading zeros and words such as ``NA``; an empty field is NULL. A header with other names, or a
    value that does not fit its type, fails the read.
    """
    return (
        spark.read.schema(schema)
        .options(header="true", enforceSchema="false", multiLine="true", lineSep="\n", escape='"', mode="FAILFAST")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", nullValue="", emptyValue="")
        .csv(path)
    )
