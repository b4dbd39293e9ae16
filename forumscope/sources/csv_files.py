"""Read and write CSV in the RFC 4180 dialect used by spreadsheets and pandas.

Spark's defaults escape quotes with a backslash, trim fields and end a record at any line break.
With the options here, text round-trips unchanged, except that an empty string becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forumscope.records import RECORD_FIELDS, RECORD_SCHEMA
from forumscope.sources import files
from forumscope.sources.tables import require_columns

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, so NUL characters next to a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header, overwriting any previous output."""
    mode = files.resolve_save_mode(df.sparkSession, path, replace=True)
    df.write.csv(path, mode, emptyValue="", lineSep="\n", **_DIALECT)


def _read_with_schema(
    spark: SparkSession, path: str | list[str], schema: StructType | None
) -> DataFrame:
    # Without enforceSchema=False, Spark applies the schema by position and ignores the header.
    return spark.read.csv(path, schema, multiLine=True, enforceSchema=False, **_DIALECT)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files. Without a ``schema`` the types are inferred, which takes a second pass.

    With a schema, columns are selected by header name. Reading fails if a column is missing or
    the files have different headers.
    """
    if schema is None:
        return spark.read.csv(path, multiLine=True, inferSchema=True, **_DIALECT)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = _read_with_schema(spark, path, None)
    require_columns(raw_df, target_schema.names, str(path))
    fields = [
        target_schema[f.name] if f.name in target_schema.names else f
        for f in raw_df.schema
    ]
    return _read_with_schema(spark, path, StructType(fields)).select(
        *(f"`{n}`" for n in target_schema.names)
    )


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back with the same schema."""
    write_csv(df, path)
    return _read_with_schema(df.sparkSession, path, df.schema)


def write_records_csv(records: DataFrame, path: str) -> None:
    """Write the twelve record columns using their CSV header names."""
    columns = [F.col(field.column).alias(field.csv_header) for field in RECORD_FIELDS]
    write_csv(records.select(*columns), path)


def read_records_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the twelve record columns by CSV header name, regardless of column order."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    csv_fields = [
        StructField(f.csv_header, schema[f.column].dataType) for f in RECORD_FIELDS
    ]
    return read_csv(spark, path, StructType(csv_fields)).toDF(*schema.names)
