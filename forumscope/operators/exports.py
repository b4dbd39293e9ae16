"""Merge by header name, audit and infer column types of CSV exports stored one file per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.binding import with_pushdown_barrier
from forumscope.functions.csv_text import (
    csv_records,
    has_unclosed_quote,
    raw_cells,
    unquote,
)
from forumscope.functions.numbers import (
    DECIMAL,
    INTEGER,
    extract_number,
    parse_whole_number,
)
from forumscope.operators.numbering import number_rows
from forumscope.records import CSV_HEADERS, RECORD_FIELDS, RecordField

MERGED_FIELDS = (*RECORD_FIELDS, RecordField("percentage", "string", "percentage"))
MERGED_SCHEMA = "row_no bigint, file_id bigint, " + ", ".join(
    f"{field.column} {field.data_type}" for field in MERGED_FIELDS
)
# Ordered from narrowest to widest. A column's inferred type is the widest type among its cells.
CELL_TYPES = ("empty", "bigint", "double", "string")


def parse_files(export_files: DataFrame) -> DataFrame:
    """Return one row per record, with its file's ``header``, its raw ``cells`` and any ``defect``.

    A file without records still produces one row, with a null ``record``.
    """
    first_line = F.transform(F.slice("lines", 1, 1), raw_cells)
    header_cells = F.flatten(
        F.filter(first_line, lambda cells: ~has_unclosed_quote(cells))
    )
    records = F.posexplode_outer(F.slice("lines", 2, F.array_size("lines")))
    is_ragged = F.array_size("cells") != F.array_size("header")
    invalid_reason = F.when(has_unclosed_quote("cells"), "open_quote").when(
        is_ragged, "wrong_cell_count"
    )
    return (
        export_files.withColumn("lines", csv_records("content"))
        .withColumn("header", F.transform(header_cells, unquote))
        .select("file_id", "file_name", "header", records.alias("position", "record"))
        .withColumn("cells", with_pushdown_barrier(raw_cells("record")))
        .withColumn("defect", invalid_reason)
    )


def _is_well_formed() -> Column:
    return F.isnotnull("record") & F.isnull("defect")


def _get_cell_value(header_name: str) -> Column:
    """Return the value for ``header_name``, or null if it is empty or the column is missing."""
    index = (F.array_position("header", header_name) - 1).cast("int")
    return F.nullif(F.get("values", index), F.lit(""))


def _with_values(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "values", F.when(_is_well_formed(), F.transform("cells", unquote))
    )


def find_malformed_records(export_files: DataFrame) -> DataFrame:
    """Return the records that :func:`merge_files` drops, with their file, position and defect."""
    malformed = parse_files(export_files).dropna(subset="defect")
    return malformed.select("file_id", "file_name", "position", "defect", "record")


def merge_files(export_files: DataFrame) -> DataFrame:
    """Merge well-formed records, cast to the declared types and numbered by file and position."""
    columns = [
        (
            parse_whole_number(_get_cell_value(name))
            if data_type == "bigint"
            else _get_cell_value(name)
        ).alias(column)
        for column, data_type, name in MERGED_FIELDS
    ]
    # Sorting files before exploding also orders their records, and is cheaper than sorting after.
    sorted_files = export_files.repartitionByRange("file_id").sortWithinPartitions(
        "file_id"
    )
    records = _with_values(parse_files(sorted_files).filter(_is_well_formed()))
    return number_rows(records.select("file_id", *columns), "row_no")


def audit_files(export_files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, and its valid and invalid record counts."""
    numeric_cells = [
        _get_cell_value(field.csv_header)
        for field in RECORD_FIELDS
        if field.data_type == "bigint"
    ]
    has_invalid_number = F.exists(
        F.array(*numeric_cells),
        lambda cell: cell.isNotNull() & parse_whole_number(cell).isNull(),
    )
    counts = (
        _with_values(parse_files(export_files))
        .groupBy("file_id", "header")
        .agg(
            F.count_if(_is_well_formed()).alias("n_good"),
            F.count("defect").alias("n_malformed"),
            F.count_if(has_invalid_number).alias("n_bad_numbers"),
        )
    )
    return counts.select(
        "file_id",
        F.array_except(F.lit(list(CSV_HEADERS)), "header").alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*CSV_HEADERS)).alias(
            "extra_columns"
        ),
        "n_good",
        "n_malformed",
        "n_bad_numbers",
    )


def infer_column_types(export_files: DataFrame) -> DataFrame:
    """Infer each column's type across all files, and count files whose inferred type differs."""
    value = F.coalesce(F.get("values", F.col("index")), F.lit(""))
    type_rank = (
        F.when(value == "", CELL_TYPES.index("empty"))
        .when(~value.rlike(rf"\A{DECIMAL}\z"), CELL_TYPES.index("string"))
        .when(
            extract_number(value, rf"\A({INTEGER})\z").isNull(),
            CELL_TYPES.index("double"),
        )
        .otherwise(CELL_TYPES.index("bigint"))
    )
    file_stats = (
        _with_values(parse_files(export_files))
        .select(
            "file_id", "values", F.posexplode("header").alias("index", "column_name")
        )
        .groupBy("file_id", "column_name")
        .agg(F.count_if(value != "").alias("n_values"), F.max(type_rank).alias("width"))
    )
    # The overall type is the widest, so differing files = non-empty files - files of that type.
    file_counts_by_type = F.array(
        *(F.count_if(F.col("width") == rank) for rank in range(len(CELL_TYPES)))
    )
    n_narrower = F.count_if(F.col("width") > 0) - F.get(
        file_counts_by_type, F.max("width")
    )
    return file_stats.groupBy("column_name").agg(
        F.count("*").alias("n_files"),
        F.sum("n_values").alias("n_values"),
        F.get(F.lit(list(CELL_TYPES)), F.max("width")).alias("inferred_type"),
        F.greatest(n_narrower, F.lit(0)).alias("n_differing"),
    )
