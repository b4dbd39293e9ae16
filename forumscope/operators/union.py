"""Union DataFrames with different schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StructType

from forumscope.operators.numbering import number_rows


def _find_conflicting_columns(dfs: Sequence[DataFrame]) -> set[str]:
    types_by_column: dict[str, dict[str, DataType]] = defaultdict(dict)
    for df in dfs:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                types_by_column[field.name][
                    field.dataType.simpleString()
                ] = field.dataType
    return {
        name
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
        and not all(isinstance(dtype, NumericType) for dtype in dtypes.values())
    }


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree, because a linear chain re-analyses the growing plan at every step."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return _balanced_union(dfs[:mid]).unionByName(
        _balanced_union(dfs[mid:]), allowMissingColumns=True
    )


def union_tables(
    spark: SparkSession, dfs: Sequence[DataFrame], row_number: str | None = None
) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null.

    Numeric types are widened as needed, and other conflicting types are cast to string. If given,
    ``row_number`` names a new column that numbers the rows from 0, in the order of ``dfs``.
    """
    conflicting_cols = _find_conflicting_columns(dfs)

    def align_types(df: DataFrame) -> DataFrame:
        cols_to_cast = conflicting_cols.intersection(df.columns)
        return df.withColumns(
            {name: F.col(f"`{name}`").cast("string") for name in cols_to_cast}
        )

    unioned = (
        _balanced_union([*map(align_types, dfs)])
        if dfs
        else spark.createDataFrame([], StructType())
    )
    return number_rows(unioned, row_number) if row_number else unioned
