"""Time-ordered window functions per key that handle skew by splitting hot keys across tasks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumscope.functions.times import EPOCH, format_interval, timestamp_ntz_literal
from forumscope.operators.keyed import HOT_KEY_ROWS, hot_keys

SLICE_DURATION = timedelta(minutes=10)


@dataclass(frozen=True)
class Timeline:
    """Windows partitioned by ``key`` and ordered by ``time``. Rows must be unique on that pair.

    Rows of a hot key are split into short time slices. Each slice is a separate window partition,
    and values from earlier slices are carried forward through an aggregate with one row per slice.
    """

    key: str
    time: str
    hot_keys: tuple = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: str, time: str, hot_key_rows: int = HOT_KEY_ROWS
    ) -> Timeline:
        """Create a timeline with the hot keys of ``df``. They affect partitioning, not results."""
        return cls(key, time, hot_keys(df, key, hot_key_rows))

    def with_previous(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Add a ``previous`` struct with the time and ``columns`` of the key's previous row."""
        row_struct = F.struct(self.time, *columns)
        return self._max_so_far(
            df, row_struct, F.lag(row_struct).over(self._window()), "previous"
        )

    def with_running_max(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add the running maximum of ``value_col`` per key, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._max_so_far(
            df, F.col(value_col), F.max(value_col).over(running_window), name
        )

    def _window(self) -> WindowSpec:
        partition_cols = [self.key, "_slice"] if self.hot_keys else [self.key]
        return Window.partitionBy(*partition_cols).orderBy(self.time)

    def _max_so_far(
        self, df: DataFrame, value: Column, slice_result: Column, name: str
    ) -> DataFrame:
        """Add the greater of ``slice_result`` and the maximum ``value`` in the key's earlier slices."""
        if not self.hot_keys:
            return df.withColumn(name, slice_result)
        is_hot = F.col(self.key).isin(*self.hot_keys)
        slice_start = F.window(self.time, format_interval(SLICE_DURATION))["start"]
        sliced = df.withColumn(
            "_slice",
            F.when(is_hot, slice_start).otherwise(timestamp_ntz_literal(EPOCH)),
        )
        slice_window = Window.partitionBy(self.key).orderBy("_slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_max = (
            sliced.filter(is_hot)
            .groupBy(self.key, "_slice")
            .agg(F.max(value).alias("_largest"))
            .select(
                self.key,
                "_slice",
                F.max("_largest").over(preceding_window).alias("_carried"),
            )
        )
        return (
            sliced.withColumn(name, slice_result)
            .join(preceding_max, [self.key, "_slice"], "left")
            .select(*df.columns, F.greatest(name, "_carried").alias(name))
        )
