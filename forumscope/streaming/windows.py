"""Event-time windows on a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.times import ntz_to_timestamp, format_interval


def with_window(
    df: DataFrame,
    time_col: str,
    duration: timedelta,
    slide: timedelta,
    max_lateness: timedelta | None,
) -> DataFrame:
    """Replace ``time_col`` with a ``window`` column, emitting each row once per matching window.

    ``max_lateness`` sets a watermark: Spark evicts windows that far behind the latest event time
    and drops their late rows. Without it, all late data is accepted and window state never expires.
    """
    events_df = df.withColumn("_instant", ntz_to_timestamp(time_col))
    if max_lateness is not None:
        events_df = events_df.withWatermark("_instant", format_interval(max_lateness))
    window = F.window("_instant", format_interval(duration), format_interval(slide))
    return events_df.withColumn("window", window).drop("_instant", time_col)
