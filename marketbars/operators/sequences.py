"""Fixed-length look-back windows over each symbol's series, built in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def lookback_windows(series: DataFrame, value: str, lookback: int, key: str = "symbol",
                     order_col: str = "date") -> DataFrame:
    """Add ``features``: the ``lookback`` values of the rows just before each
    row, oldest first; rows with fewer predecessors get a shorter array.

    Frames count rows, not days. The window clusters rows by key, so grouped
    Python work on the result reuses that partitioning without a shuffle.
    """
    w = Window.partitionBy(key).orderBy(order_col).rowsBetween(-lookback, -1)
    return series.withColumn("features", F.collect_list(value).over(w))
