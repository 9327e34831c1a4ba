"""Ranking and calendar helpers shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F


def rank_by_recency(df: DataFrame, key: str = "symbol", order_col: str = "date") -> DataFrame:
    """Add ``r``: rank of each row within its key, newest first; ties share a rank.

    Filters on ``r`` directly above this let Spark insert a per-partition
    group limit before the shuffle, so only the top rows per key move.
    """
    w = Window.partitionBy(key).orderBy(F.desc(order_col))
    return df.withColumn("r", F.rank().over(w))


def year_of(as_of=None):
    """(first day, first day of next year) of the calendar year of ``as_of``.

    ``as_of`` is a date, ISO text, or None for the session's current date.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    start = F.trunc(day, "year")
    return start, F.add_months(start, 12)


def top_k_per_group(df: DataFrame, group: str | list[str], order, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a list of sort columns),
    numbered without gaps. The filter right above the window lets Spark keep
    only k rows per group and partition before shuffling."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
