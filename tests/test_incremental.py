"""Incremental maintenance of stocks_historical equals a full rebuild."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketbars.session import new_work_dir
from marketbars.sinks.versions import VersionedTable


class Stopped(Exception):
    """Stands for the loss of the process in the middle of a load."""


def _replay_brute_force(raw_pd: pd.DataFrame) -> set:
    accepted, last = set(), {}
    raw_pd = raw_pd[raw_pd.Date >= dt.date(2016, 1, 1)]
    for run, rows in sorted(raw_pd.groupby("run_date"), key=lambda kv: kv[0]):
        rows = rows.sort_values("ingest_seq").drop_duplicates(["symbol", "Date"], keep="last")
        for r in rows.itertuples(index=False):
            if r.symbol not in last or r.Date > last[r.symbol]:
                accepted.add((r.symbol, r.Date, r.ingest_seq))
        for sym, d in rows.groupby("symbol").Date.max().items():
            if sym not in last or d > last[sym]:
                last[sym] = d
    return accepted


def test_known_table_is_read_without_a_job(spark):
    table = VersionedTable(spark, new_work_dir(spark, "t-known"), ["symbol"], since="date")
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0), ("A", dt.date(2024, 1, 3), 2.0)],
                                 "symbol string, date date, open double")
    table.replace(rows)
    table.read()
    table.change(rows.where("open > 1").withColumn("open", F.lit(3.0)))
    context = spark.sparkContext
    context.setJobGroup("known-table", "reading a table that was read before")
    try:
        stored = table.read()
        assert list(context.statusTracker().getJobIdsForGroup("known-table")) == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.open for r in stored.collect()) == [1.0, 3.0]
    # A new base may have other columns.
    table.replace(rows.withColumn("close", F.lit(4.0)))
    assert table.read().columns == ["symbol", "date", "open", "close"]
