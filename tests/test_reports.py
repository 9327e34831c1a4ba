"""The seven reports against DuckDB statements over the same history."""

import datetime as dt

import pytest

from pyspark.sql import functions as F
from marketbars import runs
from marketbars.plans import history as H
from marketbars.plans import warehouse as W
from marketbars.session import new_work_dir
from marketbars.sources.tables import read_raw_bars
from marketbars import schemas


over_history = H.over_history_sql


@pytest.fixture(scope="module")
def hist(spark, medium):
    return H.build_history(read_raw_bars(spark, medium)).cache()


def test_published_tables_replace_old_content_and_keep_order(spark):
    rows = spark.range(100).withColumn("v", F.col("id") % 7).orderBy(F.desc("v"), "id")
    got = runs.published(spark, "numbers", rows)
    assert got.columns == ["id", "v"]
    assert [r.id for r in got.collect()] == [r.id for r in rows.collect()]
    root = new_work_dir(spark, "t-replace")
    W.replace_table(spark, root, "numbers", spark.range(5))
    assert W.replace_table(spark, root, "numbers", spark.range(3)).count() == 3


def _history_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.STOCKS_HISTORICAL)
