"""Stored tables read back: older listings, SQL over views, Parquet extracts, staged run folders."""

import datetime as dt

import pytest
from pyspark.errors import ParseException

from oracles import assert_same_rows
from marketbars import schemas
from marketbars.session import new_work_dir
from marketbars.sources.tables import add_columns, query_tables, read_listing


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame([("AAA", "I1", "n", "f", "t", "Banks", "Financials"),
                                  ("BBB", "I2", "m", "g", "t", None, None)], schemas.STOCKS_LIST)


@pytest.fixture(scope="module")
def history(spark):
    rows = [{"symbol": s, "date": dt.date(2024, 1, d), "close": float(d)} for s in ("AAA", "BBB") for d in (2, 3)]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STOCKS_HISTORICAL.names) for r in rows],
                                 schemas.STOCKS_HISTORICAL)


def test_older_listing_has_null_profiles(spark, listing):
    path = new_work_dir(spark, "t-old-listing")
    listing.drop("industry", "sector").write.parquet(path)
    got = read_listing(spark, path)
    assert got.columns == listing.columns
    assert {(r.symbol, r.industry, r.sector) for r in got.collect()} == {("AAA", None, None), ("BBB", None, None)}


def test_query_over_tables(spark, listing, history):
    tables = {"t_listing": listing, "t_history": history}
    query = """
        WITH latest AS (SELECT symbol, max_by(close, date) AS close FROM t_history GROUP BY symbol),
             chosen AS (SELECT symbol FROM t_listing WHERE industry = :industry OR :industry = '')
        SELECT symbol, close FROM latest JOIN chosen USING (symbol) ORDER BY symbol DESC -- newest first"""
    assert [tuple(r) for r in query_tables(spark, query, tables, {"industry": "Banks"}).collect()] == [("AAA", 3.0)]
    everything = query_tables(spark, query, tables, {"industry": ""})
    # Made up for the test: a value that would end the text and add a condition if it were pasted in.
    for hostile in ("' OR '1' = '1", "Banks'; DROP TABLE t_listing; --"):
        assert query_tables(spark, query, tables, {"industry": hostile}).count() == 0
    # Another call's tables of the same names don't disturb a result that is read later.
    other = query_tables(spark, "SELECT count(*) FROM t_history WHERE close > ?", {"t_history": history.limit(0)}, [1.0])
    assert other.first()[0] == 0 and [r.symbol for r in everything.collect()] == ["BBB", "AAA"]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("query_", "t_"))]
    for wrong in ("DROP TABLE t_listing", "SELECT 1) UNION (SELECT 2; SELECT 3"):
        with pytest.raises(ParseException):
            query_tables(spark, wrong, tables)


def test_widened_table_keeps_rows_and_takes_new_ones(spark, listing):
    name, new = "t_older_listing", {"industry": "string", "sector": "string"}
    listing.drop(*new).write.option("path", new_work_dir(spark, "t-widen")).saveAsTable(name)
    try:
        files = sorted(spark.read.table(name).inputFiles())
        for _ in range(2):  # the second time changes nothing
            wide = add_columns(spark, name, new)
            assert wide.columns == listing.columns and sorted(wide.inputFiles()) == files
        listing.write.insertInto(name)
        want = [(*r[:5], None, None) for r in listing.collect()] + [tuple(r) for r in listing.collect()]
        assert_same_rows(spark.read.table(name), want)
        with pytest.raises(ValueError):
            add_columns(spark, name, {"x string); DROP TABLE t": "string"})
    finally:
        spark.sql(f"DROP TABLE {name}")


# Symbols that look like numbers, dates or missing values, or that a file name can't hold.
ODD_SYMBOLS = ["AAA", "BBB", "007", "1e5", "null", "NaN", "2024-01-01", "true", "BRK/B", "A B", " A", "a=b", "50%", "x*", "Ế", "{y}"]


@pytest.fixture(scope="module")
def odd_history(spark):
    rows = [{"symbol": s, "date": dt.date(2024, 1, d), "close": d / 3} for s in ODD_SYMBOLS for d in (2, 3)]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STOCKS_HISTORICAL.names) for r in rows],
                                 schemas.STOCKS_HISTORICAL)
