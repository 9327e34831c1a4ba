"""Prices adjusted for splits and dividends, and the jobs on them: hand cases and independent SQL."""

import datetime as dt

import pytest

from oracles import assert_same_rows, duck, oracle
from marketbars import runs, schemas
from marketbars.plans import adjusted as A
from marketbars.plans import history as H

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def prices(spark, symbol, closes):
    """A bar a day with open = close; None leaves the day out."""
    rows = [(symbol, day(i), c, c, c, c, 100, "VND", i, day(i)) for i, c in enumerate(closes) if c is not None]
    return H.build_history(spark.createDataFrame(rows, schemas.RAW_BARS))


def notices(spark, *rows):
    return spark.createDataFrame([(s, day(d), split, cash, day(0), i) for i, (s, d, split, cash) in enumerate(rows)],
                                 schemas.CORPORATE_ACTIONS)


@pytest.mark.parametrize("closes, actions, adjusted, volumes", [
    ([100.0, 100.0, 50.0], [("A", 2, 2.0, None)], [50, 50, 50], [200, 200, 100]),  # a split in two
    ([100.0, 100.0, 90.0], [("A", 2, None, 10.0)], [90, 90, 90], [100, 100, 100]),  # a dividend
    ([100.0, 100.0, 45.0], [("A", 2, 2.0, 10.0)], [45, 45, 45], [200, 200, 100]),  # both on one day
    ([100.0, 50.0, 40.0], [("A", 1, 2.0, 0.0), ("A", 2, 1.0, 10.0)], [40, 40, 40], [200, 100, 100]),
    ([100.0, 50.0], [("A", 1, 2.0, None), ("A", 1, None, None)], [100, 50], [100, 100]),  # withdrawn
    ([100.0, 50.0], [("A", 1, None, None), ("A", 1, 2.0, None)], [50, 50], [200, 100]),  # revised
    ([100.0, 50.0], [("A", 1, None, 100.0)], [100, 50], [100, 100]),  # dividend not below the price
    ([100.0, 50.0], [("A", 1, -2.0, -5.0)], [100, 50], [100, 100]),
    ([100.0, 50.0], [("A", 1, float("nan"), float("nan"))], [100, 50], [100, 100]),
    ([100.0, 50.0], [("A", 1, float("inf"), None)], [100, 50], [100, 100]),
    ([100.0, 50.0], [("A", 2, 2.0, None)], [100, 50], [100, 100]),  # after the last bar
    ([100.0, None, 50.0], [("A", 1, 2.0, None)], [50, 50], [200, 100]),  # on a day without a bar
    ([100.0, 0.0, 90.0], [("A", 2, None, 10.0)], [90, 0, 90], [100, 100, 100]),  # the last close above 0 counts
    ([100.0, 50.0], [("a", 1, 2.0, None)], [100, 50], [100, 100]),  # another symbol
    ([100.0, 50.0], [("A", 0, 2.0, 5.0)], [100, 50], [100, 100]),  # nothing before it
])
def test_rules(spark, closes, actions, adjusted, volumes):
    got = A.adjusted_history(prices(spark, "A", closes), notices(spark, *actions)).orderBy("date").collect()
    assert [r.close for r in got] == pytest.approx(adjusted) == [r.open for r in got]
    assert [r.volume for r in got] == volumes
    assert [r.market_cap for r in got] == [int(c * 100) for c in closes if c is not None]


def test_moves(spark):
    history = prices(spark, "A", [100.0, 50.0, 50.0, 50.0, 80.0])
    got = A.unexplained_price_moves(history, notices(spark, ("A", 1, 2.0, None), ("A", 3, 2.0, None))).orderBy("date").collect()
    # The first split shows in the price, the second doesn't, and the last jump has no notice.
    assert [(r.date, r.problem) for r in got] == [(day(3), "contradicted"), (day(4), "unannounced")]
    assert [r.adjusted_returns for r in got] == pytest.approx([1.0, 0.6])


def test_backtest(spark):
    rows = [(1.0, None, None), (2.0, 1.0, 2.0), (3.0, 3.0, 2.0), (6.0, 3.0, 2.0), (3.0, 2.0, 2.0), (9.0, 3.0, 1.0), (0.0, 3.0, 1.0), (18.0, 1.0, 2.0)]
    table = spark.createDataFrame([("A", day(i), c, s, t) for i, (c, s, t) in enumerate(rows)],
                                  "symbol string, date date, close double, sma_50 double, sma_200 double")
    # Held on days 3, 4 and 7, each after a row with the short mean above; the close of 0 is left out.
    assert [tuple(r) for r in A.backtest_crossovers(table).collect()] == [("A", 5, 3, 2, 2 * 0.5 * 2, 1.5 * 2 * 0.5 * 3 * 2)]


@pytest.mark.parametrize("job, sql", [
    (runs.adjusted_history, A.ADJUSTED_HISTORY_SQL), (runs.backtest_crossovers, A.BACKTEST_CROSSOVERS_SQL),
    ])
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_jobs_equal_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), oracle(folder, H.over_history_sql(sql)))


def test_top_symbol_of_each_industry(spark, medium):
    h, listed = runs.history(spark, medium).toPandas(), runs.listing(spark, medium).toPandas()
    want = duck(medium, {"h": h, "l": listed}).execute("""
        SELECT industry, arg_max(symbol, (t, -ord)), max(t) FROM (
            SELECT industry, symbol, t, row_number() OVER (ORDER BY symbol) AS ord
            FROM (SELECT DISTINCT industry, symbol FROM l WHERE industry <> '')
            JOIN (SELECT symbol, CAST(sum(market_cap) AS BIGINT) AS t FROM h WHERE year(date) = 2026 GROUP BY symbol) USING (symbol)
            WHERE t IS NOT NULL) GROUP BY industry""").fetchall()
    assert_same_rows(runs.sql_over_views(spark, medium), want)
