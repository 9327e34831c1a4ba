"""Whole-market comparisons: hand cases and independent SQL."""

import datetime as dt

import numpy as np
import pytest

from oracles import assert_same_rows, oracle
from marketbars import runs, schemas
from marketbars.plans import history as H
from marketbars.plans import screens as S


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_jobs_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    frames = {"stocks_list": runs.listing(spark, folder).toPandas(), "stocks_historical": runs.history(spark, folder).toPandas(),
              "adjusted": runs.adjusted_history(spark, folder).toPandas()}
    for frame in (frames["stocks_historical"], frames["adjusted"]):
        frame["date"] = frame["date"].astype("datetime64[s]")
    for job, sql in [(runs.backtest_momentum, S.BACKTEST_MOMENTUM_SQL), (runs.correlated_symbols, S.CORRELATED_SYMBOLS_SQL),
                     (runs.stock_screener, S.STOCK_SCREENER_SQL)]:
        # Pandas holds dates as timestamps and nulls as NaN.
        want = [tuple(v.date() if isinstance(v, dt.datetime) else v for v in row) for row in oracle(folder, sql, frames)]
        assert_same_rows(job(spark, folder), want, rel=1e-7)


def test_screen_of_one_year(spark):
    def bar(symbol, date, close, seq):
        return (symbol, dt.date.fromisoformat(date), close, close, close, close, 10, "VND", seq, dt.date(2025, 1, 1))

    history = H.build_history(spark.createDataFrame([
        bar("A", "2023-12-29", 1.0, 0), bar("A", "2024-01-02", 100.0, 1), bar("A", "2024-06-03", 90.0, 2),
        bar("A", "2024-12-30", 50.0, 3), bar("A", "2024-12-31", 0.0, 4), bar("B", "2024-03-01", 10.0, 5),
        bar("C", "2023-12-31", 10.0, 6)], schemas.RAW_BARS))
    # A pays 10 a share, splits in two, and pays again on a day without a price.
    actions = spark.createDataFrame([
        ("A", dt.date(2024, 6, 3), None, 10.0, None, 1), ("A", dt.date(2024, 9, 1), 2.0, None, None, 2),
        ("A", dt.date(2024, 12, 31), None, 5.0, None, 3)], schemas.CORPORATE_ACTIONS)
    listing = spark.createDataFrame([("A", "Steel", "x"), ("A", "Steel", "x"), ("B", "Steel", "x"), ("C", "Steel", "x"), ("D", "", None)],
                                    "symbol string, industry string, sector string")
    assert_same_rows(S.stock_screener(listing, history, actions), [
        ("A", "Steel", "x", dt.date(2024, 12, 30), 50.0, 50 / 45 - 1, 0.1, (1000 + 900 + 500) / 3, 1),
        ("B", "Steel", "x", dt.date(2024, 3, 1), 10.0, 0.0, 0.0, 100.0, 2),
        ("C", "Steel", "x", *[None] * 6), ("D", "", None, *[None] * 6)])


def test_momentum_of_two_groups(spark):
    months = [dt.date(2023 + i // 12, i % 12 + 1, 15) for i in range(15)]
    rows = [(s, day, 1.0 + slope * i) for s, slope in [("A", 1.0), ("B", 0.5), ("C", 0.0)] for i, day in enumerate(months)]
    rows.remove(("B", months[14], 8.0))
    got = S.backtest_momentum(spark.createDataFrame(rows, "symbol string, date date, close double"), groups=2)
    first, second = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    winners, later = (14 / 13 + 7.5 / 7) / 2, (15 / 14 + 1) / 2
    assert_same_rows(got, [(first, 1, 2, winners - 1, winners), (first, 2, 1, 0.0, 1.0),
                           (second, 1, 2, later - 1, winners * later), (second, 2, 1, 0.0, 1.0)])


def test_correlations_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 4)
    rng = np.random.default_rng(1)
    common = rng.normal(size=60)
    series = {f"S{i:02}": common * (i % 5) + rng.normal(size=60) for i in range(20)}
    series |= {"TWIN": series["S03"], "FLAT": np.full(60, 0.25), "WILD": np.where(np.arange(60) == 7, 1e9, series["S04"])}
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(60)]
    known = {s: rng.random(60) < 0.8 for s in series}
    rows = [(s, d, float(v)) for s in series for d, v, k in zip(days, series[s], known[s]) if k] + [("S00", days[0] - dt.timedelta(1), float("nan"))]
    got = S.correlated_symbols(spark.createDataFrame(rows, "symbol string, date date, returns double"), k=3, min_days=38).collect()
    want = []
    for s in series:
        pairs = []
        for p in series:
            both = known[s] & known[p]
            if p != s and both.sum() >= 38 and "FLAT" not in (s, p):
                pairs.append((-round(np.corrcoef(series[s][both], series[p][both])[0, 1], 6), p, int(both.sum())))
        want += [(s, i, p, n, -c) for i, (c, p, n) in enumerate(sorted(pairs)[:3], 1)]
    assert_same_rows([(*r[:4], round(r.correlation, 6)) for r in got], want, rel=1e-5)


def test_series_are_not_copied_for_every_block(spark, tmp_path):
    spark.range(6).selectExpr("id AS block").write.parquet(str(tmp_path / "blocks"))
    pairs = S.block_pairs(spark.read.parquet(str(tmp_path / "blocks")))
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(6) for b in range(a, 6)]
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
