"""Analytics, checks and audits against DuckDB statements, laws and hand cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oracles import assert_same_rows, oracle
from marketbars import schemas
from marketbars.plans import analytics as A
from marketbars.plans import history as H
from marketbars.plans import listing as L
from marketbars.sources.tables import read_listing_master, read_profile_pages, read_raw_bars


over_history = H.over_history_sql


@pytest.fixture(scope="module")
def hist(spark, medium):
    return H.build_history(read_raw_bars(spark, medium)).cache()


@pytest.fixture(scope="module")
def lst(spark, medium):
    return L.build_listing(read_listing_master(spark, medium), read_profile_pages(spark, medium)).cache()


@pytest.fixture(scope="module")
def lst_pd(lst):
    return lst.toPandas()


@pytest.mark.parametrize("fn,sql", [
    (A.top_movers_daily, A.TOP_MOVERS_DAILY_SQL),
    (A.market_breadth, A.MARKET_BREADTH_SQL),
    (A.sma_crossovers, A.SMA_CROSSOVERS_SQL),
    (A.monthly_volatility, A.MONTHLY_VOLATILITY_SQL),
    (A.annual_returns, A.ANNUAL_RETURNS_SQL),
    (A.history_gaps, A.HISTORY_GAPS_SQL),
    (A.trailing_year_range, A.TRAILING_YEAR_RANGE_SQL),
    (A.max_drawdown_yearly, A.MAX_DRAWDOWN_YEARLY_SQL),
    (A.volume_spikes, A.VOLUME_SPIKES_SQL),
])
def test_history_analytics(hist, medium, fn, sql):
    assert_same_rows(fn(hist), oracle(medium, over_history(sql)))


def test_stale_symbols(spark, hist, medium):
    uni = L.symbol_universe(read_listing_master(spark, medium))
    assert_same_rows(A.stale_symbols(uni, hist), oracle(medium, over_history(A.STALE_SYMBOLS_SQL)))


@pytest.mark.parametrize("fn,sql", [
    (A.late_arrivals, A.LATE_ARRIVALS_SQL),
    (A.delivery_revisions, A.DELIVERY_REVISIONS_SQL),
    (A.bar_versions, A.BAR_VERSIONS_SQL),
])
def test_delivery_audits(spark, medium, fn, sql):
    assert_same_rows(fn(read_raw_bars(spark, medium)), oracle(medium, sql))


@pytest.mark.parametrize("fn,sql", [
    (A.industry_daily_traded_value, A.INDUSTRY_DAILY_TRADED_VALUE_SQL),
    (A.sector_market_cap_yearly, A.SECTOR_MARKET_CAP_YEARLY_SQL),
])
def test_listing_rollups(hist, lst, lst_pd, medium, fn, sql):
    assert_same_rows(fn(hist, lst), oracle(medium, over_history(sql), {"stocks_list": lst_pd}))


@pytest.mark.parametrize("attribute,fn", [("industry", A.industry_index_levels),
                                          ("sector", A.sector_index_levels)])
def test_index_levels_chain_link(hist, lst, lst_pd, medium, attribute, fn):
    got = {(r[0], r.date): (r.mean_return, r.level) for r in fn(hist, lst).collect()}
    means = oracle(medium, over_history(
        f"WITH p AS (SELECT DISTINCT symbol, {attribute} AS g FROM stocks_list WHERE {attribute} <> '') "
        "SELECT p.g, h.date, avg(h.returns) FROM stocks_historical h JOIN p USING (symbol) "
        "WHERE h.returns IS NOT NULL GROUP BY ALL ORDER BY 1, 2"), {"stocks_list": lst_pd})
    assert len(got) == len(means)
    level, current = 100.0, None
    for industry, date, mean in means:
        if industry != current:
            level, current = 100.0, industry
        level *= 1 + mean
        m, lv = got[(industry, date)]
        assert math.isclose(m, mean, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(lv, level, rel_tol=1e-9)


def test_approx_close_quantiles_rank_error(hist):
    got = {(r.symbol, r.year): (r.p50, r.p90) for r in A.approx_close_quantiles(hist).collect()}
    closes = {}
    for r in hist.where(F.col("close").isNotNull()).select("symbol", F.year("date").alias("y"), "close").collect():
        closes.setdefault((r.symbol, r.y), []).append(r.close)
    assert got.keys() == closes.keys()
    for key, values in closes.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[key]):
            assert v in values
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


def test_bar_versions_hand_case(spark):
    d, r = dt.date(2024, 1, 8), dt.date
    rows = [
        ("V", d, 1.0, 1.0, 1.0, 1.0, 10, None, 1, r(2024, 1, 8)),
        ("V", d, 1.0, 1.0, 1.0, 1.0, 10, None, 1, r(2024, 1, 8)),
        ("V", d, 1.0, 1.0, 1.0, 1.0, 10, None, 2, r(2024, 1, 9)),
        ("V", d, 1.0, 1.0, 1.0, 1.2, 15, None, 3, r(2024, 1, 10)),
        ("V", d, 1.0, 1.0, 1.0, 1.0, 10, None, 4, r(2024, 1, 11)),
    ]
    got = [(x.version, x.valid_from, x.valid_to, x.close)
           for x in A.bar_versions(spark.createDataFrame(rows, schemas.RAW_BARS)).orderBy("version").collect()]
    assert got == [(1, r(2024, 1, 8), r(2024, 1, 10), 1.0), (2, r(2024, 1, 10), r(2024, 1, 11), 1.2),
                   (3, r(2024, 1, 11), None, 1.0)]


def test_trailing_year_range_brute_force(spark):
    d0 = dt.date(2018, 1, 1)
    highs = [float((i * 37) % 101) + 5 for i in range(300)]
    rows = [("R", d0 + dt.timedelta(days=i), 1.0, highs[i], highs[i] - 3, highs[i] - 1, 1, "VND", i, d0)
            for i in range(300)]
    h = H.build_history(spark.createDataFrame(rows, schemas.RAW_BARS))
    got = A.trailing_year_range(h).orderBy("date").collect()
    assert all(r.high_252 is None for r in got[:251])
    for i in range(251, 300):
        window = range(i - 251, i + 1)
        hi, lo = max(highs[j] for j in window), min(highs[j] - 3 for j in window)
        assert got[i].high_252 == hi and got[i].low_252 == lo
        assert math.isclose(got[i].position, (highs[i] - 1 - lo) / (hi - lo))


def test_drawdown_hand_case(spark):
    d0 = dt.date(2021, 1, 4)
    closes = [10.0, 12.0, 9.0, 11.0, 6.0, 12.0, 6.0, 15.0]
    rows = [("DD", d0 + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, 1, "VND", i, d0)
            for i, c in enumerate(closes)]
    got = A.max_drawdown_yearly(H.build_history(spark.createDataFrame(rows, schemas.RAW_BARS))).collect()
    assert [(r.trough_date, r.peak_close, r.trough_close, r.max_drawdown) for r in got] == [
        (d0 + dt.timedelta(days=4), 12.0, 6.0, 0.5)]
