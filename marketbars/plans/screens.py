"""Comparisons across the whole market: a screen of listed shares, a momentum test and correlated shares.

All of them rest on adjusted prices, so that splits and dividends don't count as moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from marketbars.llm.common import stored
from marketbars.plans.adjusted import EQUAL, bars_with_actions

# Symbols of one block of a correlation matrix: two blocks of 3,000 days take some 100 MB in a task.
BLOCK = 256


def stock_screener(listing: DataFrame, history: DataFrame, actions: DataFrame, as_of=None) -> DataFrame:
    """One row per listed symbol: latest price, total return, yield and traded value of the year up to ``as_of``.

    ``as_of`` is a date, text or a scalar column; by default the history's latest date.
    Rows without a close above 0 don't count; a symbol without any other in the year has
    nulls. Dividends are restated in today's shares before they are added up.
    ``industry_rank`` is 1 for the best return of the industry, and equal returns share it.
    """
    as_of = history.agg(F.max("date")).scalar() if as_of is None else F.lit(as_of).cast("date")
    by_symbol = Window.partitionBy("symbol")
    year = bars_with_actions(history, actions).where(
        (F.col("date") > F.add_months(as_of, -12)) & (F.col("date") <= as_of))
    priced = ~F.col("is_action") & (F.col("close") > 0)
    year = year.withColumn("last_date", F.max(F.when(priced, F.col("date"))).over(by_symbol))
    bar = F.when(priced, F.col("date"))  # max_by and min_by pass over rows where this is null
    adjusted = F.col("close") * F.col("price_factor")
    # volume_factor is the number of shares that one became from a row's day on.
    paid = F.when((F.col("paid") < 1) & (F.col("date") <= F.col("last_date")),
                  F.col("cash_dividend") / F.col("volume_factor"))
    measures = year.where("last_date IS NOT NULL").groupBy("symbol").agg(
        F.max("last_date").alias("last_date"), F.max_by("close", bar).alias("close"),
        (F.max_by(adjusted, bar) / F.min_by(adjusted, bar) - 1).alias("year_return"),
        (F.coalesce(F.sum(paid), F.lit(0.0)) * F.max_by("volume_factor", bar)).alias("dividends"),
        F.avg(F.when(priced, F.col("market_cap"))).alias("traded_value"))
    # One row per listed symbol is left: an industry's ranking is bounded by the market's listing.
    ranked = F.rank().over(Window.partitionBy("industry").orderBy(F.round("year_return", 9).desc_nulls_last()))
    return listing.select("symbol", "industry", "sector").distinct().join(measures, "symbol", "left").select(
        "symbol", "industry", "sector", "last_date", "close", "year_return",
        (F.col("dividends") / F.col("close")).alias("dividend_yield"), "traded_value",
        F.when((F.col("industry") != "") & F.col("year_return").isNotNull(), ranked).alias("industry_rank"))


def backtest_momentum(adjusted: DataFrame, groups: int = 10) -> DataFrame:
    """What ``groups`` equal groups of shares earned each month, formed by the return of the year before.

    The score leaves the month just before the holding month out, as short-term moves tend
    to turn. Bucket 1 holds the past winners. A share that stops trading earns 0 in its
    last month. Bars of later dates never change a month's buckets.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    closes = adjusted.where("close > 0").groupBy("symbol", month).agg(F.max_by("close", "date").alias("close"))
    series = Window.partitionBy("symbol").orderBy("month")

    def close(months):
        return F.first("close").over(series.rangeBetween(months, months))

    scored = closes.select(
        "symbol", "month", F.round(close(-1) / close(-12), 9).alias("score"),
        F.coalesce(close(1) / F.col("close") - 1, F.lit(0.0)).alias("gain"))
    # A close puts its share up for the next month, and shows that its own month was traded.
    entries = scored.select("symbol", F.inline(F.array(
        F.struct((F.col("month") + 1).alias("month"), "score", "gain", F.lit(False).alias("traded")),
        F.struct("month", F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("gain"),
                 F.lit(True).alias("traded")))))
    # A month's ranking holds two short rows per symbol and can spill.
    market = Window.partitionBy("month")
    placed = entries.select(
        "month", "score", "gain", F.max("traded").over(market).alias("traded"), F.count("score").over(market).alias("n"),
        F.row_number().over(market.orderBy(F.desc_nulls_last("score"), "symbol")).alias("place"))
    bucket = (F.floor((F.col("place") - 1) * groups / F.col("n")) + 1).cast("int").alias("bucket")
    earned = placed.where("traded AND score IS NOT NULL").groupBy("month", bucket).agg(
        F.count("*").alias("n_symbols"), F.avg("gain").alias("mean_return"))
    growth = F.product(1 + F.col("mean_return")).over(Window.partitionBy("bucket").orderBy("month"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return earned.select(first_day.alias("month"), "bucket", "n_symbols", "mean_return", growth.alias("growth"))


def _matrix(own_days, own_returns, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, and which of them are known; the others are 0."""
    returns, known = np.zeros((len(own_days), len(days))), np.zeros((len(own_days), len(days)), bool)
    for i, (day, value) in enumerate(zip(own_days, own_returns)):
        at = np.searchsorted(days, day)
        returns[i, at], known[i, at] = value, True
    return returns, known


def _exact_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two series; NaN where one of them is constant."""
    if np.ptp(x) <= EQUAL or np.ptp(y) <= EQUAL:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return x @ y / np.sqrt((x @ x) * (y @ y))


def correlations(left: tuple, right: tuple, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``left`` with each of ``right``, over the days known to both.

    Pairs with fewer than ``min_days`` or a constant series get NaN. Sums over common days are
    matrix products; pairs whose variance is too small for them are computed one by one.
    """
    (a, in_a), (b, in_b) = left, right
    known_a, known_b = in_a.astype(float), in_b.astype(float)
    with np.errstate(all="ignore"):
        # Shifting a series doesn't change its correlations, but keeps digits.
        x = np.where(in_a, a - a.sum(1, keepdims=True) / known_a.sum(1, keepdims=True), 0)
        y = np.where(in_b, b - b.sum(1, keepdims=True) / known_b.sum(1, keepdims=True), 0)
        n = known_a @ known_b.T
        sum_x, sum_y = x @ known_b.T, known_a @ y.T
        squares_x, squares_y = n * ((x * x) @ known_b.T), n * (known_a @ (y * y).T)
        spread_x, spread_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
        sure = np.isfinite(found)
        for spread, squares in ((spread_x, squares_x), (spread_y, squares_y)):
            sure &= (spread > 1e-4 * squares) & (spread > (10 * EQUAL * n) ** 2)
    found[n < min_days] = np.nan
    for i, j in np.argwhere((n >= min_days) & ~sure):
        common = in_a[i] & in_b[j]
        found[i, j] = _exact_correlation(a[i, common], b[j, common])
    return n.astype(int), np.clip(found, -1, 1)


def _best_peers(k: int, min_days: int):
    """Function of two blocks of symbols: each symbol's ``k`` best peers in the other block."""
    def best(symbols, peers, n, found) -> pd.DataFrame:
        score = np.round(found, 6) + 0.0
        # Peers are in the order of their names, which a stable sort keeps among equals.
        order = np.argsort(np.where(np.isnan(score), np.inf, -score), axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(symbols)), order.shape[1])
        column = order.ravel()
        rows = pd.DataFrame({"symbol": symbols[row], "peer": peers[column], "n_days": n[row, column],
                             "correlation": found[row, column], "score": score[row, column]})
        return rows[rows.score.notna()]

    def compare(pairs):
        for batch in pairs:
            for pair in batch.itertuples():
                a, b = pair.symbols, pair.other_symbols
                days = np.unique(np.concatenate([*pair.days, *pair.other_days]))
                n, found = correlations(_matrix(pair.days, pair.returns, days),
                                        _matrix(pair.other_days, pair.other_returns, days), min_days)
                if pair.block == pair.other_block:
                    upper = np.triu(np.ones(found.shape, bool), 1)
                    found = np.where(upper, found, found.T)
                    np.fill_diagonal(found, np.nan)
                    yield best(a, a, n, found)
                else:
                    yield best(a, b, n, found)
                    yield best(b, a, n.T, found.T)

    return compare


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Every two stored blocks, and each with itself.

    Tasks read the blocks that they compare from storage. A join by key would first
    copy each block to disk once for every other one.
    """
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    return blocks.hint("shuffle_replicate_nl").join(others, F.col("block") <= F.col("other_block"))


def correlated_symbols(adjusted: DataFrame, k: int = 10, min_days: int = 250) -> DataFrame:
    """Each symbol's ``k`` peers whose daily returns correlate most with its own, over their common days.

    A pair needs ``min_days`` common days and two series that move. Every pair is compared:
    symbols are dealt into blocks, and tasks compare two blocks at a time and keep only
    the best peers. The number of blocks grows with that of symbols, a block's size doesn't.
    """
    # A symbol's series is bounded by the calendar. One that never moves has no correlation.
    series = stored(adjusted.where(F.abs("returns") < float("inf")).groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "returns")).alias("s"),
        (F.max("returns") - F.min("returns")).alias("spread")).where(
        (F.size("s") >= min_days) & (F.col("spread") > EQUAL)).select(
        "symbol", F.col("s.day").alias("days"), F.col("s.returns").alias("returns")), "return-series")
    n_blocks = -(-series.count() // BLOCK) or 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks))).repartition(n_blocks, "block")
    one = F.sort_array(F.collect_list(F.struct("symbol", "days", "returns")))
    blocks = stored(dealt.groupBy("block").agg(one.alias("s")).select(
        "block", F.col("s.symbol").alias("symbols"), F.col("s.days").alias("days"), F.col("s.returns").alias("returns")), "return-blocks")
    found = block_pairs(blocks).mapInPandas(
        _best_peers(k, min_days), "symbol string, peer string, n_days long, correlation double, score double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("score"), "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "symbol", "rank", "peer", "n_days", "correlation")


# DuckDB statements, used as independent checks. ``adjusted`` stands for adjusted_history's rows.
BACKTEST_MOMENTUM_SQL = """
WITH p AS (SELECT symbol, date_trunc('month', date)::DATE AS m, arg_max(close, date) AS c
           FROM adjusted WHERE close > 0 GROUP BY ALL),
entrant AS (
    SELECT h.m, p1.symbol, round(p2.c / p13.c, 9) AS score, coalesce(p0.c / p1.c - 1, 0) AS gain
    FROM (SELECT DISTINCT m FROM p) h
    JOIN p p1 ON p1.m = h.m - INTERVAL 1 MONTH
    JOIN p p2 ON p2.symbol = p1.symbol AND p2.m = h.m - INTERVAL 2 MONTH
    JOIN p p13 ON p13.symbol = p1.symbol AND p13.m = h.m - INTERVAL 13 MONTH
    LEFT JOIN p p0 ON p0.symbol = p1.symbol AND p0.m = h.m),
placed AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY score DESC, symbol) AS i, count(*) OVER (PARTITION BY m) AS n
           FROM entrant),
earned AS (SELECT m, CAST((i - 1) * 10 // n + 1 AS INTEGER) AS bucket, count(*) AS n_symbols, avg(gain) AS mean_return
           FROM placed GROUP BY ALL)
SELECT m AS month, bucket, n_symbols, mean_return, product(1 + mean_return) OVER (PARTITION BY bucket ORDER BY m) AS growth
FROM earned
"""

CORRELATED_SYMBOLS_SQL = """
WITH r AS (SELECT symbol, date, returns AS r FROM adjusted WHERE isfinite(returns)),
pair AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, corr(a.r, b.r) AS correlation
    FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY ALL
    HAVING count(*) >= 250 AND max(a.r) - min(a.r) > 1e-9 AND max(b.r) - min(b.r) > 1e-9),
placed AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer) AS rank FROM pair)
SELECT symbol, CAST(rank AS INTEGER) AS rank, peer, n_days, correlation FROM placed WHERE rank <= 10
"""

# Over stocks_list, stocks_historical, adjusted and corporate_actions, at the history's latest date.
STOCK_SCREENER_SQL = """
WITH d AS (SELECT max(date) AS as_of FROM stocks_historical),
r AS (SELECT h.* FROM stocks_historical h, d WHERE close > 0 AND date > as_of - INTERVAL 12 MONTH AND date <= as_of),
m AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, arg_max(close, date) AS close, avg(market_cap) AS traded_value
      FROM r GROUP BY symbol),
notice AS (SELECT symbol, ex_date, arg_max({'s': split_ratio, 'd': cash_dividend}, notice_id) AS n
           FROM corporate_actions GROUP BY ALL),
action AS (SELECT symbol, ex_date, CASE WHEN n.s > 0 AND n.s < 'inf'::DOUBLE THEN n.s ELSE 1 END AS s, n.d AS d,
                  (SELECT arg_max(close, date) FROM stocks_historical h
                   WHERE h.symbol = notice.symbol AND h.date < ex_date AND h.close > 0) AS c FROM notice),
dividend AS (
    SELECT a.symbol, a.ex_date, any_value(a.d) / product(b.s) AS paid
    FROM action a JOIN m USING (symbol) CROSS JOIN d
    JOIN action b ON b.symbol = a.symbol AND b.ex_date >= a.ex_date AND b.ex_date <= m.last_date
    WHERE a.d > 0 AND a.d < a.c AND a.ex_date > as_of - INTERVAL 12 MONTH GROUP BY ALL),
s AS (
    SELECT l.*, m.last_date, m.close, y.close / x.close - 1 AS year_return,
           coalesce((SELECT sum(paid) FROM dividend v WHERE v.symbol = m.symbol), 0) / m.close AS dividend_yield, m.traded_value
    FROM (SELECT DISTINCT symbol, industry, sector FROM stocks_list) l LEFT JOIN m USING (symbol)
    LEFT JOIN adjusted x ON x.symbol = m.symbol AND x.date = m.first_date
    LEFT JOIN adjusted y ON y.symbol = m.symbol AND y.date = m.last_date)
SELECT *, CASE WHEN industry <> '' AND year_return IS NOT NULL THEN 1 + (
    SELECT count(*) FROM s o WHERE o.industry = s.industry AND round(o.year_return, 9) > round(s.year_return, 9)) END AS industry_rank
FROM s
"""
