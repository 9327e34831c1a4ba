"""Prices adjusted for share splits and cash dividends, and what is tested on them.

On an ex-date a price falls by the dividend, or by the split's ratio, without any
loss to the holder. Adjusted prices scale everything before that day down, so that
returns and moving means show only real moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.functions.columns import ratio_change
from marketbars.operators.bars import PRICE_COLUMNS, add_moving_means, symbol_window
from marketbars.schemas import HISTORY_COLUMNS

# Means that differ by less than this share count as equal.
EQUAL = 1e-9


def latest_notices(actions: DataFrame) -> DataFrame:
    """One row per symbol and ex_date: its last notice, which may be a withdrawal."""
    return actions.groupBy("symbol", "ex_date").agg(
        F.max_by(F.struct("split_ratio", "cash_dividend"), "notice_id").alias("n")).select("symbol", "ex_date", "n.*")


def bars_with_actions(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars and actions in one series per symbol, with each action's effect and their products.

    An action (``is_action``) stands before the bar of its ex_date. It applies if the
    symbol has a bar on or after that day. ``split`` is the number of shares that one
    became; ``paid`` is the share of the price that stayed after the dividend, by the
    last close above 0 before. An unusable ratio and a dividend that is not below that
    close change nothing: both are 1. ``price_factor`` and ``volume_factor`` multiply
    the effects of all later actions.
    """
    notices = latest_notices(actions).select(
        "symbol", F.col("ex_date").alias("date"), "split_ratio", "cash_dividend", F.lit(True).alias("is_action"))
    series = history.withColumn("is_action", F.lit(False)).unionByName(notices, allowMissingColumns=True)
    # Both windows run once over a symbol's rows, which the calendar and its notices bound.
    forward = Window.partitionBy("symbol").orderBy("date", F.desc("is_action"))
    backward = Window.partitionBy("symbol").orderBy(F.desc("date"), "is_action")
    series = series.withColumn("last_close", F.last(F.when(F.col("close") > 0, F.col("close")), True).over(
        forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later_bars = F.count(F.when(~F.col("is_action"), 1)).over(
        backward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    series = series.withColumn("applies", F.col("is_action") & (later_bars > 0))
    ratio, dividend = F.col("split_ratio"), F.col("cash_dividend")
    usable = (ratio > 0) & (ratio < float("inf"))
    series = series.withColumns({
        "split": F.when(F.col("applies") & usable, ratio).otherwise(1.0),
        "paid": F.when(F.col("applies") & (dividend > 0) & (dividend < F.col("last_close")),
                       1 - dividend / F.col("last_close")).otherwise(1.0)})
    so_far = backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumns({
        "price_factor": F.product(F.col("paid") / F.col("split")).over(so_far),
        "volume_factor": F.product("split").over(so_far)})


def adjusted_history(history: DataFrame, actions: DataFrame) -> DataFrame:
    """stocks_historical with prices and volumes as if every share had today's cut.

    market_cap, the value that was really traded, stays. Moving means and returns
    follow from the adjusted prices. A symbol's latest row keeps its prices.
    """
    w = symbol_window()
    bars = bars_with_actions(history, actions).where("NOT is_action").withColumns({
        **{c: F.col(c) * F.col("price_factor") for c in PRICE_COLUMNS},
        "volume": F.col("volume") * F.col("volume_factor")})
    bars = bars.withColumn("returns", ratio_change("close", w))
    return add_moving_means(bars, "open", w, {"sma_50": 50, "sma_200": 200}).select(*HISTORY_COLUMNS)


def backtest_crossovers(adjusted: DataFrame) -> DataFrame:
    """Per symbol: growth while its short mean was above its long one, against holding throughout.

    Each day's choice uses the means of the row before. Rows without a close above 0
    don't count. ``n_trades`` is the number of times that the share was bought.
    """
    w = symbol_window()
    above = F.col("sma_50") > F.col("sma_200") * (1 + EQUAL)
    rows = adjusted.where("close > 0").select(
        "symbol", "date", (F.col("close") / F.lag("close").over(w)).alias("growth"), F.lag(above).over(w).alias("held"))
    # A null means that the row before had no means: no choice, and so no holding.
    rows = rows.withColumn("bought", F.col("held") & ~F.coalesce(F.lag("held").over(w), F.lit(False)))
    return rows.where("held IS NOT NULL").groupBy("symbol").agg(
        F.count("*").alias("n_days"), F.count_if("held").alias("n_held"), F.count_if("bought").alias("n_trades"),
        F.product(F.when(F.col("held"), F.col("growth")).otherwise(1.0)).alias("strategy_growth"),
        F.product("growth").alias("hold_growth"))


def unexplained_price_moves(history: DataFrame, actions: DataFrame, limit: float = 0.15) -> DataFrame:
    """Adjusted returns beyond ``limit``: jumps that no notice explains, and notices that prices contradict.

    A move is ``contradicted`` if an action with an effect fell between the bar before
    and this one: the price didn't move as it should have. Otherwise it is ``unannounced``.
    """
    w = symbol_window()
    series = bars_with_actions(history, actions)
    effects = series.withColumn("n_effects", F.count_if(F.col("applies") & ((F.col("split") != 1) | (F.col("paid") != 1))).over(
        Window.partitionBy("symbol").orderBy("date", F.desc("is_action")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
    bars = effects.where("NOT is_action").withColumn("close", F.col("close") * F.col("price_factor"))
    bars = bars.select("symbol", "date", F.col("returns").alias("raw_returns"),
                       ratio_change("close", w).alias("adjusted_returns"),
                       (F.col("n_effects") > F.lag("n_effects", 1, 0).over(w)).alias("has_effect"))
    return bars.where(F.abs("adjusted_returns") > limit * (1 + EQUAL)).select(
        "symbol", "date", F.when(F.col("has_effect"), "contradicted").otherwise("unannounced").alias("problem"),
        "raw_returns", "adjusted_returns")


# DuckDB statements over stocks_historical and corporate_actions, used as independent checks.
# Each bar looks its later actions up by itself instead of following one series.
ADJUSTED_HISTORY_SQL = """
WITH h AS (SELECT * FROM stocks_historical),
notice AS (SELECT symbol, ex_date, arg_max({'s': split_ratio, 'd': cash_dividend}, notice_id) AS n
           FROM corporate_actions GROUP BY ALL),
action AS (
    SELECT n.symbol, n.ex_date,
           CASE WHEN n.n.s > 0 AND n.n.s < 'inf'::DOUBLE THEN n.n.s ELSE 1 END AS s, n.n.d AS d,
           (SELECT arg_max(close, date) FROM h WHERE h.symbol = n.symbol AND h.date < n.ex_date AND h.close > 0) AS c
    FROM notice n JOIN (SELECT symbol, max(date) AS last FROM h GROUP BY symbol) l
      ON l.symbol = n.symbol AND l.last >= n.ex_date),
factor AS (
    SELECT h.symbol, h.date, product(CASE WHEN d > 0 AND d < c THEN 1 - d / c ELSE 1 END / s) AS p, product(s) AS v
    FROM h JOIN action a ON a.symbol = h.symbol AND a.ex_date > h.date GROUP BY ALL),
adjusted AS (
    SELECT h.symbol, h.date, open * coalesce(p, 1) AS open, high * coalesce(p, 1) AS high,
           low * coalesce(p, 1) AS low, close * coalesce(p, 1) AS close, volume * coalesce(v, 1.0) AS volume, market_cap
    FROM h LEFT JOIN factor f ON f.symbol = h.symbol AND f.date = h.date)
SELECT *, CASE WHEN count(open) OVER w50 = 50 THEN avg(open) OVER w50 END AS sma_50,
       CASE WHEN count(open) OVER w200 = 200 THEN avg(open) OVER w200 END AS sma_200,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns
FROM adjusted
WINDOW w AS (PARTITION BY symbol ORDER BY date),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

BACKTEST_CROSSOVERS_SQL = f"""
WITH a AS ({ADJUSTED_HISTORY_SQL}),
r AS (SELECT symbol, date, close / lag(close) OVER w AS growth,
             lag(sma_50 > sma_200 * (1 + 1e-9)) OVER w AS held FROM a WHERE close > 0
      WINDOW w AS (PARTITION BY symbol ORDER BY date)),
b AS (SELECT *, lag(held) OVER (PARTITION BY symbol ORDER BY date) AS before FROM r)
SELECT symbol, count(*) AS n_days, count(*) FILTER (held) AS n_held,
       count(*) FILTER (held AND before IS NOT TRUE) AS n_trades,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth, product(growth) AS hold_growth
FROM b WHERE held IS NOT NULL GROUP BY symbol
"""
