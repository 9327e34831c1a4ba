"""Inputs of a next-day forecaster of the opening price, for every symbol.

Per-symbol min-max scalers are fitted on training rows only. The scaled series
then give look-back windows for training and scoring, and a report of the
symbols that have too few rows. One symbol's data is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.operators.sequences import lookback_windows

DEFAULT_CUTOFF = "2022-01-01"


def _cutoff(cutoff):
    return F.lit(cutoff).cast("date")


def fit_scaler(history: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-symbol (lo, hi) of the open over training rows (date < cutoff)."""
    train_rows = history.where((F.col("date") < _cutoff(cutoff)) & F.col("open").isNotNull())
    return train_rows.groupBy("symbol").agg(F.min("open").alias("lo"), F.max("open").alias("hi"))


def _range(lo="lo", hi="hi"):
    """hi - lo, where a zero range counts as 1 (a flat series stays put)."""
    width = F.col(hi) - F.col(lo)
    return F.when(width == 0, F.lit(1.0)).otherwise(width)


def apply_scaler(history: DataFrame, scalers: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Scale every non-null open of a symbol that has a scaler; mark training rows.

    Test values are not clipped. The scaler side has one row per symbol; AQE
    broadcasts it when small, and otherwise the join shuffles on symbol, which
    the windows downstream need anyway.
    """
    rows = history.where(F.col("open").isNotNull()).select("symbol", "date", "open")
    joined = rows.join(scalers, "symbol")
    return joined.select(
        "symbol", "date", "open",
        ((F.col("open") - F.col("lo")) / _range()).alias("scaled"),
        (F.col("date") < _cutoff(cutoff)).alias("is_train"))


def invert_scaler(values: DataFrame, scalers: DataFrame, value_col: str = "scaled",
                  out_col: str = "restored") -> DataFrame:
    """Turn scaled values back into prices: value * (hi - lo) + lo."""
    joined = values.join(scalers, "symbol")
    keep = [c for c in values.columns if c != value_col]
    return joined.select(*keep, (F.col(value_col) * _range() + F.col("lo")).alias(out_col))


def training_windows(scaled: DataFrame, lookback: int = 60) -> DataFrame:
    """Per symbol and training row with ``lookback`` earlier training rows:
    the previous scaled opens (oldest first) and this row's scaled open."""
    train_rows = scaled.where("is_train")
    w = lookback_windows(train_rows, "scaled", lookback)
    return w.where(F.size("features") == lookback).select(
        "symbol", "date", "features", F.col("scaled").alias("label"))


def scoring_windows(scaled: DataFrame, lookback: int = 60) -> DataFrame:
    """One window per test row from the ``lookback`` actual scaled opens before
    it in the whole series, reaching back into training rows.

    Training rows precede test rows in date order, so only the last
    ``lookback`` training rows can appear in a test window; the series is cut to
    those (two cheap windows on the same partitioning) before the arrays are
    built, instead of building an array for every training row.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    whole = Window.partitionBy("symbol")
    positioned = scaled.withColumn("pos", F.row_number().over(order)).withColumn(
        "n_train", F.count(F.when(F.col("is_train"), 1)).over(whole))
    needed = positioned.where(F.col("pos") > F.col("n_train") - lookback).drop("pos", "n_train")
    w = lookback_windows(needed, "scaled", lookback)
    return w.where(~F.col("is_train") & (F.size("features") == lookback)).select(
        "symbol", "date", "features", F.col("scaled").alias("label"))


def forecast_eligibility(history: DataFrame, cutoff=DEFAULT_CUTOFF, lookback: int = 60) -> DataFrame:
    """Per symbol: training and test rows with an open, and why it cannot get a
    forecaster (null when it can)."""
    is_train = F.col("date") < _cutoff(cutoff)
    has_open = F.col("open").isNotNull()
    counts = history.groupBy("symbol").agg(
        F.count(F.when(is_train & has_open, 1)).alias("n_train"),
        F.count(F.when(~is_train & has_open, 1)).alias("n_test"))
    reason = (F.when(F.col("n_train") <= lookback, "few_training_rows")
              .when(F.col("n_test") == 0, "no_test_rows"))
    return counts.withColumn("reason", reason)


def forecast_skipped_symbols(history: DataFrame, cutoff=DEFAULT_CUTOFF, lookback: int = 60) -> DataFrame:
    """Symbols that cannot get a forecaster, with the reason."""
    e = forecast_eligibility(history, cutoff, lookback)
    return e.where(F.col("reason").isNotNull()).select("symbol", "reason", "n_train", "n_test")


# DuckDB statements of the forecasting inputs over a ``stocks_historical`` view,
# used by the tests as independent oracles (cutoff 2022-01-01, look-back 60).
FIT_SCALER_SQL = """
SELECT symbol, min(open) AS lo, max(open) AS hi FROM stocks_historical
WHERE date < DATE '2022-01-01' AND open IS NOT NULL GROUP BY symbol
"""

APPLY_SCALER_SQL = f"""
WITH s AS ({FIT_SCALER_SQL})
SELECT h.symbol, h.date, h.open,
       (h.open - s.lo) / CASE WHEN s.hi = s.lo THEN 1 ELSE s.hi - s.lo END AS scaled,
       h.date < DATE '2022-01-01' AS is_train
FROM stocks_historical h JOIN s ON h.symbol = s.symbol WHERE h.open IS NOT NULL
"""

INVERT_SCALER_SQL = f"""
WITH s AS ({FIT_SCALER_SQL}), a AS ({APPLY_SCALER_SQL})
SELECT a.symbol, a.date, a.scaled * CASE WHEN s.hi = s.lo THEN 1 ELSE s.hi - s.lo END + s.lo AS restored
FROM a JOIN s ON a.symbol = s.symbol
"""

TRAINING_WINDOWS_SQL = f"""
WITH a AS ({APPLY_SCALER_SQL}),
w AS (SELECT symbol, date, scaled,
             list(scaled) OVER (PARTITION BY symbol ORDER BY date
                                ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features
      FROM a WHERE is_train)
SELECT symbol, date, features, scaled AS label FROM w WHERE len(features) = 60
"""

SCORING_WINDOWS_SQL = f"""
WITH a AS ({APPLY_SCALER_SQL}),
w AS (SELECT symbol, date, scaled, is_train,
             list(scaled) OVER (PARTITION BY symbol ORDER BY date
                                ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features
      FROM a)
SELECT symbol, date, features, scaled AS label FROM w WHERE NOT is_train AND len(features) = 60
"""

FORECAST_SKIPPED_SQL = """
SELECT symbol, CASE WHEN n_train <= 60 THEN 'few_training_rows' ELSE 'no_test_rows' END AS reason,
       n_train, n_test
FROM (SELECT symbol,
             count(*) FILTER (WHERE date < DATE '2022-01-01' AND open IS NOT NULL) AS n_train,
             count(*) FILTER (WHERE date >= DATE '2022-01-01' AND open IS NOT NULL) AS n_test
      FROM stocks_historical GROUP BY symbol) t
WHERE n_train <= 60 OR n_test = 0
"""
