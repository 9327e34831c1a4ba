"""The daily price table ``stocks_historical`` and the scans that feed it.

``build_history`` is the core job: landed vendor bars are normalised, filtered
to the extract's date range, reduced to the latest delivery of every
(symbol, date), and given traded value, 50- and 200-row moving means of the
open and daily returns.

Plan shape (see tests/test_plans.py): a map-side partial ``max_by`` aggregate
collapses re-deliveries before the first shuffle on (symbol, date); a second
shuffle on symbol feeds one window operator that computes every indicator.
Partitioning by symbol before the dedup would save that second exchange but
would send a hot symbol's repeats (a tenth of all rows) to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketbars.functions.columns import day_first_date
from marketbars.operators.bars import add_indicators, dedup_keep_last, normalize_bars
from marketbars.schemas import HISTORY_COLUMNS

DEFAULT_FROM_DATE = "2016-01-01"


def _in_range(df: DataFrame, from_date=None, to_date=None, col: str = "date") -> DataFrame:
    if from_date is not None:
        df = df.where(F.col(col) >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.where(F.col(col) <= F.lit(to_date).cast("date"))
    return df


def build_history(raw_bars: DataFrame, from_date=DEFAULT_FROM_DATE, to_date=None) -> DataFrame:
    """Landed raw bars -> stocks_historical (one row per symbol and date)."""
    bars = _in_range(normalize_bars(raw_bars), from_date, to_date)
    return add_indicators(dedup_keep_last(bars)).select(*HISTORY_COLUMNS)


def history_as_of_run(raw_bars: DataFrame, run_date="2024-06-28", **kwargs) -> DataFrame:
    """stocks_historical as it stood after a past extract run: only bars landed
    on or before ``run_date`` count, so later corrections are ignored."""
    landed = raw_bars.where(F.col("run_date") <= F.lit(run_date).cast("date"))
    return build_history(landed, **kwargs)


def latest_run(raw_bars: DataFrame):
    """Scalar column: the latest run_date of the landed bars."""
    return raw_bars.agg(F.max("run_date")).scalar()


def scan_price_history(raw_bars: DataFrame, universe: DataFrame,
                       from_date: str = "01/01/2016", to_date: str | None = None) -> DataFrame:
    """Landed bars of the symbol universe between two dd/MM/yyyy bounds, inclusive.

    Repeats are kept, as the extract delivers them. Bad bound text fails the
    job. The universe is a semi-join; AQE broadcasts it when it is small.
    """
    lo = day_first_date(from_date)
    hi = latest_run(raw_bars) if to_date is None else day_first_date(to_date)
    bars = normalize_bars(raw_bars)
    bars = bars.where((F.col("date") >= lo) & (F.col("date") <= hi))
    return bars.join(universe.select("symbol"), "symbol", "left_semi").select(
        "symbol", "date", "open", "high", "low", "close", "volume", "ingest_seq", "run_date")


def scan_snapshot(raw_bars: DataFrame, run_date=None) -> DataFrame:
    """Every bar landed by one extract run (default: the latest), repeats kept."""
    run = latest_run(raw_bars) if run_date is None else F.lit(run_date).cast("date")
    bars = normalize_bars(raw_bars).where(F.col("run_date") == run)
    return bars.select("symbol", "date", "open", "high", "low", "close", "volume", "ingest_seq")


def scan_symbol_history(history: DataFrame, symbols) -> tuple[DataFrame, DataFrame]:
    """The full history of the requested symbols, and the requested symbols
    that have no rows. ``symbols`` is a list of text values."""
    spark = history.sparkSession
    wanted = spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
    rows = history.where(F.col("symbol").isin(list(symbols))).select(*HISTORY_COLUMNS)
    absent = wanted.join(history.select("symbol"), "symbol", "left_anti")
    return rows, absent


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored Parquet table and return a reader over it.

    Writing and reading back also cuts the lineage for the jobs that follow.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def nan_null(column: str) -> str:
    """DuckDB text turning a NaN double into NULL. The test goes through text
    because DuckDB folds isnan() inside CASE to false from Parquet statistics."""
    return f"CASE WHEN lower(CAST({column} AS VARCHAR)) = 'nan' THEN NULL ELSE {column} END"


# DuckDB statement of build_history, used by the tests as an independent oracle.
_BUILD_HISTORY_TEMPLATE = f"""
WITH bars AS (
    SELECT symbol, "Date" AS date,
           {nan_null("Open")} AS open,
           {nan_null("High")} AS high,
           {nan_null("Low")} AS low,
           {nan_null("Close")} AS close,
           "Volume" AS volume,
           row_number() OVER (PARTITION BY symbol, "Date" ORDER BY ingest_seq DESC) AS rn
    FROM {{source}}
    WHERE "Date" >= DATE '2016-01-01'
), latest AS (SELECT * FROM bars WHERE rn = 1)
SELECT symbol, date, open, high, low, close, volume,
       CAST(trunc(open * volume) AS BIGINT) AS market_cap,
       CASE WHEN count(open) OVER w50 = 50 THEN avg(open) OVER w50 END AS sma_50,
       CASE WHEN count(open) OVER w200 = 200 THEN avg(open) OVER w200 END AS sma_200,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns
FROM latest
WINDOW w AS (PARTITION BY symbol ORDER BY date),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""



def build_history_sql(source: str = "raw_bars") -> str:
    """build_history over a DuckDB relation with the landed bar columns."""
    return _BUILD_HISTORY_TEMPLATE.format(source=source)


BUILD_HISTORY_SQL = build_history_sql()

SCAN_SNAPSHOT_SQL = f"""
SELECT symbol, "Date" AS date,
       {nan_null("Open")} AS open,
       {nan_null("High")} AS high,
       {nan_null("Low")} AS low,
       {nan_null("Close")} AS close,
       "Volume" AS volume, ingest_seq
FROM raw_bars WHERE run_date = (SELECT max(run_date) FROM raw_bars)
"""

HISTORY_AS_OF_RUN_SQL = build_history_sql(
    "(SELECT * FROM raw_bars WHERE run_date <= DATE '2024-06-28')")


def over_history_sql(sql: str, history_sql: str = BUILD_HISTORY_SQL) -> str:
    """Prefix a DuckDB statement with a ``stocks_historical`` CTE of build_history."""
    head = f"WITH stocks_historical AS ({history_sql})"
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"{head}, {body[4:]}"
    return f"{head} {body}"


SCAN_PRICE_HISTORY_SQL = f"""
SELECT symbol, "Date" AS date, {nan_null('"Open"')} AS open, {nan_null('"High"')} AS high,
       {nan_null('"Low"')} AS low, {nan_null('"Close"')} AS close, "Volume" AS volume,
       ingest_seq, run_date
FROM raw_bars
WHERE "Date" BETWEEN DATE '2016-01-01' AND (SELECT max(run_date) FROM raw_bars)
  AND symbol IN (SELECT symbol FROM listing_master WHERE country = 'vietnam'
                 AND snapshot_date = (SELECT max(snapshot_date) FROM listing_master))
"""

SCAN_SYMBOL_HISTORY_SQL = "SELECT * FROM stocks_historical WHERE symbol IN ('HTQ', 'ZZZZ9')"
