"""Price-bar operators: normalise vendor bars, keep the latest delivery of each
bar, and add the indicator columns of the daily price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.functions.columns import nan_to_null, ratio_change, traded_value

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = PRICE_COLUMNS + ["volume"]


def normalize_bars(raw: DataFrame, keep=("ingest_seq", "run_date")) -> DataFrame:
    """Lower-case vendor column names, drop Currency and turn NaN prices into null.

    Output columns: symbol, date, open, high, low, close, volume and the
    bookkeeping columns in ``keep`` that the input has.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in ["symbol", "date"] + BAR_VALUES if c not in by_lower]
    if missing:
        raise ValueError(f"landed bars lack columns {missing}")
    cols = [F.col(by_lower["symbol"]).alias("symbol"), F.col(by_lower["date"]).alias("date")]
    cols += [nan_to_null(F.col(by_lower[c])).alias(c) for c in PRICE_COLUMNS]
    cols.append(F.col(by_lower["volume"]).cast("bigint").alias("volume"))
    cols += [F.col(by_lower[c]).alias(c) for c in keep if c in by_lower]
    return raw.select(*cols)


def dedup_keep_last(bars: DataFrame, order_col: str = "ingest_seq",
                    keys=("symbol", "date"), values=BAR_VALUES) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``.

    Written as a grouped ``max_by`` per column rather than a row_number window:
    every buffer is fixed-width, so Spark runs a hash aggregate with a map-side
    partial step. Re-delivered bars (one symbol may hold a tenth of all rows)
    collapse before the shuffle, and the shuffle on (symbol, date) spreads a hot
    symbol over all partitions instead of one task.
    """
    aggs = [F.max_by(c, order_col).alias(c) for c in values]
    aggs.append(F.max(order_col).alias(order_col))
    return bars.groupBy(*keys).agg(*aggs)


def symbol_window():
    return Window.partitionBy("symbol").orderBy("date")


def add_moving_means(rows: DataFrame, value: str, window, sizes: dict[str, int]) -> DataFrame:
    """Add a column for each of ``sizes``: the mean of ``value`` over that many rows up to this one.

    It is null unless all these rows exist and none has a null value. A long sum is
    put together from shorter ones (50 rows from five sums of 10), so that a row takes
    a few additions instead of one for every row of its frame.
    """
    columns, sums = [c for c in rows.columns if c not in sizes], {1: value}
    for size in sorted(set(sizes.values())):
        known = max(n for n in sums if size % n == 0)
        while known < size:
            parts = max((n for n in range(2, 11) if size // known % n == 0), default=size // known)
            # lag gives null before a symbol's first row, and a sum with a null is null.
            total = sum((F.lag(sums[known], i * known).over(window) for i in range(1, parts)), F.col(sums[known]))
            known *= parts
            sums[known] = f"_sum_{known}"
            rows = rows.withColumn(sums[known], total)
    return rows.select(*columns, *[(F.col(sums[size]) / size).alias(name) for name, size in sizes.items()])


def add_indicators(bars: DataFrame, short: int = 50, long: int = 200, keep=()) -> DataFrame:
    """Add market_cap, sma_50, sma_200 and returns to one-row-per-day bars.

    Columns named in ``keep`` are carried along. Frames count rows, not calendar days. One symbol's series is bounded by the
    trading calendar (a few thousand rows), so a window partitioned by symbol
    never grows with the number of symbols or deliveries.
    """
    w = symbol_window()
    bars = bars.select("symbol", "date", *BAR_VALUES, ratio_change("close", w).alias("returns"), *keep)
    return add_moving_means(bars, "open", w, {f"sma_{short}": short, f"sma_{long}": long}).select(
        "symbol", "date", *BAR_VALUES, traded_value().alias("market_cap"), f"sma_{short}", f"sma_{long}", "returns", *keep)
