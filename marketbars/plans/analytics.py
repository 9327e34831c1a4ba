"""Market analytics over the daily price table and the landed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.operators.bars import BAR_VALUES, normalize_bars
from marketbars.operators.ranking import top_k_per_group
from marketbars.plans.history import nan_null
from marketbars.plans.reports import listed_attribute


# ---- industry and sector rollups ----------------------------------------------

def industry_daily_traded_value(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Traded value and number of trading symbols per industry and day.

    A symbol has one row per day and one industry, so counting matched rows
    per (industry, date) counts distinct symbols without a distinct aggregate.
    """
    matched = history.select("symbol", "date", "market_cap").join(
        listed_attribute(listing, "industry"), "symbol")
    return matched.groupBy("industry", "date").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.count(F.lit(1)).alias("count_symbol"))


def sector_market_cap_yearly(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Traded value and number of priced symbols per sector and calendar year.

    History is reduced to one row per symbol and year before the join.
    """
    per_symbol = history.groupBy("symbol", F.year("date").alias("year")).agg(
        F.sum("market_cap").alias("market_cap"))
    matched = per_symbol.join(listed_attribute(listing, "sector"), "symbol")
    return matched.groupBy("sector", "year").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.count(F.lit(1)).alias("count_symbol"))


def approx_symbols_by_industry(history: DataFrame, listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Traded value per industry with a HyperLogLog++ count of priced symbols.

    One hash aggregate over the joined rows: the sketch is a fixed-size buffer
    merged map-side, so no distinct shuffle is needed however long the history.
    """
    matched = history.select("symbol", "market_cap").join(listed_attribute(listing, "industry"), "symbol")
    return matched.groupBy("industry").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.greatest(F.approx_count_distinct("symbol", rsd), F.lit(1)).cast("bigint").alias("count_symbol"))


def industry_index_levels(history: DataFrame, listing: DataFrame, base: float = 100.0,
                          attribute: str = "industry") -> DataFrame:
    """Chain-linked, equally weighted price index per industry (or another
    listing attribute such as sector), starting at ``base``.

    level_t = level_{t-1} * (1 + mean_return_t). The running product is
    written as running sums over one built-in window: log|1 + r| for the
    magnitude, a count of negative factors for the sign and a count of zero
    factors (a mean return of -1 wipes the index out for good). One industry's
    series is bounded by the trading calendar.
    """
    matched = history.where(F.col("returns").isNotNull()).select("symbol", "date", "returns").join(
        listed_attribute(listing, attribute), "symbol")
    daily = matched.groupBy(attribute, "date").agg(F.avg("returns").alias("mean_return"))
    w = Window.partitionBy(attribute).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    factor = 1 + F.col("mean_return")
    zeros = F.sum(F.when(factor == 0, 1).otherwise(0)).over(w)
    negatives = F.sum(F.when(factor < 0, 1).otherwise(0)).over(w)
    log_size = F.coalesce(F.sum(F.when(factor != 0, F.log(F.abs(factor)))).over(w), F.lit(0.0))
    sign = F.when(negatives % 2 == 1, -1.0).otherwise(1.0)
    level = F.when(zeros > 0, 0.0).otherwise(F.lit(base) * sign * F.exp(log_size))
    return daily.select(attribute, "date", "mean_return", level.alias("level"))


def sector_index_levels(history: DataFrame, listing: DataFrame, base: float = 100.0) -> DataFrame:
    """Chain-linked, equally weighted price index per sector, starting at ``base``."""
    return industry_index_levels(history, listing, base, attribute="sector")


# ---- per-day market views ------------------------------------------------------

def top_movers_daily(history: DataFrame, k: int = 10) -> DataFrame:
    """The k largest daily gainers of every trading day (ties by symbol)."""
    ranked = top_k_per_group(history.where(F.col("returns").isNotNull()), "date",
                             [F.desc("returns"), F.asc("symbol")], k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "symbol", "returns", "close")


def market_breadth(history: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged symbols per trading day."""
    r = F.col("returns")
    return history.groupBy("date").agg(
        F.count(F.when(r > 0, 1)).alias("advancers"),
        F.count(F.when(r < 0, 1)).alias("decliners"),
        F.count(F.when(r == 0, 1)).alias("unchanged"),
        F.count(r).alias("n"))


# ---- per-symbol views ------------------------------------------------------------

def sma_crossovers(history: DataFrame) -> DataFrame:
    """Days on which the 50-row mean crosses the 200-row mean, up ('golden') or down ('death')."""
    w = Window.partitionBy("symbol").orderBy("date")
    d = F.col("sma_50") - F.col("sma_200")
    with_d = history.select("symbol", "date", "sma_50", "sma_200", d.alias("d"))
    prev = F.lag("d").over(w)
    flagged = with_d.withColumn("prev_d", prev).where(F.col("d").isNotNull() & F.col("prev_d").isNotNull())
    kind = (F.when((F.col("prev_d") <= 0) & (F.col("d") > 0), "golden")
            .when((F.col("prev_d") >= 0) & (F.col("d") < 0), "death"))
    return flagged.select("symbol", "date", kind.alias("kind"), "sma_50", "sma_200").where(
        F.col("kind").isNotNull())


def trailing_year_range(history: DataFrame, rows: int = 252) -> DataFrame:
    """Each bar's position in its trailing trading year: the highest high and
    lowest low over this row and the ``rows - 1`` rows before it (null until
    the symbol has that many rows), and where the close sits in that range
    (0 at the low, 1 at the high; null for a flat range).

    Frames count rows, not days; the window reuses the history's partitioning
    by symbol.
    """
    frame = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(rows - 1), 0)
    full = F.count(F.lit(1)).over(frame) == rows
    hi = F.when(full, F.max("high").over(frame))
    lo = F.when(full, F.min("low").over(frame))
    ranged = history.select("symbol", "date", "close", hi.alias("high_252"), lo.alias("low_252"))
    width = F.col("high_252") - F.col("low_252")
    return ranged.withColumn("position", F.when(width != 0, (F.col("close") - F.col("low_252")) / width))


def max_drawdown_yearly(history: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close within each symbol's calendar year.

    drawdown = 1 - close / (highest close so far in the year), over rows with a
    close; the trough is the row with the largest drawdown (earliest on ties).
    Windowing by (symbol, year) reuses the history's partitioning by symbol.
    """
    closes = history.where(F.col("close").isNotNull()).select(
        "symbol", "date", "close", F.year("date").alias("year"))
    so_far = Window.partitionBy("symbol", "year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0)
    peaked = closes.withColumn("peak_close", F.max("close").over(so_far))
    dd = F.when(F.col("peak_close") > 0, 1 - F.col("close") / F.col("peak_close"))
    marked = peaked.withColumn("drawdown", dd).where(F.col("drawdown").isNotNull())
    worst = marked.groupBy("symbol", "year").agg(F.max_by(
        F.struct("date", "peak_close", "close", "drawdown"),
        F.struct(F.col("drawdown"), -F.unix_date("date"))).alias("t"))
    return worst.select("symbol", "year", F.col("t.date").alias("trough_date"),
                        "t.peak_close", F.col("t.close").alias("trough_close"),
                        F.col("t.drawdown").alias("max_drawdown"))


def volume_spikes(history: DataFrame, factor: float = 3.0, rows: int = 20) -> DataFrame:
    """Days whose volume exceeds ``factor`` times the mean volume of the
    ``rows`` rows before it (only when all of them have a volume)."""
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(-rows, -1)
    avg_prev = F.when(F.count("volume").over(before) == rows, F.avg("volume").over(before))
    with_avg = history.select("symbol", "date", "volume", avg_prev.alias("avg_volume_prev"))
    return with_avg.where(F.col("avg_volume_prev") > 0).where(
        F.col("volume") > F.lit(factor) * F.col("avg_volume_prev")).withColumn(
        "ratio", F.col("volume") / F.col("avg_volume_prev"))


def monthly_volatility(history: DataFrame) -> DataFrame:
    """Sample standard deviation of daily returns per symbol and month (n >= 2)."""
    g = history.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("returns").alias("n"), F.stddev_samp("returns").alias("volatility"))
    return g.where(F.col("n") >= 2)


def annual_returns(history: DataFrame) -> DataFrame:
    """First close to last close of each symbol and calendar year."""
    closes = history.where(F.col("close").isNotNull())
    g = closes.groupBy("symbol", F.year("date").alias("year")).agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"))
    return g.withColumn("annual_return", F.when(F.col("first_close") != 0,
                                                F.col("last_close") / F.col("first_close") - 1))


def approx_close_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the close per symbol and year.

    percentile_approx returns values of the group with rank error at most
    1/accuracy of the group size, from a fixed-size mergeable sketch.
    """
    g = history.where(F.col("close").isNotNull()).groupBy(
        "symbol", F.year("date").alias("year")).agg(
        F.percentile_approx("close", [0.5, 0.9], accuracy).alias("q"))
    return g.select("symbol", "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def history_gaps(history: DataFrame) -> DataFrame:
    """Span of each symbol's history and the market days missing inside it.

    Market days are weekdays on which any symbol traded. They form one array,
    bounded by the time span and not by the number of symbols or rows.
    """
    weekday = ~F.dayofweek("date").isin(1, 7)
    market_days = history.where(weekday).agg(F.collect_set("date")).scalar()
    per_symbol = history.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(weekday, 1)).alias("n_weekday_rows"))
    n_market = F.size(F.array_intersect(market_days, F.sequence("first_date", "last_date")))
    return per_symbol.select("symbol", "first_date", "last_date", "n_rows",
                             (n_market - F.col("n_weekday_rows")).cast("bigint").alias("n_missing"))


def stale_symbols(universe: DataFrame, history: DataFrame, as_of=None, days: int = 10) -> DataFrame:
    """Universe symbols whose latest bar is more than ``days`` days before
    ``as_of`` (default: the latest date in the history), or that have none."""
    as_of_col = history.agg(F.max("date")).scalar() if as_of is None else F.lit(as_of).cast("date")
    last = history.groupBy("symbol").agg(F.max("date").alias("last_date"))
    joined = universe.select("symbol").distinct().join(last, "symbol", "left")
    stale = F.datediff(as_of_col, F.col("last_date"))
    return joined.select("symbol", "last_date", stale.cast("int").alias("days_stale")).where(
        F.col("last_date").isNull() | (F.col("days_stale") > days))


# ---- delivery audits ---------------------------------------------------------------

def late_arrivals(raw_bars: DataFrame, late_days: int = 7) -> DataFrame:
    """Per run: bars seen for the first time, how many came late, and the largest lag."""
    bars = normalize_bars(raw_bars)
    first = bars.groupBy("symbol", "date").agg(F.min("run_date").alias("run_date"))
    lag = F.datediff("run_date", "date")
    return first.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_new"),
        F.count(F.when(lag > late_days, 1)).alias("n_late"),
        F.max(lag).cast("int").alias("max_lag_days"))


def delivery_revisions(raw_bars: DataFrame) -> DataFrame:
    """Bars whose delivered values changed between deliveries.

    Versions compare the vendor's raw values, so null equals null and NaN
    equals NaN (Spark groups NaN with NaN).
    """
    by_lower = {c.lower(): c for c in raw_bars.columns}
    vendor = [F.col(by_lower[c]) for c in BAR_VALUES]
    bars = raw_bars.select(F.col(by_lower["symbol"]).alias("symbol"),
                           F.col(by_lower["date"]).alias("date"),
                           F.struct(*vendor).alias("v"), F.col(by_lower["close"]).alias("close"),
                           "run_date", "ingest_seq")
    g = bars.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("v").alias("n_versions"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.max_by("close", "ingest_seq").alias("final_close"))
    return g.where(F.col("n_versions") > 1).withColumn(
        "final_close", F.nanvl("final_close", F.lit(None).cast("double")))


def bar_versions(raw_bars: DataFrame) -> DataFrame:
    """Every delivered version of each bar with the runs during which it was current.

    A version starts at a bar's first delivery and wherever the values differ
    from the previous delivery (null equals null); repeats never start one.
    Groups are single (symbol, date) keys, bounded by the number of runs.
    """
    bars = normalize_bars(raw_bars)
    w = Window.partitionBy("symbol", "date").orderBy("ingest_seq")
    same = F.lit(True)
    for c in BAR_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = bars.withColumn("is_start", F.when(F.lag("ingest_seq").over(w).isNull(), True)
                             .otherwise(~same))
    starts = starts.where("is_start")
    vw = Window.partitionBy("symbol", "date").orderBy("ingest_seq")
    versions = starts.select(
        "symbol", "date", F.row_number().over(vw).cast("int").alias("version"),
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(vw).alias("valid_to"), *BAR_VALUES)
    return versions


# ---- DuckDB statements used by the tests as independent oracles ----------------
# They read a ``stocks_historical`` view (or ``raw_bars`` and ``stocks_list``).

TOP_MOVERS_DAILY_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, returns, close FROM (
  SELECT date, symbol, returns, close,
         row_number() OVER (PARTITION BY date ORDER BY returns DESC, symbol ASC) AS rank
  FROM stocks_historical WHERE returns IS NOT NULL) t
WHERE rank <= 10
"""

MARKET_BREADTH_SQL = """
SELECT date, count(*) FILTER (WHERE returns > 0) AS advancers,
       count(*) FILTER (WHERE returns < 0) AS decliners,
       count(*) FILTER (WHERE returns = 0) AS unchanged, count(returns) AS n
FROM stocks_historical GROUP BY date
"""

SMA_CROSSOVERS_SQL = """
WITH t AS (SELECT symbol, date, sma_50, sma_200, sma_50 - sma_200 AS d,
                  lag(sma_50 - sma_200) OVER (PARTITION BY symbol ORDER BY date) AS pd
           FROM stocks_historical)
SELECT symbol, date, CASE WHEN pd <= 0 AND d > 0 THEN 'golden' ELSE 'death' END AS kind,
       sma_50, sma_200
FROM t WHERE d IS NOT NULL AND pd IS NOT NULL AND ((pd <= 0 AND d > 0) OR (pd >= 0 AND d < 0))
"""

TRAILING_YEAR_RANGE_SQL = """
WITH t AS (SELECT symbol, date, close,
                  CASE WHEN count(*) OVER w = 252 THEN max(high) OVER w END AS high_252,
                  CASE WHEN count(*) OVER w = 252 THEN min(low) OVER w END AS low_252
           FROM stocks_historical
           WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN high_252 <> low_252 THEN (close - low_252) / (high_252 - low_252) END AS position
FROM t
"""

MAX_DRAWDOWN_YEARLY_SQL = """
WITH c AS (SELECT symbol, date, close, CAST(year(date) AS INTEGER) AS year,
                  max(close) OVER (PARTITION BY symbol, year(date) ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
           FROM stocks_historical WHERE close IS NOT NULL),
d AS (SELECT *, 1 - close / peak_close AS drawdown FROM c WHERE peak_close > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, year ORDER BY drawdown DESC, date) AS k FROM d)
SELECT symbol, year, date AS trough_date, peak_close, close AS trough_close, drawdown AS max_drawdown
FROM r WHERE k = 1
"""

VOLUME_SPIKES_SQL = """
WITH v AS (SELECT symbol, date, volume,
                  CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS avg_volume_prev
           FROM stocks_historical
           WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT symbol, date, volume, avg_volume_prev, volume / avg_volume_prev AS ratio
FROM v WHERE avg_volume_prev > 0 AND volume > 3 * avg_volume_prev
"""

MONTHLY_VOLATILITY_SQL = """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(returns) AS n, stddev_samp(returns) AS volatility
FROM stocks_historical GROUP BY ALL HAVING count(returns) >= 2
"""

ANNUAL_RETURNS_SQL = """
SELECT symbol, year, first_close, last_close,
       CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS annual_return
FROM (SELECT symbol, CAST(year(date) AS INTEGER) AS year,
             arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
      FROM stocks_historical WHERE close IS NOT NULL GROUP BY ALL) t
"""

HISTORY_GAPS_SQL = """
WITH md AS (SELECT DISTINCT date FROM stocks_historical WHERE dayofweek(date) NOT IN (0, 6)),
s AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
      FROM stocks_historical GROUP BY symbol)
SELECT s.symbol, s.first_date, s.last_date, s.n_rows,
       count(md.date) FILTER (WHERE h.symbol IS NULL) AS n_missing
FROM s LEFT JOIN md ON md.date BETWEEN s.first_date AND s.last_date
LEFT JOIN stocks_historical h ON h.symbol = s.symbol AND h.date = md.date
GROUP BY ALL
"""

STALE_SYMBOLS_SQL = """
WITH u AS (SELECT DISTINCT symbol FROM listing_master WHERE country = 'vietnam'
           AND snapshot_date = (SELECT max(snapshot_date) FROM listing_master)),
l AS (SELECT symbol, max(date) AS last_date FROM stocks_historical GROUP BY symbol),
a AS (SELECT max(date) AS d FROM stocks_historical)
SELECT u.symbol, l.last_date, CAST(datediff('day', l.last_date, a.d) AS INTEGER) AS days_stale
FROM u LEFT JOIN l ON u.symbol = l.symbol CROSS JOIN a
WHERE l.last_date IS NULL OR datediff('day', l.last_date, a.d) > 10
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT symbol, "Date" AS d, min(run_date) AS fr FROM raw_bars GROUP BY ALL)
SELECT fr AS run_date, count(*) AS n_new,
       count(*) FILTER (WHERE datediff('day', d, fr) > 7) AS n_late,
       CAST(max(datediff('day', d, fr)) AS INTEGER) AS max_lag_days
FROM f GROUP BY fr
"""

DELIVERY_REVISIONS_SQL = """
SELECT symbol, "Date" AS date, count(*) AS n_rows,
       count(DISTINCT ("Open", "High", "Low", "Close", "Volume")) AS n_versions,
       min(run_date) AS first_run, max(run_date) AS last_run,
       arg_max_null("Close", ingest_seq) AS final_close
FROM raw_bars GROUP BY ALL
HAVING count(DISTINCT ("Open", "High", "Low", "Close", "Volume")) > 1
"""

BAR_VERSIONS_SQL_TEMPLATE = """
WITH b AS (SELECT symbol, "Date" AS date, {o} AS open, {h} AS high, {l} AS low, {c} AS close,
                  "Volume" AS volume, run_date, ingest_seq FROM raw_bars),
l AS (SELECT *, lag(ingest_seq) OVER w AS pseq, lag(open) OVER w AS po, lag(high) OVER w AS ph,
             lag(low) OVER w AS pl, lag(close) OVER w AS pc, lag(volume) OVER w AS pv
      FROM b WINDOW w AS (PARTITION BY symbol, date ORDER BY ingest_seq)),
s AS (SELECT * FROM l WHERE pseq IS NULL OR open IS DISTINCT FROM po OR high IS DISTINCT FROM ph
      OR low IS DISTINCT FROM pl OR close IS DISTINCT FROM pc OR volume IS DISTINCT FROM pv)
SELECT symbol, date, CAST(row_number() OVER v AS INTEGER) AS version, run_date AS valid_from,
       lead(run_date) OVER v AS valid_to, open, high, low, close, volume
FROM s WINDOW v AS (PARTITION BY symbol, date ORDER BY ingest_seq)
"""

INDUSTRY_DAILY_TRADED_VALUE_SQL = """
WITH p AS (SELECT DISTINCT symbol, industry FROM stocks_list WHERE industry IS NOT NULL AND industry <> '')
SELECT p.industry, h.date, CAST(sum(h.market_cap) AS BIGINT) AS total_market_cap,
       count(DISTINCT h.symbol) AS count_symbol
FROM stocks_historical h JOIN p ON h.symbol = p.symbol GROUP BY ALL
"""

SECTOR_MARKET_CAP_YEARLY_SQL = """
WITH p AS (SELECT DISTINCT symbol, sector FROM stocks_list WHERE sector IS NOT NULL AND sector <> '')
SELECT p.sector, CAST(year(h.date) AS INTEGER) AS year,
       CAST(sum(h.market_cap) AS BIGINT) AS total_market_cap, count(DISTINCT h.symbol) AS count_symbol
FROM stocks_historical h JOIN p ON h.symbol = p.symbol GROUP BY ALL
"""



BAR_VERSIONS_SQL = BAR_VERSIONS_SQL_TEMPLATE.format(
    o=nan_null('"Open"'), h=nan_null('"High"'), l=nan_null('"Low"'), c=nan_null('"Close"'))
