"""Entry points: one function per job, reading the landed tables of a folder.

Each takes ``(spark, folder)``, where ``folder`` holds ``raw_bars.parquet``,
``listing_master.parquet`` and ``profile_pages.parquet``, runs the job with its
default parameters and returns the result as a DataFrame (lazily where the job
has no side effect). Jobs that stage or publish tables write under a fresh
folder inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.plans import (
    adjusted, analytics, extracts, forecast, incremental, quality, reports, screens, staging,
    warehouse,
)
from marketbars.plans import history as hist_plans
from marketbars.plans import listing as listing_plans
from marketbars import schemas
from marketbars.session import new_work_dir
from marketbars.sinks import files as file_sinks
from marketbars.sources import files as file_sources
from marketbars.sources.tables import (
    query_tables, read_corporate_actions, read_listing_master, read_profile_pages, read_raw_bars,
)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return hist_plans.build_history(read_raw_bars(spark, folder))


# The last trading day that the landed history covers; a daily run passes its own date.
REPORT_DATE = "2026-12-31"


def published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` by ``rows`` and return it in the same order.

    Stored rows have no order, so the table also holds each row's position.
    """
    table = warehouse.replace_table(spark, new_work_dir(spark, "published"), name,
                                    rows.withColumn("position", F.monotonically_increasing_id()))
    return table.orderBy("position").drop("position")


def stored(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """Replace the named tables; returns the first as stored."""
    root = new_work_dir(spark, "tables")
    return [warehouse.replace_table(spark, root, name, rows) for name, rows in tables.items()][0]


# ---- history -----------------------------------------------------------------

def build_history(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, stocks_historical=history(spark, folder))


def history_as_of_run(spark: SparkSession, folder: str) -> DataFrame:
    return hist_plans.history_as_of_run(read_raw_bars(spark, folder))


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hist_plans.scan_snapshot(read_raw_bars(spark, folder))


# ---- reports -----------------------------------------------------------------

def summary_stock_price_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, "summary_stock_price_monthly", reports.summary_stock_price_monthly(history(spark, folder)))


def summary_stock_price_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, "summary_stock_price_yearly", reports.summary_stock_price_yearly(history(spark, folder)))


def summary_stock_price(spark: SparkSession, folder: str) -> DataFrame:
    return published(spark, "summary_stock_price", reports.summary_stock_price(history(spark, folder)))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_preview(reports.summary_stock_price(history(spark, folder)))


def stock_price_1st_latest(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.stock_price_1st_latest(history(spark, folder), REPORT_DATE)
    return published(spark, "stock_price_1st_latest", rows)


def stock_price_2nd_latest(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.stock_price_2nd_latest(history(spark, folder), REPORT_DATE)
    return published(spark, "stock_price_2nd_latest", rows)


def percentage_change_close_latest(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.percentage_change_close_latest(history(spark, folder), REPORT_DATE)
    return published(spark, "percentage_change_close_latest", rows)


# ---- listing -------------------------------------------------------------------


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return listing_plans.build_listing(read_listing_master(spark, folder),
                                       read_profile_pages(spark, folder))


def universe(spark: SparkSession, folder: str) -> DataFrame:
    return listing_plans.symbol_universe(read_listing_master(spark, folder))


def build_listing(spark: SparkSession, folder: str) -> DataFrame:
    rows = listing(spark, folder)
    return stored(spark, stocks_list=rows, unprofiled_symbols=listing_plans.unprofiled_symbols(rows))


def extract_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return listing_plans.extract_profiles(read_profile_pages(spark, folder))


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    return universe(spark, folder)


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return listing_plans.missing_symbols(universe(spark, folder), read_raw_bars(spark, folder))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return listing_plans.listing_changes(read_listing_master(spark, folder))


def upsert_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Store the listing of the previous download, then merge the latest one into it."""
    master, pages = read_listing_master(spark, folder), read_profile_pages(spark, folder)
    s1, s2 = listing_plans.two_latest_snapshots(master)
    root = new_work_dir(spark, "warehouse")
    warehouse.replace_table(spark, root, "stocks_list",
                            listing_plans.listing_per_symbol(master, pages, s1))
    return warehouse.update_stored_listing(
        spark, root, lambda stored: listing_plans.merge_listing(stored, master, s2))


def backfill_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store a listing built from the earlier pages, then fill it from all pages."""
    master, pages = read_listing_master(spark, folder), read_profile_pages(spark, folder)
    root = new_work_dir(spark, "warehouse")
    warehouse.replace_table(spark, root, "stocks_list",
                            listing_plans.build_listing(master, listing_plans.pages_before(pages)))
    return warehouse.update_stored_listing(
        spark, root, lambda stored: listing_plans.backfill_profiles(stored, pages))


def scan_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist_plans.scan_price_history(read_raw_bars(spark, folder), universe(spark, folder))


def scan_symbol_history(spark: SparkSession, folder: str) -> DataFrame:
    rows, absent = hist_plans.scan_symbol_history(history(spark, folder), ["HTQ", "ZZZZ9"])
    return stored(spark, symbol_history=rows, absent_symbols=absent)


# ---- reports over history and listing --------------------------------------------

def total_market_cap_industry(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.total_market_cap_industry(history(spark, folder), listing(spark, folder))
    return published(spark, "total_market_cap_industry", rows)


def industry_daily_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.industry_daily_traded_value(history(spark, folder), listing(spark, folder))


def sector_market_cap_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sector_market_cap_yearly(history(spark, folder), listing(spark, folder))


def approx_symbols_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_symbols_by_industry(history(spark, folder), listing(spark, folder))


def industry_index_levels(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.industry_index_levels(history(spark, folder), listing(spark, folder))


def sector_index_levels(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sector_index_levels(history(spark, folder), listing(spark, folder))


# ---- market analytics ----------------------------------------------------------------

def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_movers_daily(history(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_breadth(history(spark, folder))


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sma_crossovers(history(spark, folder))


def trailing_year_range(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trailing_year_range(history(spark, folder))


def max_drawdown_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.max_drawdown_yearly(history(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.volume_spikes(history(spark, folder))


def monthly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_volatility(history(spark, folder))


def annual_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.annual_returns(history(spark, folder))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_close_quantiles(history(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.history_gaps(history(spark, folder))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stale_symbols(universe(spark, folder), history(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrivals(read_raw_bars(spark, folder))


def delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_revisions(read_raw_bars(spark, folder))


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bar_versions(read_raw_bars(spark, folder))


# ---- adjusted prices -------------------------------------------------------------------

def adjusted_history(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted.adjusted_history(history(spark, folder), read_corporate_actions(spark, folder))


def backtest_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted.backtest_crossovers(adjusted_history(spark, folder))


def unexplained_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted.unexplained_price_moves(history(spark, folder), read_corporate_actions(spark, folder))


def backtest_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return screens.backtest_momentum(adjusted_history(spark, folder))


def correlated_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return screens.correlated_symbols(adjusted_history(spark, folder))


def stock_screener(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, stock_screener=screens.stock_screener(
        listing(spark, folder), history(spark, folder), read_corporate_actions(spark, folder)))


# ---- checks ------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(listing(spark, folder), read_raw_bars(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_key(history(spark, folder), listing(spark, folder))


def check_text_width(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_text_width(listing(spark, folder))


def validate_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_raw_bars(read_raw_bars(spark, folder),
                                       new_work_dir(spark, "quarantine"))


# ---- staging and publishing ------------------------------------------------------


def write_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_listing_csv(listing(spark, folder), new_work_dir(spark, "snapshot"))


def write_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_history_csv(history(spark, folder), new_work_dir(spark, "snapshot"))


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_snapshots(read_raw_bars(spark, folder), new_work_dir(spark, "snapshots"))


def write_symbol_parquet(spark: SparkSession, folder: str) -> DataFrame:
    h = history(spark, folder)
    others = [r.symbol for r in h.select("symbol").distinct().where(F.col("symbol") != "HTQ")
              .orderBy("symbol").limit(2).collect()]
    rows, absent = staging.stage_symbol_parquet(
        h, new_work_dir(spark, "extract"), ["HTQ", *others, "ZZZZ9"], rewrite=["HTQ"])
    stored(spark, absent_symbols=absent)
    return rows


def write_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    return staging.listing_appended_twice(spark, listing(spark, folder),
                                          staging.embedded_database_url())


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Store every symbol's history as an extract and read all of them back."""
    extracts_folder = new_work_dir(spark, "extract")
    file_sinks.write_symbol_extracts(history(spark, folder), extracts_folder)
    return file_sources.scan_parquet(spark, extracts_folder, schemas.STOCKS_HISTORICAL)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded symbol of each industry in 2026, as an analyst's query."""
    return query_tables(spark, reports.TOP_SYMBOL_BY_INDUSTRY, {
        "stocks_list": listing(spark, folder), "stocks_historical": history(spark, folder)}, {"year": 2026})


def scan_columns_where(spark: SparkSession, folder: str) -> DataFrame:
    read_listing_master(spark, folder).createOrReplaceTempView("listing_master")
    return file_sources.scan_table_columns_where(
        spark, "listing_master", ["id", "symbol", "name"], "country", "vietnam")


# ---- forecasting -----------------------------------------------------------------

def _forecast_inputs(spark: SparkSession, folder: str):
    h = history(spark, folder)
    scalers = forecast.fit_scaler(h)
    scaled = forecast.apply_scaler(h, scalers)
    return h, scalers, scaled


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, scalers=forecast.fit_scaler(history(spark, folder)))


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return _forecast_inputs(spark, folder)[2]


def invert_scaler(spark: SparkSession, folder: str) -> DataFrame:
    _, scalers, scaled = _forecast_inputs(spark, folder)
    return forecast.invert_scaler(scaled.select("symbol", "date", "scaled"), scalers)


def training_windows(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.training_windows(_forecast_inputs(spark, folder)[2])


def scoring_windows(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.scoring_windows(_forecast_inputs(spark, folder)[2])


def forecast_skipped_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_skipped_symbols(history(spark, folder))


# ---- incremental maintenance ----------------------------------------------------------

def upsert_history(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_bars(spark, folder)
    r0 = F.lit("2025-12-31").cast("date")
    store = incremental.HistoryStore(spark, new_work_dir(spark, "history"))
    store.replace(incremental.stored_rows(raw.where(F.col("run_date") <= r0)))
    return incremental.upsert_history(store, raw.where(F.col("run_date") > r0))


def retract_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table of all runs, then take the one with the most rows out of it."""
    raw = read_raw_bars(spark, folder)
    store = incremental.HistoryStore(spark, new_work_dir(spark, "history"))
    store.replace(incremental.stored_rows(raw))
    run = raw.groupBy("run_date").count().orderBy(F.desc("count"), F.desc("run_date")).first().run_date
    return incremental.retract_run(store, raw, run)


def resume_history_load(spark: SparkSession, folder: str) -> DataFrame:
    store = incremental.HistoryStore(spark, new_work_dir(spark, "history"))
    return incremental.load_runs(store, read_raw_bars(spark, folder))


def append_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table of the earlier runs, append the busiest run's new rows
    to it, and return the appended rows."""
    raw = read_raw_bars(spark, folder)
    run = incremental.busiest_run(raw)
    root = new_work_dir(spark, "warehouse")
    target = warehouse.replace_table(spark, root, "stocks_historical",
                                     hist_plans.build_history(raw.where(F.col("run_date") < run)))
    rows = incremental.append_to(target, raw.where(F.col("run_date") == run))
    rows.write.parquet(f"{root}/_appended")
    appended = spark.read.parquet(f"{root}/_appended")
    warehouse.append_history(spark, root, appended)
    return appended


def replay_daily_appends(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.replay_daily_appends(read_raw_bars(spark, folder))


def audit_daily_appends(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.audit_daily_appends(replay_daily_appends(spark, folder), history(spark, folder))


def plan_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.plan_extract(universe(spark, folder), history(spark, folder))


# ---- warehouse ------------------------------------------------------------------------

def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return load_warehouse_into(spark, folder, new_work_dir(spark, "warehouse"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "warehouse")
    load_warehouse_into(spark, folder, root)
    return warehouse.publish_reports(spark, root, REPORT_DATE)


def load_warehouse_into(spark: SparkSession, folder: str, root: str) -> DataFrame:
    listing_ids = warehouse.listing_with_ids(read_listing_master(spark, folder),
                                             read_profile_pages(spark, folder))
    # Loaded and set-aside rows both come from the history, which is computed once.
    return warehouse.load_warehouse(spark, listing_ids, stored(spark, stocks_historical=history(spark, folder)), root)


def incremental_refresh(spark: SparkSession, folder: str, last_refresh: str = "2025-12-31") -> DataFrame:
    """Store the warehouse as it stood at the last refresh, then bring it up to date."""
    master, pages, raw = (read(spark, folder) for read in (read_listing_master, read_profile_pages, read_raw_bars))
    day = F.lit(last_refresh).cast("date")
    root = new_work_dir(spark, "warehouse")
    known = listing_plans.listing_per_symbol(master.where(F.col("snapshot_date") <= day),
                                             pages.where(F.col("fetched_at") < F.date_add(day, 1)))
    warehouse.start_warehouse(spark, root, known, raw.where(F.col("run_date") <= day), last_refresh)
    return warehouse.incremental_refresh(spark, root, master, pages, raw.where(F.col("run_date") > day), REPORT_DATE)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_bars(spark, folder)
    run = str(raw.agg(F.max("run_date")).first()[0])
    return warehouse.daily_refresh(spark, read_listing_master(spark, folder),
                                   read_profile_pages(spark, folder), raw,
                                   new_work_dir(spark, "warehouse"), run, as_of=REPORT_DATE)
