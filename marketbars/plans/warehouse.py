"""Warehouse jobs: validated loads of the two base tables, report publishing
and the daily run that chains everything in one application.

Tables lie under a warehouse root: ``stocks_list``, ``stocks_historical``, the
quarantine tables and one for each report. A replaced table is written once, to
a folder of its own, and counts from the moment that it is complete. A rerun on
the same input leaves every table as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketbars.plans import reports
from marketbars.plans.history import build_history
from marketbars.plans.incremental import HistoryStore, stored_rows
from marketbars.plans.listing import (
    DEFAULT_COUNTRY, MASTER_FIELDS, backfill_profiles, latest_profiles, latest_snapshot, merge_listing,
    missing_symbols, select_listing, symbol_universe, unprofiled_symbols,
)
from marketbars.plans.quality import width_violations
from marketbars.plans.staging import stage_history_csv, stage_listing_csv
from marketbars.schemas import HISTORY_COLUMNS, LISTING_COLUMNS
from marketbars.sinks.versions import VersionedTable


# Reports that hold a symbol's own rows, by the function that computes them.
SUMMARIES = {
    "summary_stock_price_monthly": reports.summary_stock_price_monthly,
    "summary_stock_price_yearly": reports.summary_stock_price_yearly,
    "summary_stock_price": reports.summary_stock_price,
}


def listing_with_ids(master: DataFrame, pages: DataFrame, country: str = DEFAULT_COUNTRY,
                     snapshot=None) -> DataFrame:
    """build_listing's rows with the master's security id kept alongside."""
    rows = select_listing(master, country, snapshot).select("id", *MASTER_FIELDS)
    return rows.join(latest_profiles(pages), "symbol", "left").select("id", *LISTING_COLUMNS)


def validate_listing(listing_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable listing, set-aside rows with a reason).

    Of a repeated symbol only the row of the largest security id is loaded;
    a row with a value longer than its declared width is set aside.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("id"))
    ranked = listing_ids.withColumn("k", F.row_number().over(newest))
    reason = (F.when(F.col("k") > 1, "duplicate_symbol")
              .when(width_violations(), "value_too_long"))
    flagged = ranked.withColumn("reason", reason)
    good = flagged.where(F.col("reason").isNull()).select(*LISTING_COLUMNS)
    bad = flagged.where(F.col("reason").isNotNull()).select("id", *LISTING_COLUMNS, "reason")
    return good, bad


def validate_history(history: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable history, rows whose symbol is not in the loaded listing)."""
    keys = listing.select("symbol").distinct()
    good = history.join(keys, "symbol", "left_semi")
    bad = history.join(keys, "symbol", "left_anti").withColumn("reason", F.lit("unlisted_symbol"))
    return good, bad


def stored_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/{name}", ["symbol"] if name in SUMMARIES else None)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a stored table."""
    return stored_table(spark, root, name).read()


def _replace(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    for name, df in tables.items():
        replace_table(spark, root, name, df)


def replace_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace one stored table (which ``df`` may itself read) and return a reader."""
    table = stored_table(spark, root, name)
    table.replace(df)
    return table.read()


def update_stored_listing(spark: SparkSession, root: str, update) -> DataFrame:
    """Apply ``update`` (stored listing -> new listing) to ``root/stocks_list``
    in place: the stored copy counts until the new one is complete."""
    return replace_table(spark, root, "stocks_list", update(read_table(spark, root, "stocks_list")))


def append_history(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Append rows to the stored stocks_historical without rewriting older files."""
    table = stored_table(spark, root, "stocks_historical")
    table.change(rows.select(*HISTORY_COLUMNS))
    return table.read()


def load_warehouse(spark: SparkSession, listing_ids: DataFrame, history: DataFrame,
                   root: str) -> DataFrame:
    """Validate and load stocks_list and stocks_historical under ``root``.

    Set-aside rows go to ``quarantine_stocks_list`` and
    ``quarantine_stocks_historical`` with their reason. Returns the loaded
    stocks_historical.
    """
    good_listing, bad_listing = validate_listing(listing_ids)
    good_history, bad_history = validate_history(history, good_listing)
    _replace(spark, {
        "stocks_list": good_listing,
        "stocks_historical": good_history.select(*HISTORY_COLUMNS),
        "quarantine_stocks_list": bad_listing,
        "quarantine_stocks_historical": bad_history,
    }, root)
    return read_table(spark, root, "stocks_historical")


def load_staged_run(spark: SparkSession, run_folder: str, root: str) -> DataFrame:
    """Load a staged run folder (``stock_list.csv`` plus one CSV per symbol)
    into the warehouse with the same checks as :func:`load_warehouse`.

    Staged listings carry no security id, so of a repeated symbol the row with
    the smallest (isin, name, full_name, tag) is kept; the others are set aside.
    """
    from marketbars import schemas
    from marketbars.sources.files import read_staged_run

    listing, history = read_staged_run(spark, run_folder, schemas.STOCKS_LIST, schemas.STOCKS_HISTORICAL)
    order = Window.partitionBy("symbol").orderBy("isin", "name", "full_name", "tag")
    ranked = listing.withColumn("id", -F.row_number().over(order).cast("long"))
    return load_warehouse(spark, ranked.select("id", *LISTING_COLUMNS), history, root)


def table_counts(spark: SparkSession, root: str, names) -> DataFrame:
    """(table_name, n_rows) of stored tables, read lazily from the warehouse."""
    parts = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def publish_to_database(spark: SparkSession, root: str, names, url: str,
                        properties: dict | None = None, key_types: dict | None = None) -> None:
    """Replace database tables with the stored warehouse tables of the same names.

    Each table is written from its stored copy in batched inserts; credentials
    stay in ``properties``. ``key_types`` gives column types for key columns
    that the database must be able to compare (e.g. ``symbol VARCHAR(50)``).
    """
    from marketbars.sinks.jdbc import write_jdbc_overwrite

    for name in names:
        write_jdbc_overwrite(read_table(spark, root, name), url, name, properties,
                             column_types=(key_types or {}).get(name))


def publish_reports(spark: SparkSession, root: str, as_of, jdbc_url: str | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Compute the seven reports from the stored base tables and replace each
    published copy (and, with ``jdbc_url``, each database table).
    The latest-bar reports cover the calendar year of ``as_of``."""
    history = read_table(spark, root, "stocks_historical")
    listing = read_table(spark, root, "stocks_list")
    tables = reports.all_reports(history, listing, as_of)
    _replace(spark, tables, root)
    if jdbc_url is not None:
        publish_to_database(spark, root, list(tables), jdbc_url, properties)
    return table_counts(spark, root, list(tables))


def start_warehouse(spark: SparkSession, root: str, listing: DataFrame, raw_bars: DataFrame, as_of) -> None:
    """Store listing, history and reports in full, for :func:`incremental_refresh` to go on from."""
    store = HistoryStore(spark, f"{root}/history")
    store.replace(stored_rows(raw_bars))
    replace_table(spark, root, "stocks_list", listing)
    _replace(spark, reports.all_reports(store.table(), read_table(spark, root, "stocks_list"), as_of), root)


def incremental_refresh(spark: SparkSession, root: str, master: DataFrame, pages: DataFrame,
                        new_bars: DataFrame, as_of) -> DataFrame:
    """Carry what is new since the last refresh into the stored listing, history and reports.

    The latest download is merged into the listing, and missing industries and sectors
    are filled from the pages. Only symbols with new bars are computed anew: their
    history and their rows of the three summaries. The latest-bar reports read one
    year, and the industry report adds up the summary of each symbol, so none reads
    the whole history. Every report then equals one computed from scratch. Returns
    the industry report.
    """
    store = HistoryStore(spark, f"{root}/history")
    listing = update_stored_listing(spark, root, lambda stored: backfill_profiles(
        merge_listing(stored, master, latest_snapshot(master)), pages))
    store.merge(new_bars)
    history = store.table()
    touched = new_bars.select("symbol").distinct().persist()
    if not touched.isEmpty():
        changed = history.join(touched, "symbol", "left_semi")
        for name, summary in SUMMARIES.items():
            stored_table(spark, root, name).change(summary(changed))
    touched.unpersist()
    _replace(spark, {
        "percentage_change_close_latest": reports.percentage_change_close_latest(history, as_of),
        "stock_price_1st_latest": reports.stock_price_1st_latest(history, as_of),
        "stock_price_2nd_latest": reports.stock_price_2nd_latest(history, as_of),
        "total_market_cap_industry": reports.total_market_cap_industry(
            read_table(spark, root, "summary_stock_price").select("symbol", F.col("total_market_cap").alias("market_cap")),
            listing),
    }, root)
    return read_table(spark, root, "total_market_cap_industry")


def daily_refresh(spark: SparkSession, master: DataFrame, pages: DataFrame, raw_bars: DataFrame,
                  root: str, run_date: str, country: str = DEFAULT_COUNTRY, as_of=None,
                  jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """The daily run in one application: build the listing and the history,
    stage the run's snapshot files, load the base tables, publish the reports.

    Listing and history are computed once and stored before anything reads them.
    Reports cover the year of ``as_of``, by default that of the run. With
    ``jdbc_url`` the validated base tables and the reports are also replaced in
    the database.
    """
    listing_path = f"{root}/_work/{run_date}/listing"
    listing_with_ids(master, pages, country).write.mode("overwrite").parquet(listing_path)
    listing_ids = spark.read.parquet(listing_path)
    history_path = f"{root}/_work/{run_date}/history"
    build_history(raw_bars).write.mode("overwrite").parquet(history_path)
    history = spark.read.parquet(history_path)
    # A repeated run of one date stages its files anew, beside those of the first.
    snapshot = f"{root}/snapshots/{run_date}/{uuid.uuid4().hex[:12]}"
    stage_listing_csv(listing_ids.select(*LISTING_COLUMNS), snapshot)
    stage_history_csv(history, snapshot)
    load_warehouse(spark, listing_ids, history, root)
    # The run's gaps: listed symbols whose page gave no industry and sector, and
    # universe symbols for which no bars were landed at all.
    _replace(spark, {
        "run_unprofiled_symbols": unprofiled_symbols(listing_ids),
        "run_missing_symbols": missing_symbols(symbol_universe(master, country), raw_bars),
    }, root)
    if jdbc_url is not None:
        publish_to_database(spark, root, ["stocks_list", "stocks_historical"], jdbc_url, properties,
                            {"stocks_list": "symbol VARCHAR(50)",
                             "stocks_historical": "symbol VARCHAR(50)"})
    publish_reports(spark, root, as_of or run_date, jdbc_url=jdbc_url, properties=properties)
    return table_counts(spark, root, ["stocks_list", "stocks_historical", "quarantine_stocks_list",
                                      "quarantine_stocks_historical", "run_unprofiled_symbols",
                                      "run_missing_symbols", *REPORT_NAMES])


REPORT_NAMES = ["percentage_change_close_latest", "stock_price_1st_latest",
                "stock_price_2nd_latest", "summary_stock_price_monthly",
                "summary_stock_price_yearly", "summary_stock_price", "total_market_cap_industry"]
