"""Readers for the landed tables of a warehouse folder.

A folder holds one Parquet dataset per landed table (``raw_bars.parquet``,
``listing_master.parquet``, ``profile_pages.parquet``). Each is read under its
declared schema, so a missing column reads as null and a wrong type fails the
read instead of silently changing meaning. Vendor bar columns are matched
without regard to case.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas
from marketbars.sources.files import check_identifier


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vendor bars, one row per delivered bar, repeats included."""
    return spark.read.schema(schemas.RAW_BARS).parquet(table_path(folder, "raw_bars"))


def read_listing_master(spark: SparkSession, folder: str) -> DataFrame:
    """All-country security master, one row per security and download date."""
    return spark.read.schema(schemas.LISTING_MASTER).parquet(table_path(folder, "listing_master"))


def read_profile_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched company profile pages, one row per request."""
    return spark.read.schema(schemas.PROFILE_PAGES).parquet(table_path(folder, "profile_pages"))


def read_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Notices of share splits and cash dividends, one row per notice."""
    return spark.read.schema(schemas.CORPORATE_ACTIONS).parquet(table_path(folder, "corporate_actions"))


def query_tables(spark: SparkSession, query: str, tables: dict[str, DataFrame], values=None) -> DataFrame:
    """Run query text over DataFrames by name.

    ``query`` is one SELECT, which may begin with named subqueries of its own.
    ``values`` fills its placeholders: a dict for ``:name``, a list for ``?``. They
    are bound as literals, so their text never acts as SQL. The names hold for this
    query alone: no view is left behind, and calls don't disturb each other.
    """
    views = {check_identifier(name): f"query_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            tables[name].createOrReplaceTempView(view)
        named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"{'WITH ' if named else ''}{named} SELECT * FROM (\n{query}\n)", args=values)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """Widen a catalog table by those of ``columns`` (name to type) that it lacks.

    Only the table's schema changes: its files stay, and their rows read as null in
    the new columns. A table that has all of them is left alone.
    """
    check_identifier(table)
    known = {c.lower() for c in spark.read.table(table).columns}
    missing = [f"{check_identifier(c)} {kind}" for c, kind in columns.items() if c.lower() not in known]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    return spark.read.table(table)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored listing read under the full seven-column schema: a listing
    written before industry and sector existed reads them as null."""
    return spark.read.schema(schemas.STOCKS_LIST).parquet(path)
