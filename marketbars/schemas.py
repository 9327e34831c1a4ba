"""Declared schemas of the landed inputs and of the warehouse tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Landed inputs. Vendor bar columns keep the vendor's capitals.
LISTING_MASTER = _struct([
    ("country", StringType()), ("name", StringType()), ("full_name", StringType()),
    ("tag", StringType()), ("isin", StringType()), ("id", LongType()),
    ("currency", StringType()), ("symbol", StringType()), ("snapshot_date", DateType()),
])

RAW_BARS = _struct([
    ("symbol", StringType()), ("Date", DateType()), ("Open", DoubleType()),
    ("High", DoubleType()), ("Low", DoubleType()), ("Close", DoubleType()),
    ("Volume", LongType()), ("Currency", StringType()), ("ingest_seq", LongType()),
    ("run_date", DateType()),
])

PROFILE_PAGES = _struct([
    ("symbol", StringType()), ("url", StringType()), ("status_code", IntegerType()),
    ("html", StringType()), ("fetched_at", TimestampType()),
])

CORPORATE_ACTIONS = _struct([
    ("symbol", StringType()), ("ex_date", DateType()), ("split_ratio", DoubleType()),
    ("cash_dividend", DoubleType()), ("notice_date", DateType()), ("notice_id", LongType()),
])

# Normalised bars: vendor names lower-cased, Currency dropped, NaN as null.
BARS = _struct([
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("ingest_seq", LongType()), ("run_date", DateType()),
])

# Warehouse base tables.
STOCKS_LIST = _struct([
    ("symbol", StringType()), ("isin", StringType()), ("name", StringType()),
    ("full_name", StringType()), ("tag", StringType()), ("industry", StringType()),
    ("sector", StringType()),
])

STOCKS_HISTORICAL = _struct([
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("market_cap", LongType()), ("sma_50", DoubleType()),
    ("sma_200", DoubleType()), ("returns", DoubleType()),
])

HISTORY_COLUMNS = [f.name for f in STOCKS_HISTORICAL.fields]
LISTING_COLUMNS = [f.name for f in STOCKS_LIST.fields]

# Declared widths of the listing's text columns, in characters.
LISTING_WIDTHS = {
    "symbol": 50, "isin": 50, "name": 200, "full_name": 200, "tag": 200,
    "industry": 100, "sector": 100,
}

# Forecasting tables.
SCALERS = _struct([("symbol", StringType()), ("lo", DoubleType()), ("hi", DoubleType())])

WINDOWS = _struct([
    ("symbol", StringType()), ("date", DateType()),
    ("features", ArrayType(DoubleType())), ("label", DoubleType()),
])

SCALED = _struct([
    ("symbol", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("scaled", DoubleType()), ("is_train", BooleanType()),
])
