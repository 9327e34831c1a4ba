"""The listing table ``stocks_list`` and the jobs around the security master.

The security master is downloaded on several dates for all countries; a
listing is one country's securities of one download, enriched with industry
and sector read from the securities' profile pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketbars.functions.profile_html import profile_fields
from marketbars.schemas import LISTING_COLUMNS

DEFAULT_COUNTRY = "vietnam"
MASTER_FIELDS = ["symbol", "isin", "name", "full_name", "tag"]


def latest_snapshot(master: DataFrame):
    """Scalar column: the latest download date of the master."""
    return master.agg(F.max("snapshot_date")).scalar()


def snapshot_value(master: DataFrame, snapshot=None):
    return latest_snapshot(master) if snapshot is None else F.lit(snapshot).cast("date")


def select_listing(master: DataFrame, country: str = DEFAULT_COUNTRY, snapshot=None) -> DataFrame:
    """Rows of one download for one country, matched exactly (case and spaces
    matter, so 'Vietnam' is not 'vietnam')."""
    return master.where((F.col("snapshot_date") == snapshot_value(master, snapshot))
                        & (F.col("country") == F.lit(country)))


def symbol_universe(master: DataFrame, country: str = DEFAULT_COUNTRY, snapshot=None) -> DataFrame:
    """Distinct symbols of one market's download; they drive the price extract."""
    return select_listing(master, country, snapshot).select("symbol").distinct()


def extract_profiles(pages: DataFrame) -> DataFrame:
    """Industry and sector of every fetched page, one row per page."""
    return pages.select("symbol", "fetched_at", "status_code",
                        profile_fields().alias("p")).select(
        "symbol", "fetched_at", "status_code", "p.industry", "p.sector")


def latest_profiles(pages: DataFrame) -> DataFrame:
    """Industry and sector from each symbol's latest page (by fetched_at).

    Pages are parsed where they are read, so only the small extracted fields
    are shuffled to pick the latest page per symbol, never the page bodies.
    """
    parsed = extract_profiles(pages)
    return parsed.groupBy("symbol").agg(
        F.max_by(F.struct("industry", "sector"), "fetched_at").alias("p")
    ).select("symbol", "p.industry", "p.sector")


def enrich_listing(listing: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach industry and sector; a symbol without a page keeps both null.

    The profile side is a dimension of one row per symbol; AQE turns this into
    a broadcast join when its measured size is small, a shuffle join otherwise.
    """
    return listing.join(profiles, "symbol", "left").select(*LISTING_COLUMNS)


def build_listing(master: DataFrame, pages: DataFrame, country: str = DEFAULT_COUNTRY,
                  snapshot=None) -> DataFrame:
    """Master download and profile pages -> stocks_list."""
    listing = select_listing(master, country, snapshot).select(*MASTER_FIELDS)
    return enrich_listing(listing, latest_profiles(pages))


def unprofiled_symbols(listing: DataFrame) -> DataFrame:
    """Listing rows whose profile gave neither industry nor sector."""
    return listing.where(F.col("industry").isNull() & F.col("sector").isNull()).select("symbol")


def missing_symbols(universe: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Universe symbols without any landed bar (any run, any date).

    Landed symbols are made distinct first, so a heavily re-delivered symbol
    collapses map-side instead of shuffling all its rows to one task.
    """
    landed = raw_bars.select("symbol").distinct()
    return universe.select("symbol").distinct().join(landed, "symbol", "left_anti")


def two_latest_snapshots(master: DataFrame):
    """Scalar columns (previous, latest) of the master's download dates."""
    latest = latest_snapshot(master)
    previous = master.where(F.col("snapshot_date") < latest).agg(F.max("snapshot_date")).scalar()
    return previous, latest


COMPARED_FIELDS = ["symbol", "name", "full_name", "tag", "isin", "currency"]


def listing_changes(master: DataFrame, s1=None, s2=None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Securities added, removed or changed between two downloads of one market.

    Keyed by security id; text is compared exactly and null equals null.
    """
    if s1 is None or s2 is None:
        d1, d2 = two_latest_snapshots(master)
        s1 = d1 if s1 is None else F.lit(s1).cast("date")
        s2 = d2 if s2 is None else F.lit(s2).cast("date")
    else:
        s1, s2 = F.lit(s1).cast("date"), F.lit(s2).cast("date")
    market = master.where(F.col("country") == F.lit(country))
    old = market.where(F.col("snapshot_date") == s1).select(
        "id", F.lit(True).alias("in_old"), *[F.col(c).alias(f"old_{c}") for c in COMPARED_FIELDS])
    new = market.where(F.col("snapshot_date") == s2).select(
        "id", F.lit(True).alias("in_new"), *[F.col(c).alias(f"new_{c}") for c in COMPARED_FIELDS])
    both = old.join(new, "id", "full_outer")
    in_old, in_new = F.col("in_old").isNotNull(), F.col("in_new").isNotNull()
    differs = F.lit(False)
    for c in COMPARED_FIELDS:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(in_new & ~in_old, "added").when(in_old & ~in_new, "removed")
              .when(differs, "changed"))
    return both.select("id", F.when(in_new, F.col("new_symbol")).otherwise(F.col("old_symbol"))
                       .alias("symbol"), change.alias("change")).where(F.col("change").isNotNull())


# DuckDB statement of listing_changes with default parameters, for the tests.
LISTING_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM listing_master ORDER BY 1 DESC LIMIT 2),
s AS (SELECT min(snapshot_date) AS s1, max(snapshot_date) AS s2 FROM d),
o AS (SELECT m.* FROM listing_master m JOIN s ON m.snapshot_date = s.s1 WHERE country = 'vietnam'),
n AS (SELECT m.* FROM listing_master m JOIN s ON m.snapshot_date = s.s2 WHERE country = 'vietnam')
SELECT coalesce(n.id, o.id) AS id, CASE WHEN n.id IS NOT NULL THEN n.symbol ELSE o.symbol END AS symbol,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.symbol IS DISTINCT FROM n.symbol OR o.name IS DISTINCT FROM n.name
   OR o.full_name IS DISTINCT FROM n.full_name OR o.tag IS DISTINCT FROM n.tag
   OR o.isin IS DISTINCT FROM n.isin OR o.currency IS DISTINCT FROM n.currency
"""


def one_row_per_symbol(df: DataFrame) -> DataFrame:
    """Of a repeated symbol keep the row of the security with the largest id."""
    return df.groupBy("symbol").agg(
        F.max_by(F.struct(*[c for c in df.columns if c not in ("symbol", "id")]), "id").alias("v")
    ).select("symbol", "v.*")


def listing_per_symbol(master: DataFrame, pages: DataFrame, snapshot=None,
                       country: str = DEFAULT_COUNTRY) -> DataFrame:
    """build_listing with one row per symbol (of a repeated symbol, the row of
    the security with the largest id)."""
    rows = select_listing(master, country, snapshot).select("id", *MASTER_FIELDS)
    return _listing_by_id(rows, latest_profiles(pages))


def upsert_listing(master: DataFrame, pages: DataFrame, s1=None, s2=None,
                   country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Merge a newer download into the listing: new symbols are added, master
    fields refreshed, known industry and sector kept."""
    if s1 is None or s2 is None:
        s1, s2 = two_latest_snapshots(master)
    else:
        s1, s2 = F.lit(s1).cast("date"), F.lit(s2).cast("date")
    target = listing_per_symbol(master, pages, s1, country)
    return merge_listing(target, master, s2, country)


def merge_listing(target: DataFrame, master: DataFrame, snapshot, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Merge one download's securities (one per symbol) into a stored listing."""
    snapshot = snapshot if not isinstance(snapshot, str) else F.lit(snapshot).cast("date")
    update = one_row_per_symbol(select_listing(master, country, snapshot).select("id", *MASTER_FIELDS))
    t = target.select("symbol", *[F.col(c).alias(f"t_{c}") for c in LISTING_COLUMNS if c != "symbol"])
    u = update.select("symbol", F.lit(True).alias("in_u"),
                      *[F.col(c).alias(f"u_{c}") for c in MASTER_FIELDS if c != "symbol"])
    merged = t.join(u, "symbol", "full_outer")
    from_u = F.col("in_u").isNotNull()
    cols = [F.col("symbol")]
    for c in MASTER_FIELDS[1:]:
        cols.append(F.when(from_u, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    cols += [F.col("t_industry").alias("industry"), F.col("t_sector").alias("sector")]
    return merged.select(*cols)


def _listing_by_id(rows_with_id: DataFrame, profiles: DataFrame) -> DataFrame:
    """One enriched listing row per symbol, from the security with the largest id."""
    one = one_row_per_symbol(rows_with_id)
    return enrich_listing(one, profiles)


def backfill_profiles(listing: DataFrame, pages: DataFrame) -> DataFrame:
    """Fill rows whose industry and sector are both null from the symbol's
    latest page that yields a pair; filled rows stay as they are."""
    parsed = extract_profiles(pages).where(F.col("industry").isNotNull())
    best = parsed.groupBy("symbol").agg(
        F.max_by(F.struct("industry", "sector"), "fetched_at").alias("p")
    ).select("symbol", F.col("p.industry").alias("new_industry"),
             F.col("p.sector").alias("new_sector"))
    empty = F.col("industry").isNull() & F.col("sector").isNull()
    joined = listing.join(best, "symbol", "left")
    return joined.select(
        *[c for c in MASTER_FIELDS],
        F.when(empty, F.col("new_industry")).otherwise(F.col("industry")).alias("industry"),
        F.when(empty, F.col("new_sector")).otherwise(F.col("sector")).alias("sector"),
    )


def pages_before(pages: DataFrame, t0=None) -> DataFrame:
    """Pages fetched before ``t0`` (default: midway between the first and last fetch)."""
    if t0 is None:
        bounds = pages.agg(((F.unix_micros(F.min("fetched_at")) + F.unix_micros(F.max("fetched_at")))
                            / 2).cast("bigint").alias("mid"))
        cut = F.timestamp_micros(bounds.scalar())
    else:
        cut = F.lit(t0).cast("timestamp")
    return pages.where(F.col("fetched_at") < cut)

SYMBOL_UNIVERSE_SQL = """
SELECT DISTINCT symbol FROM listing_master
WHERE country = 'vietnam' AND snapshot_date = (SELECT max(snapshot_date) FROM listing_master)
"""

MISSING_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM listing_master
WHERE country = 'vietnam' AND snapshot_date = (SELECT max(snapshot_date) FROM listing_master)
  AND symbol NOT IN (SELECT symbol FROM raw_bars)
"""
