"""Profile parsing, the listing table and the master-download jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracles import assert_same_rows, oracle
from marketbars.functions.profile_html import header_links
from marketbars.plans import listing as L
from marketbars.sources.tables import read_listing_master, read_profile_pages, read_raw_bars


def page(body):
    return f"<html><body><nav><a href='/'>Home</a></nav>{body}<a>Footer</a></body></html>"


@pytest.mark.parametrize("html,expected", [
    (page('<div class="companyProfileHeader"><a>Banks</a><a>Financials</a></div>'),
     ("Banks", "Financials")),
    (page('<div class="x companyProfileHeader y"><div><a>Oil &amp; Gas</a></div>'
          '<p><a><b>En</b>ergy</a></p><a>Third</a></div>'), ("Oil & Gas", "Energy")),
    (page('<div class="companyProfileHeaderTop"><a>Decoy</a><a>Decoy2</a></div>'
          '<div class="companyProfileHeader"><a>Real</a><a>Sector</a></div>'), ("Real", "Sector")),
    (page('<div class="companyProfileHeader"><a>Only</a></div><a>Outside</a>'), (None, None)),
    (page('<div class="companyProfileHeader"><a></a><a>Sec</a></div>'), ("", "Sec")),
    (page('<div class="companyProfileHeader"><a>\n  Padded  \n</a><a> S </a></div>'),
     ("\n  Padded  \n", " S ")),
    (page('<div class="companyProfileHeader"><a>Ngân hàng</a><a>Tài chính</a></div>'
          '<div class="companyProfileHeader"><a>Second</a><a>Header</a></div>'),
     ("Ngân hàng", "Tài chính")),
    (page('<div class="companyprofileheader"><a>a</a><a>b</a></div>'), (None, None)),
    (page("<p>no header here</p>"), (None, None)),
    ("<div class='companyProfileHeader'><a>A</a><a>B", ("A", "B")),
    (page('<div class="companyProfileHeader"><p><a>X</p> tail <a>Y</a></div>'), ("X", "Y")),
    (page('<div class="companyProfileHeader"><a>X<br>Z</a></i><a>Y</div> after'), ("XZ", "Y")),
    ("", (None, None)),
])
def test_header_links(html, expected):
    assert header_links(html) == expected


def test_extract_profiles_status_gate(spark):
    ts = dt.datetime(2024, 1, 1)
    good = '<div class="companyProfileHeader"><a>I</a><a>S</a></div>'
    rows = [("A", "u", 200, good, ts), ("B", "u", 203, good, ts), ("C", "u", 205, good, ts),
            ("D", "u", None, None, ts), ("E", "u", 204, "", ts), ("F", "u", 404, good, ts)]
    pages = spark.createDataFrame(rows, "symbol string, url string, status_code int, html string, fetched_at timestamp")
    got = {r.symbol: (r.industry, r.sector) for r in L.extract_profiles(pages).collect()}
    assert got == {"A": ("I", "S"), "B": (None, None), "C": ("I", "S"), "D": (None, None),
                   "E": (None, None), "F": (None, None)}


def test_extract_profiles_real_pages(spark, medium):
    pages = read_profile_pages(spark, medium)
    got = L.extract_profiles(pages)
    assert got.count() == pages.count()
    found = got.where(F.col("industry").isNotNull()).count()
    assert found > 0


BUILD_LISTING_SQL = """
WITH snap AS (SELECT * FROM listing_master
              WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_master)
                AND country = 'vietnam'),
latest AS (SELECT symbol, arg_max_null(industry, fetched_at) AS industry,
                  arg_max_null(sector, fetched_at) AS sector
           FROM parsed GROUP BY symbol)
SELECT s.symbol, s.isin, s.name, s.full_name, s.tag, p.industry, p.sector
FROM snap s LEFT JOIN latest p ON s.symbol = p.symbol
"""


def test_build_listing_against_parsed_pages(spark, medium):
    master, pages = read_listing_master(spark, medium), read_profile_pages(spark, medium)
    parsed = L.extract_profiles(pages).toPandas()
    got = L.build_listing(master, pages)
    assert_same_rows(got, oracle(medium, BUILD_LISTING_SQL, {"parsed": parsed}))


def test_symbol_universe_and_missing(spark, medium):
    master = read_listing_master(spark, medium)
    uni = L.symbol_universe(master)
    assert_same_rows(uni, oracle(medium, L.SYMBOL_UNIVERSE_SQL))
    miss = L.missing_symbols(uni, read_raw_bars(spark, medium))
    assert_same_rows(miss, oracle(medium, L.MISSING_SYMBOLS_SQL))


def test_listing_changes(spark, medium):
    got = L.listing_changes(read_listing_master(spark, medium))
    want = oracle(medium, L.LISTING_CHANGES_SQL)
    assert_same_rows(got, want)


def test_upsert_listing_keeps_profiles(spark, medium):
    master, pages = read_listing_master(spark, medium), read_profile_pages(spark, medium)
    s1, s2 = L.two_latest_snapshots(master)
    target = {r.symbol: r for r in L.listing_per_symbol(master, pages, s1).collect()}
    merged = {r.symbol: r for r in L.upsert_listing(master, pages).collect()}
    newest = {r.symbol: r for r in L.one_row_per_symbol(
        L.select_listing(master, snapshot=s2).select("id", *L.MASTER_FIELDS)).collect()}
    assert set(merged) == set(target) | set(newest)
    for sym, row in merged.items():
        src = newest.get(sym) or target[sym]
        assert (row.isin, row.name, row.full_name, row.tag) == (src.isin, src.name, src.full_name, src.tag)
        if sym in target:
            assert (row.industry, row.sector) == (target[sym].industry, target[sym].sector)
        else:
            assert row.industry is None and row.sector is None


def test_backfill_only_fills_empty_rows(spark, medium):
    master, pages = read_listing_master(spark, medium), read_profile_pages(spark, medium)
    early = L.build_listing(master, L.pages_before(pages))
    filled = L.backfill_profiles(early, pages)
    before = early.collect()
    after = filled.collect()
    assert len(before) == len(after)
    n_filled = 0
    by_key = {}
    for r in after:
        by_key.setdefault((r.symbol, r.isin, r.name), []).append(r)
    for r in before:
        match = by_key[(r.symbol, r.isin, r.name)]
        if r.industry is not None or r.sector is not None:
            assert all((m.industry, m.sector) == (r.industry, r.sector) for m in match)
        elif any(m.industry is not None for m in match):
            n_filled += 1
    assert n_filled > 0


def test_backfill_planted_rows(spark):
    from marketbars import schemas
    listing = spark.createDataFrame([
        ("AAA", "I1", "n", "f", "t", None, None),
        ("BBB", "I2", "n", "f", "t", "Banks", "Fin"),
        ("CCC", "I3", "n", "f", "t", None, None),
    ], schemas.STOCKS_LIST)
    good = '<div class="companyProfileHeader"><a>{}</a><a>{}</a></div>'
    t = dt.datetime
    pages = spark.createDataFrame([
        ("AAA", "u", 200, good.format("Old", "Pair"), t(2024, 1, 1)),
        ("AAA", "u", 200, good.format("New", "Pair"), t(2024, 3, 1)),
        ("AAA", "u", 503, None, t(2024, 4, 1)),          # latest fetch failed
        ("BBB", "u", 200, good.format("Other", "X"), t(2024, 3, 1)),
        ("CCC", "u", 404, None, t(2024, 3, 1)),
    ], "symbol string, url string, status_code int, html string, fetched_at timestamp")
    got = {r.symbol: (r.industry, r.sector) for r in L.backfill_profiles(listing, pages).collect()}
    assert got == {"AAA": ("New", "Pair"), "BBB": ("Banks", "Fin"), "CCC": (None, None)}
