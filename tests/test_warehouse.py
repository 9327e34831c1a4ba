"""Validated warehouse loads, report publishing and the daily run."""

import datetime as dt

from oracles import assert_same_rows
from marketbars import runs, schemas
from marketbars.plans import history as H
from marketbars.plans import warehouse as W
from marketbars.session import new_work_dir


def test_validation_rules(spark):
    listing = spark.createDataFrame([
        (1, "AAA", "I1", "n", "f", "t", "Banks", "Fin"),
        (2, "AAA", "I2", "n2", "f", "t", "Banks", "Fin"),
        (3, "BBB", "I3", "x" * 201, "f", "t", None, None),
        (4, "CCC", "I4", "n", "f", "t", None, None),
    ], "id long, " + ", ".join(f"{c} string" for c in schemas.LISTING_COLUMNS))
    good, bad = W.validate_listing(listing)
    assert sorted((r.symbol, r.isin) for r in good.collect()) == [("AAA", "I2"), ("CCC", "I4")]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(1, "duplicate_symbol"), (3, "value_too_long")]
    d = dt.date(2024, 1, 2)
    hist = H.build_history(spark.createDataFrame([
        ("AAA", d, 1.0, 1.0, 1.0, 1.0, 1, "VND", 1, d), ("BBB", d, 1.0, 1.0, 1.0, 1.0, 1, "VND", 2, d)],
        schemas.RAW_BARS))
    ok, orphans = W.validate_history(hist, good)
    assert [r.symbol for r in ok.collect()] == ["AAA"]
    assert [(r.symbol, r.reason) for r in orphans.collect()] == [("BBB", "unlisted_symbol")]


def test_load_is_repeatable(spark, medium):
    root = new_work_dir(spark, "t-wh")
    first = runs.load_warehouse_into(spark, medium, root).collect()
    listing_first = W.read_table(spark, root, "stocks_list").collect()
    second = runs.load_warehouse_into(spark, medium, root).collect()
    assert_same_rows(second, first, rel=0.0)
    assert_same_rows(W.read_table(spark, root, "stocks_list"), listing_first)
    listed = {r.symbol for r in listing_first}
    assert {r.symbol for r in first} <= listed
    assert len({r.symbol for r in listing_first}) == len(listing_first)


def test_daily_refresh_publishes_everything(spark, small):
    summary = {r.table_name: r.n_rows for r in runs.daily_refresh(spark, small).collect()}
    assert set(W.REPORT_NAMES) <= set(summary)
    assert summary["stocks_historical"] > 0 and summary["summary_stock_price_monthly"] > 0


def test_history_is_computed_once_for_both_tables(spark, small, monkeypatch):
    given = []
    monkeypatch.setattr(W, "load_warehouse", lambda spark, listing, history, root: given.append(history))
    runs.load_warehouse(spark, small)
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
