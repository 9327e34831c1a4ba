"""build_history and the scans, against DuckDB statements and hand-made rows."""

import datetime as dt

from oracles import assert_same_rows, oracle
from marketbars.plans import history as H
from marketbars.sources.tables import read_raw_bars
from marketbars import schemas


def test_build_history_matches_oracle(spark, medium):
    got = H.build_history(read_raw_bars(spark, medium))
    assert got.columns == schemas.HISTORY_COLUMNS
    assert_same_rows(got, oracle(medium, H.BUILD_HISTORY_SQL))


def test_build_history_odd_rows(spark, odd):
    got = H.build_history(read_raw_bars(spark, odd))
    assert_same_rows(got, oracle(odd, H.BUILD_HISTORY_SQL))


def _bars(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_BARS)


def test_hand_case_latest_delivery_wins(spark):
    d = dt.date
    rows = [
        ("AAA", d(2021, 12, 31), 10.0, 11.0, 9.0, 10.0, 100, "VND", 1, d(2022, 1, 5)),
        ("AAA", d(2022, 1, 4), 99.0, 99.0, 99.0, 99.0, 1, None, 2, d(2022, 1, 5)),
        ("AAA", d(2022, 1, 3), 10.5, 13.0, 10.0, 12.5, 3, "VND", 3, d(2022, 1, 5)),
        ("AAA", d(2022, 1, 4), 12.25, 13.0, 12.0, 12.82, 10, "VND", 4, d(2022, 1, 6)),
    ]
    got = H.build_history(_bars(spark, rows), from_date="2016-01-01").orderBy("date").collect()
    assert [r.date for r in got] == [d(2021, 12, 31), d(2022, 1, 3), d(2022, 1, 4)]
    assert [r.market_cap for r in got] == [1000, 31, 122]
    assert got[0].returns is None
    assert abs(got[1].returns - 0.25) < 1e-12
    assert abs(got[2].returns - (12.82 / 12.5 - 1)) < 1e-12


def test_moving_means_need_full_frames(spark):
    d0 = dt.date(2016, 1, 4)
    rows = [("M", d0 + dt.timedelta(days=2 * i), float(i + 1), 1.0, 1.0, 1.0, 1, "VND", i, d0)
            for i in range(201)]
    got = H.build_history(_bars(spark, rows)).orderBy("date").collect()
    assert got[48].sma_50 is None and got[49].sma_50 == 25.5
    assert got[198].sma_200 is None and got[199].sma_200 == 100.5
    # A null open inside the frame voids the mean until it leaves the frame.
    rows[59] = rows[59][:2] + (None,) + rows[59][3:]
    got = H.build_history(_bars(spark, rows)).orderBy("date").collect()
    assert all(got[i].sma_50 is None for i in range(59, 109))
    assert got[109].sma_50 is not None


def test_returns_zero_and_nan(spark):
    d0 = dt.date(2020, 1, 6)
    closes = [10.0, 0.0, 5.0, float("nan"), 4.0]
    rows = [("Z", d0 + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, 1, "VND", i, d0)
            for i, c in enumerate(closes)]
    got = [r.returns for r in H.build_history(_bars(spark, rows)).orderBy("date").collect()]
    assert got == [None, -1.0, None, None, None]


def test_truncated_traded_value(spark):
    rows = [("T", dt.date(2020, 1, 6), 0.29, 1.0, 1.0, 1.0, 100, "VND", 1, dt.date(2020, 1, 6)),
            ("T", dt.date(2020, 1, 7), None, 1.0, 1.0, 1.0, 100, "VND", 2, dt.date(2020, 1, 7)),
            ("T", dt.date(2020, 1, 8), 2.0, 1.0, 1.0, 1.0, None, "VND", 3, dt.date(2020, 1, 8))]
    got = [r.market_cap for r in H.build_history(_bars(spark, rows)).orderBy("date").collect()]
    assert got == [28, None, None]


def test_vendor_names_any_case(spark):
    rows = [("C", dt.date(2020, 1, 6), 1.0, 2.0, 0.5, 1.5, 10, "VND", 1, dt.date(2020, 1, 6))]
    df = _bars(spark, rows).toDF(*[c.upper() if c != "symbol" else c for c in schemas.RAW_BARS.names])
    got = H.build_history(df).collect()
    assert got[0].open == 1.0 and got[0].volume == 10


def test_scan_snapshot_matches_oracle(spark, medium):
    assert_same_rows(H.scan_snapshot(read_raw_bars(spark, medium)), oracle(medium, H.SCAN_SNAPSHOT_SQL))


def test_history_as_of_run_matches_oracle(spark, medium):
    got = H.history_as_of_run(read_raw_bars(spark, medium))
    assert_same_rows(got, oracle(medium, H.HISTORY_AS_OF_RUN_SQL))


def test_scans_of_the_universe_match_oracle(spark, medium):
    from marketbars.plans import listing as L
    from marketbars.sources.tables import read_listing_master
    raw = read_raw_bars(spark, medium)
    uni = L.symbol_universe(read_listing_master(spark, medium))
    assert_same_rows(H.scan_price_history(raw, uni), oracle(medium, H.SCAN_PRICE_HISTORY_SQL))
    rows, absent = H.scan_symbol_history(H.build_history(raw), ["HTQ", "ZZZZ9"])
    assert_same_rows(rows, oracle(medium, H.over_history_sql(H.SCAN_SYMBOL_HISTORY_SQL)))
    assert [r.symbol for r in absent.collect()] == ["ZZZZ9"]


def test_bad_day_first_bounds_fail(spark, small):
    import pytest
    from marketbars.plans import listing as L
    from marketbars.sources.tables import read_listing_master
    uni = L.symbol_universe(read_listing_master(spark, small))
    with pytest.raises(Exception):
        H.scan_price_history(read_raw_bars(spark, small), uni, from_date="2016-31-31").collect()
