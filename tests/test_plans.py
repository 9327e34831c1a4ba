"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from marketbars.plans import analytics as A
from marketbars.plans import forecast as FC
from marketbars.plans import history as H
from marketbars.sources.tables import  read_raw_bars


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tree(df) -> str:
    return plan_of(df).split("\n\n")[0]


def test_history_collapses_repeats_before_shuffling(spark, small):
    plan = plan_of(H.build_history(read_raw_bars(spark, small)))
    top = plan.split("\n\n")[0]
    assert top.count("Exchange") == 2
    # The lowest exchange sits on a partial (map-side) aggregate.
    assert top.rstrip().split("Exchange")[-1].count("HashAggregate") == 1
    assert "partial_max_by" in plan
    assert "GreaterThanOrEqual(Date,2016-01-01)" in plan


def test_column_pruning_reaches_the_scan(spark, small):
    plan = plan_of(A.market_breadth(H.build_history(read_raw_bars(spark, small))))
    scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "High" not in scan and "Low" not in scan and "Volume" not in scan


def test_top_k_limits_groups_before_shuffle(spark, small):
    plan = plan_of(A.top_movers_daily(H.build_history(read_raw_bars(spark, small))))
    assert "WindowGroupLimit" in plan


def test_per_symbol_year_work_reuses_symbol_partitioning(spark, small):
    h = H.build_history(read_raw_bars(spark, small))
    top = tree(A.max_drawdown_yearly(h))
    # Only the two exchanges of the history itself: the (symbol, year) window and
    # aggregate are satisfied by the hash partitioning on symbol.
    assert top.count("Exchange") == 2
