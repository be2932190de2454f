"""The hand-worked example end to end: lines, classes, owners and every report."""

from decimal import Decimal

import pytest

import golden
from sellerpulse import jobs


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return golden.write_tables(str(tmp_path_factory.mktemp("golden")))


def _by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_current_lines(spark, tables):
    lines = _by(jobs.current_period_lines(spark, tables, golden.CONFIG).collect(), "order_code")
    assert sorted(lines) == ["G01", "G02", "G03", "G04", "G05", "G07", "G08", "G09", "G10"]
    expected = {
        "G01": ("特定库龄", "alice", 100, 20), "G02": ("中仓", "alice", 50, 10),
        "G03": ("海外仓", "alice", 0, 8), "G04": ("特定库龄", "alice", 0, 0),
        "G05": ("特定库龄", "未指定", 20, 8), "G07": ("新品", "bob", 30, 6),
        "G08": ("当月转清仓", "未指定", 25, 6), "G09": ("海外仓", "未指定", 15, 6),
        "G10": ("特定库龄", "bob", 10, 4),
    }
    for code, (stock, person, revenue, value) in expected.items():
        row = lines[code]
        assert (row["stock_class"], row["salesperson"]) == (stock, person), code
        assert row["revenue"] == Decimal(revenue) and row["goods_value"] == Decimal(value), code
    assert lines["G04"]["avg_purchase_price"] == 0
    assert lines["G03"]["profit"] == Decimal(-40)


def test_prior_lines_stop_before_cutoff(spark, tables):
    lines = _by(jobs.prior_period_lines(spark, tables, golden.CONFIG).collect(), "order_code")
    assert sorted(lines) == ["G12", "G14"]
    assert lines["G14"]["revenue"] == 0 and lines["G14"]["salesperson"] == "bob"
    assert lines["G12"]["dev_flag"] == "开发新品" and lines["G12"]["salesperson"] == "alice"


def test_scorecard(spark, tables):
    rows = _by(jobs.salesperson_scorecard(spark, tables, golden.CONFIG).collect(), "salesperson")
    assert rows == {
        "alice": dict(salesperson="alice", profit=-27.0, revenue=150.0, aged_goods_value=20.0,
                      loss_profit=-5.0, loss_profit_non_aged=-5.0),
        "bob": dict(salesperson="bob", profit=10.0, revenue=40.0, aged_goods_value=4.0,
                    loss_profit=None, loss_profit_non_aged=None),
        "未指定": dict(salesperson="未指定", profit=4.0, revenue=60.0, aged_goods_value=8.0,
                    loss_profit=-3.0, loss_profit_non_aged=None),
    }


def test_account_report(spark, tables):
    rows = {r["account"]: tuple(r)[1:] for r in
            jobs.account_report(spark, tables, golden.CONFIG).collect()}
    assert rows == {"am1": (150.0, -15.0, 100.0, -10.0), "eb1": (20.0, -15.0, 0.0, 0.0),
                    "sh1": (40.0, 7.0, 0.0, 0.0), "wi1": (40.0, 10.0, 0.0, 0.0)}


def test_developer_report(spark, tables):
    rows = sorted(tuple(r) for r in jobs.developer_report(spark, tables, golden.CONFIG).collect())
    assert rows == [("current", "dev1", 39.0, 205.0), ("prior", "dev2", -6.0, 60.0)]


def test_segment_report(spark, tables):
    rows = sorted(jobs.segment_report(spark, tables, golden.CONFIG).collect(),
                  key=lambda r: r["segment_rank"])
    assert [(r["segment"], r["profit"], r["revenue"], r["refund_profit"]) for r in rows] == [
        ("Amazon.co.uk", -10.0, 100.0, -40.0), ("Amazon.com", -5.0, 50.0, 0.0),
        ("MY", 7.0, 40.0, 0.0), ("UK", -12.0, 0.0, 0.0), ("US", -3.0, 20.0, 0.0),
        ("`UK", -22.0, 100.0, -40.0), ("`非UK", 9.0, 150.0, 0.0),
        ("amazon非FBA", -5.0, 50.0, 0.0), ("amazonFBA", -10.0, 100.0, -40.0),
        ("中&温", 3.0, 100.0, 0.0), ("FBA仓", -10.0, 100.0, -40.0),
        ("UK仓", -12.0, 0.0, 0.0), ("US仓", -3.0, 20.0, 0.0), ("深圳仓", 9.0, 30.0, 0.0),
    ]
    assert [r["segment_rank"] for r in rows] == list(range(1, 15))


def test_daily_run_counts(spark, tables):
    counts = dict(tuple(r) for r in jobs.daily_performance_run(spark, tables, golden.CONFIG).collect())
    # Prior segments: Amazon.co.uk, `UK, `非UK, amazonFBA, FBA仓 and 中&温.
    assert counts == {"platform_detail": 9, "all_detail": 9, "stock_class_report": 8,
                      "scorecard_current": 3, "scorecard_prior": 2, "account_report": 4,
                      "developer_current": 1, "developer_prior": 1,
                      "segment_report": 14 + 6, "statement": 9}
