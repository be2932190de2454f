"""Edge cases of the line rules on small tables built from the hand-worked example."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import golden
from sellerpulse import jobs
from sellerpulse.functions import calendar
from sellerpulse.functions.parsing import parse_money, parse_quantity, parse_timestamp


def _tables(tmp_path, **overrides):
    return golden.write_tables(str(tmp_path), overrides)


def _lines(spark, folder, config=golden.CONFIG):
    return {r["order_code"]: r for r in jobs.current_period_lines(spark, folder, config).collect()}


def _orders_with(rows):
    """The example's current orders plus extra rows given as column -> value dicts."""
    frame = golden.order_table("current")
    extra = []
    for row in rows:
        values = [None] * 16
        for i, name in enumerate(golden.SOURCE_HEADINGS):
            values[i] = row.get(name)
        extra.append(values)
    return pd.concat([frame, pd.DataFrame(extra, columns=golden.SOURCE_HEADINGS)],
                     ignore_index=True)


def _line(code, **fields):
    """An order row by field name; unspecified fields are null."""
    names = ["order_type", "platform", "site", "account", "warehouse", "order_code", "sku",
             "listed_owner", "developer", "revenue", "item_id", "profit", "quantity",
             "avg_purchase_price", "paid_at", "country"]
    fields = {"order_code": code, **fields}
    return {golden.SOURCE_HEADINGS[i]: fields.get(n) for i, n in enumerate(names)}


def test_empty_platform_does_not_stop_the_others(spark, tmp_path):
    orders = golden.order_table("current")
    no_shopee = orders[orders["col2"] != "shopee"]
    folder = _tables(tmp_path, instant_order=no_shopee)
    config = replace(golden.CONFIG, platforms=("walmart", "shopee", "amazon", "ebay", "wish"))
    lines = _lines(spark, folder, config)
    assert sorted(lines) == ["G01", "G02", "G03", "G04", "G05", "G07", "G10"]


def test_no_active_clearance_keeps_warehouse_class(spark, tmp_path):
    batches = pd.DataFrame([("b1", "无"), ("b2", "待定")], columns=["batch", "starts_at"])
    lines = _lines(spark, _tables(tmp_path, clearance_batches=batches))
    assert lines["G08"]["stock_class"] == "中仓"
    assert lines["G09"]["stock_class"] == "海外仓"
    assert jobs.clearance_schedule(spark, _tables(tmp_path, clearance_batches=batches)).count() == 0


def test_scorecard_keeps_its_columns_without_loss_or_aged_lines(spark, tmp_path):
    orders = golden.order_table("current")
    kept = orders[orders["col6"].isin(["G07", "G08"])]
    card = jobs.salesperson_scorecard(spark, _tables(tmp_path, instant_order=kept), golden.CONFIG)
    assert card.columns == ["salesperson", "profit", "revenue", "aged_goods_value",
                            "loss_profit", "loss_profit_non_aged"]
    rows = {r["salesperson"]: r for r in card.collect()}
    assert rows["bob"]["loss_profit"] is None and rows["bob"]["aged_goods_value"] is None
    accounts = {r["account"]: r for r in
                jobs.account_report(spark, _tables(tmp_path, instant_order=kept), golden.CONFIG).collect()}
    assert accounts["wi1"]["fba_revenue"] == 0.0 and accounts["sh1"]["fba_profit"] == 0.0


def test_null_warehouse_and_order_type(spark, tmp_path):
    orders = _orders_with([
        _line("N1", order_type=None, platform="amazon", site="Amazon.com", account="am1",
              sku="Z", revenue="10", profit="-4", quantity="1", avg_purchase_price="2",
              paid_at="2024-03-05 00:00:00"),
        _line("N2", order_type="Refund", platform="amazon", site=None, account="am1",
              warehouse="fba-ca", sku="Z", revenue="10", profit="-1", quantity="1",
              avg_purchase_price="2", paid_at="2024-03-05 00:00:00"),
    ])
    folder = _tables(tmp_path, instant_order=orders)
    lines = _lines(spark, folder)
    assert lines["N1"]["stock_class"] == "海外仓" and lines["N2"]["revenue"] == Decimal(10)
    loss = {r["order_code"] for r in jobs.loss_lines(spark, folder, golden.CONFIG).collect()}
    assert {"N1", "N2", "G02", "G05"} <= loss and "G03" not in loss
    fba = {r["segment"]: r for r in jobs.amazon_fulfilment_report(spark, folder, golden.CONFIG).collect()}
    assert fba["amazon非FBA"]["revenue"] == 50.0 + 10.0 + 10.0
    uk = {r["segment"]: r for r in jobs.uk_split_report(spark, folder, golden.CONFIG).collect()}
    assert uk["`非UK"]["revenue"] == 150.0 + 20.0


def test_null_keys_never_match_and_shared_accounts_count_in_full(spark, tmp_path):
    assign = golden.lookup_tables()["account_assign"]
    assign = pd.concat([assign, pd.DataFrame(
        [("amazon", "am1", "Carol", "202403"), ("wish", None, "Nobody", "202403")],
        columns=assign.columns)], ignore_index=True)
    lists = golden.lookup_tables()["sku_lists"]
    lists = pd.concat([lists, lists], ignore_index=True)
    orders = _orders_with([_line("K1", order_type="sale", platform="wish", account=None,
                                 sku="Q", revenue="5", profit="1", paid_at="2024-03-05 00:00:00")])
    folder = _tables(tmp_path, account_assign=assign, sku_lists=lists, instant_order=orders)
    rows = jobs.current_period_lines(spark, folder, golden.CONFIG).collect()
    credited = sorted((r["order_code"], r["salesperson"]) for r in rows if r["order_code"] in ("G01", "K1"))
    assert credited == [("G01", "alice"), ("G01", "carol"), ("K1", "未指定")]
    sales = {r["salesperson"]: r["revenue"] for r in
             jobs.sales_by_salesperson(spark, folder, golden.CONFIG).collect()}
    assert sales["carol"] == 150.0 and sales["alice"] == 150.0
    assert sum(1 for r in rows if r["order_code"] == "G07") == 1


def test_malformed_values_become_null_alone(spark):
    frame = spark.createDataFrame(
        [(" 12.5 ", "2.0", "2024/3/5 1:02:03"), ("1,099.00", "1.5", "0000-00-00 00:00:00"),
         ("N/A", "two", "待定"), ("-0.00005", " 3 ", "2024-03-05 01:02:03"),
         ("1.23445", "", ""), (None, None, None), ("5.", "-2", "2024-02-30 00:00:00"),
         (".5", "2.5", "2024-3-5 01:02:03")],
        "money string, qty string, ts string")
    got = frame.select(parse_money(F.col("money")).alias("m"), parse_quantity(F.col("qty")).alias("q"),
                       parse_timestamp(F.col("ts")).alias("t")).collect()
    assert [r["m"] for r in got] == [Decimal("12.5"), None, None, Decimal("-0.0001"),
                                     Decimal("1.2345"), None, None, None]
    assert [r["q"] for r in got] == [2, None, None, 3, None, None, -2, None]
    assert [r["t"] for r in got] == [dt.datetime(2024, 3, 5, 1, 2, 3), None, None,
                                     dt.datetime(2024, 3, 5, 1, 2, 3), None, None, None, None]


@pytest.mark.parametrize("as_of, cutoff, month", [
    (dt.date(2024, 3, 1), dt.datetime(2024, 1, 31), "202402"),
    (dt.date(2024, 3, 2), dt.datetime(2024, 2, 1), "202402"),
    (dt.date(2024, 3, 3), dt.datetime(2024, 2, 2), "202403"),
    (dt.date(2024, 3, 31), dt.datetime(2024, 2, 28), "202403"),
    (dt.date(2026, 5, 22), dt.datetime(2026, 4, 21), "202605"),
    (dt.date(2025, 1, 1), dt.datetime(2024, 11, 30), "202412"),
])
def test_reporting_calendar_edges(spark, as_of, cutoff, month):
    assert calendar.prior_cutoff(as_of) == cutoff
    assert calendar.assignment_month(as_of) == month
    row = spark.createDataFrame([(as_of,)], "d date").select(
        calendar.prior_cutoff_col(F.col("d")).alias("c"),
        calendar.assignment_month_col(F.col("d")).alias("m"),
        calendar.file_stamp_col(F.col("d")).alias("s")).first()
    assert (row["c"], row["m"], row["s"]) == (cutoff, month, as_of.strftime("%Y%m%d"))


def test_join_strategy_falls_back_to_shuffle_with_same_result(spark, tmp_path):
    folder = _tables(tmp_path)
    small = jobs.salesperson_scorecard(spark, folder, golden.CONFIG)
    config = replace(golden.CONFIG, broadcast_row_limit=0)
    big = jobs.salesperson_scorecard(spark, folder, config)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.current_period_lines(spark, folder, config)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan


def test_plans_stay_native(spark, tmp_path):
    folder = _tables(tmp_path)
    plan = jobs.salesperson_scorecard(spark, folder, golden.CONFIG)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("hashpartitioning(salesperson") == 1
