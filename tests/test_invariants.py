"""Laws the reports obey on the sample tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sellerpulse import jobs


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def test_stock_classes_roll_up_to_salespeople(spark, folder):
    by_class = jobs.sales_by_stock_class(spark, folder).groupBy("salesperson").agg(
        F.sum("profit").alias("p"), F.sum("revenue").alias("r"))
    totals = {r["salesperson"]: (r["profit"], r["revenue"])
              for r in jobs.sales_by_salesperson(spark, folder).collect()}
    rolled = {r["salesperson"]: (r["p"], r["r"]) for r in by_class.collect()}
    assert rolled.keys() == totals.keys()
    for person, (p, r) in totals.items():
        assert _close(rolled[person][0], p) and _close(rolled[person][1], r)


def test_uk_split_and_fulfilment_add_up(spark, folder):
    lines = jobs.current_period_lines(spark, folder)
    total = lines.agg(F.sum("revenue").cast("double"), F.sum("profit").cast("double")).first()
    uk = jobs.uk_split_report(spark, folder).agg(F.sum("revenue"), F.sum("profit")).first()
    assert _close(uk[0], total[0]) and _close(uk[1], total[1])
    amazon = lines.where(F.col("platform") == "amazon").agg(F.sum("revenue").cast("double")).first()[0]
    fba = jobs.amazon_fulfilment_report(spark, folder).agg(F.sum("revenue")).first()[0]
    assert _close(fba, amazon)


def test_loss_profits_are_ordered(spark, folder):
    rows = jobs.salesperson_scorecard(spark, folder).collect()
    both = [r for r in rows if r["loss_profit"] is not None and r["loss_profit_non_aged"] is not None]
    assert both
    for r in both:
        assert r["loss_profit"] <= r["loss_profit_non_aged"] < 0


def test_tagging_keeps_every_line(spark, folder):
    stored = jobs.bind_order_schema(spark, folder).count()
    assert jobs.stock_class(spark, folder).count() == stored
    assert jobs.tag_clearance(spark, folder).count() == stored
    assert jobs.tag_launch(spark, folder).count() == stored


def test_approximate_orders_within_bounds(spark, folder):
    lines = jobs.current_period_lines(spark, folder)
    exact = {r["salesperson"]: r["n"] for r in
             lines.groupBy("salesperson").agg(F.countDistinct("order_code").alias("n")).collect()}
    approx = {r["salesperson"]: r["orders"] for r in
              jobs.approx_orders_by_salesperson(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for person, n in exact.items():
        assert abs(approx[person] - n) <= (1 if n < 20 else 0.05 * n), person


def test_positions_follow_code_point_order(spark, folder):
    rows = sorted(jobs.report_order(spark, folder).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["salesperson"], r["stock_class"]) for r in rows]
    assert keys == sorted(keys)
