"""Tables that outlive a run: replaced without a gap, part by part, under their first definition."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

import golden
from conftest import bag
from sellerpulse import jobs
from sellerpulse.plans.history import OrderHistory
from sellerpulse.sinks.folder_table import FolderTable
from sellerpulse.streaming import order_stream


def test_definition_survives_and_a_failed_write_changes_nothing(spark, tmp_path):
    table = FolderTable(str(tmp_path / "table"))
    with pytest.raises(ValueError):
        table.read(spark)
    table.replace(spark.createDataFrame([(1, "a")], "number bigint, name string"))
    stored = table.replace(spark.createDataFrame([("b", 2), (None, None)], "name string, number int"))
    assert table.read(spark).dtypes == stored.dtypes == [("number", "bigint"), ("name", "string")]
    for bad in (spark.createDataFrame([("two", "c")], "number string, name string"), spark.range(3).withColumnRenamed("id", "number")):
        with pytest.raises(PySparkException):
            table.replace(bad)
        assert bag(table.read(spark).collect()) == bag([(2, "b"), (None, None)])
    table.replace(stored.limit(0))
    assert table.read(spark).collect() == []


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    table = FolderTable(str(tmp_path / "table"))
    # A part may have any name.
    for part, value in (("a/b", 1), ("ü =%", 2), ("a/b", 3), ("a/b", 4)):
        table.put(part, spark.createDataFrame([(value,)], "value int"))
    assert sorted(r.value for r in table.read(spark).collect()) == [2, 4]
    table.replace(spark.createDataFrame([(5,)], "value int"))
    assert [r.value for r in table.read(spark).collect()] == [5]


def test_history_keeps_other_extracts(spark, tmp_path):
    tables = golden.write_tables(str(tmp_path / "tables"))
    root = str(tmp_path / "history")
    first = jobs.order_history_load(spark, tables, golden.CONFIG, root)
    assert {(r.extract_month, r.paid_month) for r in first.collect()} == {("202403", "202403"), ("202402", "202402")}
    orders = golden.order_table("current")
    orders.loc[0, "col15"] = "2024-02-28 10:00:00"  # paid late
    orders.loc[1, "col15"] = "unknown"
    later = golden.write_tables(str(tmp_path / "later"), {"instant_order": orders})
    april = jobs.run_config(dt.date(2024, 4, 22))
    for _ in range(2):
        jobs.order_history_load(spark, later, april, root).collect()
    lines = OrderHistory(root).lines.read(spark)
    held = {(r.extract_month, r.paid_month): r["count"] for r in lines.groupBy("extract_month", "paid_month").count().collect()}
    # March is loaded anew as April's prior extract; February stays from the first load.
    assert held == {("202402", "202402"): 3, ("202403", "202402"): 3, ("202404", "202403"): 9, ("202404", "202402"): 1}
    aside = OrderHistory(root).quarantine.read(spark).collect()
    assert [(r.extract_month, r.order_code, r.paid_at) for r in aside] == [("202404", "G02", "unknown")]


def test_streamed_lines_join_the_published_table(spark, tmp_path):
    tables = golden.write_tables(str(tmp_path / "tables"))
    outputs = order_stream.folder_outputs(str(tmp_path / "work" / "output"))
    jobs.publish_statement(spark, tables, golden.CONFIG, outputs).collect()
    for _ in range(2):  # the second start finds nothing new
        rows = order_stream.streaming_statement_append(spark, tables, golden.CONFIG, work_dir=str(tmp_path / "work"))
        assert rows.count() == outputs.statement.read(spark).count() == 18
    assert os.path.isdir(tmp_path / "work" / "output" / "custom_statement")
