"""Ranges of a text key for reading a database table in parallel, tried on rows counted by Spark."""

from pyspark.sql import functions as F

from conftest import data_dir
from sellerpulse.sources.tables import key_ranges, range_predicates


def test_ranges_hold_every_row_once_and_about_as_many(spark):
    orders = spark.read.parquet(data_dir("sf0.01") + "/instant_order.parquet").select("order_code")
    odd = spark.createDataFrame([(None,), ("",), ("it's",), ("A",)], "order_code string")
    keys = orders.union(odd).cache()

    def count(length, within):
        prefix = F.substring("order_code", 1, length)
        rows = keys.where(F.substring("order_code", 1, length - 1) == within).groupBy(prefix.alias("p")).count()
        return [tuple(row) for row in rows.orderBy("p").collect()]

    total = keys.count()
    predicates = range_predicates("order_code", key_ranges(count, total // 10))
    held = [keys.where(predicate).count() for predicate in predicates]
    assert sum(held) == total
    assert 10 <= len(held) <= 25 and max(held) <= total // 10 + 1
    keys.unpersist()


def test_few_rows_need_no_ranges():
    assert range_predicates("k", key_ranges(lambda length, within: [("a", 3)], 10)) == []
