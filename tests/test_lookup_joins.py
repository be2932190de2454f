"""Lookups too large to broadcast: no key, however frequent or missing, fills one task."""

import pytest
from pyspark.sql import functions as F

from sellerpulse.operators.joins import Lookup, LookupSides, key_pieces

OFF = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture()
def plain_shuffles(spark):
    before = {key: spark.conf.get(key) for key in OFF}
    for key, value in OFF.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_hot_and_missing_keys_spread_over_all_tasks(spark, plain_shuffles):
    # A third of the lines have one SKU, a third have none.
    sku = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("s"), F.col("id") % 5000))
    lines = spark.range(60_000).select(F.concat(F.lit("o"), "id").alias("order_code"), sku.alias("sku"))
    owners = lines.select("sku").distinct().where("sku is not null and sku <> 's7'").union(lines.where("sku = 'hot'").select("sku").limit(1))
    side = owners.select(F.col("sku").alias("_sku"), F.concat(F.lit("of "), "sku").alias("owner"))
    sides = LookupSides(10, lambda tables: {name: 1000 for name in tables})
    sides.add("owners", Lookup(lambda: side, {"owners": 1}, lambda: [(F.col("sku"), "_sku")]))
    joined = sides.join(lines, "owners")
    assert joined.columns == ["order_code", "sku", "_sku", "owner"]
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("lines"), F.max("owner")).collect()
    assert len(tasks) == 16
    # The hot SKU has two owners, so its 20,000 lines count twice.
    assert sum(row["lines"] for row in tasks) == 80_000
    assert max(row["lines"] for row in tasks) < 2 * 80_000 / 16
    wrong = joined.where("not owner <=> case when sku <> 's7' then concat('of ', sku) end")
    assert wrong.count() == 0


def test_only_frequent_keys_are_split(spark, plain_shuffles):
    lines = spark.range(1000).select(F.when(F.col("id") < 500, -1).otherwise(F.col("id")).alias("key"))
    pieces = key_pieces(lines, {"a": [F.col("key")], "b": [F.col("key") % 1]})
    assert list(pieces["a"].values()) == [32] and list(pieces["b"].values()) == [64]
    assert key_pieces(lines.limit(0), {"a": [F.col("key")]}) == {"a": {}}
