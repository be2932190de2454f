"""How every entry of the membership lists and clearance batches sells.

Lines are summed by product first; each sum then counts for every list entry it
matches.  A clearance batch counts the lines paid since its start.  A product can be in
several batches, so its lines are summed between the starts of these batches, and a
batch takes the sums from its own start on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules
from sellerpulse.plans.lines import RunInputs

CLEARANCE_LIST = "clearance"
_ENTRY = ["list_name", "scope", "item_key"]
_SUMS = ["lines", "revenue", "profit"]


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _SUMS])


def list_sales(lines: DataFrame, sku_lists: DataFrame) -> DataFrame:
    """Sums of each distinct launch, new-product and aged-stock entry; null without lines."""
    sold = _summed(lines, "platform", "warehouse", "sku")
    on_amazon = F.col("platform") == C.AMAZON
    keys = {
        (C.LAUNCH_LIST, C.LAUNCH_SCOPE): F.when(F.col("platform") == C.WISH, F.col("sku")),
        (C.NEW_DEV_LIST, C.CURRENT): F.col("sku"),
        (C.AGED_LIST, C.AGED_SCOPE_OTHER): F.when(~on_amazon, F.col("sku")),
        (C.AGED_LIST, C.AGED_SCOPE_AMAZON): F.when(on_amazon, F.concat("warehouse", "sku")),
    }
    matches = F.array(*[F.struct(F.lit(name).alias("list_name"), F.lit(scope).alias("scope"), key.alias("item_key"))
                        for (name, scope), key in keys.items()])
    matched = sold.select(F.explode(matches).alias("entry"), *_SUMS).select("entry.*", *_SUMS)
    reported = F.struct("list_name", "scope").isin([F.struct(F.lit(name), F.lit(scope)) for name, scope in keys])
    entries = sku_lists.where(reported).select(*_ENTRY).distinct()
    return entries.join(_summed(matched.where("item_key is not null"), *_ENTRY), _ENTRY, "left")


def clearance_sales(inputs: RunInputs, lines: DataFrame) -> DataFrame:
    """Sums of each batch and SKU over the lines paid at or after the batch's start."""
    dated = inputs.join_lookups(lines.where("paid_at is not null"), "clearance_starts")
    started = F.size(F.filter("starts", lambda start: start <= F.col("paid_at")))
    between = _summed(dated.where("starts is not null").withColumn("started", started), "sku", "started")
    schedule = inputs.clearance_schedule()
    starts = inputs.clearance_start_lists().withColumnRenamed("_start_sku", "sku")
    # The first batch of a SKU takes the sums of lines after one start and more, the second after two, ...
    numbered = schedule.join(starts, "sku").select(
        "batch", "sku", F.array_position("starts", F.col("starts_at")).alias("number"))
    since = numbered.join(between, "sku", "left").select(
        "batch", "sku", *[F.when(F.col("started") >= F.col("number"), F.col(name)).alias(name) for name in _SUMS])
    return _summed(since, "batch", "sku").select(
        F.lit(CLEARANCE_LIST).alias("list_name"), F.col("batch").alias("scope"), F.col("sku").alias("item_key"), *_SUMS)


def list_sell_through(inputs: RunInputs) -> DataFrame:
    """Lines, revenue and profit of every list entry in the current period; 0 if nothing sold."""
    revenue = rules.zero_refund_revenue(F.col("order_type"), F.col("revenue"))
    lines = inputs.period_lines(C.CURRENT).select(
        "platform", "warehouse", "order_code", "sku", "paid_at", F.lit(1).alias("lines"), revenue.alias("revenue"), "profit")
    found = list_sales(lines, inputs.table("sku_lists")).union(clearance_sales(inputs, lines))
    return found.select(
        *_ENTRY, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        *[F.coalesce(name, F.lit(0)).cast("double").alias(name) for name in ("revenue", "profit")])
