"""The segment report: sites, UK split, Amazon fulfilment and warehouse groups.

Segments overlap (a UK FBA line counts for its site, for `UK, for amazonFBA and
for FBA仓).  Lines are first summed by platform, site and warehouse; each of these few
sums is then expanded into the labels it belongs to, at most four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules
from sellerpulse.functions.rules import sum_or_zero

# Kinds of segment; the report lists them in this order.
SITE, UK_SPLIT, FULFILMENT, WAREHOUSE = 0, 1, 2, 3
MEASURES = ("profit", "revenue", "refund_profit")


def _labels(kinds) -> Column:
    site, platform, warehouse = F.col("site"), F.col("platform"), F.col("warehouse")
    exprs = {
        SITE: rules.site_segment(platform, site),
        UK_SPLIT: rules.uk_segment(site),
        FULFILMENT: rules.amazon_fulfilment_segment(platform, warehouse),
        WAREHOUSE: rules.warehouse_group(warehouse),
    }
    return F.array(*[F.struct(F.lit(k).alias("kind"), exprs[k].alias("segment")) for k in kinds])


def place_sums(lines: DataFrame, keys=()) -> DataFrame:
    """Lines summed by everything a segment can depend on; the null of a place counts as one."""
    refund = rules.is_refund(F.col("order_type"))
    return lines.groupBy(*keys, "platform", "site", "warehouse").agg(
        F.sum("profit").alias("profit"), F.sum("revenue").alias("revenue"),
        F.sum(F.when(refund, F.col("profit"))).alias("refund_profit"))


def segments_of(sums: DataFrame, kinds=(SITE, UK_SPLIT, FULFILMENT, WAREHOUSE), keys=()) -> DataFrame:
    """The segments' measures from :func:`place_sums`."""
    labelled = sums.select(*keys, *MEASURES, F.explode(_labels(kinds)).alias("label")).where("label.segment is not null")
    return (labelled.groupBy(*keys, F.col("label.kind").alias("kind"), F.col("label.segment").alias("segment"))
            .agg(*[sum_or_zero(F.col(name)).cast("double").alias(name) for name in MEASURES]))


def segment_measures(lines: DataFrame, kinds=(SITE, UK_SPLIT, FULFILMENT, WAREHOUSE),
                     keys=()) -> DataFrame:
    """profit, revenue and refund_profit per segment (and per extra ``keys``)."""
    return segments_of(place_sums(lines, keys), kinds, keys)


def _fixed_rank() -> Column:
    order = None
    for position, name in enumerate(C.FIXED_SEGMENT_ORDER, start=1):
        test = F.col("segment") == name
        order = F.when(test, position) if order is None else order.when(test, position)
    return order


def rank_segments(measures: DataFrame, keys=()) -> DataFrame:
    """segment_rank: sites by code point, then the fixed segments in report order.

    The window runs over the aggregated rows only (a few per site and group).
    """
    order_key = F.when(F.col("kind") == SITE, 0).otherwise(1)
    within = F.when(F.col("kind") == SITE, F.lit(0)).otherwise(_fixed_rank())
    window = Window.partitionBy(*keys).orderBy(order_key, within, F.col("segment"))
    return measures.withColumn("segment_rank", F.row_number().over(window))


def segment_report_of(sums: DataFrame) -> DataFrame:
    """The segment report from :func:`place_sums`."""
    return rank_segments(segments_of(sums)).select("segment", "segment_rank", *MEASURES)


def segment_report(lines: DataFrame) -> DataFrame:
    return segment_report_of(place_sums(lines))


def stack_periods(current: DataFrame, prior: DataFrame) -> DataFrame:
    """The segment report of both periods, labelled, ranked within each period."""
    cols = ["platform", "site", "warehouse", "order_type", "profit", "revenue"]
    both = (current.select(F.lit(C.PERIOD_LABELS[C.CURRENT]).alias("period_label"), *cols)
            .unionByName(prior.select(F.lit(C.PERIOD_LABELS[C.PRIOR]).alias("period_label"), *cols)))
    ranked = rank_segments(segment_measures(both, keys=("period_label",)), keys=("period_label",))
    return ranked.select("period_label", "segment", "segment_rank", "profit", "revenue",
                         "refund_profit")


def single_kind_report(lines: DataFrame, kind: int) -> DataFrame:
    return segment_measures(lines, kinds=(kind,)).select(
        "segment", "profit", "revenue", "refund_profit")


def site_report(current: DataFrame) -> DataFrame:
    return single_kind_report(current, SITE).withColumnRenamed("segment", "site")


def uk_split_report(current: DataFrame) -> DataFrame:
    return single_kind_report(current, UK_SPLIT)


def amazon_fulfilment_report(current: DataFrame) -> DataFrame:
    return single_kind_report(current, FULFILMENT)


def warehouse_group_report(current: DataFrame) -> DataFrame:
    return single_kind_report(current, WAREHOUSE)
