"""Membership tags and the stock class of each order line.

Each tag is a left join of the lines to a distinct lookup carrying a marker
column, so a line is never duplicated or dropped.  Keys that cannot apply to a
line (a launch key off Wish, an aged key of the wrong scope) are null and so
never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules


def _on(platform: Column, name: str) -> Column:
    return platform.eqNullSafe(F.lit(name))


def aged_side(aged: DataFrame) -> DataFrame:
    return aged.select(F.col("scope").alias("_aged_scope"),
                       F.col("item_key").alias("_aged_key"),
                       F.lit(True).alias("_aged_hit"))


def aged_keys() -> list[tuple[Column, str]]:
    """Amazon lines are looked up by warehouse + SKU, others by SKU."""
    on_amazon = _on(F.col("platform"), C.AMAZON)
    scope = F.when(on_amazon, C.AGED_SCOPE_AMAZON).otherwise(C.AGED_SCOPE_OTHER)
    key = F.when(on_amazon, F.concat(F.col("warehouse"), F.col("sku"))).otherwise(F.col("sku"))
    return [(scope, "_aged_scope"), (key, "_aged_key")]


def launch_side(launch: DataFrame) -> DataFrame:
    return launch.select(F.col("sku").alias("_launch_sku"), F.lit(True).alias("_launch_hit"))


def launch_keys() -> list[tuple[Column, str]]:
    """Only Wish lines are looked up on the launch list."""
    return [(F.when(_on(F.col("platform"), C.WISH), F.col("sku")), "_launch_sku")]


def clearance_side(starts: DataFrame) -> DataFrame:
    return starts.select(F.col("sku").alias("_clr_sku"), "clearance_start")


def clearance_keys() -> list[tuple[Column, str]]:
    return [(F.col("sku"), "_clr_sku")]


def new_dev_side(new_dev: DataFrame, period: str) -> DataFrame:
    return (new_dev.where(F.col("period") == period)
            .select(F.col("sku").alias("_dev_sku"), F.lit(True).alias("_dev_hit")))


def new_dev_keys() -> list[tuple[Column, str]]:
    return [(F.col("sku"), "_dev_sku")]


def is_aged() -> Column:
    return F.coalesce(F.col("_aged_hit"), F.lit(False))


def is_launch() -> Column:
    return F.coalesce(F.col("_launch_hit"), F.lit(False))


def is_clearance() -> Column:
    return F.coalesce(F.col("paid_at") >= F.col("clearance_start"), F.lit(False))


def dev_flag() -> Column:
    return F.when(F.col("_dev_hit"), C.NEW_DEV).otherwise(C.NOT_NEW_DEV)


def stock_class(is_aged: Column, is_launch: Column, is_clearance: Column,
                warehouse: Column) -> Column:
    """Aged beats launch, launch beats clearance, else domestic or overseas."""
    return (F.when(is_aged, C.AGED)
            .when(is_launch, C.LAUNCH)
            .when(is_clearance, C.CLEARANCE)
            .otherwise(rules.warehouse_origin(warehouse)))
