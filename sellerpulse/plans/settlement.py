"""Settled figures per payment month, for the people who owned the accounts in that month.

A line belongs to the month it was paid in, whichever extract holds it.  Lines are
summed by the keys that decide their owner before owners are joined, so an account
with a large share of all lines costs one row per month, and an account with several
owners still credits each in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules
from sellerpulse.functions.rules import sum_or_zero
from sellerpulse.plans.lines import RunInputs
from sellerpulse.sources import lookups as L

# Product owners hold for every month.
_ANY_MONTH = ""


def monthly_owners(inputs: RunInputs) -> DataFrame:
    """(owner_month, owner_place, owner_item, owner): by platform and account, or eBay site and SKU."""
    by_account = L.account_owners_by_month(inputs.table("account_assign")).where(F.col("platform") != C.EBAY)
    by_site = inputs.product_owners()
    return by_account.select(
        F.col("month").alias("owner_month"), F.col("platform").alias("owner_place"),
        F.col("account").alias("owner_item"), F.col("salesperson").alias("owner"),
    ).union(by_site.select(F.lit(_ANY_MONTH), "site", "sku", "salesperson"))


def monthly_settlement(inputs: RunInputs) -> DataFrame:
    """Lines, profit and revenue per payment month and salesperson over both extracts."""
    lines = inputs.period_lines(C.CURRENT).union(inputs.period_lines(C.PRIOR))
    on_ebay = F.col("platform") == C.EBAY
    month = F.date_format("paid_at", "yyyyMM")
    revenue = rules.zero_refund_revenue(F.col("order_type"), F.col("revenue"))
    sums = lines.groupBy(
        month.alias("paid_month"),
        F.when(on_ebay, _ANY_MONTH).otherwise(month).alias("month"),
        F.when(on_ebay, F.col("site")).otherwise(F.col("platform")).alias("place"),
        F.when(on_ebay, F.col("sku")).otherwise(F.col("account")).alias("item"),
    ).agg(F.count("*").alias("lines"), F.sum("profit").alias("profit"), F.sum(revenue).alias("revenue"))
    owners = monthly_owners(inputs)
    owned = sums.join(owners, (sums["month"] == owners["owner_month"]) & (sums["place"] == owners["owner_place"])
                      & (sums["item"] == owners["owner_item"]), "left")
    return owned.groupBy("paid_month", rules.fold_salesperson(F.col("owner")).alias("salesperson")).agg(
        F.sum("lines").alias("lines"), sum_or_zero(F.col("profit")).cast("double").alias("profit"),
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"))
