"""Crediting order lines to salespeople, and adding product titles.

Outside eBay a line belongs to the owner of its store account for the assignment
month; on eBay it belongs to the SKU's owner for the line's site.  Both owner
tables are stacked into one lookup keyed by (kind, key1, key2), so all lines are
credited by a single join: at most one shuffle of the order lines even when the
lookup is too large to broadcast, and no pile of null keys from lines that the
other rule applies to.

A line matching several owner rows (a shared account, a SKU listed twice) gives
one row per match, each with the full amounts; an unmatched line is kept once
with a null owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse import config as C

_ACCOUNT = "account"
_SITE = "site"


def owner_side(account_owners: DataFrame, product_owners: DataFrame,
               config: C.RunConfig) -> DataFrame:
    """Account owners of configured non-eBay platforms stacked on eBay SKU owners."""
    by_account = account_owners.where(
        F.col("platform").isin(list(config.non_ebay_platforms))
    ).select(F.lit(_ACCOUNT).alias("_owner_kind"), F.col("platform").alias("_owner_k1"),
             F.col("account").alias("_owner_k2"), F.col("salesperson").alias("owner"))
    by_site = product_owners.select(
        F.lit(_SITE).alias("_owner_kind"), F.col("site").alias("_owner_k1"),
        F.col("sku").alias("_owner_k2"), F.col("salesperson").alias("owner"))
    return by_account.unionByName(by_site)


def owner_keys() -> list[tuple[Column, str]]:
    on_ebay = F.col("platform").eqNullSafe(C.EBAY)
    return [
        (F.when(on_ebay, _SITE).otherwise(_ACCOUNT), "_owner_kind"),
        (F.when(on_ebay, F.col("site")).otherwise(F.col("platform")), "_owner_k1"),
        (F.when(on_ebay, F.col("sku")).otherwise(F.col("account")), "_owner_k2"),
    ]


def account_side(account_owners: DataFrame) -> DataFrame:
    return account_owners.select(F.col("platform").alias("_acct_platform"), F.col("account").alias("_acct_account"),
                                 F.col("salesperson").alias("owner"))


def account_keys() -> list[tuple[Column, str]]:
    return [(F.col("platform"), "_acct_platform"), (F.col("account"), "_acct_account")]


def site_sku_side(product_owners: DataFrame) -> DataFrame:
    return product_owners.select(F.col("site").alias("_po_site"), F.col("sku").alias("_po_sku"),
                                 F.col("salesperson").alias("owner"))


def site_sku_keys() -> list[tuple[Column, str]]:
    return [(F.col("site"), "_po_site"), (F.col("sku"), "_po_sku")]


def titles_side(titles: DataFrame) -> DataFrame:
    """A SKU listed twice in the product master has two titles, and its lines two rows."""
    return titles.select(F.col("sku").alias("_title_sku"), "product_title")


def title_keys() -> list[tuple[Column, str]]:
    return [(F.col("sku"), "_title_sku")]
