"""Lookup tables: owners, titles and the membership lists kept by the business.

Membership lists are returned distinct, so joining them can never add or drop an
order line.  Owner tables are returned as they are: a shared account or a SKU
listed twice credits each of its owners in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions.calendar import assignment_month
from sellerpulse.functions.parsing import parse_timestamp
from sellerpulse.sources.tables import as_source, text_columns


def read_table(spark: SparkSession, tables, name: str,
               config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """A lookup table; the product master is read with the configured site columns."""
    source = as_source(tables)
    if name == "product":
        return source.read(spark, name, schema=text_columns(
            "productSku", "productTitle", *dict.fromkeys(config.site_columns.values())))
    return source.read(spark, name)


def account_owners_by_month(account_assign: DataFrame) -> DataFrame:
    """Account to salesperson for every assignment month, without placeholders."""
    performance = F.col("performance")
    return account_assign.where(
        performance.isNotNull() & ~performance.isin(list(C.ACCOUNT_PLACEHOLDERS))
    ).select("platform", "account", performance.alias("salesperson"), F.col("createtime").alias("month"))


def account_owners(account_assign: DataFrame, month: str) -> DataFrame:
    """Account to salesperson for one assignment month, without placeholders."""
    return account_owners_by_month(account_assign).where(F.col("month") == month).drop("month")


def account_owners_for(account_assign: DataFrame, config: C.RunConfig) -> DataFrame:
    return account_owners(account_assign, assignment_month(config.as_of))


def product_owners(product: DataFrame, site_columns: dict[str, str]) -> DataFrame:
    """SKU to salesperson per eBay site, from that site's owner column.

    One scan of the product master unpivoted to (site, sku, salesperson); two
    sites may share an owner column.
    """
    sites = list(site_columns)
    wide = product.select(
        F.col("productSku").alias("sku"),
        *[F.col(column).alias(site) for site, column in site_columns.items()],
    )
    long = wide.unpivot("sku", sites, "site", "salesperson")
    owner = F.col("salesperson")
    return long.where(
        owner.isNotNull() & ~owner.isin(list(C.PRODUCT_PLACEHOLDERS))
    ).select("site", "sku", "salesperson")


def product_titles(product: DataFrame) -> DataFrame:
    return product.select(F.col("productSku").alias("sku"),
                          F.col("productTitle").alias("product_title"))


def _list(sku_lists: DataFrame, name: str) -> DataFrame:
    return sku_lists.where(F.col("list_name") == name)


def launch_list(sku_lists: DataFrame) -> DataFrame:
    """SKUs named as launches at the start of the month (they apply to Wish)."""
    return (_list(sku_lists, C.LAUNCH_LIST)
            .where(F.col("scope") == C.LAUNCH_SCOPE)
            .select(F.col("item_key").alias("sku"))
            .distinct())


def new_dev_list(sku_lists: DataFrame) -> DataFrame:
    """Newly developed SKUs per period ('current' or 'prior')."""
    return (_list(sku_lists, C.NEW_DEV_LIST)
            .select(F.col("scope").alias("period"), F.col("item_key").alias("sku"))
            .distinct())


def aged_list(sku_lists: DataFrame) -> DataFrame:
    """Aged-stock keys: warehouse + SKU for Amazon ('amazon'), SKU otherwise ('other')."""
    return _list(sku_lists, C.AGED_LIST).select("scope", "item_key").distinct()


def clearance_schedule(batches: DataFrame, items: DataFrame) -> DataFrame:
    """Active batches paired with their SKUs and start times; may be empty.

    A batch is active when its start is not switched off and reads as a time.
    Items of batches without a schedule row are left out.
    """
    starts = parse_timestamp(F.col("starts_at"))
    active = batches.where(
        (F.col("starts_at") != C.CLEARANCE_OFF) & starts.isNotNull()
    ).select("batch", starts.alias("starts_at"))
    return items.select("batch", "sku").distinct().join(active, "batch", "inner") \
        .select("batch", "sku", "starts_at")


def clearance_starts(schedule: DataFrame) -> DataFrame:
    """The earliest active start per SKU.

    A line is on clearance if some batch holding its SKU started at or before
    its payment, which is exactly when the earliest such start did: an equi-join
    on the SKU then replaces a range join.
    """
    return schedule.groupBy("sku").agg(F.min("starts_at").alias("clearance_start"))
